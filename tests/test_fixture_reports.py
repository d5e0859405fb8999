"""The thirteen reports, cleaning and enrichment on a dataset small enough to work out by hand."""

import datetime as dt

import pytest

from tests.fixture_tables import write_fixture
from vitrine.plans import clean, enrich, jobs, reports


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_approval_imputation(spark, base):
    got = {r.order_id: r for r in clean.impute_approval_time(spark, base).collect()}
    assert got["o3"].order_approved_at == dt.datetime(2018, 8, 31, 14, 30)
    assert got["o3"].approval_imputed is True
    assert got["o5"].order_approved_at is None and got["o5"].approval_imputed is False
    assert got["o1"].order_approved_at == dt.datetime(2017, 1, 2)


def test_product_imputation(spark, base):
    got = {r.product_id: r for r in clean.clean_products_query(spark, base).collect()}
    assert got["p2"].product_category_name == "sem_categoria"
    assert got["p2"].product_name_lenght == 10.5
    assert got["p2"].product_weight_g is None


def test_delivered_orders_delays(spark, base):
    got = {r.order_id: (r.lead_time_dias, r.atraso_dias, r.entregue_atrasado)
           for r in enrich.delivered_orders_query(spark, base).collect()}
    assert got == {"o1": (8, -1, False), "o2": (10, 0, False), "o3": (10, 1, True),
                   "o4": (None, None, False), "o6": (13, 4, True)}


def test_order_master_fans_out(spark, base):
    m = enrich.order_master_query(spark, base).collect()
    assert len(m) == 7
    o6 = [r for r in m if r.order_id == "o6"]
    assert len(o6) == 2 and all(r.customer_state is None and r.customer_unique_id is None for r in o6)


EXPECTED = {
    "gmv_summary": [(500.0, 100.0, 80.0, 6, 5, 2)],
    "monthly_revenue": [("2017-01", 2, 320.0, 160.0), ("2018-08", 1, 50.0, 50.0)],
    "payment_methods": [("credit_card", 4, 400.0, 80.0), ("boleto", 1, 80.0, 16.0), ("voucher", 1, 20.0, 4.0)],
    "card_installment_split": [("Parcelado (>1x)", 2, 50.0), ("À Vista (1x)", 2, 50.0)],
    "long_receivables": [(200.0, 40.0, 1, 16.67)],
    "review_score_distribution": [(5, 1, 12.5), (4, 1, 12.5), (1, 6, 75.0)],
    "delay_vs_score": [("No Prazo", 2.33), ("Atrasado", 1.75)],
    "delivery_status": [(5, 3, 2, 40.0, 2.5)],
    "high_freight_items": [(False, 3, 60.0), (True, 2, 40.0)],
    "top10_categories": [("uncategorized", 240.0, 60.0), ("beauty", 100.0, 25.0)],
    "repeat_purchase_rate": [(4, 1, 25.0)],
    "orders_by_state": [("SP", 3, 60.0), ("MG", 1, 20.0), ("RJ", 1, 20.0)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_by_hand(spark, base, name):
    assert rows(getattr(reports, f"{name}_query")(spark, base)) == EXPECTED[name]


def test_one_star_reasons_by_hand(spark, base):
    got = dict((m, (q, p)) for m, q, p in rows(reports.one_star_reasons_query(spark, base)))
    assert got == {label: (1, 20.0) for label in [
        "Atendimento do Vendedor", "Produto com Defeito", "Produto Incorreto / Divergente",
        "Problemas Logísticos", "Outros / Sem detalhe suficiente"]}
    labels = {r.review_id: r.motivo for r in reports.complaint_labels_query(spark, base).collect()}
    assert labels["r2"] == "Problemas Logísticos"
    assert labels["r6"] == "Outros / Sem detalhe suficiente"
    assert labels["r8"] == "Produto Incorreto / Divergente"
    assert labels["r3"] == "Produto com Defeito"
    assert labels["r4"] == "Atendimento do Vendedor"


def test_run_all_reports_counts(spark, base, scratch):
    got = rows(jobs.run_all_reports(spark, base, scratch))
    assert [k for k, _ in got] == [k for k, _ in reports.REPORTS]
    assert dict(got)["B_evolucao_mensal"] == 2 and dict(got)["M_motivos_nota1"] == 5


def test_export_format(spark, base, scratch):
    got = {r.report: r for r in jobs.export_reports(spark, base, scratch).collect()}
    assert all(r.has_bom for r in got.values())
    assert got["I_frete_alto"].header == "frete_alto,qtd_itens,pct"
    text = open(_part(scratch + "/I_frete_alto"), encoding="utf-8").read()
    assert text.startswith("﻿") and text.count("﻿") == 1
    assert "False,3,60.0" in text and "True,2,40.0" in text


def _part(folder):
    import glob
    return glob.glob(folder + "/part-*.csv")[0]
