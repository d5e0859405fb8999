"""Queries without reference SQL against plain pandas versions over the same files.

pandas reads each Parquet file in row order, which the category lookup rule
(the later row wins) needs.
"""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, data_dir
from vitrine.plans import analytics, clean, copurchase, enrich, jobs, reports
from vitrine.plans import reviews as reviews_plan

MEASURES = ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm"]
SHAPE = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def pdt(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pandas()


def parse(s):
    ok = s.str.fullmatch(SHAPE, na=False)
    return pd.to_datetime(s.where(ok).str.replace("T", " "), format="%Y-%m-%d %H:%M:%S", errors="coerce")


def cents(s):
    return (s * 100).round().astype("int64")


def rows_of(df):
    return list(df.columns), [tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in r)
                              for r in df.itertuples(index=False, name=None)]


def translated(base):
    products = pdt(base, "products")
    names = pdt(base, "category_names").drop_duplicates("product_category_name", keep="last")
    lookup = dict(zip(names.product_category_name, names.product_category_name_english))
    cat = products.product_category_name.fillna("sem_categoria")
    en = cat.map(lookup)
    return pd.DataFrame({"product_id": products.product_id, "product_category_name": cat,
                         "category_en": en.where(en.notna(), "uncategorized")})


def test_clean_products(spark, base):
    p = pdt(base, "products")
    out = p.copy()
    out["product_category_name"] = out.product_category_name.fillna("sem_categoria")
    for c in MEASURES:
        med = p[c].median()
        out[c] = out[c].fillna(med) if not np.isnan(med) else out[c]
    assert_same_rows(clean.clean_products_query(spark, base), rows_of(out))


def test_null_audit(spark, base):
    rows = []
    for name in ["order_reviews", "products"]:
        raw = pdt(base, name)
        if name == "order_reviews":
            after = raw.fillna({"review_comment_title": "Sem título", "review_comment_message": "Sem comentário"})
        else:
            after = raw.copy()
            after["product_category_name"] = after.product_category_name.fillna("sem_categoria")
            for c in MEASURES:
                after[c] = after[c].fillna(raw[c].median())
        for c in raw.columns:
            b, a = int(raw[c].isna().sum()), int(after[c].isna().sum())
            rows.append((name, c, b, a, b - a))
    assert_same_rows(clean.null_audit_query(spark, base),
                     (["table_name", "column_name", "nulls_before", "nulls_after", "filled"], rows))


def test_products_translated(spark, base):
    assert_same_rows(enrich.products_translated_query(spark, base), rows_of(translated(base)))


def test_top10_categories(spark, base):
    lines = pdt(base, "order_lines")
    j = lines.merge(translated(base)[["product_id", "category_en"]], on="product_id", how="left")
    total = cents(lines.price).sum() / 100
    g = (j.dropna(subset=["category_en"]).assign(c=cents(j.price)).groupby("category_en").c.sum() / 100)
    g = g.reset_index().sort_values(["c", "category_en"], ascending=[False, True]).head(10)
    expect = [(r.category_en, r.c, float(np.rint(r.c / total * 100 * 100) / 100)) for r in g.itertuples()]
    assert_same_rows(reports.top10_categories_query(spark, base), (["categoria", "receita_brl", "pct"], expect),
                     ordered=True)


def _orders(base):
    o = pdt(base, "shop_orders").drop_duplicates()
    for c in ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"]:
        o[c] = parse(o[c])
    return o


def test_category_monthly_revenue(spark, base):
    lines = pdt(base, "order_lines").drop_duplicates()
    o = _orders(base).dropna(subset=["order_purchase_timestamp"])
    o["ano_mes"] = o.order_purchase_timestamp.dt.strftime("%Y-%m")
    j = lines.merge(translated(base)[["product_id", "category_en"]], on="product_id").merge(
        o[["order_id", "ano_mes"]], on="order_id")
    j["c"] = cents(j.price)
    g = j.groupby(["category_en", "ano_mes"]).agg(items=("c", "size"), revenue=("c", "sum")).reset_index()
    g["revenue"] = g.revenue / 100
    assert_same_rows(analytics.category_monthly_revenue_query(spark, base), rows_of(g))


def test_late_delivery_by_category(spark, base):
    lines = pdt(base, "order_lines").drop_duplicates()
    o = _orders(base)
    o = o[o.order_status == "delivered"].copy()
    late = (o.order_delivered_customer_date - o.order_estimated_delivery_date) >= pd.Timedelta(days=1)
    o["late"] = late.fillna(False)
    cats = lines.merge(translated(base)[["product_id", "category_en"]], on="product_id")[
        ["category_en", "order_id"]].drop_duplicates()
    j = cats.merge(o[["order_id", "late"]], on="order_id")
    g = j.groupby("category_en").agg(orders=("order_id", "size"), late_orders=("late", "sum")).reset_index()
    g["late_orders"] = g.late_orders.astype("int64")
    g["late_pct"] = g.late_orders / g.orders * 100
    assert_same_rows(analytics.late_delivery_by_category_query(spark, base), rows_of(g))


def test_top_products_per_category(spark, base):
    lines = pdt(base, "order_lines").drop_duplicates()
    j = lines.merge(translated(base)[["product_id", "category_en"]], on="product_id")
    j["c"] = cents(j.price)
    g = j.groupby(["category_en", "product_id"]).c.sum().reset_index()
    g = g.sort_values(["category_en", "c", "product_id"], ascending=[True, False, True])
    g["rank"] = g.groupby("category_en").cumcount() + 1
    g = g[g["rank"] <= 3]
    expect = [(r.category_en, r.rank, r.product_id, r.c / 100) for r in g.itertuples()]
    assert_same_rows(analytics.top_products_per_category_query(spark, base),
                     (["category_en", "rank", "product_id", "revenue"], expect))


def test_revenue_cube(spark, base):
    lines = pdt(base, "order_lines").drop_duplicates()
    o = pdt(base, "shop_orders")[["order_id", "customer_id"]].drop_duplicates()
    s = pdt(base, "shoppers")[["customer_id", "customer_state"]].drop_duplicates()
    st = o.merge(s, on="customer_id", how="left")[["order_id", "customer_state"]]
    j = lines.merge(st, on="order_id", how="left").merge(
        translated(base)[["product_id", "category_en"]], on="product_id", how="left")
    j["c"] = cents(j.price)
    expect = []
    for level, keys in [(0, ["customer_state", "category_en"]), (1, ["customer_state"]), (2, ["category_en"]),
                        (3, [])]:
        if keys:
            g = j.groupby(keys, dropna=False).c.agg(["size", "sum"]).reset_index()
        else:
            g = pd.DataFrame({"size": [len(j)], "sum": [j.c.sum()]})
        for r in g.to_dict("records"):
            st_v = r.get("customer_state") if "customer_state" in keys else None
            cat_v = r.get("category_en") if "category_en" in keys else None
            st_v = None if isinstance(st_v, float) else st_v
            cat_v = None if isinstance(cat_v, float) else cat_v
            expect.append((st_v, cat_v, level, int(r["size"]), r["sum"] / 100))
    assert_same_rows(analytics.revenue_cube_state_category_query(spark, base),
                     (["customer_state", "category_en", "level", "items", "revenue"], expect))


def test_buyer_dimension(spark, base):
    o = _orders(base).dropna(subset=["order_purchase_timestamp"])
    s = pdt(base, "shoppers").drop_duplicates()
    j = o.merge(s, on="customer_id")
    j = j.sort_values(["customer_unique_id", "order_purchase_timestamp", "order_id"])
    g = j.groupby("customer_unique_id").agg(
        orders=("order_id", "nunique"), first_purchase=("order_purchase_timestamp", "min"),
        last_purchase=("order_purchase_timestamp", "max"), zip_code_prefix=("customer_zip_code_prefix", "last"),
        city=("customer_city", "last"), state=("customer_state", lambda x: x.iloc[-1])).reset_index()
    got = jobs.buyer_dimension(pdt_spark(spark, base, "shop_orders"), pdt_spark(spark, base, "shoppers"))
    exp = [(r.customer_unique_id, r.orders, r.first_purchase.to_pydatetime(), r.last_purchase.to_pydatetime(),
            int(r.zip_code_prefix), r.city, None if r.state is None or r.state != r.state else r.state)
           for r in g.itertuples()]
    assert_same_rows(got, (got.columns, exp))


def pdt_spark(spark, base, name):
    from vitrine.sources.tables import read_table
    return read_table(spark, base, name)


def test_components_on_real_lines(spark, base):
    lines = pdt(base, "order_lines")[["order_id", "product_id"]].drop_duplicates()
    parent = {p: p for p in lines.product_id.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for _, grp in lines.groupby("order_id").product_id:
        ps = list(grp)
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    sizes = pd.Series(list(comp.values())).value_counts()
    expect = [(p, c, int(sizes[c])) for p, c in comp.items()]
    assert_same_rows(copurchase.copurchase_components_query(spark, base),
                     (["product_id", "component", "component_size"], expect))


def test_product_rank_on_real_lines(spark):
    base = data_dir("sf0.001")
    lines = pdt(base, "order_lines")[["order_id", "product_id"]].drop_duplicates()
    nodes = sorted(lines.product_id.unique())
    ix = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, grp in lines.groupby("order_id").product_id:
        ps = [ix[p] for p in grp]
        for a in ps:
            for b in ps:
                if a != b:
                    w[a, b] += 1
    deg = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = np.where(deg > 0, r / np.where(deg > 0, deg, 1), 0)
        r = 0.15 / n + 0.85 * (w @ x + r[deg == 0].sum() / n)
    got = {row.product_id: row.rank for row in copurchase.product_rank_query(spark, base).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[p] - r[ix[p]]) / r[ix[p]] for p in nodes) < 1e-4


def test_category_price_bands(spark, base):
    lines = pdt(base, "order_lines").drop_duplicates()
    joined = lines.merge(translated(base)[["product_id", "category_en"]], on="product_id")
    expect = []
    for name, prices in joined.groupby("category_en")["price"]:
        q = [float(np.quantile(prices, p)) for p in (0.25, 0.5, 0.75)]
        shares = np.bincount(np.searchsorted(q, prices), minlength=4) * 100 / len(prices)
        expect.append((name, len(prices), *q, *shares.tolist()))
    assert_same_rows(analytics.category_price_bands_query(spark, base), (
        ["category_en", "lines", "q1", "median", "q3", "band1_pct", "band2_pct", "band3_pct", "band4_pct"], expect))


def test_review_title_terms(spark, base):
    reviews = pdt(base, "order_reviews")
    reviews = reviews[reviews.review_score.notna() & reviews.review_comment_title.notna() & (reviews.review_comment_title != "Sem título")]
    counts = Counter((int(r.review_score), w) for r in reviews.itertuples() for w in set(
        re.findall(r"[^\W_]+", unicodedata.normalize("NFC", r.review_comment_title).lower())) if len(w) > 2)
    expect = [(score, rank, term, n) for score in range(1, 6) for rank, (n, term) in enumerate(sorted(
        ((-n, t) for (s, t), n in counts.items() if s == score))[:50], start=1)]
    assert_same_rows(analytics.review_title_terms_query(spark, base), (
        ["review_score", "rank", "term", "reviews"], [(s, r, t, -n) for s, r, t, n in expect]))


def test_near_duplicate_reviews_against_all_pairs(spark):
    """At least nine in ten pairs of texts at the threshold share a group."""
    base = data_dir("sf0.01")
    groups = {r.review_comment_message: r.group_id for r in reviews_plan.near_duplicate_reviews(spark, base).collect()}
    texts = {r.norm: r.review_comment_message for r in reviews_plan.normalized_messages(
        spark.read.parquet(f"{base}/order_reviews.parquet")).collect()}
    holders, sets, pairs, together = defaultdict(list), [], 0, 0
    for text, message in texts.items():
        found = re.findall(r"[^\W_]+", text)
        own = set(found) | set(zip(found, found[1:]))
        for other, common in Counter(j for x in own for j in holders[x]).items():
            if common / (len(own) + len(sets[other][0]) - common) >= reviews_plan.SIMILARITY:
                pairs += 1
                group = groups.get(message)
                together += group is not None and group == groups.get(sets[other][1])
        for x in own:
            holders[x].append(len(sets))
        sets.append((own, message))
    assert together >= 0.9 * pairs > 0
