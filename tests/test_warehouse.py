"""The star schema's dimensions and the column profile, against plain counts."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from vitrine.plans import warehouse
from vitrine.sources.tables import RAW_TABLES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dimensions_hold_every_key_once(spark, scratch, scale):
    facts = warehouse.dashboard_star_schema(spark, data_dir(scale), scratch)
    for name, key in [("dates", "purchase_date"), ("buyers", "buyer_key"), ("products", "product_key"), ("sellers", "seller_key")]:
        dimension = spark.read.parquet(f"{scratch}/{name}")
        assert dimension.count() == dimension.select(key).distinct().count()
        assert facts.where(F.col(key).isNotNull()).join(dimension, key, "left_anti").isEmpty()
        assert name == "dates" or dimension.where(F.col(key) == "unknown").count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_equals_plain_counts(spark, scale):
    base = data_dir(scale)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in warehouse.profile_tables(spark, base).collect()}
    expected = {}
    for name, columns in RAW_TABLES.items():
        for column, kind in columns:
            cells = pq.read_table(os.path.join(base, f"{name}.parquet"), columns=[column])[column].to_pylist()
            values = [v for v in cells if v is not None and not (isinstance(v, float) and math.isnan(v))]
            sizes = [len(v) if isinstance(v, str) else float(v) for v in values]
            span = (min(sizes), max(sizes)) if sizes else (None, None)
            ends = (None, None, *span) if kind.simpleString() == "string" else (*span, None, None)
            expected[name, column] = (len(cells), len(cells) - len(values), len(set(values)), *ends)
    assert got == expected
