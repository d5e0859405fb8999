"""Small relational building blocks with report semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import percent


def share_of_total(grouped: DataFrame, measure: str, out: str, places: int | None = 2) -> DataFrame:
    """Each row's percentage of the measure summed over all rows of ``grouped``.

    Meant for aggregated results with few rows (one per payment type, state,
    label...), so a window without partitioning touches only those rows.
    """
    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return grouped.withColumn(out, percent(F.col(measure), total, places))


def frequency(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value of ``col`` (partial counts are combined map-side)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def first_rows_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                         rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    Catalyst plans this as a group-limit: each task keeps only k rows per group
    before the shuffle, so a huge group never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Puts global aggregates of exactly one row each next to each other in one row.

    Every input is a whole-table aggregate without grouping, so the result is a
    single row; no input ever has more than one row.
    """
    out = single_rows[0]
    for nxt in single_rows[1:]:
        out = out.crossJoin(nxt)
    return out


def small_sorted(df: DataFrame, *order) -> DataFrame:
    """A globally sorted copy of a small result (a report of a few hundred rows at most).

    The rows are gathered into one partition without a shuffle and sorted there,
    which skips the sampling job and range shuffle of a distributed sort.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
