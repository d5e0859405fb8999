"""Global positions and running sums in a total order, computed in parallel.

A window with an ORDER BY but no PARTITION BY moves every row to one task.
Instead the rows are range-partitioned by the sort key (a distributed sort),
each partition is counted and summed, the per-partition offsets (one row per
partition, a size bounded by the partition count) are broadcast back, and
positions and running sums are finished inside each partition.  The sorted,
tagged data is checkpointed once so the partitioning read by the offsets is
the one the rows actually have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row number in partition


def _stable_sorted(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return tagged.checkpoint(eager=True)


def with_global_position(df: DataFrame, order: list[Column], sum_col: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Adds ``_pos`` (0-based position in ``order``) and, with ``sum_col``, ``_cum``:
    the running sum of ``sum_col`` up to and including the row.

    ``order`` should be a total order (end it with a unique key) when ties matter.
    """
    tagged = _stable_sorted(df, order, partitions)
    agg = [F.count(F.lit(1)).alias("_n")]
    if sum_col:
        agg.append(F.sum(sum_col).alias("_s"))
    per_part = tagged.groupBy("_part").agg(*agg)
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_pos0"),
        *([F.coalesce(F.sum("_s").over(w), F.lit(0)).alias("_cum0")] if sum_col else []),
    )
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)
    # ``offsets`` has one row per partition of the sort, a size fixed by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_pos0") + local)
    if sum_col:
        within = Window.partitionBy("_part").orderBy("_seq").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("_cum", F.col("_cum0") + F.sum(sum_col).over(within))
    return out.drop("_pos0", "_cum0", "_part", "_seq")


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Adds ``prev_<c>`` for each column in ``carry``: its value on the previous row of the
    same ``keys`` group in ``order`` (null on a group's first row).

    Rows are numbered in one global order of (keys, order) and each row is joined
    to the row numbered one less, which is its predecessor when the keys agree.
    No group, however large, has to fit in one task.
    """
    cols = [F.col(c).asc_nulls_first() for c in keys + order]
    pos = with_global_position(df, cols, partitions=partitions)
    prev = pos.select((F.col("_pos") + 1).alias("_pos"),
                      *[F.col(k).alias(f"_pk_{k}") for k in keys],
                      *[F.col(c).alias(f"prev_{c}") for c in carry])
    joined = pos.join(prev, "_pos", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
    out = joined.withColumns({f"prev_{c}": F.when(same, F.col(f"prev_{c}")) for c in carry})
    return out.drop(*[f"_pk_{k}" for k in keys])


def with_ntile(df: DataFrame, order: list[Column], buckets: int, out: str,
               partitions: int | None = None) -> DataFrame:
    """Numbers rows 1..buckets in ``order`` into groups of sizes as equal as possible,
    earlier groups taking the extra rows (the rule of SQL NTILE)."""
    pos = with_global_position(df, order, partitions=partitions)
    q, r = divmod(pos.count(), buckets)  # counts the checkpointed rows, not the input again
    i = F.col("_pos")
    big = F.lit(r * (q + 1))
    group = F.when(i < big, F.floor(i / F.lit(q + 1)) + 1)
    if q > 0:
        group = group.otherwise(F.lit(r) + F.floor((i - big) / F.lit(q)) + 1)
    return pos.withColumn(out, group.cast("int"))
