"""Exact percentiles by linear interpolation, per group, without sorting the values.

For probability p and n ascending values v[0..n-1], the percentile is the value
at position p*(n-1), interpolated between the two closest ranks.  The median is
p = 0.5, the mean of the two middle values for an even n.

Each wanted rank starts with the range of its group's values.  A histogram of that
range shows which of its buckets holds the rank, and that bucket's smallest and
largest values become the next range, until both are the same.  Histograms are
summed before they leave a task, so a group of any size costs one row per bucket;
a few scans are enough, because each one narrows the ranges thousands of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import remove_made_here, write_and_read

BUCKETS = 10_000


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      weight: str | None = None) -> DataFrame:
    """One row per group with a non-null value: ``keys``, then ``p0, p1, ...`` (one per prob)
    and ``n`` (the number of non-null values).  ``weight`` names a column with the number of
    values a row stands for.  Without keys the result is always one row."""
    spark = df.sparkSession
    names = [f"_k{i}" for i in range(len(keys))]
    values, path = write_and_read(df.where(F.col(value).isNotNull()).select(
        F.lit(0).alias("_g"), *[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(value).cast("double").alias("_v"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_c")))
    group = ["_g", *names]
    ranges = values.groupBy(*group).agg(F.sum("_c").alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    position = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(r), F.ceil(r)) for r in position])))
    ranks = ranges.select("*", F.explode(wanted).alias("_rank")).withColumn("_left", F.col("_rank"))
    paths = [path]
    while True:
        # The first scan narrows at once; groups of one value are settled already.
        ranks, path = write_and_read(_narrowed(values, ranks.where("_lo < _hi"), group).unionByName(ranks.where("_lo = _hi")))
        paths.append(path)
        if ranks.where("_lo < _hi").isEmpty():
            break
    for path in paths[:-1]:
        remove_made_here(spark, path)
    at = F.map_from_entries(F.collect_list(F.struct("_rank", "_lo")))
    held = ranks.groupBy(*group, "n").agg(at.alias("_at"))

    def percentile(r):
        low, high = (F.element_at("_at", side(r).cast("bigint")) for side in (F.floor, F.ceil))
        return low + (r - F.floor(r)) * (high - low)

    out = held.select(*[F.col(n).alias(k) for n, k in zip(names, keys)],
                      *[percentile(r).alias(f"p{i}") for i, r in enumerate(position)], "n")
    if keys:
        return out
    return out.agg(*[F.max(f"p{i}").alias(f"p{i}") for i in range(len(probs))], F.coalesce(F.max("n"), F.lit(0)).alias("n"))


def _narrowed(values: DataFrame, ranks: DataFrame, group: list[str]) -> DataFrame:
    """The ranks with the range of the histogram bucket that holds them."""
    own = ranks.select(*[F.col(c).alias(f"_r{c}") for c in group], "n", "_rank", "_left", "_lo", "_hi")
    inside = [F.col(c).eqNullSafe(F.col(f"_r{c}")) for c in group] + [F.col("_v").between(F.col("_lo"), F.col("_hi"))]
    # The ends have buckets of their own, so every scan narrows the range whatever its width.
    share = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    bucket = (F.when(F.col("_v") == F.col("_lo"), 0).when(F.col("_v") == F.col("_hi"), BUCKETS + 1)
              .otherwise(F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1)) + 1))
    counted = (values.join(own, inside).groupBy(*group, "n", "_rank", "_left", bucket.alias("_b"))
               .agg(F.sum("_c").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")))
    upto = F.sum("_c").over(Window.partitionBy(*group, "_rank").orderBy("_b"))
    return (counted.withColumn("_before", upto - F.col("_c"))
            .where((F.col("_before") <= F.col("_left")) & (F.col("_left") < F.col("_before") + F.col("_c")))
            .select(*group, "n", "_lo", "_hi", "_rank", (F.col("_left") - F.col("_before")).alias("_left")))
