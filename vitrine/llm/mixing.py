"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is its
source's target repetition rate.  The draw is a hash of the document, so a rerun or a
retried task gives the same mixture and no document depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import unit_hash
from vitrine.session import write_and_read


def poisson_cdf(rate: Column) -> Column:
    """Array of P(X <= 0), P(X <= 1), ... up to where the tail is below double precision."""
    top = F.ceil(rate + 12 * F.sqrt(rate) + 20)
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc.log_p + F.log(rate) - F.log(k)
        return F.struct(log_p.alias("log_p"), F.concat(
            acc.cdf, F.array(F.element_at(acc.cdf, -1) + F.exp(log_p))).alias("cdf"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1).cast("bigint"), top), start, step, lambda a: a.cdf)
                  ).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, source: str, weights: dict[str, float] | None = None,
                 exponent: float = 0.5) -> DataFrame:
    """(source, rate, cdf): the mean number of copies per document that gives each source its weight.

    ``weights`` are shares of the mixture by source (a source not named gets none);
    without them a source weighs its document count to the power ``exponent``, which lifts
    small sources.  The mixture is as large as the input on average.
    """
    counts = docs.groupBy(F.col(source).alias("_source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("n", F.lit(exponent)))
    else:
        named = F.create_map(*[F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))])
        weighed = counts.withColumn("weight", F.coalesce(named[F.col("_source")], F.lit(0.0)))
    weighed, _ = write_and_read(weighed)
    total = weighed.agg(F.sum("n"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(float(total[1] or 1.0)) * F.lit(float(total[0] or 0)) / F.col("n")
    rates, _ = write_and_read(weighed.select("_source", rate.alias("_rate")).withColumn(
        "_cdf", poisson_cdf(F.col("_rate"))))
    return rates


def mix_sources(docs: DataFrame, id_col: str, text: str, source: str,
                weights: dict[str, float] | None = None, exponent: float = 0.5, seed: int = 17,
                copy_col: str | None = "copy_no") -> DataFrame:
    """The rows of ``docs``, each as often as its Poisson draw says, shuffled globally.

    ``copy_col`` numbers a document's copies from 1 (it replaces a column of that name;
    None leaves it out).  A null source is a source of its own; the draw uses id and text,
    so repeated rows get the same number of copies and rows with null ids still differ by
    text; an empty table gives an empty mixture.
    """
    columns = docs.columns
    rates = source_rates(docs, source, weights, exponent)
    drawn = docs.join(rates, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_u", unit_hash(id_col, text, seed=seed))
    copies = F.size(F.filter("_cdf", lambda c: c < F.col("_u")))
    copied = drawn.withColumn("_copies", copies).where("_copies > 0").select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    place = F.xxhash64(id_col, text, "_copy", F.lit(seed + 1))
    spread = copied.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    if copy_col is None:
        return spread.select(*columns)
    return spread.select(*[c for c in columns if c != copy_col], F.col("_copy").alias(copy_col))
