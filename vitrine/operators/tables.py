"""Versioned Parquet tables with keyed merges (upserts) that rewrite only what changes.

A table's rows are dealt over buckets by a hash of their key.  A merge compares the new
rows with the stored ones, writes the buckets with changed keys anew and then records, as
one line of a commit log, which version of every bucket is current.  A reader never sees
a half-written version, a stopped merge leaves the previous one current, and merging the
same rows again writes nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vitrine.session import is_made_here, note_made_here, remove_made_here, write_and_read

# Rows a bucket is meant for when a table is created, and the least and most buckets.
BUCKET_ROWS = 1_000_000
FEWEST, MOST = 16, 10_000
COMMIT = "version int, buckets int, layout string, source string, held array<struct<bucket: int, version: int>>"


@dataclass
class Version:
    """One committed state: the version in which each non-empty bucket was last written."""

    number: int
    buckets: int
    layout: str
    source: str | None
    held: dict[int, int]

    def bucket_of(self, keys: list[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")


def _versions(spark: SparkSession, root: str, newest: int | None = None) -> list[Version]:
    try:
        log = spark.read.schema(COMMIT).json(f"{root}/_commits").orderBy(F.desc("version"))
        rows = (log.limit(newest) if newest else log).collect()
    except AnalysisException:
        return []
    return [Version(r.version, r.buckets, r.layout, r.source, {h.bucket: h.version for h in r.held}) for r in rows]


def _folder(root: str, bucket: int, version: int) -> str:
    return f"{root}/v={version}/_bucket={bucket}"


def _read(spark: SparkSession, root: str, version: Version, buckets: set[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(version.layout))
    paths = [_folder(root, b, v) for b, v in version.held.items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the latest committed version, or None for a new table."""
    found = _versions(spark, root, 1)
    return found[0].number if found else None


def last_source(spark: SparkSession, root: str) -> str | None:
    """The ``source`` given to the latest merge that changed the table."""
    found = _versions(spark, root, 1)
    return found[0].source if found else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    found = _versions(spark, root, 1)
    return _read(spark, root, found[0]) if found else None


def read_keys(spark: SparkSession, root: str, wanted: DataFrame, keys: list[str]) -> DataFrame | None:
    """The current rows whose key is in ``wanted``, read from the buckets that can hold them."""
    found = _versions(spark, root, 1)
    if not found:
        return None
    buckets = {r[0] for r in wanted.select(found[0].bucket_of(keys)).distinct().collect()}
    rows, asked = _read(spark, root, found[0], buckets), wanted.select(*keys).distinct()
    return rows.join(asked, _same(rows, asked, keys), "left_semi")


def _digests(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key the number of its rows and a digest of them in any order."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                   F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("_digest"))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    found = F.lit(True)
    for c in columns:
        found = found & left[c].eqNullSafe(right[c])
    return found


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
           source: str | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` by ``keys``: the rows of an existing key are
    replaced, new keys are inserted, other rows stay.  Returns the new current table.

    ``source`` names where the rows come from; ``last_source`` tells it after a restart."""
    columns = updates.columns
    updates, staged = write_and_read(updates)
    found = _versions(spark, root, 1)
    if found:
        before = found[0]
    else:
        size = min(MOST, max(FEWEST, -(-updates.count() // BUCKET_ROWS)))
        before = Version(0, size, updates.schema.json(), None, {})
    bucket = before.bucket_of(keys)
    current = _read(spark, root, before)
    new, old = _digests(updates, keys, columns), _digests(current, keys, columns)
    changed = new.join(old, _same(new, old, [*keys, "_n", "_digest"]), "left_anti")
    touched = {r[0] for r in changed.select(bucket).distinct().collect()}
    if touched or not found:
        number = before.number + 1
        stored = _read(spark, root, before, touched)
        renewed = updates.where(bucket.isin(touched)) if touched else updates.limit(0)
        replaced = renewed.select(*keys).distinct()
        kept = stored.join(replaced, _same(stored, replaced, keys), "left_anti")
        merged = kept.unionByName(renewed).withColumn("_bucket", bucket)
        merged.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{root}/v={number}")
        for b in touched:
            note_made_here(_folder(root, b, number))
        before = Version(number, before.buckets, before.layout, source, before.held | dict.fromkeys(touched, number))
        row = (number, before.buckets, before.layout, source, list(before.held.items()))
        spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").json(f"{root}/_commits")
    remove_made_here(spark, staged)
    return _read(spark, root, before)


def remove_superseded(spark: SparkSession, root: str) -> int:
    """Deletes the buckets that this process wrote and later replaced; returns their number.

    Tables read from earlier versions can't be used afterwards."""
    versions = _versions(spark, root)
    if not versions:
        return 0
    current = {_folder(root, *h) for h in versions[0].held.items()}
    stale = {_folder(root, *h) for v in versions for h in v.held.items()} - current
    mine = [path for path in stale if is_made_here(path)]
    for path in mine:
        remove_made_here(spark, path)
    return len(mine)
