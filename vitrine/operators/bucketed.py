"""Tables of one run, bucketed by a key so that joins and aggregates on it need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import new_run_dir, remove_made_here


class BucketedTables:
    """Keeps tables for the length of a run: ``with BucketedTables(spark, "order_id") as kept``.

    Every table is shuffled by the key once, when it is written, into as many buckets as
    the session has shuffle partitions.  Equal keys of all tables then lie in buckets of
    the same number, sorted, where a join reads them side by side.  Tables and files are
    removed at the end.
    """

    def __init__(self, spark: SparkSession, key: str):
        self.spark, self.key, self.names = spark, key, []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = new_run_dir(spark, "bucketed")

    def __enter__(self) -> BucketedTables:
        return self

    def __exit__(self, *_) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_made_here(self.spark, self.folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` and returns it read from its buckets (plain files if it lacks the key)."""
        name = f"kept_{uuid.uuid4().hex}"
        path = f"{self.folder}/{name}"
        if self.key not in df.columns:
            df.write.parquet(path)
            return self.spark.read.parquet(path)
        self.names.append(name)
        (df.repartition(self.buckets, self.key).write.bucketBy(self.buckets, self.key).sortBy(self.key)
         .format("parquet").option("path", path).saveAsTable(name))
        return self.spark.table(name)
