"""Session helpers: building a session and finding shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "vitrine.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vitrine") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and the
    session time zone is pinned so that nothing depends on the machine's zone
    (all event times are zone-less TIMESTAMP_NTZ anyway).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system.  In local mode,
    when it is unset, a fresh temporary folder is taken and registered, as
    tests do.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="vitrine-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (``vitrine.work.dir``, else under the checkpoint dir)."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/vitrine"


# Folders this process created; only these may be removed again.
_MADE_HERE: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    path = f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def note_made_here(path: str) -> None:
    """Records a folder that this process has just created, so that it may remove it later."""
    _MADE_HERE.add(path)


def is_made_here(path: str) -> bool:
    return path in _MADE_HERE


def remove_made_here(spark: SparkSession, path: str) -> None:
    """Deletes a folder created earlier in this process by this library (and nothing else)."""
    if path not in _MADE_HERE:
        raise ValueError(f"{path} was not created by this run")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _MADE_HERE.discard(path)


def write_and_read(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialize ``df`` as Parquet in a fresh folder under the checkpoint dir and read it
    back; returns the new DataFrame and its folder.

    This cuts the lineage (a lost executor does not force recomputing earlier
    steps) and gives the next plan statistics measured from the written files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/vitrine-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _MADE_HERE.add(path)
    return spark.read.parquet(path), path
