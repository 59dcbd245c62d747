"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins from measured
# stage sizes (a broadcast only happens below the measured threshold) and
# splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "airlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. The
    cluster names it; a job never invents a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return value.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: ``checkpoint_dir`` where the session
    has one, else a new temporary folder, which becomes the session's. Only
    sessions on a single machine can do without the setting."""
    if not has_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airlens-"))
    return checkpoint_dir(spark)


def cut_lineage(df, required: bool = False):
    """Materialise ``df`` and cut its lineage.

    With a checkpoint folder (``spark.checkpoint.dir``) the rows are written
    there by ``checkpoint()``: later actions read them back, and a lost
    executor does not replay the plan. Without one the rows are persisted to
    executor memory and disk instead, which keeps the plan correct but does
    not cut the lineage; ``required`` makes that case an error, for callers
    that go on to overwrite the tables the rows were read from.
    """
    from pyspark import StorageLevel
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    if required:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return df.persist(StorageLevel.MEMORY_AND_DISK)
