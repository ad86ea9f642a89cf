"""Spark session settings and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from measured
# sizes (a small side becomes a broadcast only once its size is known), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "salescope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` adds or overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so that
    they survive the loss of any executor.  Raises when it is not set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


# Inputs of at most this many splits may be spread, which bounds what the extra shuffle moves.
FEW_SPLITS = 16

# Order lines take about twenty times their stored size in memory, and deduplication holds a task's lines there.
SPLIT_BYTES = 16 << 20
DEFAULT_SPLIT = "134217728b"  # what Spark reports when no size is set


def spread(df: DataFrame) -> DataFrame:
    """``df`` with its rows spread over the cluster, in tasks of bounded size.

    Parsing and the map side of deduplication are per-row work; a table stored as a few
    large row groups would otherwise be handled by a few tasks.  Inputs of more than
    ``FEW_SPLITS`` splits get no extra shuffle.  The session is set to read at most ``SPLIT_BYTES``
    of files in one task, so that a task's memory does not grow with the input; a session that
    sets a size of its own keeps it.
    """
    conf, key = df.sparkSession.conf, "spark.sql.files.maxPartitionBytes"
    if conf.get(key) == DEFAULT_SPLIT:
        conf.set(key, str(SPLIT_BYTES))
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS + 1):
        return df.repartition(cores)
    return df
