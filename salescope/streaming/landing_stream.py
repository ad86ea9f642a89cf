"""Streaming ingest of landing files into the clean fact, and running monthly totals.

``deliver`` stores files in a landing folder: their lines first, then a manifest row for
each file.  ``start_ingest`` streams the manifest, so a file is taken only once all of its
lines are stored, in however many parts they came; a file without a header line stops the
stream with an error.  Each micro-batch reads the lines of its own files, which are decoded
and cleaned by the same code as the batch ETL, then:

* copies inside the batch keep their first arrival (earliest ``arrived_at``,
  then smallest file name and line number);
* lines whose key is already in the fact (taken from an earlier file) are
  dropped.  Copies of a line share its order date, and the fact is stored by order month, so only
  the 256-bit line keys of the months that occur in the batch are read, however long the history
  is; they are filtered in place by a broadcast of the batch's keys, then anti-joined;
* the new rows are written to a staging folder and renamed in one step into a folder named
  after the query and the batch.  A batch that is replayed after a stop finds its folder and
  writes nothing, so a restart never loses or doubles lines; a query with a new checkpoint
  has folders of its own.  Progress (which files were taken) lives in the query's checkpoint.

``start_monthly_totals`` is a second streaming query over the fact folder: a
stateful ``groupBy`` on the order month whose state store keeps running sums,
so late lines update the month they belong to and a restart resumes from the
checkpointed state.  Each trigger writes the full (small: one row per month)
table as snapshot ``v=<batch id>``; ``read_monthly_totals`` reads the latest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.dates import year_month
from salescope.operators import cleaning
from salescope.session import work_dir
from salescope.sources import landing
from salescope.sources.tables import ORDER_LINE_NAMES

MANIFEST_SCHEMA = "file_name string, arrived_at timestamp, lines_path string"
LINES_SCHEMA = "file_name string, line_no bigint, line binary"

FACT_SOURCE_COLUMNS = ["file_name", "line_no", "arrived_at", "line_key"]

# Distinct line keys of a micro-batch are broadcast against the history up to this size in bytes.
BROADCAST_BYTES = 64 << 20
KEY_BYTES = 64  # a 32-byte digest and its row in a hash table

# The folder that a row is stored in: its order month as a number such as 201203, none without a date.
MONTH = "order_month"

# Manifest files, each written by one delivery, that a micro-batch takes at most.
DELIVERIES_PER_BATCH = 1000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def deliver(lines: DataFrame, files: DataFrame, landing_dir: str) -> None:
    """Store the ``lines`` of new landing files, then list the ``files`` (name, arrival) as arrived."""
    path = f"{landing_dir}/lines/{uuid.uuid4().hex}"
    lines.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "line").write.parquet(path)
    arrived = files.select("file_name", F.col("arrived_at").cast("timestamp").alias("arrived_at"), F.lit(path).alias("lines_path"))
    arrived.coalesce(1).write.mode("append").parquet(f"{landing_dir}/manifest")


def new_lines(batch: DataFrame, history: Callable[[list[int | None]], DataFrame] | None) -> DataFrame:
    """Clean rows of one micro-batch that the fact does not hold yet.

    ``batch`` has ``file_name``, ``line_no``, ``line`` and ``arrived_at``;
    ``history``, if any, maps the batch's order months to the ``line_key`` of the rows stored for them.
    """
    arrivals = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    rows = landing.read_sales_csv(batch.select("file_name", "line_no", "line"), require_header=True)
    rows = rows.join(arrivals, "file_name")
    dated = cleaning.parse_dates(rows)
    dated = dated.withColumn("line_key", cleaning.line_key(dated))
    first = dated.groupBy("line_key").agg(
        F.min(F.struct("arrived_at", "file_name", "line_no", *ORDER_LINE_NAMES)).alias("_first")
    )
    first = first.select("line_key", "_first.*")
    if history is not None:
        # Store the batch's candidates once, so the key is a column for both joins below
        # instead of an expression over the parsed text that the optimizer may repeat.
        work_dir(batch.sparkSession)
        first = first.checkpoint(eager=True)
        months = [r[0] for r in first.select(order_month()).distinct().collect()]
        stored = already_stored(first.select("line_key"), history(months))
        first = first.join(stored, "line_key", "left_anti")
    return cleaning.finish_clean(first, extra=FACT_SOURCE_COLUMNS)


def order_month() -> Column:
    return (F.year("order_date") * 100 + F.month("order_date")).alias(MONTH)


def already_stored(batch_keys: DataFrame, history: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The batch's keys that the fact already holds.

    A semi-join of the stored keys with the batch's keys: with the batch keys
    broadcast (after their size is checked), the history is only scanned and
    filtered in place, never shuffled; the result is at most the batch's size.
    """
    keys = batch_keys.distinct()
    small = keys.count() * KEY_BYTES <= broadcast_bytes
    return history.join(F.broadcast(keys) if small else keys, "line_key", "left_semi")


def stored_keys(spark: SparkSession, fact_dir: str, months: list[int | None]) -> DataFrame:
    """Line keys of all committed rows of the given order months; no other folder is read."""
    dated = F.col(MONTH).isin([m for m in months if m is not None])
    return spark.read.parquet(fact_dir).where(dated | F.col(MONTH).isNull() if None in months else dated).select("line_key")


def _history(spark: SparkSession, fact_dir: str) -> Callable[[list[int | None]], DataFrame] | None:
    """The keys stored for given months, or None before the first committed batch."""
    fs, path = _fs(spark, fact_dir)
    committed = fs.exists(path) and any(f.getPath().getName().startswith("ingest_run=") for f in fs.listStatus(path))
    return (lambda months: stored_keys(spark, fact_dir, months)) if committed else None


def _process_batch(fact_dir: str, checkpoint_dir: str):
    def process(manifest: DataFrame, batch_id: int) -> None:
        spark = manifest.sparkSession
        # The id that the checkpoint gives its query, the same after every restart.
        run = spark.read.json(f"{checkpoint_dir}/metadata").first()["id"]
        target = f"{fact_dir}/ingest_run={run}/ingest_batch={batch_id}"
        paths = [r.lines_path for r in manifest.select("lines_path").distinct().collect()]
        if not paths or _exists(spark, target):
            return
        lines = spark.read.schema(LINES_SCHEMA).parquet(*paths)
        out = new_lines(lines.join(manifest.select("file_name", "arrived_at"), "file_name"), _history(spark, fact_dir))
        staging = f"{fact_dir}/_staging/{run}-{batch_id}-{uuid.uuid4().hex}"
        # Rows of one month come together, and a month with many is shared by several tasks.
        out.withColumn(MONTH, order_month()).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(staging)
        if not _rename(spark, staging, target) and not _exists(spark, target):
            raise RuntimeError(f"could not commit {target}")

    return process


def start_ingest(
    spark: SparkSession, landing_dir: str, fact_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the landing-to-fact stream; with ``available_now`` it stops when caught up."""
    source = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", DELIVERIES_PER_BATCH)
    writer = source.parquet(f"{landing_dir}/manifest").writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(_process_batch(fact_dir, checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The ingested fact: 21 clean columns plus the first file and line of each row."""
    return spark.read.parquet(fact_dir).select(*ORDER_LINE_NAMES, "file_name", "line_no")


def _stored_fact_schema(spark: SparkSession, fact_dir: str):
    return spark.read.parquet(fact_dir).schema


def start_monthly_totals(
    spark: SparkSession, fact_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running monthly revenue, profit and line count over the fact stream."""
    source = spark.readStream.schema(_stored_fact_schema(spark, fact_dir)).parquet(fact_dir)
    monthly = (
        source.where(F.col("order_date").isNotNull())
        .groupBy(year_month(F.col("order_date")).alias("order_yearmonth"))
        .agg(
            F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("revenue"),
            F.coalesce(F.sum("profit"), F.lit(0)).cast("double").alias("profit"),
            F.count("*").cast("bigint").alias("lines"),
        )
    )

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/v={batch_id}")

    writer = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest snapshot of the monthly totals."""
    snaps = spark.read.parquet(out_dir)
    latest = snaps.agg(F.max("v")).scalar()
    return snaps.where(F.col("v") == latest).select("order_yearmonth", "revenue", "profit", "lines")


def ingest_reconciliation(fact: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest file: data lines delivered, rows kept in the fact, lines dropped as copies."""
    delivered = lines.where(F.col("line_no") >= 1).groupBy("file_name").agg(F.count("*").alias("_d"))
    kept = fact.groupBy("file_name").agg(F.count("*").alias("_k"))
    out = files.select("file_name").join(delivered, "file_name", "left").join(kept, "file_name", "left")
    data_lines = F.coalesce(F.col("_d"), F.lit(0)).cast("bigint")
    kept_rows = F.coalesce(F.col("_k"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        data_lines.alias("data_lines"),
        kept_rows.alias("kept"),
        (data_lines - kept_rows).alias("dropped"),
    )
