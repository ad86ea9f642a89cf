"""Ingest queries over the landing CSV files and the batch ETL jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning, features, profiling, reports
from salescope.plans.reports import write_reports
from salescope.sources import csv_files, landing, snapshots
from salescope.sources.sinks import new_run_dir, write_bundle, write_clean
from salescope.sources.tables import landing_files, landing_lines


def read_sales_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing file's data lines as text columns, each file in its own encoding."""
    return landing.read_sales_csv(landing_lines(spark, base_dir))


def read_csv_or_empty(spark: SparkSession, base_dir: str, file_name: str | None = None) -> DataFrame:
    """One landing file's rows, or an empty table with the same columns.

    Without ``file_name`` the first file of the manifest (by arrival) is read.
    """
    if file_name is None:
        first = landing_files(spark, base_dir).orderBy("arrived_at", "file_name").select("file_name").first()
        file_name = first[0] if first else ""
    return landing.read_csv_or_empty(landing_lines(spark, base_dir), file_name)


def featured_fact(raw: DataFrame) -> DataFrame:
    """The clean fact with its derived columns, from the text rows of landing files."""
    return features.add_features(cleaning.clean_sales(raw))


def replace_fact(raw: DataFrame, fact_dir: str) -> DataFrame:
    """Export the clean fact of ``raw`` as the next version of the table at ``fact_dir``.

    Until all of it is stored, and whenever the export fails, readers find the version before.
    """
    return snapshots.replace_table(featured_fact(raw), fact_dir, partition_by="order_year")


def csv_folder_etl(spark: SparkSession, csv_dir: str, fact_dir: str) -> DataFrame:
    """Read every CSV file in a folder, clean the lines and replace the fact with them."""
    return replace_fact(csv_files.read_csv_folder(spark, csv_dir), fact_dir)


def file_encoding_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.file_encoding_audit(landing_lines(spark, base_dir), landing_files(spark, base_dir))


def header_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.header_normalization(landing_lines(spark, base_dir))


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, deduplicated, trimmed and filled lines of all landing files."""
    return cleaning.clean_sales(read_sales_csv(spark, base_dir))


def rejected_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed dates and numbers that cleaning discards as unreadable, so they can be corrected and sent again."""
    return cleaning.rejected_values(read_sales_csv(spark, base_dir))


def summary_bundle(fact: DataFrame) -> dict:
    """The ETL's check summaries; one whose grouping column is absent is left out."""
    out = {}
    if reports.pick_column(fact, reports.REGION_KEYS):
        out["regional_summary"] = reports.regional_summary(fact)
    if "order_year" in fact.columns or "order_date" in fact.columns:
        out["yearly_summary"] = reports.yearly_summary(fact)
    if reports.pick_column(fact, reports.CATEGORY_KEYS):
        out["category_summary"] = reports.category_summary(fact)
    return out


def sales_etl_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """ETL job: landing files -> clean -> features -> stored fact, with its checks.

    Writes under ``out_dir``: ``fact`` (partitioned by order year; a new version
    replaces the earlier one once it is complete, see ``salescope.sources.snapshots``), ``checks/regional_summary``, ``checks/yearly_summary``,
    ``checks/category_summary`` (each only when its key column exists),
    ``checks/duplicates`` (rows read, rows kept, duplicates dropped),
    ``checks/null_report`` and ``checks/preview``.  Returns the stored fact.
    """
    out_dir = out_dir or new_run_dir(spark, "sales_etl_run")
    raw = read_sales_csv(spark, base_dir)
    fact = replace_fact(raw, f"{out_dir}/fact")
    checks = summary_bundle(fact)
    rows_read = raw.agg(F.count("*").alias("rows_read"))
    checks["duplicates"] = rows_read.select(
        "rows_read",
        F.lit(fact.count()).cast("bigint").alias("rows_kept"),
    ).withColumn("duplicates_dropped", F.col("rows_read") - F.col("rows_kept"))
    checks["null_report"] = profiling.null_report(fact)
    checks["preview"] = profiling.preview_rows(fact)
    write_bundle(spark, checks, f"{out_dir}/checks")
    return fact


def end_to_end_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both jobs in a row: clean the landing files into the stored fact, then report on that fact.

    Writes what ``sales_etl_run`` writes and the seven tables below ``reports``; returns their values.
    """
    out_dir = out_dir or new_run_dir(spark, "end_to_end_run")
    fact = sales_etl_run(spark, base_dir, out_dir)
    return write_reports(spark, fact, f"{out_dir}/reports")


def light_clean_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Light cleaning job over the landing files: profile, clean lightly, write.

    Writes ``profile`` (row count, column types and null counts of the raw
    rows) and ``light_clean`` under ``out_dir``; returns the stored rows.
    """
    out_dir = out_dir or new_run_dir(spark, "light_clean_run")
    raw = read_sales_csv(spark, base_dir)
    write_bundle(spark, {"profile": profiling.dataset_profile(raw)}, out_dir)
    cleaned = cleaning.light_clean_rows(raw)
    return write_clean(cleaned, f"{out_dir}/light_clean", partition_by=None)
