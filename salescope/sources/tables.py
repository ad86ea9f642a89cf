"""Stored tables and the order-line schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 21 order-line columns, in export order, with their clean types.
ORDER_LINE_COLUMNS = [
    ("row_id", "bigint"),
    ("order_id", "string"),
    ("order_date", "date"),
    ("ship_date", "date"),
    ("ship_mode", "string"),
    ("customer_id", "string"),
    ("customer_name", "string"),
    ("segment", "string"),
    ("country", "string"),
    ("city", "string"),
    ("state", "string"),
    ("postal_code", "string"),
    ("region", "string"),
    ("product_id", "string"),
    ("category", "string"),
    ("sub_category", "string"),
    ("product_name", "string"),
    ("sales", "decimal(18,4)"),
    ("quantity", "bigint"),
    ("discount", "decimal(9,4)"),
    ("profit", "decimal(18,4)"),
]
ORDER_LINE_NAMES = [n for n, _ in ORDER_LINE_COLUMNS]
TEXT_COLUMNS = [n for n, t in ORDER_LINE_COLUMNS if t == "string"]
NUMERIC_COLUMNS = ["row_id", "sales", "quantity", "discount", "profit"]
DATE_COLUMNS = ["order_date", "ship_date"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed order-line history, as exported (duplicates and nulls included)."""
    return read_table(spark, base_dir, "order_lines").select(*ORDER_LINE_NAMES)


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of the delivered CSV files (``file_name``, ``line_no``, ``line``)."""
    return read_table(spark, base_dir, "landing_lines").select("file_name", "line_no", "line")


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of delivered files with their arrival time."""
    return read_table(spark, base_dir, "landing_files").select("file_name", "arrived_at")


def dashboard_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved dashboard views: one row per selected (field, value)."""
    return read_table(spark, base_dir, "dashboard_filters").select("view_id", "field", "value")
