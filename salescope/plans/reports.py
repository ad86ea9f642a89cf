"""Report queries (ETL checks, report job, exploratory analysis) and their batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning, exploratory, features, reports
from salescope.sources.sinks import bundle_values, new_run_dir, write_bundle, write_clean
from salescope.sources.tables import order_lines


def _report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.report_lines(order_lines(spark, base_dir))


def _distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.distinct_lines(order_lines(spark, base_dir))


def regional_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regional_summary(_report_lines(spark, base_dir))


def yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yearly_summary(_report_lines(spark, base_dir))


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_summary(_report_lines(spark, base_dir))


def overall_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.overall_kpis(_report_lines(spark, base_dir))


def regional_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regional_analysis(_report_lines(spark, base_dir))


def channel_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.channel_analysis(_report_lines(spark, base_dir))


def category_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_analysis(_report_lines(spark, base_dir))


def discount_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.discount_impact(_report_lines(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_trend(_report_lines(spark, base_dir))


def yoy_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yoy_metrics(_report_lines(spark, base_dir))


def summary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.summary_metrics(_distinct_lines(spark, base_dir))


def sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.sales_by(_distinct_lines(spark, base_dir), F.year("order_date"), "order_year")


def sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.sales_by(_distinct_lines(spark, base_dir), "category", order="sales")


def sales_by_sub_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.sales_by(_distinct_lines(spark, base_dir), "sub_category", order="sales")


def sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.sales_by(_distinct_lines(spark, base_dir), "region")


def sales_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.sales_by(_distinct_lines(spark, base_dir), "segment")


def margin_pivot_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.margin_pivot(_distinct_lines(spark, base_dir), "category", "sub_category")


def margin_pivot_segment_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.margin_pivot(_distinct_lines(spark, base_dir), "segment", "region")


def top_products_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.top_products_by_sales(_distinct_lines(spark, base_dir))


def bottom_products_by_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.bottom_products_by_profit(_distinct_lines(spark, base_dir))


def frequent_loss_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.frequent_loss_products(_distinct_lines(spark, base_dir))


# The columns that name a row of each table of the report job.
REPORT_KEYS = {
    "KPIs": ["kpi"],
    "YoY_Metrics": ["order_year"],
    "Regional": reports.REGION_KEYS,
    "Channel_Segment": reports.SEGMENT_KEYS,
    "Category": reports.CATEGORY_KEYS,
    "Discount_Impact": ["discount_band"],
    "Monthly_Trend": ["order_yearmonth"],
}


def report_bundle(lines: DataFrame) -> dict:
    """The report job's seven tables over report lines with features."""
    return {
        "KPIs": reports.overall_kpis(lines),
        "YoY_Metrics": reports.yoy_metrics(lines),
        "Regional": reports.regional_analysis(lines),
        "Channel_Segment": reports.channel_analysis(lines),
        "Category": reports.category_analysis(lines),
        "Discount_Impact": reports.discount_impact(lines),
        "Monthly_Trend": reports.monthly_trend(lines),
    }


def write_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven tables below ``out_dir`` (an empty one is left out) and return their values."""
    return bundle_values(spark, write_bundle(spark, report_bundle(lines), out_dir), REPORT_KEYS)


def sales_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report job: build the featured fact once, then write the seven reports as one bundle.

    The fact is stored as Parquet below ``out_dir`` too, so the lines are deduplicated once and
    each report reads only its own columns.  Returns the reports' values as one long table.
    """
    out_dir = out_dir or new_run_dir(spark, "sales_report_run")
    lines = features.add_features(cleaning.report_lines(order_lines(spark, base_dir)))
    return write_reports(spark, write_clean(lines, f"{out_dir}/fact", partition_by=None), out_dir)


def exploratory_bundle(lines: DataFrame) -> dict:
    """Grouped totals, pivots and top-ten lists over light-clean lines."""
    return {
        "summary_metrics": exploratory.summary_metrics(lines),
        "sales_by_year": exploratory.sales_by(lines, "order_year"),
        "sales_by_category": exploratory.sales_by(lines, "category", order="sales"),
        "sales_by_sub_category": exploratory.sales_by(lines, "sub_category", order="sales"),
        "sales_by_region": exploratory.sales_by(lines, "region"),
        "sales_by_segment": exploratory.sales_by(lines, "segment"),
        "margin_pivot_category": exploratory.margin_pivot(lines, "category", "sub_category"),
        "margin_pivot_segment_region": exploratory.margin_pivot(lines, "segment", "region"),
        "top_products_by_sales": exploratory.top_products_by_sales(lines),
        "bottom_products_by_profit": exploratory.bottom_products_by_profit(lines),
        "frequent_loss_products": exploratory.frequent_loss_products(lines),
    }


def exploratory_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exploratory job over the light-clean lines, written as one bundle; returns the listing."""
    out_dir = out_dir or new_run_dir(spark, "exploratory_report_run")
    lines = write_clean(cleaning.light_clean(order_lines(spark, base_dir)), f"{out_dir}/lines", partition_by=None)
    return write_bundle(spark, exploratory_bundle(lines), out_dir)
