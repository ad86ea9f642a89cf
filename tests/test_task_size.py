"""Queries that deduplicate the order lines read them in tasks of bounded size, however large the table is."""

import pytest
from pyspark.sql import functions as F

from salescope.plans import dashboard, reports
from salescope.sources.tables import ORDER_LINE_COLUMNS

QUERIES = [
    reports.exploratory_report_run,
    reports.summary_metrics,
    reports.sales_report_run,
    dashboard.approx_region_median_margin,
    reports.bottom_products_by_profit,
    reports.category_analysis,
    reports.channel_analysis,
    dashboard.discount_cap_scenario,
    reports.discount_impact,
    dashboard.discount_margin_trend,
    dashboard.discount_vs_margin,
]


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Sixty files of one made-up order line each."""
    base = str(tmp_path_factory.mktemp("many_files"))
    values = {"string": F.lit("a"), "date": F.lit("2013-05-04"), "decimal(9,4)": F.lit("0.2")}
    columns = [values.get(kind, F.col("id")).cast(kind).alias(name) for name, kind in ORDER_LINE_COLUMNS]
    spark.range(1, 61, 1, 60).select(*columns).write.parquet(f"{base}/order_lines.parquet")
    return base


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_a_task_reads_a_bounded_part_of_the_order_lines(spark, many_files, query):
    context, group = spark.sparkContext, f"task size of {query.__name__}"
    context.setJobGroup(group, group)
    try:
        query(spark.newSession(), many_files).collect()  # a new session has Spark's own limit for a task's input
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    # Opening a file counts as 4 MB, so a task of 16 MB takes at most four of the sixty.
    assert max(tasks) >= 15
