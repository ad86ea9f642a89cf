"""Invariants across queries, and properties of the physical plans."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salescope.operators import cleaning, reports
from salescope.plans import dashboard, reports as report_queries
from salescope.session import spread
from salescope.sources.tables import order_lines


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_group_totals_add_up(spark, base):
    total = report_queries.summary_metrics(spark, base).first()
    by_region = report_queries.sales_by_region(spark, base).agg(F.sum("sales")).first()[0]
    null_region = (
        cleaning.distinct_lines(order_lines(spark, base)).where("region is null").agg(F.sum("sales")).first()[0] or 0
    )
    assert math.isclose(by_region + float(null_region), total.total_sales, rel_tol=1e-12)


def test_shares_add_to_one(spark, base):
    shares = dashboard.segment_share(spark, base).agg(F.sum("share")).first()[0]
    assert math.isclose(shares, 1.0, rel_tol=1e-12)
    order_share = dashboard.shipping_analysis(spark, base).agg(F.sum("order_share")).first()[0]
    assert order_share >= 1.0 - 1e-12


def test_waterfall_ends_at_total_profit(spark, base):
    steps = dashboard.profit_waterfall(spark, base).orderBy("step").collect()
    assert steps[0].start == 0.0
    for a, b in zip(steps, steps[1:]):
        assert math.isclose(a.end, b.start, abs_tol=1e-6)
    total = cleaning.report_lines(order_lines(spark, base)).where("sub_category is not null").agg(F.sum("profit")).first()[0]
    assert math.isclose(steps[-1].end, float(total), rel_tol=1e-12)


def test_ytd_on_last_day_is_the_year(spark, base):
    ytd = {r.date.year: r.revenue_ytd for r in dashboard.revenue_ytd(spark, base).collect() if (r.date.month, r.date.day) == (12, 31)}
    yearly = {r.order_year: r.revenue for r in dashboard.annual_revenue_growth(spark, base).collect()}
    assert ytd.keys() == yearly.keys()
    for y, v in yearly.items():
        assert math.isclose(ytd[y], v, rel_tol=1e-12)


def test_repartitioning_changes_nothing(spark, base):
    raw = order_lines(spark, base)
    results = []
    for n in (1, 3, 17):
        report = reports.regional_analysis(cleaning.report_lines(raw.repartition(n)))
        results.append(sorted(tuple(r) for r in report.collect()))
    assert results[0] == results[1] == results[2]


def test_filters_reach_the_scan(spark, base):
    plan = report_queries.regional_analysis(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(region)]" in plan
    plan = dashboard.date_dimension(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_date:date>" in plan


def test_ytd_as_of_matches_the_daily_series(spark, base):
    import datetime

    from salescope.operators.time_intelligence import revenue_ytd_as_of

    lines_df = cleaning.report_lines(order_lines(spark, base))
    daily = {r.date: r.revenue_ytd for r in dashboard.revenue_ytd(spark, base).collect()}
    for day in (datetime.date(2012, 3, 15), datetime.date(2013, 12, 31), datetime.date(2014, 1, 1)):
        got = revenue_ytd_as_of(lines_df, day).first().revenue_ytd
        want = daily[day]
        assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-12)


def test_summary_bundle_skips_missing_keys(spark, base):
    from salescope.plans.ingest import summary_bundle

    fact = cleaning.report_lines(order_lines(spark, base))
    assert set(summary_bundle(fact)) == {"regional_summary", "yearly_summary", "category_summary"}
    assert set(summary_bundle(fact.drop("region", "category", "sub_category"))) == {"yearly_summary"}


def test_a_task_reads_a_bounded_part_of_the_input(spark, tmp_path):
    path = str(tmp_path / "files")
    spark.range(0, 60, 1, 60).write.parquet(path)
    # Opening a file counts as 4 MB, so a task of 16 MB takes at most four of them.
    assert spread(spark.read.parquet(path)).rdd.getNumPartitions() >= 15
