"""Batch jobs write what they promise; single-file reads handle a missing file."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from salescope.operators import cleaning
from salescope.operators import reports as report_operators
from salescope.plans import ingest, reports
from salescope.sources.tables import ORDER_LINE_NAMES


def test_read_csv_or_empty_for_a_missing_file(spark):
    base = data_dir("sf0.001")
    some = ingest.read_csv_or_empty(spark, base)
    missing = ingest.read_csv_or_empty(spark, base, "landing/none.csv")
    assert some.count() > 0
    assert missing.count() == 0 and missing.schema == some.schema


def test_report_job_bundle_matches_single_queries(spark, tmp_path):
    base = data_dir("sf0.001")
    values = reports.sales_report_run(spark, base, str(tmp_path / "rep")).collect()
    listing = {r.report: str(tmp_path / "rep" / r.report) for r in values}
    assert set(listing) == {"KPIs", "YoY_Metrics", "Regional", "Channel_Segment", "Category", "Discount_Impact", "Monthly_Trend"}
    stored = sorted(tuple(r) for r in spark.read.parquet(listing["Regional"]).collect())
    direct = sorted(tuple(r) for r in reports.regional_analysis(spark, base).collect())
    assert stored == direct
    kpis = {r.kpi: r.value for r in spark.read.parquet(listing["KPIs"]).collect()}
    assert kpis == {r.kpi: r.value for r in reports.overall_kpis(spark, base).collect()}
    assert kpis == {r.key_1: r.number for r in values if r.report == "KPIs"}
    assert spark.read.parquet(listing["Monthly_Trend"]).where(F.col("order_yearmonth").isNull()).count() == 0


def test_dashboard_refresh_matches_single_queries(spark, tmp_path):
    from salescope.plans import dashboard

    base = data_dir("sf0.001")
    listing = {r.report: r.path for r in dashboard.dashboard_refresh(spark, base, str(tmp_path / "dash")).collect()}
    assert len(listing) >= 20

    def key(r):
        return [(v is None, str(v)) for v in r]

    for name, query in [
        ("kpi_cards", dashboard.kpi_cards),
        ("headline_cards", dashboard.headline_cards),
        ("views/kpi_totals", dashboard.sliced_kpi_cards),
        ("shipping_analysis", dashboard.shipping_analysis),
        ("product_rank_by_sales", dashboard.product_rank_by_sales),
    ]:
        df = query(spark, base)
        stored = sorted((tuple(r) for r in spark.read.parquet(listing[name]).select(*df.columns).collect()), key=key)
        direct = sorted((tuple(r) for r in df.collect()), key=key)
        assert stored == direct, name

    # Under a saved view, a dataset whose measures heed every selection equals the one computed from
    # that view's lines alone.
    look_past_a_selection = {"kpi_cards", "region_margin_ranking", "annual_revenue_growth", "headline_cards"}
    sliced = dashboard.apply_slicers(spark, base)
    view = sliced.groupBy("view_id").count().orderBy("count", "view_id").first().view_id
    mine = sliced.where(F.col("view_id") == view).drop("view_id").checkpoint()
    for name, df in dashboard.dashboard_bundle(mine).items():
        if name in look_past_a_selection:
            continue
        stored = spark.read.parquet(listing[f"views/{name}"]).where(F.col("view_id") == view).select(*df.columns)
        assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in df.collect()], name)


def test_rejected_values_name_each_unreadable_field(spark):
    schema = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in ORDER_LINE_NAMES)
    blank = dict.fromkeys(ORDER_LINE_NAMES)
    # Values made up for the test.
    rows = [
        {"file_name": "a.csv", "line_no": 1} | blank | {"order_date": "2/30/2012", "sales": " 2.5 ", "quantity": "1,234"},
        {"file_name": "a.csv", "line_no": 2} | blank | {"ship_date": "2012-02-29", "profit": " ", "discount": "123456.5", "city": "abc"},
    ]
    got = cleaning.rejected_values(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()
    assert sorted((r.line_no, r.column_name, r.raw_value) for r in got) == [
        (1, "order_date", "2/30/2012"), (1, "quantity", "1,234"), (2, "discount", "123456.5"), (2, "profit", " "),
    ]


def test_grouped_reports_use_the_columns_present(spark):
    frame = spark.createDataFrame([("EU", 10.0, 1.0), (None, 5.0, 1.0)], "market string, sales double, profit double")
    frame = frame.withColumns({c: F.col(c).cast("decimal(18,4)") for c in ("sales", "profit")})
    assert [tuple(r) for r in report_operators.dimension_totals(frame).collect()] == [("Regional", "market", "EU", 10.0, 1.0, 10.0)]
    assert report_operators.dimension_totals(frame.drop("market")).count() == 0
    assert report_operators.regional_summary(frame.drop("market")).count() == 0
    assert report_operators.category_summary(frame).count() == 0
