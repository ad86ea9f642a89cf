"""Dashboard queries: measures, time intelligence, rankings, page datasets and slicers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import (
    approx,
    baskets,
    cleaning,
    customers,
    dashboard,
    forecast,
    measures,
    ranking,
    reports,
    scenarios,
    slicers,
    time_intelligence,
    views,
)
from salescope.sources.sinks import new_run_dir, write_bundle, write_clean
from salescope.sources.tables import dashboard_filters, order_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.report_lines(order_lines(spark, base_dir))


def measures_by_year_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.measures_by_year_region(_lines(spark, base_dir))


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    # The span of years does not depend on duplicates, so the raw export is read as is.
    return time_intelligence.date_dimension(order_lines(spark, base_dir))


def daily_revenue_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.daily_revenue_calendar(_lines(spark, base_dir))


def revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.revenue_yoy(_lines(spark, base_dir))


def profit_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.profit_yoy(_lines(spark, base_dir))


def latest_year_revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.latest_year_revenue_yoy(_lines(spark, base_dir))


def profit_prior_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.profit_prior_year(_lines(spark, base_dir))


def revenue_ytd(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.revenue_ytd(_lines(spark, base_dir))


def revenue_3m_rolling_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.revenue_3m_rolling_avg(_lines(spark, base_dir))


def annual_revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.annual_revenue_growth(_lines(spark, base_dir))


def strongest_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_intelligence.strongest_yoy_growth(_lines(spark, base_dir))


def underperformer_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.underperformer_flag(_lines(spark, base_dir))


def approx_orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    # Distinct-count sketches ignore duplicate rows, so no deduplication is needed.
    return approx.approx_orders_by_month(order_lines(spark, base_dir))


def approx_region_median_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_region_median_margin(_lines(spark, base_dir))


def product_rank_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.product_rank_by_sales(_lines(spark, base_dir))


def product_rank_by_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.product_rank_by_profit(_lines(spark, base_dir))


def is_top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.is_top_product(_lines(spark, base_dir))


def is_bottom_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.is_bottom_product(_lines(spark, base_dir))


def customer_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.customer_profitability(_lines(spark, base_dir))


def top_region_by_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.top_region_by_margin(_lines(spark, base_dir))


def top_category_by_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.top_category_by_profit(_lines(spark, base_dir))


def margin_risk_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.margin_risk_region(_lines(spark, base_dir))


def headline_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.headline_cards(_lines(spark, base_dir))


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.kpi_cards(_lines(spark, base_dir))


def revenue_profit_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.revenue_profit_trend(_lines(spark, base_dir))


def segment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_share(_lines(spark, base_dir))


def margin_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.margin_matrix(_lines(spark, base_dir))


def geo_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.geo_performance(_lines(spark, base_dir))


def region_margin_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.region_margin_ranking(_lines(spark, base_dir))


def region_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.region_performance(_lines(spark, base_dir))


def revenue_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.revenue_hierarchy(_lines(spark, base_dir))


def discount_vs_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.discount_vs_margin(_lines(spark, base_dir))


def discount_margin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.discount_margin_trend(_lines(spark, base_dir))


def profit_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.profit_waterfall(_lines(spark, base_dir))


def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.monthly_seasonality(_lines(spark, base_dir))


def shipping_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.shipping_analysis(_lines(spark, base_dir))


def apply_slicers(spark: SparkSession, base_dir: str) -> DataFrame:
    return slicers.apply_slicers(_lines(spark, base_dir), dashboard_filters(spark, base_dir))


def sliced_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return slicers.sliced_revenue_trend(_lines(spark, base_dir), dashboard_filters(spark, base_dir))


def sliced_regional_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = reports.with_margin(_lines(spark, base_dir))
    masks = slicers.view_masks(lines, dashboard_filters(spark, base_dir))
    return views.regional_analysis(views.add_up(masks, ["region"], [["region"]]))


def sliced_kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return slicers.sliced_kpi_cards(_lines(spark, base_dir), dashboard_filters(spark, base_dir))


def sliced_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return slicers.sliced_growth(_lines(spark, base_dir), dashboard_filters(spark, base_dir))


def sliced_product_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return slicers.sliced_product_ranks(_lines(spark, base_dir), dashboard_filters(spark, base_dir))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    # Months with an order do not depend on duplicates, so the raw export is read as is.
    return customers.customer_retention(order_lines(spark, base_dir))


def discount_cap_scenario(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenarios.discount_cap_scenario(_lines(spark, base_dir))


def margin_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenarios.margin_bridge(cleaning.distinct_lines(order_lines(spark, base_dir)))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_forecast(cleaning.distinct_lines(order_lines(spark, base_dir)))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    # An order's products do not depend on duplicates, so the raw export is read as is.
    return baskets.products_bought_together(order_lines(spark, base_dir))


def measures_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit, margin and orders of each calendar quarter; lines without a date have a group of their own."""
    lines = _lines(spark, base_dir)
    related = time_intelligence.join_calendar(lines, time_intelligence.date_dimension(order_lines(spark, base_dir)))
    return measures.evaluate(related, ["total_revenue", "total_profit", "profit_margin", "total_orders"], ["year_quarter"])


def profit_against_prior_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit of each category in 2013 and 2014 next to that of the year before, which the selection leaves out."""
    lines = _lines(spark, base_dir).withColumn("order_year", F.year("order_date"))
    by, selected = ["order_year", "category"], {"order_year": [2013, 2014]}
    return measures.measure_at(lines, "total_profit", by, selected, "order_year", lambda y: y - 1, "profit_year_before")


def margin_against_all_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted margin of each segment and region next to that of the segment in all regions."""
    return measures.measure_ignoring(_lines(spark, base_dir), "profit_margin", ["segment", "region"])


def dashboard_bundle(lines: DataFrame, by: Sequence[str] = ()) -> dict:
    """Every dataset behind the five pages, within each value of ``by``."""
    return {
        # Overview
        "kpi_cards": dashboard.kpi_cards(lines, by),
        "revenue_profit_trend": dashboard.revenue_profit_trend(lines, by),
        "segment_share": dashboard.segment_share(lines, by),
        "margin_matrix": dashboard.margin_matrix(lines, by),
        "sales_by_region": dashboard.margin_by(lines, *by, "region"),
        # Regional
        "geo_performance": dashboard.geo_performance(lines, by=by),
        "region_margin_ranking": dashboard.region_margin_ranking(lines, by),
        "region_performance": dashboard.region_performance(lines, by),
        # Product
        "revenue_hierarchy": dashboard.revenue_hierarchy(lines, by),
        "discount_vs_margin": dashboard.discount_vs_margin(lines, by),
        "discount_margin_trend": dashboard.discount_margin_trend(lines, by),
        "profit_waterfall": dashboard.profit_waterfall(lines, by),
        # Trends
        "annual_revenue_growth": time_intelligence.annual_revenue_growth(lines, by),
        "monthly_seasonality": dashboard.monthly_seasonality(lines, by),
        "revenue_ytd": time_intelligence.revenue_ytd(lines, by),
        "revenue_3m_rolling_avg": time_intelligence.revenue_3m_rolling_avg(lines, by),
        "shipping_analysis": dashboard.shipping_analysis(lines, by),
        # Insights
        "headline_cards": ranking.headline_cards(lines, by),
    }


# Columns that a view can select by, but that no dataset under the views shows or adds up.
ONLY_SELECTED_BY = ["row_id", "customer_id", "customer_name", "city", "state", "postal_code", "product_id"]


def dashboard_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute every dashboard dataset, without selections and under each saved view.

    Datasets over all lines are written below ``out_dir`` by name; those under the saved views,
    with their ``view_id``, below ``out_dir/views``.  The lines are stored once, with the views
    that each passes as bits, and added up once for the datasets under the views; only the sums
    are repeated for each view.  Measures that look past a selection do so under every view
    (see ``salescope.operators.views``).  Returns the listing (report, rows, path).
    """
    out_dir = out_dir or new_run_dir(spark, "dashboard_refresh")
    lines = write_clean(reports.with_margin(_lines(spark, base_dir)), f"{out_dir}/lines", partition_by=None)
    masks = slicers.view_masks(lines, dashboard_filters(spark, base_dir), ignoring=views.IGNORED)
    by_view = masks.lines.drop(*ONLY_SELECTED_BY)
    masks = masks._replace(lines=write_clean(by_view, f"{out_dir}/lines_by_view", partition_by=None))
    latest = lines.agg(F.max(F.year("order_date"))).scalar()
    everything = dashboard_bundle(lines) | {
        "product_rank_by_sales": ranking.product_rank_by_sales(lines),
        "product_rank_by_profit": ranking.product_rank_by_profit(lines),
    }
    under_views = views.bundle(masks, latest) | {
        "growth": slicers.growth_by_view(masks),
        "product_ranks": slicers.product_ranks_by_view(masks, lines),
    }
    return write_bundle(spark, everything | {f"views/{name}": df for name, df in under_views.items()}, out_dir)
