"""Dashboard datasets under every saved view, with the dashboard's filter rules.

A visual shows the lines that pass all of a view's selections, but some measures look past one
of them:

* a region is flagged against the margin of all regions, whichever regions are selected;
* the best and worst region, the best category and the year of strongest growth are sought
  among all members, selected or not;
* growth reads the year before from outside the selected years, and the growth on the KPI cards
  always compares the latest year of all data with the one before.

Lines carry the views they pass as bits, once for all selections and once for each field that a
measure ignores (``slicers.view_masks``).  They are added up by these bits once for all datasets, and
only the sums are repeated for each view.  An order counts once for a view, whichever of its lines pass:
the bits of its lines are combined, and orders are counted by the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import div, round_ratio, scaled_double, unscaled
from salescope.operators import dashboard, ranking, time_intelligence
from salescope.operators.measures import growth, margin_of
from salescope.operators.reports import M_UNITS, flag_below_median, money_r2
from salescope.operators.slicers import ViewMasks, per_view

# Fields whose selection some measure ignores.
IGNORED = ("region", "category", "order_year")


# What sums are kept by: the keys of all datasets but the daily ones, and the sets of keys within which orders are counted.
KEYS = ("order_year", "region", "country", "segment", "category", "sub_category", "ship_mode")
ORDER_KEYS = ((), ("order_year",), ("region",), ("ship_mode",))

_ADDED = ("sales", "profit", "quantity", "discount", M_UNITS, "shipping_days")
_COUNTED = ("discount", M_UNITS, "shipping_days")


class ViewSums(NamedTuple):
    """The lines of ``ViewMasks``, added up for the datasets that are computed from them."""

    masks: ViewMasks
    groups: DataFrame  # sums of the lines with the same masks and keys
    orders: DataFrame  # numbers of distinct orders with the same masks and keys, for each set of keys (``_set``)
    order_columns: Sequence[str]

    def stored(self) -> ViewSums:
        """The same sums, computed now and kept, so that many datasets can read them."""
        return self._replace(groups=self.groups.checkpoint(), orders=self.orders.checkpoint())


def _columns(*names: str) -> dict[str, Column]:
    return {n: F.year("order_date") if n == "order_year" else F.col(n) for n in names}


def _set_id(columns: Sequence[str], keys: Sequence[str]) -> int:
    """Spark's ``grouping_id`` of a set of keys: a bit for each column, the first one highest, 1 if it is left out."""
    return int("0" + "".join(str(int(c not in keys)) for c in columns), 2)


def add_up(masks: ViewMasks, keys: Sequence[str] = KEYS, order_keys: Sequence[Sequence[str]] = ORDER_KEYS) -> ViewSums:
    """Sums for ``totals`` by any of ``keys``, and distinct orders by each set in ``order_keys``.

    The sums keep the lines' column names; ``<column>_lines`` counts the non-NULL values of a
    column that is averaged.
    """
    opened = [c for c in masks.lines.columns if c.startswith("_open_")]
    lines = masks.lines.withColumn("shipping_days", F.datediff("ship_date", "order_date"))
    groups = lines.withColumns(_columns(*keys)).groupBy("_word", "_pass", *opened, *keys).agg(
        *[F.sum(c).alias(c) for c in _ADDED], *[F.count(c).alias(f"{c}_lines") for c in _COUNTED]
    )
    columns = list(dict.fromkeys(k for some in order_keys for k in some))
    bits = ["_pass", *[c for c in opened if c == "_open_order_year"]]
    ids = masks.lines.select("_word", "order_id", *bits, *[c.alias(n) for n, c in _columns(*columns).items()])
    ids = ids.groupingSets([["_word", "order_id", *some] for some in order_keys], "_word", "order_id", *columns).agg(
        *[F.bit_or(b).alias(b) for b in bits], F.grouping_id().alias("_set")
    )
    orders = ids.groupBy("_set", "_word", *bits, *columns).agg(
        F.count("*").alias("orders"), F.count("order_id").alias("known_orders")
    )
    return ViewSums(masks, groups, orders, columns)


def totals(sums: ViewSums, *keys: str, ignoring: str | None = None, orders: bool = False) -> DataFrame:
    """Sums of each view's lines for every value of ``keys``.

    With ``ignoring``, lines count that the view passes without its selections on that field;
    ``shown`` tells whether any of them passes all selections.  ``orders`` counts distinct orders,
    a missing id as one more.
    """
    bits = f"_open_{ignoring}" if ignoring else "_pass"
    added = [*_ADDED, *[f"{c}_lines" for c in _COUNTED]]
    groups = sums.groups.groupBy(*dict.fromkeys(["_word", "_pass", bits]), *keys).agg(*[F.sum(c).alias(c) for c in added])
    if orders:
        mine = sums.orders.where(F.col("_set") == _set_id(sums.order_columns, keys))
        counts = [F.sum(c).alias(c) for c in ("orders", "known_orders")]
        groups = groups.unionByName(mine.groupBy("_word", bits, *keys).agg(*counts), allowMissingColumns=True)
        added += ["orders", "known_orders"]
    passes = F.call_function("shiftright", F.col("_pass"), F.col("_bit")).bitwiseAND(F.lit(1)) == 1
    return per_view(groups, sums.masks, bits).groupBy("view_id", *keys).agg(
        *[F.sum(c).alias(c) for c in added], F.coalesce(F.bool_or(passes), F.lit(False)).alias("shown")
    )


def _money() -> list[Column]:
    return [F.sum("sales").alias("sales"), F.sum("profit").alias("profit")]


def kpi_totals(sums: ViewSums) -> DataFrame:
    """Revenue, profit, weighted margin and distinct orders of each view."""
    return totals(sums, orders=True).select(
        "view_id",
        F.col("sales").cast("double").alias("revenue"),
        F.col("profit").cast("double").alias("profit"),
        margin_of(F.col("profit"), F.col("sales")).alias("margin"),
        F.col("orders").cast("bigint").alias("orders"),
    )


def kpi_cards(sums: ViewSums, latest: Column) -> DataFrame:
    """KPI cards; growth compares the year ``latest`` with the one before, whichever years are selected."""
    all_ = totals(sums, orders=True).select(
        "view_id", F.col("sales").alias("s"), F.col("profit").alias("p"), F.col("orders").alias("o")
    )
    years = totals(sums, "order_year", ignoring="order_year", orders=True).withColumn("_latest", latest)

    def in_year(before: int, suffix: str) -> list[Column]:
        mine = F.col("order_year") == F.col("_latest") - before
        found = {"s": F.col("sales"), "p": F.col("profit"), "o": F.col("orders"), "h": F.lit(1)}
        return [F.max(F.when(mine, value)).alias(f"{name}_{suffix}") for name, value in found.items()]

    compared = years.groupBy("view_id").agg(*in_year(0, "y"), *in_year(1, "p"))
    return dashboard.kpi_rows(compared.join(all_, "view_id", "left"), ["view_id"])


def region_margin_ranking(sums: ViewSums) -> DataFrame:
    """Each view's regions by margin, flagged against the margin of all regions under its other selections."""
    regions = totals(sums, "region", ignoring="region").select(
        "view_id", "region", F.col("profit").alias("_p"), F.col("sales").alias("_s"), "shown"
    )
    flags = dashboard.flag_members(regions, "region", ["view_id"])
    return dashboard.rank_regions(flags.where("shown"), ["view_id"])


def headline_cards(sums: ViewSums) -> DataFrame:
    """The four insight cards of each view, sought among all regions, categories and years."""
    regions = totals(sums, "region", ignoring="region")
    regions = regions.select("view_id", "region", F.col("profit").alias("_p"), F.col("sales").alias("_s"))
    categories = totals(sums, "category", ignoring="category")
    years = totals(sums, "order_year", ignoring="order_year").where("order_year is not null")
    return ranking.insight_cards(
        regions.select("view_id", "region", *ranking.margin_and_order()),
        categories.select("view_id", "category", F.coalesce("profit", F.lit(0)).alias("profit")),
        years.select("view_id", "order_year", F.col("sales").alias("revenue")),
        ["view_id"],
    )


def annual_revenue_growth(sums: ViewSums) -> DataFrame:
    """Revenue of each selected year and its growth over the year before, selected or not."""
    years = totals(sums, "order_year", ignoring="order_year").where("order_year is not null")
    years = years.select("view_id", "order_year", F.col("sales").cast("double").alias("revenue"), "shown")
    years = time_intelligence.with_prior_year(years, ["revenue"], ["view_id"]).where("shown")
    return years.select("view_id", "order_year", "revenue", growth(F.col("revenue"), F.col("revenue_prior")).alias("growth"))


def region_performance(sums: ViewSums) -> DataFrame:
    """Revenue, profit, margin, distinct orders and mean discount of each view's regions."""
    return totals(sums, "region", orders=True).select(
        "view_id",
        "region",
        F.col("sales").cast("double").alias("revenue"),
        F.col("profit").cast("double").alias("profit"),
        margin_of(F.col("profit"), F.col("sales")).alias("margin"),
        F.col("orders").cast("bigint").alias("orders"),
        div(F.col("discount"), F.col("discount_lines")).alias("avg_discount"),
    )


def discount_vs_margin(sums: ViewSums) -> DataFrame:
    """Mean discount against weighted margin of each view's sub-categories."""
    return totals(sums, "sub_category").select(
        "view_id",
        "sub_category",
        div(F.col("discount"), F.col("discount_lines")).alias("avg_discount"),
        margin_of(F.col("profit"), F.col("sales")).alias("margin"),
    ).withColumn("below_break_even", F.col("margin") < 0)


def shipping_analysis(sums: ViewSums) -> DataFrame:
    """Distinct orders, their share and the mean shipping days of each view's ship modes."""
    modes = totals(sums, "ship_mode", orders=True)
    all_ = totals(sums, orders=True).select("view_id", F.col("orders").alias("_all"))
    return modes.join(all_, "view_id").select(
        "view_id",
        "ship_mode",
        F.col("orders").cast("bigint").alias("orders"),
        div(F.col("orders"), F.col("_all")).alias("order_share"),
        div(F.col("shipping_days"), F.col("shipping_days_lines")).alias("avg_shipping_days"),
    )


def regional_analysis(sums: ViewSums) -> DataFrame:
    """The regional report within each view (the median for its flag taken within the view)."""
    regions = totals(sums, "region", orders=True).where("region is not null")
    report = regions.groupBy("view_id", "region").agg(
        money_r2("sales").alias("revenue"),
        money_r2("profit").alias("profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("qty_sold"),
        scaled_double(round_ratio(F.sum(M_UNITS), F.sum(f"{M_UNITS}_lines")), 2).alias("avg_margin"),
        scaled_double(round_ratio(F.sum(unscaled("discount")), F.sum("discount_lines")), 2).alias("avg_discount"),
        F.sum("known_orders").cast("bigint").alias("orders"),
    )
    return flag_below_median(report, "region", ["view_id"])


def bundle(masks: ViewMasks, latest: Column) -> dict[str, DataFrame]:
    """Every page dataset under each saved view, with its ``view_id``.

    ``masks`` come from lines with their margin, for the fields in ``IGNORED``; ``latest`` is the
    latest year of all lines.  The lines are added up once and the sums kept, so that no dataset
    reads the lines again.
    """
    view = ["view_id"]
    sums = add_up(masks).stored()
    days = per_view(masks.lines.groupBy("_word", "_pass", "order_date").agg(*_money()), masks)
    days = days.groupBy("view_id", "order_date").agg(*_money()).checkpoint()
    products = totals(sums, "category", "sub_category")
    return {
        # Overview
        "kpi_cards": kpi_cards(sums, latest),
        "revenue_profit_trend": dashboard.revenue_profit_trend(days, view),
        "segment_share": dashboard.segment_share(totals(sums, "segment"), view),
        "margin_matrix": dashboard.margin_by(totals(sums, "order_year", "region"), *view, "order_year", "region").drop("revenue", "profit"),
        "sales_by_region": dashboard.margin_by(totals(sums, "region"), *view, "region"),
        # Regional
        "geo_performance": dashboard.geo_performance(totals(sums, "country"), by=view),
        "region_margin_ranking": region_margin_ranking(sums),
        "region_performance": region_performance(sums),
        "regional_analysis": regional_analysis(sums),
        # Product
        "revenue_hierarchy": dashboard.revenue_hierarchy(products, view),
        "discount_vs_margin": discount_vs_margin(sums),
        "discount_margin_trend": dashboard.trend_line(discount_vs_margin(sums), view),
        "profit_waterfall": dashboard.profit_waterfall(products, view),
        # Trends
        "annual_revenue_growth": annual_revenue_growth(sums),
        "monthly_seasonality": dashboard.monthly_seasonality(days, view),
        "revenue_ytd": time_intelligence.revenue_ytd(days, view),
        "revenue_3m_rolling_avg": time_intelligence.revenue_3m_rolling_avg(days, view),
        "shipping_analysis": shipping_analysis(sums),
        # Insights
        "headline_cards": headline_cards(sums),
        # Plain totals
        "kpi_totals": kpi_totals(sums),
    }
