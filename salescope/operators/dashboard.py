"""Datasets behind the dashboard pages (overview, regional, product, trends).

Dashboard semantics: a NULL key forms its own group, a sum over no non-NULL
value is NULL, distinct counts count NULL as one value, and the weighted
margin is total profit over total sales (0 without sales).  Totals "over all
lines" are derived from the grouped rows themselves (decimal sums add up
exactly), so each dataset scans the lines once.

With ``by`` (non-NULL columns, such as a saved view's id) each dataset is computed within every
value of those columns, which come first in its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.dates import month_name, year_month
from salescope.functions.numeric import distinct_with_null, div, ratio_order_or_zero
from salescope.operators.measures import growth, margin_of

KPI_CARDS = ["Revenue", "Profit", "Margin", "Orders"]


def kpi_cards(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, profit, margin and orders with growth of the latest year over the year before.

    One grouping-sets aggregation gives the per-year sums and distinct-order
    counts and, as its empty set, the all-lines distinct count (distinct counts
    do not add up across years).
    """
    df = lines.withColumn("_y", F.year("order_date"))
    agg = df.groupingSets([[*by, "_y"], [*by]], *by, "_y").agg(
        F.sum("sales").alias("_s"),
        F.sum("profit").alias("_p"),
        distinct_with_null("order_id").alias("_o"),
        F.grouping("_y").alias("_g"),
    )
    agg = agg.withColumn("_latest", F.max(F.when(F.col("_g") == 0, F.col("_y"))).over(Window.partitionBy(*by)))
    yearly = F.col("_g") == 0

    def at(offset: int, c: str):
        return F.sum(F.when(yearly & (F.col("_y") == F.col("_latest") - offset), F.col(c)))

    def has(offset: int):
        return F.max(F.when(yearly & (F.col("_y") == F.col("_latest") - offset), F.lit(1)))

    return kpi_rows(agg.groupBy(*by).agg(
        F.sum(F.when(yearly, F.col("_s"))).alias("s"),
        F.sum(F.when(yearly, F.col("_p"))).alias("p"),
        F.max(F.when(F.col("_g") == 1, F.col("_o"))).alias("o"),
        at(0, "_s").alias("s_y"),
        at(0, "_p").alias("p_y"),
        at(0, "_o").alias("o_y"),
        has(0).alias("h_y"),
        at(1, "_s").alias("s_p"),
        at(1, "_p").alias("p_p"),
        at(1, "_o").alias("o_p"),
        has(1).alias("h_p"),
    ), by)


def kpi_rows(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four cards from one row for each value of ``by``.

    ``s``, ``p`` and ``o`` are sales, profit and orders over all lines; with ``_y`` those of the
    latest year and with ``_p`` those of the year before; ``h_y`` and ``h_p`` are NULL when the
    year has no lines.
    """

    def margin_or_null(p, s, present):
        return F.when(F.col(present).isNotNull(), margin_of(F.col(p), F.col(s)))

    def yoy(cur, prior):
        return growth(F.coalesce(cur.cast("double"), F.lit(0.0)), prior.cast("double"))

    cards = totals.select(
        *by,
        F.col("s").cast("double").alias("v0"),
        yoy(F.col("s_y"), F.col("s_p")).alias("g0"),
        F.col("p").cast("double").alias("v1"),
        yoy(F.col("p_y"), F.col("p_p")).alias("g1"),
        margin_of(F.col("p"), F.col("s")).alias("v2"),
        yoy(margin_or_null("p_y", "s_y", "h_y"), margin_or_null("p_p", "s_p", "h_p")).alias("g2"),
        F.col("o").cast("double").alias("v3"),
        yoy(F.col("o_y"), F.col("o_p")).alias("g3"),
    )
    pairs = ", ".join(f"'{name}', v{i}, g{i}" for i, name in enumerate(KPI_CARDS))
    return cards.selectExpr(*by, f"stack({len(KPI_CARDS)}, {pairs}) as (kpi, value, yoy)")


def revenue_profit_trend(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and profit per ``yyyy-MM`` month (NULL date forms its own group)."""
    df = lines.withColumn("order_yearmonth", year_month(F.col("order_date")))
    return (
        df.groupBy(*by, "order_yearmonth")
        .agg(F.sum("sales").cast("double").alias("revenue"), F.sum("profit").cast("double").alias("profit"))
        .orderBy(*by, "order_yearmonth")
    )


def segment_share(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each segment's revenue and its fraction of all revenue."""
    seg = lines.groupBy(*by, "segment").agg(F.sum("sales").alias("_s"))
    share = div(F.col("_s"), F.sum("_s").over(Window.partitionBy(*by)))
    return seg.select(*by, "segment", F.col("_s").cast("double").alias("revenue"), share.alias("share"))


def margin_by(lines: DataFrame, *keys) -> DataFrame:
    """Revenue, profit and weighted margin of each value of ``keys``."""
    return lines.groupBy(*keys).agg(
        F.sum("sales").cast("double").alias("revenue"),
        F.sum("profit").cast("double").alias("profit"),
        margin_of(F.sum("profit"), F.sum("sales")).alias("margin"),
    )


def margin_matrix(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weighted margin of every (year, region) cell, in long form."""
    df = lines.withColumn("order_year", F.year("order_date"))
    return margin_by(df, *by, "order_year", "region").select(*by, "order_year", "region", "margin")


def geo_performance(lines: DataFrame, place: str = "country", by: Sequence[str] = ()) -> DataFrame:
    """Revenue and weighted margin per place (country by default) for the map."""
    return margin_by(lines, *by, place).select(*by, place, "revenue", "margin")


def underperformer_flag(lines: DataFrame, key: str = "region", by: Sequence[str] = ()) -> DataFrame:
    """Flag members whose weighted margin is below that of all members together.

    The all-members margin comes from summing the per-member sums, so the lines
    are scanned once.
    """
    sums = lines.groupBy(*by, key).agg(F.sum("profit").alias("_p"), F.sum("sales").alias("_s"))
    return flag_members(sums, key, by).drop("_p", "_s")


def flag_members(agg: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """``underperformer_flag`` from each member's sums ``_p`` (profit) and ``_s`` (sales)."""
    everyone = Window.partitionBy(*by)
    # Compared as exact ratios: equal margins can differ as doubles.
    agg = agg.withColumns({"_all_p": F.sum("_p").over(everyone), "_all_s": F.sum("_s").over(everyone)})
    below = ratio_order_or_zero("_p", "_s") < ratio_order_or_zero("_all_p", "_all_s")
    return agg.select(
        *[c for c in agg.columns if not c.startswith("_all_")],
        margin_of(F.col("_p"), F.col("_s")).alias(f"{key}_margin"),
        margin_of(F.col("_all_p"), F.col("_all_s")).alias("overall_margin"),
        F.when(below, F.lit("Underperformer")).otherwise(F.lit("On Target")).alias("flag"),
    )


def region_margin_ranking(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Regions by weighted margin, with the underperformer flag and their position."""
    sums = lines.groupBy(*by, "region").agg(F.sum("profit").alias("_p"), F.sum("sales").alias("_s"))
    return rank_regions(flag_members(sums, "region", by), by)


def rank_regions(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flagged regions (with their sums ``_p`` and ``_s``) by margin; equal margins share a position."""
    flags = flags.withColumn("_order", ratio_order_or_zero("_p", "_s"))
    position = F.rank().over(Window.partitionBy(*by).orderBy(F.desc("_order"))).cast("int")
    return flags.select(
        *by, "region", F.col("region_margin").alias("margin"), "flag", position.alias("position")
    ).orderBy(*by, F.desc("margin"), "region")


def region_performance(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, profit, margin, distinct orders and mean discount per region."""
    return lines.groupBy(*by, "region").agg(
        F.sum("sales").cast("double").alias("revenue"),
        F.sum("profit").cast("double").alias("profit"),
        margin_of(F.sum("profit"), F.sum("sales")).alias("margin"),
        distinct_with_null("order_id").cast("bigint").alias("orders"),
        div(F.sum("discount"), F.count("discount")).alias("avg_discount"),
    )


def revenue_hierarchy(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue at total (level 0), category (1) and sub-category (2) level, by one aggregation."""
    sets = [[*by, "category", "sub_category"], [*by, "category"], [*by]]
    out = lines.groupingSets(sets, *by, "category", "sub_category").agg(
        F.sum("sales").cast("double").alias("revenue"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, F.lit(2)).when(F.col("_g") == 1, F.lit(1)).otherwise(F.lit(0))
    return out.select(*by, level.cast("int").alias("level"), "category", "sub_category", "revenue")


def discount_vs_margin(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean discount against weighted margin per sub-category; below break-even when margin < 0."""
    out = lines.groupBy(*by, "sub_category").agg(
        div(F.sum("discount"), F.count("discount")).alias("avg_discount"),
        margin_of(F.sum("profit"), F.sum("sales")).alias("margin"),
    )
    return out.withColumn("below_break_even", F.col("margin") < 0)


def discount_margin_trend(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``margin = intercept + slope * avg_discount`` across sub-categories."""
    return trend_line(discount_vs_margin(lines, by), by)


def trend_line(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The line through points of ``avg_discount`` and ``margin``; NULL when all discounts are equal."""
    pts = points.where(F.col("avg_discount").isNotNull() & F.col("margin").isNotNull())
    agg = pts.groupBy(*by).agg(
        F.regr_slope("margin", "avg_discount").alias("_slope"),
        F.regr_intercept("margin", "avg_discount").alias("_icpt"),
        F.count("*").alias("n"),
        F.var_pop("avg_discount").alias("_var"),
    )
    ok = (F.col("n") >= 2) & (F.col("_var") > 0)
    return agg.select(
        *by,
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
        F.col("n").cast("bigint").alias("n"),
    )


def profit_waterfall(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each sub-category's step in the walk from 0 to total profit (largest gain first)."""
    agg = (
        lines.where(F.col("sub_category").isNotNull())
        .groupBy(*by, "sub_category")
        .agg(F.coalesce(F.sum("profit"), F.lit(0)).alias("_p"))
    )
    order = Window.partitionBy(*by).orderBy(F.desc("_p"), "sub_category")
    before = F.coalesce(F.sum("_p").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = agg.select(
        *by,
        "sub_category",
        F.row_number().over(order).cast("int").alias("step"),
        F.col("_p").alias("_p"),
        before.alias("_start"),
    )
    return out.select(
        *by,
        "sub_category",
        "step",
        F.col("_p").cast("double").alias("profit"),
        F.col("_start").cast("double").alias("start"),
        (F.col("_start") + F.col("_p")).cast("double").alias("end"),
        F.when(F.col("_p") >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    ).orderBy(*by, "step")


def monthly_seasonality(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue of each (year, month) that has lines, with the month name."""
    df = lines.where(F.col("order_date").isNotNull())
    return (
        df.groupBy(
            *by,
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            month_name(F.col("order_date")).alias("month_name"),
        )
        .agg(F.sum("sales").cast("double").alias("revenue"))
        .orderBy(*by, "order_year", "order_month")
    )


def shipping_analysis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct orders, share of all distinct orders and mean shipping days per ship mode.

    Per-mode and all-lines distinct counts come from one grouping-sets
    aggregation (distinct counts do not add up, so the total is its own set).
    """
    df = lines.withColumn("_days", F.datediff("ship_date", "order_date"))
    agg = df.groupingSets([[*by, "ship_mode"], [*by]], *by, "ship_mode").agg(
        distinct_with_null("order_id").cast("bigint").alias("orders"),
        F.avg(F.col("_days").cast("double")).alias("avg_shipping_days"),
        F.grouping("ship_mode").alias("_g"),
    )
    total = F.max(F.when(F.col("_g") == 1, F.col("orders"))).over(Window.partitionBy(*by))
    return (
        agg.withColumn("_all", total)
        .where(F.col("_g") == 0)
        .select(*by, "ship_mode", "orders", div(F.col("orders"), F.col("_all")).alias("order_share"), "avg_shipping_days")
    )
