"""Rankings and winners: product ranks, top/bottom labels and headline cards.

``competition_rank`` ranks any number of members without a global window.  A
single ``ORDER BY`` window would sort every member in one task; instead the
members are first collapsed to one row per distinct value (so a value shared
by millions of members is one row), the distinct values are cut into ranges
by approximate quantiles, a running count is taken inside each range by a
partitioned window, and each range adds the counts of the ranges before it
(one small row per range).  The result is exact: rank = 1 + the number of
members with a strictly better value, ties sharing a rank and leaving a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.numeric import div_or_zero, ratio_order_or_zero, sum_or_zero
from salescope.operators.measures import margin_of
from salescope.operators.time_intelligence import fastest_growth


def competition_rank(
    members: DataFrame,
    value: str | Column,
    ascending: bool = False,
    rank_col: str = "rank",
    ranges: int = 64,
    by: Sequence[str] = (),
) -> DataFrame:
    """Adds ``rank_col``: 1 + the number of rows with a strictly better ``value``.

    Better is larger when ``ascending`` is False.  ``value`` must be non-NULL
    (map NULL to a number first).  ``ranges`` sets how many parallel ranges
    the distinct values are split into.  With ``by`` (non-NULL columns) rows are ranked
    among those of the same values there.
    """
    v = F.col(value) if isinstance(value, str) else value
    key = v if ascending else -v
    keyed = members.withColumn("_rank_key", key)
    counts = keyed.groupBy(*by, "_rank_key").agg(F.count("*").alias("_n"))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx("_rank_key", probs, 10000).alias("_b")).scalar()
    counts = counts.withColumn("_bounds", bounds).withColumn(
        "_range", F.size(F.filter(F.coalesce(F.col("_bounds"), F.array()), lambda b: b < F.col("_rank_key")))
    ).drop("_bounds")
    within = Window.partitionBy(*by, "_range").orderBy("_rank_key").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_range_n"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", F.coalesce(F.sum("_range_n").over(earlier), F.lit(0)).alias("_offset"))
    # Without ``by`` there is at most one row per range.
    ranked_keys = counts.join(offsets if by else F.broadcast(offsets), [*by, "_range"]).select(
        *by, "_rank_key", (F.col("_offset") + F.col("_before") + 1).cast("int").alias(rank_col)
    )
    return keyed.join(ranked_keys, [*by, "_rank_key"]).drop("_rank_key")


def product_rank_by_sales(lines: DataFrame) -> DataFrame:
    """Every product name (NULL included) ranked by revenue, largest first."""
    members = lines.groupBy("product_name").agg(F.sum("sales").alias("_rev"))
    ranked = competition_rank(members, F.coalesce(F.col("_rev"), F.lit(0)), ascending=False)
    return ranked.select("product_name", F.col("_rev").cast("double").alias("revenue"), "rank")


def product_rank_by_profit(lines: DataFrame) -> DataFrame:
    """Every product name ranked by profit, largest loss first."""
    members = lines.groupBy("product_name").agg(F.sum("profit").alias("_pro"))
    ranked = competition_rank(members, F.coalesce(F.col("_pro"), F.lit(0)), ascending=True)
    return ranked.select("product_name", F.col("_pro").cast("double").alias("profit"), "rank")


def is_top_product(lines: DataFrame, n: int = 10) -> DataFrame:
    """``Top 10`` when the revenue rank is at most ``n``, else ``Other``."""
    ranks = product_rank_by_sales(lines)
    label = F.when(F.col("rank") <= n, F.lit(f"Top {n}")).otherwise(F.lit("Other"))
    return ranks.select("product_name", label.alias("label"))


def is_bottom_product(lines: DataFrame, n: int = 10) -> DataFrame:
    """``Bottom 10`` when the profit rank (largest loss first) is at most ``n``, else ``Other``."""
    ranks = product_rank_by_profit(lines)
    label = F.when(F.col("rank") <= n, F.lit(f"Bottom {n}")).otherwise(F.lit("Other"))
    return ranks.select("product_name", label.alias("label"))


def customer_profitability(lines: DataFrame) -> DataFrame:
    """Per customer: revenue, profit, weighted margin, distinct orders and profit rank.

    One aggregation per customer (partial aggregation absorbs a customer with a
    large share of the lines), then the skew-safe competition rank by profit,
    largest first.  ``customer_name`` is the customer's smallest non-NULL name.
    """
    members = lines.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.sum("sales").alias("_s"),
        F.sum("profit").alias("_p"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    ranked = competition_rank(members, F.coalesce(F.col("_p"), F.lit(0)), ascending=False, rank_col="profit_rank")
    return ranked.select(
        "customer_id",
        "customer_name",
        F.col("_s").cast("double").alias("revenue"),
        F.col("_p").cast("double").alias("profit"),
        div_or_zero(F.col("_p"), F.col("_s")).alias("margin"),
        "orders",
        "profit_rank",
    )


def winners(
    members: DataFrame, name: str, measure: str, largest: bool = True, order: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """The member(s) with the best measure: tied names joined in ascending order, no separator.

    Members with a NULL name or measure do not compete; no row when none does.
    Members are aggregated rows (one per region or category), so the best value
    is a window over them rather than a second pass over the lines.  ``order`` names a
    column that compares measures exactly; by default they are compared themselves.
    With ``by`` (non-NULL columns) there are winners for each value there.
    """
    order = order or measure
    competing = members.where(F.col(name).isNotNull() & F.col(measure).isNotNull())
    best = (F.max if largest else F.min)(order).over(Window.partitionBy(*by))
    top = competing.withColumn("_best", best).where(F.col(order) == F.col("_best"))
    out = top.groupBy(*by).agg(
        F.count("*").alias("_n"),
        F.array_join(F.sort_array(F.collect_list(name)), "").alias("name"),
        F.max(measure).cast("double").alias("value"),
    )
    return out.where(F.col("_n") > 0).select(*by, "name", "value")


def _weighted_margin_by(lines: DataFrame, key: str) -> DataFrame:
    sums = lines.groupBy(key).agg(F.sum("profit").alias("_p"), F.sum("sales").alias("_s"))
    return sums.select(key, *margin_and_order())


def margin_and_order() -> list:
    """The margin of the sums ``_p`` and ``_s``, and a value that compares it exactly."""
    return [margin_of(F.col("_p"), F.col("_s")).alias("margin"), ratio_order_or_zero("_p", "_s").alias("_order")]


def top_region_by_margin(lines: DataFrame) -> DataFrame:
    """Region with the highest weighted margin, and that margin."""
    return winners(_weighted_margin_by(lines, "region"), "region", "margin", largest=True, order="_order")


def margin_risk_region(lines: DataFrame) -> DataFrame:
    """Region with the lowest weighted margin, and that margin."""
    return winners(_weighted_margin_by(lines, "region"), "region", "margin", largest=False, order="_order")


def top_category_by_profit(lines: DataFrame) -> DataFrame:
    """Category with the highest total profit, and that profit."""
    members = lines.groupBy("category").agg(sum_or_zero("profit").alias("profit"))
    return winners(members, "category", "profit", largest=True)


def headline_cards(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four insight cards; a card whose source has no row is absent.

    The three groupings the cards need (region, category, order year) come
    from one aggregation with grouping sets, so the lines are read and
    deduplicated once; each card is then derived from those few rows.
    """
    df = lines.withColumn("order_year", F.year("order_date"))
    sets = [[*by, key] for key in ("region", "category", "order_year")]
    agg = df.groupingSets(sets, *by, "region", "category", "order_year").agg(
        F.sum("sales").alias("_s"),
        F.sum("profit").alias("_p"),
        F.grouping_id().alias("_g"),
    )
    # grouping_id bits, most significant first: region, category, order_year (1 = rolled up).
    by_region = agg.where(F.col("_g") == 3).select(*by, "region", *margin_and_order())
    by_category = agg.where(F.col("_g") == 5).select(*by, "category", F.coalesce(F.col("_p"), F.lit(0)).alias("profit"))
    by_year = agg.where((F.col("_g") == 6) & F.col("order_year").isNotNull()).select(
        *by, "order_year", F.col("_s").alias("revenue")
    )
    return insight_cards(by_region, by_category, by_year, by)


def insight_cards(by_region: DataFrame, by_category: DataFrame, by_year: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four cards from regions (``margin`` and its ``_order``), categories (``profit``) and years (``revenue``)."""
    best_year = fastest_growth(by_year, by)
    cards = [
        winners(by_region, "region", "margin", largest=True, order="_order", by=by).select(
            *by, F.lit("Top Region by Margin").alias("card"), "name", "value"
        ),
        winners(by_category, "category", "profit", largest=True, by=by).select(
            *by, F.lit("Top Category by Profit").alias("card"), "name", "value"
        ),
        best_year.select(
            *by,
            F.lit("Strongest YoY Growth").alias("card"),
            F.col("order_year").cast("string").alias("name"),
            F.col("growth").alias("value"),
        ),
        winners(by_region, "region", "margin", largest=False, order="_order", by=by).select(
            *by, F.lit("Margin Risk Region").alias("card"), "name", "value"
        ),
    ]
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c)
    return out
