"""What-if and why calculations over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.measures import margin_of


def discount_cap_scenario(lines: DataFrame, cap: str = "0.15") -> DataFrame:
    """Revenue, profit and margin of each sub-category, as they are and with discounts capped.

    A line sold at a discount above ``cap`` (and below 1) is sold at ``cap`` instead, in the same
    quantity and at the same cost, so its profit grows by as much as its sales.  The extra sales
    depend only on the discount, so lines are added up by discount first, exactly.
    """
    limit = F.lit(cap).cast("decimal(9,4)")
    by_discount = lines.where(F.col("sub_category").isNotNull()).groupBy("sub_category", "discount")
    sums = by_discount.agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p"))
    extra = (F.col("_s") * (F.col("discount") - limit)).cast("decimal(30,8)") / (1 - F.col("discount")).cast("decimal(5,4)")
    capped = (F.col("discount") > limit) & (F.col("discount") < 1)
    totals = sums.withColumn("_x", F.when(capped, extra)).groupBy("sub_category").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_s", "_p", "_x")]
    )
    revenue, profit, more = F.col("_s"), F.col("_p"), F.col("_x")
    return totals.select(
        "sub_category",
        (margin_of(profit, revenue) < 0).alias("below_break_even"),
        revenue.cast("double").alias("revenue"),
        profit.cast("double").alias("profit"),
        margin_of(profit, revenue).alias("margin"),
        (revenue + more).cast("double").alias("capped_revenue"),
        (profit + more).cast("double").alias("capped_profit"),
        margin_of(profit + more, revenue + more).alias("capped_margin"),
    )


def margin_bridge(lines: DataFrame) -> DataFrame:
    """Each sub-category's part in a year's change of the weighted margin over the year before.

    ``mix_effect`` is what a changed share of sales did to the total, ``rate_effect`` what a changed
    margin of the sub-category itself did; together they add up to the change.  Sub-categories of
    either year are listed.  A year is left out if the year before has no lines, or either has no sales.
    """
    sums = lines.where(F.col("order_date").isNotNull()).groupBy(F.year("order_date").alias("order_year"), "sub_category").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("s"), F.coalesce(F.sum("profit"), F.lit(0)).alias("p")
    )
    now = sums.withColumnsRenamed({"s": "s1", "p": "p1"})
    before = sums.withColumnsRenamed({"s": "s0", "p": "p0"}).withColumn("order_year", F.col("order_year") + 1)
    both = now.unionByName(before, allowMissingColumns=True)
    members = both.groupBy("order_year", "sub_category").agg(*[F.sum(c).alias(c) for c in ("s1", "p1", "s0", "p0")])
    year = Window.partitionBy("order_year")
    members = members.withColumns({f"{c}_all": F.sum(c).over(year) for c in ("s1", "s0", "p0")})
    # A year without lines has no sum at all.
    members = members.where("s1_all <> 0 and s0_all <> 0")

    def part(c: str, of: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("double") / F.col(of).cast("double")

    rows = members.select(
        "order_year",
        "sub_category",
        part("s1", "s1_all").alias("share"),
        part("s0", "s0_all").alias("prior_share"),
        part("p1", "s1_all").alias("_c1"),
        part("p0", "s0_all").alias("_c0"),
        part("p0_all", "s0_all").alias("_all0"),
    ).withColumn("_m0", F.when(F.col("prior_share") == 0, F.col("_all0")).otherwise(F.try_divide("_c0", "prior_share")))
    kept_rate = F.col("share") * F.col("_m0")
    return rows.select(
        "order_year",
        "sub_category",
        "share",
        "prior_share",
        (kept_rate - F.col("_c0") - (F.col("share") - F.col("prior_share")) * F.col("_all0")).alias("mix_effect"),
        (F.col("_c1") - kept_rate).alias("rate_effect"),
    )
