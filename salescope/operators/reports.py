"""Grouped reports of the ETL and report jobs.

Input is report lines (distinct, NULL profit and discount as 0).  Rows with a
NULL group key are left out, sums skip NULLs and give 0 when nothing is left,
and means skip NULLs.  Figures named "margin" here are the *unweighted* mean of
the line margin ``profit_margin_pct``; rounding is half to even on the exact
value (see ``salescope.functions.numeric``).

Each report is one aggregation with map-side partial aggregation; windows run
only on the aggregated rows (one per region, segment, month or year), never on
order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.dates import year_month
from salescope.functions.numeric import (
    r1_ratio,
    r2_decimal,
    r2_ratio,
    round_ratio,
    scaled_double,
    sum_or_zero,
    unscaled,
    whole,
)
from salescope.operators.features import discount_band, shipping_days, with_margin_units

M_UNITS = "_margin_units"

# Group-key fallbacks: the first column present is used.
REGION_KEYS = ("region", "market")
SEGMENT_KEYS = ("segment", "ship_mode", "channel")
CATEGORY_KEYS = ("category", "sub_category")

UNDERPERFORMER = "⚠ Underperformer"
ON_TARGET = "✓ On Target"


def pick_column(df: DataFrame, candidates) -> str | None:
    """The first candidate column the frame has, or None."""
    return next((c for c in candidates if c in df.columns), None)


def with_key(df: DataFrame, candidates) -> tuple[DataFrame, str]:
    """The frame and its grouping column: the first candidate present.

    Without any, the first candidate is added with NULLs only, so a report that leaves out
    NULL keys is empty.
    """
    key = pick_column(df, candidates)
    return (df, key) if key else (df.withColumn(candidates[0], F.lit(None).cast("string")), candidates[0])


def with_margin(lines: DataFrame) -> DataFrame:
    """Adds the line margin in hundredths of a percent, the base of mean margins.

    Kept when already present, so it can be computed once before lines are
    multiplied (for example once per saved view).
    """
    if M_UNITS in lines.columns:
        return lines
    return with_margin_units(lines, M_UNITS)


def mean_margin() -> Column:
    """Mean line margin (percent), rounded half to even to 2 places."""
    return scaled_double(round_ratio(F.sum(M_UNITS), F.count(M_UNITS)), 2)


def money_r2(c: str) -> Column:
    """Sum of a money column, rounded to 2 places, 0 when there is nothing to sum."""
    return r2_decimal(sum_or_zero(c))


def mean_discount_pct() -> Column:
    """Mean discount times 100, rounded to 2 places (discount has 4 places)."""
    return scaled_double(round_ratio(F.sum(unscaled("discount")), F.count("discount")), 2)


def _year(lines: DataFrame) -> Column:
    return F.col("order_year") if "order_year" in lines.columns else F.year("order_date")


def _orders(lines: DataFrame) -> Column:
    if "order_id" in lines.columns:
        return F.count_distinct("order_id").cast("bigint")
    return F.count("sales").cast("bigint")


def regional_summary(lines: DataFrame) -> DataFrame:
    """ETL check by region (else market): sales, profit, distinct orders, mean margin."""
    lines, key = with_key(lines, REGION_KEYS)
    df = with_margin(lines).where(F.col(key).isNotNull())
    return df.groupBy(key).agg(
        money_r2("sales").alias("total_sales"),
        money_r2("profit").alias("total_profit"),
        _orders(df).alias("orders"),
        mean_margin().alias("avg_margin"),
    )


def yearly_summary(lines: DataFrame) -> DataFrame:
    """ETL check by order year: sales, profit, mean margin."""
    df = with_margin(lines).withColumn("order_year", _year(lines)).where(F.col("order_year").isNotNull())
    return df.groupBy("order_year").agg(
        money_r2("sales").alias("total_sales"),
        money_r2("profit").alias("total_profit"),
        mean_margin().alias("avg_margin"),
    )


def category_summary(lines: DataFrame) -> DataFrame:
    """ETL check by category (else sub-category): sales, profit, mean margin."""
    lines, key = with_key(lines, CATEGORY_KEYS)
    df = with_margin(lines).where(F.col(key).isNotNull())
    return df.groupBy(key).agg(
        money_r2("sales").alias("total_sales"),
        money_r2("profit").alias("total_profit"),
        mean_margin().alias("avg_margin"),
    )


KPI_NAMES = [
    "Total Revenue ($)",
    "Total Profit ($)",
    "Avg Profit Margin (%)",
    "Total Orders",
    "Total Quantity Sold",
    "Avg Discount (%)",
    "Avg Shipping Days",
    "% Profitable Orders",
]


def overall_kpis(lines: DataFrame) -> DataFrame:
    """The eight headline KPIs as (kpi, value) rows, from one global aggregation."""
    df = with_margin(lines)
    days = shipping_days() if "ship_date" in lines.columns else F.lit(None).cast("int")
    df = df.withColumn("_days", days)
    orders = F.count_distinct("order_id") if "order_id" in lines.columns else F.count("*")
    agg = df.agg(
        money_r2("sales").alias("k0"),
        money_r2("profit").alias("k1"),
        mean_margin().alias("k2"),
        orders.cast("double").alias("k3"),
        sum_or_zero("quantity").cast("double").alias("k4"),
        mean_discount_pct().alias("k5"),
        r1_ratio(F.sum("_days"), F.count("_days")).alias("k6"),
        r2_ratio(F.count_if(F.col("profit") > 0), F.count("*"), scale_up=2).alias("k7"),
    )
    pairs = ", ".join(f"'{name}', k{i}" for i, name in enumerate(KPI_NAMES))
    return agg.selectExpr(f"stack({len(KPI_NAMES)}, {pairs}) as (kpi, value)")


def regional_analysis(lines: DataFrame, by=()) -> DataFrame:
    """Regional report with a flag for regions whose mean margin is below the median region.

    ``by`` adds outer grouping keys (such as a saved view); the median is then
    taken within each outer group.
    """
    by = list(by)
    lines, key = with_key(lines, REGION_KEYS)
    df = with_margin(lines).where(F.col(key).isNotNull())
    aggs = [
        money_r2("sales").alias("revenue"),
        money_r2("profit").alias("profit"),
        sum_or_zero("quantity").cast("bigint").alias("qty_sold"),
        mean_margin().alias("avg_margin"),
        mean_discount_pct().alias("avg_discount"),
    ]
    if "order_id" in lines.columns:
        aggs.append(F.count_distinct("order_id").cast("bigint").alias("orders"))
    return flag_below_median(df.groupBy(*by, key).agg(*aggs), key, by)


def flag_below_median(out: DataFrame, key: str, by=()) -> DataFrame:
    """The regional report's rows with their flag, largest revenue first."""
    median = F.median("avg_margin").over(Window.partitionBy(*by))
    flag = F.when(F.col("avg_margin") < median, F.lit(UNDERPERFORMER)).otherwise(F.lit(ON_TARGET))
    return out.withColumn("performance_flag", flag).orderBy(*by, F.desc("revenue"), key)


def channel_analysis(lines: DataFrame) -> DataFrame:
    """Segment report: revenue, profit, mean margin, line count and share of revenue."""
    lines, key = with_key(lines, SEGMENT_KEYS)
    df = with_margin(lines).where(F.col(key).isNotNull())
    out = df.groupBy(key).agg(
        money_r2("sales").alias("revenue"),
        money_r2("profit").alias("profit"),
        mean_margin().alias("avg_margin"),
        F.count("sales").cast("bigint").alias("orders"),
        F.bround(sum_or_zero("sales"), 2).alias("_rev"),
    )
    cents = whole(F.col("_rev") * 100)
    total = F.sum(cents).over(Window.partitionBy())
    return (
        out.withColumn("revenue_share_pct", r2_ratio(cents, total, scale_up=2))
        .drop("_rev")
        .orderBy(F.desc("revenue"), key)
    )


def category_analysis(lines: DataFrame) -> DataFrame:
    """Category and sub-category report; mean discount rounded before scaling (whole percent)."""
    lines, _ = with_key(lines, CATEGORY_KEYS)
    keys = [c for c in CATEGORY_KEYS if c in lines.columns]
    df = with_margin(lines)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    discount = round_ratio(F.sum(unscaled("discount")), F.count("discount") * F.lit(100)).cast("double")
    return (
        df.groupBy(*keys)
        .agg(
            money_r2("sales").alias("revenue"),
            money_r2("profit").alias("profit"),
            sum_or_zero("quantity").cast("bigint").alias("qty"),
            mean_margin().alias("avg_margin"),
            (discount + F.lit(0.0)).alias("avg_discount"),
        )
        .orderBy(F.desc("profit"), *keys)
    )


GROUPED_REPORTS = {"Regional": REGION_KEYS, "Channel_Segment": SEGMENT_KEYS, "Category": CATEGORY_KEYS}


def dimension_totals(lines: DataFrame) -> DataFrame:
    """Revenue, profit and mean margin of the grouped reports, each by its first grouping column present.

    All reports come from one pass.  A report without any of its columns has no rows.
    """
    keys = {report: pick_column(lines, candidates) for report, candidates in GROUPED_REPORTS.items()}
    entries = [
        F.struct(F.lit(r).alias("report"), F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key"))
        for r, k in keys.items()
        if k
    ]
    entries = F.array(*entries).cast("array<struct<report:string,key_column:string,key:string>>")
    df = with_margin(lines).select("sales", "profit", M_UNITS, F.inline(entries)).where(F.col("key").isNotNull())
    return df.groupBy("report", "key_column", "key").agg(
        money_r2("sales").alias("revenue"), money_r2("profit").alias("profit"), mean_margin().alias("avg_margin")
    )


def discount_impact(lines: DataFrame) -> DataFrame:
    """Report by discount band: line count, revenue, profit and mean margin."""
    band = F.col("discount_band") if "discount_band" in lines.columns else discount_band()
    df = with_margin(lines).withColumn("discount_band", band).where(F.col("discount_band").isNotNull())
    return (
        df.groupBy("discount_band")
        .agg(
            F.count("sales").cast("bigint").alias("orders"),
            money_r2("sales").alias("revenue"),
            money_r2("profit").alias("profit"),
            mean_margin().alias("avg_margin"),
        )
        .orderBy("discount_band")
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Monthly revenue and profit with a rolling mean over the last three months present."""
    ym = F.col("order_yearmonth") if "order_yearmonth" in lines.columns else year_month(F.col("order_date"))
    df = lines.withColumn("order_yearmonth", ym).where(F.col("order_yearmonth").isNotNull())
    out = df.groupBy("order_yearmonth").agg(
        money_r2("sales").alias("revenue"),
        money_r2("profit").alias("profit"),
        F.bround(sum_or_zero("sales"), 2).alias("_rev"),
    )
    w = Window.orderBy("order_yearmonth").rowsBetween(-2, 0)
    cents = whole(F.col("_rev") * 100)
    rolling = scaled_double(round_ratio(F.sum(cents).over(w), F.count(cents).over(w)), 2)
    return out.withColumn("rolling_3m_revenue", rolling).drop("_rev").orderBy("order_yearmonth")


def yoy_metrics(lines: DataFrame) -> DataFrame:
    """Yearly totals with growth against the previous year present and the weighted margin."""
    df = lines.withColumn("order_year", _year(lines)).where(F.col("order_year").isNotNull())
    aggs = [sum_or_zero("sales").alias("_rev"), sum_or_zero("profit").alias("_pro")]
    has_orders = "order_id" in lines.columns
    if has_orders:
        aggs.append(F.count_distinct("order_id").cast("bigint").alias("orders"))
    out = df.groupBy("order_year").agg(*aggs)
    w = Window.orderBy("order_year")

    def growth(units: Column) -> Column:
        prev = F.lag(units).over(w)
        return r2_ratio(units - prev, prev, scale_up=2)

    cols = [
        F.col("order_year"),
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_pro").cast("double").alias("profit"),
    ]
    if has_orders:
        cols.append(F.col("orders"))
    cols += [
        growth(unscaled("_rev")).alias("revenue_yoy_pct"),
        growth(unscaled("_pro")).alias("profit_yoy_pct"),
    ]
    if has_orders:
        cols.append(growth(whole("orders")).alias("orders_yoy_pct"))
    cols.append(r2_ratio(unscaled("_pro"), unscaled("_rev"), scale_up=2).alias("profit_margin_pct"))
    return out.select(*cols).orderBy("order_year")
