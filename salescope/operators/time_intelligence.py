"""Calendar and time intelligence: day calendar, YTD, rolling months, prior-year growth.

Every comparison is between *aggregated* rows: lines are first summed per day,
month or (group, year), and the calendar, windows and prior-year joins run on
those few rows.  "Prior year" means the calendar year before (``year - 1``),
found by a window over years, so a missing year gives NULL growth instead of
comparing with an older year.  Dashboard semantics apply: a NULL key forms its
own group (matched null-safely) and a sum over no non-NULL value is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.dates import month_index, month_name, year_month
from salescope.functions.numeric import ratio_order
from salescope.operators.measures import growth


def date_dimension(lines: DataFrame, date_col: str = "order_date", by: Sequence[str] = ()) -> DataFrame:
    """One row per day from 1 January of the first year to 31 December of the last.

    The span is derived from the data (one global aggregate), then expanded
    with ``sequence``; no row when every date is NULL.  With ``by`` (non-NULL columns),
    one calendar for each value there.
    """
    bounds = lines.where(F.col(date_col).isNotNull()).groupBy(*by).agg(
        F.min(F.year(date_col)).alias("y0"), F.max(F.year(date_col)).alias("y1")
    )
    days = bounds.select(
        *by,
        F.explode(
            F.sequence(
                F.make_date(F.col("y0"), F.lit(1), F.lit(1)),
                F.make_date(F.col("y1"), F.lit(12), F.lit(31)),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("date")
    )
    d = F.col("date")
    quarter = F.concat(F.lit("Q"), F.quarter(d).cast("string"))
    return days.select(
        *by,
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        quarter.alias("quarter"),
        year_month(d).alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit(" "), quarter).alias("year_quarter"),
    )


def join_calendar(lines: DataFrame, calendar: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Relate lines to the calendar (many lines to one day) so calendar columns group and filter them.

    The calendar has one row per day of the data's years; the join is left to
    adaptive execution, which broadcasts it once its size is measured.
    """
    cal = calendar.withColumnRenamed("date", "_cal_date")
    return lines.join(cal, lines[date_col] == cal["_cal_date"], "left").drop("_cal_date")


def daily_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per order date: summed sales and profit (decimal) and the line count."""
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(*by, "order_date")
        .agg(F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"), F.count("*").alias("_lines"))
    )


def daily_revenue_calendar(lines: DataFrame) -> DataFrame:
    """Every calendar day with its revenue, profit and line count (days without sales kept)."""
    cal = date_dimension(lines)
    daily = daily_totals(lines)
    joined = cal.join(daily, cal["date"] == daily["order_date"], "left")
    return joined.select(
        "date",
        "year",
        "month",
        "month_name",
        "quarter",
        F.col("_sales").cast("double").alias("revenue"),
        F.col("_profit").cast("double").alias("profit"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def revenue_ytd(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Year-to-date revenue for every calendar day; days without sales carry the total."""
    cal = date_dimension(lines, by=by).select(*by, "date", "year")
    daily = daily_totals(lines, by).withColumnRenamed("order_date", "date")
    joined = cal.join(daily, [*by, "date"], "left")
    w = Window.partitionBy(*by, "year").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(*by, "date", F.sum("_sales").over(w).cast("double").alias("revenue_ytd"))


def revenue_ytd_as_of(lines: DataFrame, as_of, by=()) -> DataFrame:
    """Year-to-date revenue at one date: sales from 1 January of its year up to it, per ``by``.

    NULL when the span holds no non-NULL sales.  One filtered aggregation, so
    Parquet statistics can skip data outside the span.
    """
    day = F.to_date(F.lit(str(as_of)))
    span = (F.col("order_date") >= F.make_date(F.year(day), F.lit(1), F.lit(1))) & (F.col("order_date") <= day)
    return lines.where(span).groupBy(*by).agg(F.sum("sales").cast("double").alias("revenue_ytd"))


def revenue_3m_rolling_avg(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue of each calendar month and the two before it, always divided by 3."""
    months = date_dimension(lines, by=by).where(F.dayofmonth("date") == 1).select(
        *by, "year_month", month_index(F.col("date")).alias("_m")
    )
    monthly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(*by, month_index(F.col("order_date")).alias("_m"))
        .agg(F.sum("sales").alias("_sales"))
    )
    joined = months.join(monthly, [*by, "_m"], "left")
    w = Window.partitionBy(*by).orderBy("_m").rangeBetween(-2, 0)
    avg = (F.sum("_sales").over(w).cast("double") / F.lit(3.0)).alias("revenue_3m_avg")
    return joined.select(*by, "year_month", avg)


def with_prior_year(
    agg: DataFrame, values: Sequence[str], keys: Sequence[str] = (), year: str = "order_year", suffix: str = "_prior"
) -> DataFrame:
    """Adds each value of the same keys in the calendar year before (NULL if absent).

    ``agg`` has one row per (keys, year); keys match null-safely.
    """
    before = Window.partitionBy(*keys).orderBy(year).rangeBetween(-1, -1)
    return agg.withColumns({f"{v}{suffix}": F.first(v).over(before) for v in values})


def _by_year(lines: DataFrame, keys: Sequence[str], value: str, name: str, kind: str = "double") -> DataFrame:
    df = lines.withColumn("order_year", F.year("order_date")).where(F.col("order_year").isNotNull())
    return df.groupBy(*keys, "order_year").agg(F.sum(value).cast(kind).alias(name))


def revenue_yoy(lines: DataFrame, key: str = "region") -> DataFrame:
    """Revenue growth of each (year, key) against the same key's previous calendar year (a NULL revenue counts as 0)."""
    agg = _by_year(lines, [key], "sales", "revenue")
    out = with_prior_year(agg, ["revenue"], [key])
    return out.select(
        "order_year",
        key,
        "revenue",
        F.col("revenue_prior").alias("prior_revenue"),
        growth(F.coalesce("revenue", F.lit(0.0)), F.col("revenue_prior")).alias("revenue_yoy"),
    )


def profit_yoy(lines: DataFrame) -> DataFrame:
    """Profit growth of each year against the previous calendar year (divisor keeps its sign)."""
    agg = _by_year(lines, [], "profit", "profit")
    out = with_prior_year(agg, ["profit"])
    return out.select(
        "order_year",
        "profit",
        F.col("profit_prior").alias("prior_profit"),
        growth(F.col("profit"), F.col("profit_prior")).alias("profit_yoy"),
    )


def profit_prior_year(lines: DataFrame, key: str = "segment") -> DataFrame:
    """Profit of every (year, key) and of the same key in the previous calendar year."""
    agg = _by_year(lines, [key], "profit", "profit")
    out = with_prior_year(agg, ["profit"], [key])
    return out.select("order_year", key, "profit", F.col("profit_prior").alias("profit_prior_year"))


def annual_revenue_growth(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue of every year and its growth over the previous calendar year."""
    agg = _by_year(lines, by, "sales", "revenue")
    out = with_prior_year(agg, ["revenue"], by)
    return out.select(*by, "order_year", "revenue", growth(F.col("revenue"), F.col("revenue_prior")).alias("growth"))


def latest_year_revenue_yoy(lines: DataFrame, key: str = "region") -> DataFrame:
    """Per key: revenue of the data's latest year against the year before.

    The latest year is taken over all lines, whatever the key, so it ignores
    any year selection; a NULL latest revenue counts as 0.
    """
    df = lines.withColumn("order_year", F.year("order_date"))
    agg = df.groupBy(key, "order_year").agg(F.sum("sales").alias("_rev"))
    latest = F.max("order_year").over(Window.partitionBy())
    agg = agg.withColumn("_latest", latest)
    out = agg.groupBy(key).agg(
        F.sum(F.when(F.col("order_year") == F.col("_latest"), F.col("_rev"))).cast("double").alias("revenue_latest"),
        F.sum(F.when(F.col("order_year") == F.col("_latest") - 1, F.col("_rev"))).cast("double").alias("revenue_prior"),
    )
    yoy = growth(F.coalesce(F.col("revenue_latest"), F.lit(0.0)), F.col("revenue_prior"))
    return out.withColumn("latest_year_revenue_yoy", yoy)


def strongest_yoy_growth(lines: DataFrame) -> DataFrame:
    """The year with the largest revenue growth over its previous calendar year.

    Years with NULL growth do not compete; the latest year wins a tie.  No row
    when no year competes.
    """
    return fastest_growth(_by_year(lines, [], "sales", "revenue", "decimal(38,4)"))


def fastest_growth(by_year: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``order_year`` and ``growth`` of the year with the largest growth of its decimal ``revenue``."""
    grown = with_prior_year(by_year, ["revenue"], by).select(
        *by,
        ratio_order(F.col("revenue") - F.col("revenue_prior"), "revenue_prior").alias("_order"),
        "order_year",
        growth(F.col("revenue").cast("double"), F.col("revenue_prior").cast("double")).alias("growth"),
    )
    best = grown.where(F.col("growth").isNotNull()).groupBy(*by).agg(F.max(F.struct("_order", "order_year", "growth")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(*by, "b.order_year", "b.growth")
