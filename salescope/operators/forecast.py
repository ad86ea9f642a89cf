"""Forecast of monthly demand from past growth and a shared yearly season.

Lines are added up per sub-category and month first; all further work is on those few rows.  The
season is taken over all sub-categories and years together, because one sub-category's single
month is mostly chance.  Each sub-category keeps its own level, which then grows as total demand did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import work_dir


def monthly_units(lines: DataFrame) -> DataFrame:
    """Units sold of every ``sub_category`` in each ``order_year`` and ``order_month`` with lines."""
    dated = lines.where(F.col("order_date").isNotNull() & F.col("sub_category").isNotNull())
    keys = ["sub_category", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")]
    return dated.groupBy(*keys).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def next_year(months: DataFrame, year: Column) -> DataFrame:
    """Expected units of each sub-category for the months of ``year``, from the ``months`` before it.

    A month's season is its mean share of an average month, over the years in which anything was
    sold in it; so a month missing from one year is forecast from the others.  A level is the units
    of the year before over the season of its months with sales.  It grows by the rate at which all
    sub-categories' level last did; without a year to compare with, it stays.
    """
    past = months.withColumn("_target", year).where("order_year < _target")
    total = past.groupBy("_target", "order_year", "order_month").agg(F.greatest(F.sum("units"), F.lit(0)).alias("_u")).where("_u > 0")
    share = F.col("_u") / F.avg("_u").over(Window.partitionBy("order_year"))
    season = total.withColumn("_share", share).groupBy("order_month").agg(F.avg("_share").alias("season"))
    # How much season the months with sales of each year hold, and the level of that year.
    years = total.join(season, "order_month").groupBy("_target", "order_year").agg(F.sum("season").alias("_held"), F.sum("_u").alias("_all"))
    level = F.col("_all") / F.col("_held")
    before = F.lag(level).over(Window.orderBy("order_year"))
    consecutive = F.lag("order_year").over(Window.orderBy("order_year")) == F.col("order_year") - 1
    years = years.withColumn("_growth", F.coalesce(F.when(consecutive, level / before), F.lit(1.0)))
    last = years.where("order_year = _target - 1").select("order_year", "_held", "_growth")
    own = past.join(last, "order_year").groupBy("sub_category").agg(
        (F.greatest(F.sum("units"), F.lit(0)) * F.first("_growth") / F.first("_held")).alias("_level")
    )
    return own.crossJoin(F.broadcast(season)).select(  # at most twelve rows
        "sub_category", "order_month", (F.col("_level") * F.col("season")).alias("forecast_units")
    )


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Monthly units of each sub-category in the latest year, and the forecasts for it and the next year.

    Forecasts for the latest year use earlier lines only, so they show how far to trust those for
    the next.  A sub-category or month without history is forecast as 0.
    """
    # Stored, as each step below would otherwise deduplicate and add up all lines again.
    work_dir(lines.sparkSession)
    months = monthly_units(lines).checkpoint(eager=True)
    latest = months.agg(F.max("order_year")).scalar()
    month = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("order_month")
    grid = months.select("sub_category").distinct().withColumn("_latest", latest).select("sub_category", "_latest", month)
    found = months.where(F.col("order_year") == latest).select("sub_category", "order_month", "units")

    def year(ahead: int) -> DataFrame:
        expected = next_year(months, latest + ahead)
        rows = grid.join(expected, ["sub_category", "order_month"], "left")
        if ahead:
            rows = rows.withColumn("units", F.lit(None))
        else:
            rows = rows.join(found, ["sub_category", "order_month"], "left").fillna(0, ["units"])
        return rows.select(
            "sub_category",
            (F.col("_latest") + ahead).cast("int").alias("order_year"),
            "order_month",
            F.col("units").cast("bigint").alias("units"),
            F.coalesce("forecast_units", F.lit(0.0)).cast("double").alias("forecast_units"),
        )

    return year(0).unionByName(year(1))
