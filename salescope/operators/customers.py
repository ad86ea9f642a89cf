"""Repeat business: how many customers of each first-order month order again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.dates import month_index, year_month
from salescope.functions.numeric import div


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers of each cohort (month of the first order) who order again, by months since.

    Each customer is reduced to the set of months with an order, which stays small however
    many lines the customer has and makes repeated lines irrelevant.
    """
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = known.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("_months"))
    orders = months.select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_month"))
    since = (month_index(F.col("_month")) - month_index(F.col("_first"))).cast("int")
    counts = orders.groupBy(year_month(F.col("_first")).alias("cohort_month"), since.alias("months_since"))
    # Everyone in a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    out = counts.agg(F.count("*").alias("customers")).withColumn("cohort_size", size)
    return out.withColumn("retention", div("customers", "cohort_size"))
