"""Approximate aggregates for long histories.

Sketches merge in the map-side partial aggregate, so a month or region holding
a third of all lines costs no more than any other: each task ships one small
sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import year_month
from salescope.functions.numeric import scaled_double
from salescope.operators.features import with_margin_units

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_orders_by_month(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders and customers per ``yyyy-MM`` month.

    Distinct counts ignore duplicate rows, so the raw export is read as is.
    """
    df = lines.where(F.col("order_date").isNotNull()).withColumn("order_yearmonth", year_month(F.col("order_date")))
    return df.groupBy("order_yearmonth").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
    )


def approx_region_median_margin(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median line margin per region and the exact line count."""
    df = with_margin_units(lines.where(F.col("region").isNotNull()), "_mu")
    df = df.withColumn("_m", scaled_double(F.col("_mu"), 2))
    return df.groupBy("region").agg(
        F.percentile_approx("_m", 0.5, accuracy).alias("approx_median_margin"),
        F.count("*").cast("bigint").alias("lines"),
    )
