"""The ten derived columns that reports and the dashboard read.

All are row-local expressions that fuse into the scan's code-generated stage;
the two rounded ratios are staged through helper columns so that stage stays
small enough to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import month_name, year_month
from salescope.functions.numeric import (
    LONG_SAFE,
    WHOLE,
    add_money_ratio,
    add_round_ratio,
    fits_long,
    scaled_double,
    unscaled,
    unscaled_long,
    whole,
)

# The derived columns and their types.
FEATURE_COLUMNS = [
    ("order_year", "int"),
    ("order_month", "int"),
    ("order_quarter", "int"),
    ("order_monthname", "string"),
    ("order_yearmonth", "string"),
    ("shipping_days", "int"),
    ("profit_margin_pct", "double"),
    ("revenue_per_unit", "double"),
    ("is_profitable", "boolean"),
    ("discount_band", "string"),
]

# Discount bands: right-closed intervals (low, high] and their labels (en dashes).
DISCOUNT_BANDS = [
    (-0.001, 0.0, "No Discount"),
    (0.0, 0.1, "0–10%"),
    (0.1, 0.2, "10–20%"),
    (0.2, 0.3, "20–30%"),
    (0.3, 1.0, "30%+"),
]


def with_margin_units(df: DataFrame, name: str, profit="profit", sales="sales") -> DataFrame:
    """Adds the line margin in hundredths of a percent: ``profit / sales * 100`` to 2 places.

    0 when sales is 0, NULL when sales or profit is NULL.  Exact half-to-even,
    as a whole number (``decimal(38,0)``) so that sums and means stay exact.
    """
    df = add_money_ratio(df, name, profit, sales, num_factor=10000)
    return df.withColumn(name, F.when(F.col(sales) == 0, F.lit(0).cast(WHOLE)).otherwise(F.col(name)))


def with_unit_revenue_cents(df: DataFrame, name: str, sales="sales", quantity="quantity") -> DataFrame:
    """Adds sales per unit in cents, rounded half to even; NULL when quantity is 0 or NULL."""
    s, q = F.col(sales), F.col(quantity)
    fits = fits_long(s) & (F.abs(q) < F.lit(LONG_SAFE))
    return add_round_ratio(df, name, unscaled_long(s), q * F.lit(100), unscaled(s), whole(q) * F.lit(100), fits)


def shipping_days(ship="ship_date", order="order_date") -> Column:
    """Days from order to shipment; negative when shipped before ordered."""
    return F.datediff(F.col(ship), F.col(order))


def discount_band(discount="discount", bands=DISCOUNT_BANDS) -> Column:
    """Label of the right-closed band holding the discount; NULL outside every band."""
    d = F.col(discount)
    expr = None
    for low, high, label in bands:
        cond = (d > F.lit(str(low)).cast("decimal(9,4)")) & (d <= F.lit(str(high)).cast("decimal(9,4)"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def add_features(lines: DataFrame) -> DataFrame:
    """Date parts, shipping days, line margin, unit revenue, profit flag and discount band."""
    df = with_unit_revenue_cents(with_margin_units(lines, "_feat_mu"), "_feat_rpu")
    d = F.col("order_date")
    feats = {
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_quarter": F.quarter(d),
        "order_monthname": month_name(d),
        "order_yearmonth": year_month(d),
    }
    if "ship_date" in lines.columns:
        feats["shipping_days"] = shipping_days()
    feats["profit_margin_pct"] = scaled_double(F.col("_feat_mu"), 2)
    feats["revenue_per_unit"] = F.when(F.col("quantity") == 0, F.lit(0.0)).otherwise(
        scaled_double(F.col("_feat_rpu"), 2)
    )
    feats["is_profitable"] = F.coalesce(F.col("profit") > 0, F.lit(False))
    feats["discount_band"] = discount_band()
    return df.withColumns(feats).drop("_feat_mu", "_feat_rpu")
