"""Grouped totals, margin pivots and top-ten lists of the exploratory analysis.

Input is distinct lines with NULLs kept (no filling).  The fractional line
margin is ``profit / sales`` rounded half to even to 2 places, undefined where
sales is 0 or either value is NULL.  Top-ten lists keep their limit next to
the sort, so Spark plans a per-partition top-k (``TakeOrderedAndProject``)
instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import add_money_ratio, sum_or_zero

RATIO_UNITS = "_ratio_units"


def with_ratio_units(lines: DataFrame) -> DataFrame:
    """Adds the fractional margin in hundredths; NULL where sales is 0 or a value is NULL."""
    return add_money_ratio(lines, RATIO_UNITS, "profit", "sales", num_factor=100)


def mean_ratio() -> Column:
    """Mean fractional margin over lines where it is defined; NULL if none."""
    return (F.sum(RATIO_UNITS).cast("double") / F.count(RATIO_UNITS).cast("double")) / F.lit(100.0)


def summary_metrics(lines: DataFrame) -> DataFrame:
    """Total sales, total profit and the mean fractional line margin, in one row."""
    df = with_ratio_units(lines)
    return df.agg(
        sum_or_zero("sales").cast("double").alias("total_sales"),
        sum_or_zero("profit").cast("double").alias("total_profit"),
        F.when(F.count(RATIO_UNITS) > 0, mean_ratio()).alias("avg_margin_ratio"),
    )


def sales_by(lines: DataFrame, key: str | Column, name: str | None = None, order: str = "key") -> DataFrame:
    """Unrounded sales and profit sums per non-NULL value of ``key``.

    ``order`` is ``"key"`` (ascending) or ``"sales"`` (descending, then key).
    """
    col = F.col(key) if isinstance(key, str) else key
    name = name or (key if isinstance(key, str) else "key")
    df = lines.withColumn(name, col).where(F.col(name).isNotNull())
    out = df.groupBy(name).agg(
        sum_or_zero("sales").cast("double").alias("sales"),
        sum_or_zero("profit").cast("double").alias("profit"),
    )
    return out.orderBy(F.desc("sales"), name) if order == "sales" else out.orderBy(name)


def margin_pivot(lines: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Mean fractional margin per occurring (row, column) pair, in long form."""
    df = lines.where(F.col(row_key).isNotNull() & F.col(column_key).isNotNull())
    df = with_ratio_units(df)
    return df.groupBy(row_key, column_key).agg(
        F.when(F.count(RATIO_UNITS) > 0, mean_ratio()).alias("avg_margin_ratio")
    )


def wide_pivot(long_form: DataFrame, row_key: str, column_key: str, value: str, columns=None) -> DataFrame:
    """Presentation layout of a long-form pivot: one column per ``column_key`` value.

    Pass ``columns`` to skip the job that discovers them.
    """
    grouped = long_form.groupBy(row_key)
    pivoted = grouped.pivot(column_key, columns) if columns is not None else grouped.pivot(column_key)
    return pivoted.agg(F.first(value))


def top_products_by_sales(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest total sales, ties by name."""
    df = lines.where(F.col("product_name").isNotNull())
    out = df.groupBy("product_name").agg(sum_or_zero("sales").alias("_s"))
    return (
        out.orderBy(F.desc("_s"), "product_name")
        .limit(n)
        .select("product_name", F.col("_s").cast("double").alias("sales"))
    )


def bottom_products_by_profit(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the lowest total profit, ties by name."""
    df = lines.where(F.col("product_name").isNotNull())
    out = df.groupBy("product_name").agg(sum_or_zero("profit").alias("_p"))
    return (
        out.orderBy("_p", "product_name")
        .limit(n)
        .select("product_name", F.col("_p").cast("double").alias("profit"))
    )


def frequent_loss_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the most loss-making lines, ties by name."""
    df = lines.where(F.col("product_name").isNotNull() & (F.col("profit") < 0))
    out = df.groupBy("product_name").agg(F.count("*").cast("bigint").alias("loss_lines"))
    return out.orderBy(F.desc("loss_lines"), "product_name").limit(n)
