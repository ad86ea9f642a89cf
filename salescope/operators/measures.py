"""Dashboard measures: named aggregates usable at any grain.

A measure is a function returning an aggregate ``Column``; ``evaluate`` applies
slicer filters, groups by the requested keys and computes the measures in one
aggregation.  Semantics follow the dashboard model rather than the batch
reports: a NULL key forms its own group, a sum over no non-NULL value is NULL,
and distinct counts count a NULL as one value.  Ratios are unrounded; those
named "margin" or "discount" are fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import distinct_with_null, div, div_or_zero
from salescope.operators.features import shipping_days


def total_revenue() -> Column:
    return F.sum("sales").cast("double")


def total_profit() -> Column:
    return F.sum("profit").cast("double")


def total_orders() -> Column:
    return distinct_with_null("order_id").cast("bigint")


def profit_margin() -> Column:
    """Weighted margin: total profit over total revenue; 0 without revenue."""
    return div_or_zero(F.sum("profit"), F.sum("sales"))


def avg_discount() -> Column:
    return F.avg(F.col("discount").cast("double"))


def avg_shipping_days() -> Column:
    return F.avg(shipping_days().cast("double"))


def total_customers() -> Column:
    return distinct_with_null("customer_id").cast("bigint")


def avg_order_value() -> Column:
    return div_or_zero(F.sum("sales"), distinct_with_null("order_id"))


def orders_per_customer() -> Column:
    return div_or_zero(distinct_with_null("order_id"), distinct_with_null("customer_id"))


MEASURES: dict[str, Callable[[], Column]] = {
    "total_revenue": total_revenue,
    "total_profit": total_profit,
    "total_orders": total_orders,
    "profit_margin": profit_margin,
    "avg_discount": avg_discount,
    "avg_shipping_days": avg_shipping_days,
    "total_customers": total_customers,
    "avg_order_value": avg_order_value,
    "orders_per_customer": orders_per_customer,
}


def margin_of(profit_sum: Column, sales_sum: Column) -> Column:
    """Weighted margin from two sums; 0 when the sales sum is 0 or NULL."""
    return div_or_zero(profit_sum, sales_sum)


def growth(current: Column, prior: Column) -> Column:
    """``(current - prior) / prior``; NULL when prior is NULL or 0."""
    return div(current - prior, prior)


def apply_filters(lines: DataFrame, filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Keep lines whose value is one of the selected values, for every filtered column."""
    df = lines
    for column, values in (filters or {}).items():
        df = df.where(F.col(column).isin(list(values)))
    return df


def evaluate(
    lines: DataFrame,
    measures: Sequence[str] | None = None,
    by: Sequence[str | Column] = (),
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Measures at the grain ``by`` under slicer ``filters``, in one aggregation."""
    names = list(measures or MEASURES)
    df = apply_filters(lines, filters)
    return df.groupBy(*by).agg(*[MEASURES[n]().alias(n) for n in names])


def measures_by_year_region(lines: DataFrame) -> DataFrame:
    """The nine core measures for every (order year, region) group."""
    df = lines.withColumn("order_year", F.year("order_date"))
    return evaluate(df, by=["order_year", "region"])


def measure_ignoring(
    lines: DataFrame,
    measure: str,
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
    column: str = "region",
    name: str | None = None,
) -> DataFrame:
    """A measure per group of ``by`` with ``column``'s filter and grouping removed.

    The measure is computed at the coarser grain (``by`` without ``column``,
    other filters kept) and joined back null-safely onto the full grain, as a
    dashboard does when a measure ignores one slicer.
    """
    name = name or f"{measure}_all_{column}"
    others = {k: v for k, v in (filters or {}).items() if k != column}
    coarse_by = [b for b in by if b != column]
    coarse = evaluate(lines, [measure], coarse_by, others).withColumnRenamed(measure, name)
    fine = evaluate(lines, [measure], by, filters)
    if not coarse_by:
        return fine.withColumn(name, coarse.select(name).scalar())
    renamed = coarse.select(*[F.col(b).alias(f"_c_{b}") for b in coarse_by], name)
    cond = [fine[b].eqNullSafe(renamed[f"_c_{b}"]) for b in coarse_by]
    return fine.join(renamed, cond, "left").drop(*[f"_c_{b}" for b in coarse_by])


def measure_at(
    lines: DataFrame,
    measure: str,
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
    column: str = "order_year",
    value_of=None,
    name: str | None = None,
) -> DataFrame:
    """A measure per group of ``by`` with ``column``'s filter replaced by one value.

    ``value_of(c)`` maps the group's own ``column`` value to the target value
    (by default the value itself; ``lambda y: y - 1`` gives the previous
    year).  Other filters are kept; the replaced column's filter is applied to
    the groups only after the lookup, so a 2013 slice can still read 2012.
    """
    name = name or f"{measure}_at_{column}"
    value_of = value_of or (lambda c: c)
    others = {k: v for k, v in (filters or {}).items() if k != column}
    keys = [b for b in by if b != column]
    at_grain = evaluate(lines, [measure], [*keys, column], others)
    fine = evaluate(lines, [measure], by, filters)
    target = fine.withColumn("_target", value_of(F.col(column)))
    src = at_grain.select(*[F.col(b).alias(f"_s_{b}") for b in keys], F.col(column).alias("_s_at"), F.col(measure).alias(name))
    cond = [target["_target"] == src["_s_at"]] + [target[b].eqNullSafe(src[f"_s_{b}"]) for b in keys]
    return target.join(src, cond, "left").drop("_target", "_s_at", *[f"_s_{b}" for b in keys])
