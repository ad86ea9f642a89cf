"""Shared fragments of the DuckDB reference SQL used to test the queries.

The SQL reads the stored tables as views named after them (``order_lines``,
``dashboard_filters``, ...).  Exact half-to-even rounding of a ratio of whole
numbers is spelled out with integer arithmetic, as in the Spark helpers.
"""

from __future__ import annotations


def round_ratio_sql(num: str, den: str) -> str:
    """Whole-number ``num / den`` rounded half to even; NULL for a 0 or NULL divisor."""
    n = f"(({num})::HUGEINT * sign(({den})::HUGEINT))"
    d = f"abs(({den})::HUGEINT)"
    r = f"((({n} % {d}) + {d}) % {d})"
    q = f"(({n} - {r}) // {d})"
    step = f"(CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} AND {q} % 2 <> 0 THEN 1 ELSE 0 END)"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE {q} + {step} END)"


def r2_ratio_sql(num: str, den: str, scale_up: int = 0) -> str:
    """``num / den * 10**scale_up`` rounded half to even to 2 places, as DOUBLE."""
    factor = 10 ** (scale_up + 2)
    return f"(({round_ratio_sql(f'({num})::HUGEINT * {factor}', den)})::DOUBLE / 100.0 + 0.0)"


def units(col: str) -> str:
    """A four-place decimal as a whole number of its smallest unit."""
    return f"(({col}) * 10000)::HUGEINT"


DISTINCT_LINES = "(SELECT DISTINCT * FROM order_lines)"

REPORT_LINES = (
    "(SELECT * REPLACE (coalesce(profit, 0)::DECIMAL(18,4) AS profit, "
    f"coalesce(discount, 0)::DECIMAL(9,4) AS discount) FROM {DISTINCT_LINES})"
)

MARGIN_UNITS = (
    f"CASE WHEN sales = 0 THEN 0 ELSE {round_ratio_sql(units('profit') + ' * 10000', units('sales'))} END"
)

# Report lines with the line margin in hundredths of a percent (``mu``).
MARGIN_LINES = f"(SELECT *, {MARGIN_UNITS} AS mu FROM {REPORT_LINES})"

MEAN_MARGIN = f"({round_ratio_sql('sum(mu)', 'count(mu)')})::DOUBLE / 100.0 + 0.0"

MEAN_DISCOUNT_PCT = f"({round_ratio_sql('sum(' + units('discount') + ')', 'count(discount)')})::DOUBLE / 100.0 + 0.0"

RATIO_UNITS = f"CASE WHEN sales <> 0 THEN {round_ratio_sql(units('profit') + ' * 100', units('sales'))} END"


def money_r2(col: str) -> str:
    return f"round_even(coalesce(sum({col}), 0), 2)::DOUBLE"


def distinct_with_null(col: str) -> str:
    return f"(count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END))"


def margin(p: str = "sum(profit)", s: str = "sum(sales)") -> str:
    return f"coalesce(CASE WHEN {s} <> 0 THEN ({p})::DOUBLE / ({s})::DOUBLE END, 0.0)"
