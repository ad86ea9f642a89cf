"""Exact numeric helpers.

Money and fractions are stored as decimals (sales and profit with four
places, discount with four), so sums do not depend on how rows are split
into partitions.  Report figures are rounded half to even *on the exact
value*: a mean or a ratio is kept as a ratio of two whole numbers and
rounded with integer arithmetic, which stays exact for any row count.
Everything here is a plain Spark ``Column`` expression and runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)
MONEY = DecimalType(18, 4)
FRACTION = DecimalType(9, 4)

# Number of decimal places of the stored money and discount columns.
MONEY_SCALE = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c, scale: int = MONEY_SCALE) -> Column:
    """A decimal with ``scale`` places as the whole number of its smallest unit."""
    return (_col(c) * F.lit(10**scale)).cast(WHOLE)


def whole(c) -> Column:
    """An integral value (a count, a sum of whole numbers) as a wide decimal."""
    return _col(c).cast(WHOLE)


def round_ratio(num, den) -> Column:
    """``num / den`` rounded to the nearest whole number, ties to even.

    Both arguments must be integral.  The result is NULL when either is NULL
    or ``den`` is 0.  Uses a floor division that is exact because the
    remainder is subtracted first, so no digits are lost however large the
    operands are.
    """
    n0, d0 = whole(num), whole(den)
    flip = F.when(d0 < 0, F.lit(-1)).otherwise(F.lit(1))
    n = (n0 * flip).cast(WHOLE)
    d = F.abs(d0)
    r = F.pmod(n, d)
    q = ((n - r) / d).cast(WHOLE)
    twice = (r * 2).cast(WHOLE)
    step = (
        F.when(twice > d, F.lit(1))
        .when((twice == d) & (F.pmod(q, F.lit(2)) == 1), F.lit(1))
        .otherwise(F.lit(0))
    )
    return F.when(d0.isNull() | (d0 == 0) | n0.isNull(), F.lit(None).cast(WHOLE)).otherwise(
        (q + step).cast(WHOLE)
    )


# Four-place values below this magnitude have unscaled values that, times 10**4,
# still fit a 64-bit integer; the fast paths below apply only to them.
LONG_SAFE = 5 * 10**10


def unscaled_long(c, scale: int = MONEY_SCALE) -> Column:
    """Unscaled whole number of a decimal as BIGINT; exact while ``abs(c) < LONG_SAFE``.

    The double product is within 0.2 of the integer there, so rounding recovers it.
    """
    return F.rint(_col(c).cast("double") * F.lit(float(10**scale))).cast("bigint")


def round_ratio_long(num, den) -> Column:
    """``round_ratio`` for BIGINT operands whose magnitude stays below 2**62."""
    n0, d0 = _col(num), _col(den)
    flip = F.when(d0 < 0, F.lit(-1).cast("bigint")).otherwise(F.lit(1).cast("bigint"))
    n = n0 * flip
    d = F.abs(d0)
    r = F.pmod(n, d)
    q = F.call_function("div", n - r, d)
    twice = r * 2
    step = (
        F.when(twice > d, F.lit(1).cast("bigint"))
        .when((twice == d) & (F.pmod(q, F.lit(2).cast("bigint")) == 1), F.lit(1).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return F.when(d0.isNull() | (d0 == 0) | n0.isNull(), F.lit(None).cast("bigint")).otherwise(q + step)


def fits_long(*cols) -> Column:
    """True when every four-place value is small enough for the fast paths."""
    cond = None
    for c in cols:
        ok = F.abs(_col(c)) < F.lit(LONG_SAFE)
        cond = ok if cond is None else cond & ok
    return cond


def scaled_double(units: Column, places: int) -> Column:
    """A whole number of ``10**-places`` units as a double (``1234, 2 -> 12.34``).

    Adding 0.0 turns a negative zero into zero.
    """
    return (units.cast("double") / F.lit(float(10**places))) + F.lit(0.0)


def r2_decimal(c) -> Column:
    """A decimal rounded half to even to two places, as a double."""
    return F.bround(_col(c), 2).cast("double") + F.lit(0.0)


def r2_ratio(num, den, scale_up: int = 0) -> Column:
    """``num / den * 10**scale_up`` rounded half to even to two places, as a double.

    ``num`` and ``den`` are integral; the rounding is exact.
    """
    factor = F.lit(10 ** (scale_up + 2)).cast(WHOLE)
    return scaled_double(round_ratio(whole(num) * factor, den), 2)


def r1_ratio(num, den) -> Column:
    """``num / den`` rounded half to even to one place, as a double."""
    return scaled_double(round_ratio(whole(num) * F.lit(10).cast(WHOLE), den), 1)


def div(a, b) -> Column:
    """Double division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def div_or_zero(a, b) -> Column:
    """``a / b``; 0 when ``b`` is 0 or NULL or ``a`` is NULL."""
    return F.coalesce(div(a, b), F.lit(0.0))


def to_double(c) -> Column:
    return _col(c).cast("double")


def distinct_with_null(c) -> Column:
    """Exact distinct count that counts a NULL as one more value."""
    col = _col(c)
    return F.count_distinct(col) + F.max(F.when(col.isNull(), F.lit(1)).otherwise(F.lit(0)))


RATIO_DIGITS = 12
RATIO_PARTS = 4


def ratio_order(num, den) -> Column:
    """An array that orders the ratios ``num / den`` of four-place decimals exactly; NULL without a ratio.

    It holds the whole part and then ``RATIO_DIGITS`` decimal places at a time.  Ratios of sums
    below 10**18 that agree in 36 places are equal, which their doubles do not tell.
    """
    n, d = unscaled(num), unscaled(den)
    rest = F.when(d < 0, -n).otherwise(n).cast(WHOLE)
    d = F.abs(d)
    parts = []
    for _ in range(RATIO_PARTS):
        left = F.pmod(rest, d)
        parts.append(((rest - left) / d).cast(WHOLE))
        rest = (left * F.lit(10**RATIO_DIGITS)).cast(WHOLE)
    return F.when(n.isNotNull() & (d != 0), F.array(*parts))


def ratio_order_or_zero(num, den) -> Column:
    """``ratio_order``, with a missing ratio in the place of 0."""
    return F.coalesce(ratio_order(num, den), F.array(*[F.lit(0).cast(WHOLE)] * RATIO_PARTS))


def sum_or_zero(c) -> Column:
    """Sum that skips NULLs and gives 0 when nothing is left."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def add_round_ratio(
    df: DataFrame, name: str, fast_num: Column, fast_den: Column, exact_num: Column, exact_den: Column, fits: Column
) -> DataFrame:
    """Adds ``name``: ``num / den`` rounded half to even, as ``decimal(38,0)``.

    Rows where ``fits`` holds use 64-bit arithmetic (``fast_num``/``fast_den``);
    the others use wide decimals.  The operands are first stored as columns so
    the rounding expression refers to them instead of repeating their trees,
    which keeps the generated code small.
    """
    t = f"_{name}_"
    df = df.withColumns(
        {
            t + "fn": F.when(fits, fast_num),
            t + "fd": F.when(fits, fast_den),
            t + "en": F.when(~fits, exact_num).cast(WHOLE),
            t + "ed": F.when(~fits, exact_den).cast(WHOLE),
        }
    )
    value = F.coalesce(
        round_ratio_long(F.col(t + "fn"), F.col(t + "fd")).cast(WHOLE),
        round_ratio(F.col(t + "en"), F.col(t + "ed")),
    )
    return df.withColumn(name, value).drop(t + "fn", t + "fd", t + "en", t + "ed")


def add_money_ratio(df: DataFrame, name: str, num, den, num_factor: int = 1, den_factor: int = 1) -> DataFrame:
    """Adds ``name`` = round_half_even(num * num_factor / (den * den_factor)) for four-place decimals."""
    n, d = _col(num), _col(den)
    return add_round_ratio(
        df,
        name,
        unscaled_long(n) * F.lit(num_factor),
        unscaled_long(d) * F.lit(den_factor),
        unscaled(n) * F.lit(num_factor).cast(WHOLE),
        unscaled(d) * F.lit(den_factor).cast(WHOLE),
        fits_long(n, d),
    )
