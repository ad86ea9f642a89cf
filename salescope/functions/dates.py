"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order and ship date formats, tried in this order: month first, then ISO.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")


def parse_date(c: Column, formats=DATE_FORMATS) -> Column:
    """First format that parses wins; invalid text (``13/45/2013``, ``TBD``) gives NULL."""
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def month_name(d: Column) -> Column:
    """Three-letter English month name: ``Jan`` ... ``Dec``."""
    return F.date_format(d, "MMM")


def year_month(d: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")


def year_text(d: Column) -> Column:
    """The year of a date as four digits."""
    return F.lpad(F.year(d).cast("string"), 4, "0")


def month_index(d: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return F.year(d) * 12 + F.month(d) - 1
