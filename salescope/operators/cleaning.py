"""Cleaning: from raw text rows or exported order lines to the lines reports read.

Two inputs are cleaned here.

* Text rows decoded from landing CSV files (``read_sales_csv``): dates are
  parsed, duplicate rows dropped, text trimmed, numbers coerced and profit and
  discount filled (``clean_sales``), or the light variant for exploration
  (``light_clean_rows``).
* The typed order-line export: exact duplicate rows are dropped
  (``distinct_lines``) and, for the reports, NULL profit and discount read as 0
  (``report_lines``).

Deduplication is the one full-width shuffle of the pipeline.  It is an
aggregate keyed by every column, so copies collapse in the map-side partial
aggregate before the shuffle: a row copied a million times still ships once
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import parse_date
from salescope.functions.numeric import add_money_ratio, round_ratio, scaled_double, unscaled
from salescope.session import spread
from salescope.functions.text import normalize_name, numeric_key, plain_number, strip, whole_number
from salescope.sources.tables import (
    DATE_COLUMNS,
    NUMERIC_COLUMNS,
    ORDER_LINE_COLUMNS,
    ORDER_LINE_NAMES,
    TEXT_COLUMNS,
)

_NUMBER_TYPES = {
    "row_id": None,
    "quantity": None,
    "sales": "decimal(18,4)",
    "profit": "decimal(18,4)",
    "discount": "decimal(9,4)",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns by the header rule (strip, lower-case, space and hyphen to ``_``).

    Raises when two columns would get the same name.
    """
    names = [normalize_name(c) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Exact duplicate rows count once (every column equal, NULLs equal).

    Copies collapse in the map-side partial aggregate, before any shuffle.
    """
    return spread(lines.select(*ORDER_LINE_NAMES)).distinct()


def fill_defaults(lines: DataFrame, columns=("profit", "discount")) -> DataFrame:
    """NULL profit and discount read as 0; sales and quantity stay NULL."""
    return lines.fillna(0, subset=list(columns))


def report_lines(lines: DataFrame) -> DataFrame:
    """The lines every report and dashboard measure reads: distinct, then filled."""
    return fill_defaults(distinct_lines(lines))


def loss_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with a negative profit; NULL profit is left out."""
    return distinct_lines(lines).where(F.col("profit") < 0)


def duplicate_row_audit(lines: DataFrame) -> DataFrame:
    """Rows in, distinct rows out and the difference, in one aggregation."""
    copies = spread(lines).groupBy(*lines.columns).count()
    return copies.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count("*").cast("bigint").alias("rows_out"),
    ).withColumn("duplicates_dropped", F.col("rows_in") - F.col("rows_out"))


def with_ratio_margin(df: DataFrame, name: str, profit="profit", sales="sales") -> DataFrame:
    """Adds the fractional line margin ``profit / sales`` rounded half to even to 2 places.

    NULL when sales is 0 or either value is NULL.
    """
    df = add_money_ratio(df, "_ratio_margin", profit, sales, num_factor=100)
    return df.withColumn(name, scaled_double(F.col("_ratio_margin"), 2)).drop("_ratio_margin")


def light_clean(lines: DataFrame) -> DataFrame:
    """Light cleaning of typed lines: month, year, fractional margin, then distinct.

    No trimming and no filling.  The derived columns depend only on the row, so
    dropping duplicates first gives the same rows with less work.
    """
    df = distinct_lines(lines).withColumns(
        {"order_month": F.month("order_date"), "order_year": F.year("order_date")}
    )
    return with_ratio_margin(df, "profit_margin")


def parse_dates(rows: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Order and ship date text to dates; text that parses in no format gives NULL."""
    return rows.withColumns({c: parse_date(F.col(c)) for c in columns if c in rows.columns})


def _dedup_keys(rows: DataFrame) -> dict:
    """Comparison key of a row: numbers by value where they parse, other text untrimmed."""
    keys = {}
    for c in ORDER_LINE_NAMES:
        if c in NUMERIC_COLUMNS:
            keys[f"_k_{c}"] = numeric_key(F.col(c))
        else:
            keys[f"_k_{c}"] = F.col(c)
    return keys


def _trim_and_coerce(rows: DataFrame) -> DataFrame:
    out = {}
    for c in TEXT_COLUMNS:
        out[c] = strip(F.col(c))
    out |= {c: _typed_number(c) for c in _NUMBER_TYPES}
    return rows.withColumns(out)


def _typed_number(c: str) -> F.Column:
    text, kind = strip(F.col(c)), _NUMBER_TYPES[c]
    return whole_number(text) if kind is None else plain_number(text, kind)


def rejected_values(rows: DataFrame) -> DataFrame:
    """Every date or number of the landing rows that cleaning cannot read, with its place and text."""
    typed = {c: parse_date(F.col(c)) for c in DATE_COLUMNS} | {c: _typed_number(c) for c in _NUMBER_TYPES}
    faults = [
        F.when(F.col(c).isNotNull() & value.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, value in typed.items()
    ]
    return rows.select("file_name", "line_no", F.inline(F.array_compact(F.array(*faults))))


def line_key(rows: DataFrame) -> F.Column:
    """A 256-bit digest of a dated row's comparison key, for deduplication across runs.

    Rows equal by the ``clean_sales`` rule get the same key.  Stored next to the
    clean fact so later arrivals can be checked without the original text.
    """
    keys = _dedup_keys(rows)
    return F.unhex(F.sha2(F.to_json(F.struct(*[v.alias(k) for k, v in keys.items()])), 256))


def finish_clean(rows: DataFrame, extra=()) -> DataFrame:
    """Trim text, coerce numbers and fill profit and discount of deduplicated rows."""
    cleaned = fill_defaults(_trim_and_coerce(rows))
    return cleaned.select(*[F.col(c).cast(t).alias(c) for c, t in ORDER_LINE_COLUMNS], *extra)


def clean_sales(rows: DataFrame, keep_source: bool = False) -> DataFrame:
    """Type and clean text rows of the landing files.

    Steps, in order: parse dates; drop rows equal in all 21 columns (numbers
    compare by value where they parse, text untrimmed, so padded copies and
    copies under another ``row_id`` survive); trim all text; coerce numbers
    (text that is no plain decimal becomes NULL); fill NULL profit and discount
    with 0.

    With ``keep_source`` the input must carry ``arrived_at``, ``file_name`` and
    ``line_no``; each surviving row keeps those of its first arrival (earliest
    arrival, then smallest file name and line number).
    """
    dated = parse_dates(rows)
    keys = _dedup_keys(dated)
    # Dates and text are keys themselves, so only the numbers' text travels with the keys.
    same = [c for c in ORDER_LINE_NAMES if c not in NUMERIC_COLUMNS]
    by = [*same, *[keys[f"_k_{c}"].alias(f"_k_{c}") for c in NUMERIC_COLUMNS]]
    place = ["arrived_at", "file_name", "line_no"] if keep_source else []
    first = F.min(F.struct(*place, *NUMERIC_COLUMNS)).alias("_first")
    deduped = dated.groupBy(*by).agg(first).select(*same, "_first.*")
    cleaned = fill_defaults(_trim_and_coerce(deduped))
    typed = [F.col(c).cast(t).alias(c) for c, t in ORDER_LINE_COLUMNS]
    if keep_source:
        return cleaned.select(*typed, "file_name", F.col("line_no").cast("bigint").alias("line_no"), "arrived_at")
    return cleaned.select(*typed)


def light_clean_rows(rows: DataFrame) -> DataFrame:
    """Light cleaning of landing text rows.

    Dates parsed, month and year added, fractional margin from sales and
    profit read as decimal numbers, then rows equal in all columns but
    ``file_name`` and ``line_no`` kept once (text untrimmed).  Other columns
    stay text; nothing is trimmed or filled.
    """
    dated = parse_dates(rows).withColumns(
        {
            "_sales_value": plain_number(strip(F.col("sales")), "decimal(38,12)"),
            "_profit_value": plain_number(strip(F.col("profit")), "decimal(38,12)"),
        }
    )
    margin = round_ratio(unscaled("_profit_value", 12) * 100, unscaled("_sales_value", 12))
    out = dated.withColumn("profit_margin", scaled_double(margin, 2)).select(
        *ORDER_LINE_NAMES,
        F.month("order_date").alias("order_month"),
        F.year("order_date").alias("order_year"),
        "profit_margin",
    )
    return out.dropDuplicates(ORDER_LINE_NAMES)
