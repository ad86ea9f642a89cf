"""Landing CSV decoding and cleaning on small made-up files."""

import re
from datetime import date
from salescope.operators.cleaning import clean_sales
from salescope.sources.tables import ORDER_LINE_NAMES

HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
)


def _row(row_id, name="Ann", sales="2.0", date_text="1/2/2012", product='"5"" disk, red"', region="West"):
    return (
        f"{row_id},US-2012-1,{date_text},1/5/2012,First Class,C-1,{name},Consumer,United States,Town,State,"
        f"01234,{region},P-1,Technology,Phones,{product},{sales},2,0.2,NA"
    )


def _lines(spark, files):
    """``files`` maps a file name to (encoding, [text lines]); made-up content for the test."""
    rows = []
    for name, (enc, lines) in files.items():
        for i, text in enumerate(lines):
            rows.append((name, i, bytearray(text.encode(enc))))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def test_deduplication_moves_each_text_once(spark, capsys):
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*ORDER_LINE_NAMES, "arrived_at", "file_name", "line_no"]))
    clean_sales(rows, keep_source=True).explain("formatted")
    kept = re.findall(r"partial_min\((?:named_)?struct\((.*)", capsys.readouterr().out)
    assert kept and not any("order_id" in columns for columns in kept)
