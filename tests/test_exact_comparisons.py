"""Ties, equal means and unreadable values. All rows are made up for the tests."""

from decimal import Decimal

import pytest

from salescope.operators import cleaning, dashboard, ranking, time_intelligence
from salescope.sources.tables import ORDER_LINE_NAMES


def _lines(spark, rows, columns):
    return spark.createDataFrame(rows, columns).repartition(3)


def test_regions_with_equal_margins_tie(spark):
    rows = [("A", Decimal("0.3"), Decimal("0.9")), ("B", Decimal("0.1"), Decimal("0.3")), ("C", Decimal("0.1"), Decimal("0.9"))]
    lines = _lines(spark, rows, "region string, profit decimal(18,4), sales decimal(18,4)")
    assert ranking.top_region_by_margin(lines).first().name == "AB"
    assert ranking.margin_risk_region(lines).first().name == "C"
    flags = {r.region: r.flag for r in dashboard.underperformer_flag(lines.where("region <> 'C'")).collect()}
    assert flags == {"A": "On Target", "B": "On Target"}


def test_equal_growth_goes_to_the_later_year(spark):
    rows = [("2001-05-01", "100"), ("2002-05-01", "110"), ("2004-05-01", "10.1"), ("2005-05-01", "11.11")]
    lines = spark.createDataFrame(rows, "d string, s string").selectExpr("date(d) order_date", "cast(s as decimal(18,4)) sales")
    best = time_intelligence.strongest_yoy_growth(lines).first()
    assert best.order_year == 2005 and best.growth == pytest.approx(0.1)


@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_mean_discounts_have_no_trend(spark, partitions):
    rows = [(c, Decimal(d), Decimal(p), Decimal(1)) for c, p in (("x", "0.1"), ("y", "0.4")) for d in ("0.1", "0.2", "0.3")]
    rows += [("y", Decimal("0.2"), Decimal("0.4"), Decimal(1))] * 4
    kinds = "sub_category string, discount decimal(9,4), profit decimal(18,4), sales decimal(18,4)"
    trend = dashboard.discount_margin_trend(spark.createDataFrame(rows, kinds).repartition(partitions)).first()
    assert (trend.slope, trend.intercept, trend.n) == (None, None, 2)


def _text_rows(spark, *changes):
    rows = [tuple({"order_id": "o", **c}.get(n) for n in ORDER_LINE_NAMES) for c in changes]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in ORDER_LINE_NAMES))


def test_bad_numbers_neither_stop_nor_merge_rows(spark):
    rows = _text_rows(spark, {"quantity": "9" * 20}, {"sales": "abc"}, {"sales": " abc"}, {"sales": "2.0"}, {"sales": " 2"})
    cleaned = cleaning.clean_sales(rows).collect()
    assert len(cleaned) == 4 and all(r.quantity is None for r in cleaned)
    small = _text_rows(spark, {"profit": "0.00002", "sales": "0.00004"})
    assert cleaning.light_clean_rows(small).first().profit_margin == 0.5
