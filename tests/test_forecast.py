"""The demand forecast beats repeating last year, and uses nothing but the past."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salescope.operators.cleaning import distinct_lines
from salescope.operators.forecast import demand_forecast, monthly_units
from salescope.sources.tables import order_lines


def _by_key(df):
    return {(r.sub_category, r.order_year, r.order_month): r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_errs_less_than_last_years_units(spark, folder):
    lines = distinct_lines(order_lines(spark, data_dir(folder))).checkpoint()
    months = {(r.sub_category, r.order_year, r.order_month): r.units for r in monthly_units(lines).collect()}
    latest = max(y for _, y, _ in months)
    found = _by_key(demand_forecast(lines))
    assert set(found) == {(c, y, m) for c, _, _ in months for y in (latest, latest + 1) for m in range(1, 13)}
    now = {k: r for k, r in found.items() if k[1] == latest}
    assert all(r.units == months.get(k, 0) for k, r in now.items())
    assert all(r.units is None for k, r in found.items() if k[1] > latest) and all(r.forecast_units >= 0 for r in found.values())
    error = sum(abs(r.forecast_units - r.units) for r in now.values())
    naive = sum(abs(months.get((c, y - 1, m), 0) - r.units) for (c, y, m), r in now.items())
    assert error < 0.9 * naive
    # Lines of the latest year do not touch its forecast.
    changed = lines.withColumn("quantity", F.when(F.year("order_date") == latest, 1000).otherwise(F.col("quantity")))
    again = _by_key(demand_forecast(changed))
    assert all(again[k].forecast_units == pytest.approx(r.forecast_units) for k, r in now.items())


def test_growth_and_season_go_on(spark):
    # Made-up lines: demand doubles each year and June sells three times as much; May 2002 is missing.
    rows = [(f"200{y}-{m:02}-03", s, k * 2**y * (3 if m == 6 else 1)) for y in range(1, 4) for m in range(1, 13)
            for s, k in (("a", 10), ("b", 70)) if (y, m) != (2, 5)]
    lines = spark.createDataFrame(rows, "d string, sub_category string, quantity long").withColumn("order_date", F.to_date("d"))
    found = _by_key(demand_forecast(lines))
    assert found["a", 2004, 6].forecast_units == pytest.approx(480, rel=0.03)
    assert found["b", 2003, 5].forecast_units == pytest.approx(560, rel=0.03)
    first = demand_forecast(lines.where("year(order_date) = 2001")).where("order_year = 2001").collect()
    assert len(first) == 24 and {r.forecast_units for r in first} == {0.0}
    assert demand_forecast(lines.limit(0)).count() == 0


def test_lines_are_added_up_once(spark):
    found = demand_forecast(distinct_lines(order_lines(spark, data_dir("sf0.01"))))
    assert found.inputFiles() == []  # only the stored months are read from here on
