"""Approximate aggregates against exact computations on the stored tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salescope.operators import approx, cleaning, reports
from salescope.sources.tables import order_lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_are_within_five_percent(spark, folder):
    raw = order_lines(spark, data_dir(folder))
    est = {r.order_yearmonth: (r.approx_orders, r.approx_customers) for r in approx.approx_orders_by_month(raw).collect()}
    exact = (
        raw.where("order_date is not null")
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c"))
        .collect()
    )
    assert set(est) == {r.m for r in exact}
    ok = sum(
        1
        for r in exact
        if abs(est[r.m][0] - r.o) <= 0.05 * r.o and abs(est[r.m][1] - r.c) <= 0.05 * r.c
    )
    assert ok >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_estimate_rank_is_near_the_middle(spark, folder):
    lines = cleaning.report_lines(order_lines(spark, data_dir(folder)))
    est = {r.region: (r.approx_median_margin, r.lines) for r in approx.approx_region_median_margin(lines).collect()}
    m = reports.with_margin(lines.where("region is not null")).withColumn("m", F.col(reports.M_UNITS).cast("double") / 100)
    values = {}
    for r in m.select("region", "m").collect():
        values.setdefault(r.region, []).append(r.m)
    assert set(est) == set(values)
    for region, ms in values.items():
        value, count = est[region]
        assert count == len(ms)
        present = sorted(x for x in ms if x is not None)
        n = len(present)
        if n == 0:
            assert value is None
            continue
        assert value in present
        lo = sum(1 for x in present if x < value) + 1
        hi = sum(1 for x in present if x <= value)
        # Some rank the value takes lies within 0.01 * n of n / 2.
        assert lo - 0.01 * n - 1 <= n / 2 <= hi + 0.01 * n + 1
