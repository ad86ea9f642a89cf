"""Ranks, winners and slicers against brute-force Python versions on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from salescope.operators.ranking import competition_rank, winners
from salescope.operators.slicers import apply_slicers


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([0, 5, 5, 9, 9, 12, -3, 40]) + rnd.randint(0, 3) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    for ascending in (False, True):
        got = {r.id: r.rank for r in competition_rank(df, "v", ascending=ascending, ranges=5).collect()}
        for i, v in enumerate(values):
            better = sum(1 for w in values if (w < v if ascending else w > v))
            assert got[i] == better + 1


def test_winners_join_ties_and_skip_nulls(spark):
    df = spark.createDataFrame([("West", 0.3), ("East", 0.3), ("North", 0.1), (None, 0.9), ("South", None)], "r string, m double")
    assert [tuple(x) for x in winners(df, "r", "m").collect()] == [("EastWest", 0.3)]
    assert [tuple(x) for x in winners(df, "r", "m", largest=False).collect()] == [("North", 0.1)]
    empty = df.where(F.lit(False))
    assert winners(empty, "r", "m").collect() == []


def test_slicers_match_brute_force(spark):
    lines = spark.createDataFrame(
        [
            (1, "East", "Consumer", "2012-03-01"),
            (2, "West", "Consumer", "2013-03-01"),
            (3, "East", "Corporate", "2013-05-01"),
            (4, None, "Consumer", None),
        ],
        "row_id int, region string, segment string, d string",
    ).withColumn("order_date", F.to_date("d")).drop("d")
    views = [
        (1, "region", "East"),
        (1, "segment", "Consumer"),
        (2, "order_year", "2013"),
        (3, "region", "Atlantis"),
        (4, "segment", "Consumer"),
        (4, "segment", "Corporate"),
        (4, "segment", "Corporate"),
    ]
    filters = spark.createDataFrame(views, "view_id long, field string, value string")
    got = sorted((r.view_id, r.row_id) for r in apply_slicers(lines, filters).collect())
    assert got == [(1, 1), (2, 2), (2, 3), (4, 1), (4, 2), (4, 3), (4, 4)]


def test_measure_at_reads_the_prior_year_outside_the_slice(spark):
    from decimal import Decimal as D

    from salescope.operators.measures import measure_at, measure_ignoring

    # Made-up lines: revenue 100, 200, 400 in 2011, 2012, 2014 for one region, 50 in 2012 for another.
    rows = [(2011, "East", D("100")), (2012, "East", D("200")), (2014, "East", D("400")), (2012, "West", D("50"))]
    lines = spark.createDataFrame(rows, "order_year int, region string, sales decimal(18,4)")
    got = {
        (r.order_year, r.region): r.total_revenue_at_order_year
        for r in measure_at(lines, "total_revenue", ["order_year", "region"], {"order_year": [2012, 2014]},
                            "order_year", lambda y: y - 1).collect()
    }
    assert got == {(2012, "East"): 100.0, (2014, "East"): None, (2012, "West"): None}
    share = {
        r.region: (r.total_revenue, r.total_revenue_all_region)
        for r in measure_ignoring(lines, "total_revenue", ["region"], {"region": ["East"]}, "region").collect()
    }
    assert share == {"East": (700.0, 750.0)}


def test_normalize_columns_rejects_collisions(spark):
    import pytest

    from salescope.operators.cleaning import normalize_columns

    df = spark.createDataFrame([(1, 2)], "`Sub-Category` int, ` Order Date ` int")
    assert normalize_columns(df).columns == ["sub_category", "order_date"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Sub Category` int, `sub-category` int"))


@pytest.mark.parametrize("n_views", [1024, 1025, 5000])
def test_any_number_of_views_matches_brute_force(spark, n_views):
    rows = [(i, ["East", "West", None][i % 3], i % 4 if i % 5 else None) for i in range(12)]
    lines = spark.createDataFrame(rows, "row_id bigint, region string, quantity bigint")
    picks = []
    for v in range(n_views):
        picks.append((v, "quantity", "abc" if v % 7 == 0 else str(v % 4)))
        if v % 2:
            picks.append((v, "region", ["East", "West", "east"][v % 3]))
    got = apply_slicers(lines, spark.createDataFrame(picks, "view_id bigint, field string, value string"))
    chosen = {}
    for view, field, value in picks:
        chosen.setdefault(view, {})[field] = value
    want = sorted(
        (view, row_id)
        for view, by in chosen.items()
        for row_id, region, quantity in rows
        if quantity is not None and by["quantity"] == str(quantity) and by.get("region", region) == region
    )
    assert sorted((r.view_id, r.row_id) for r in got.collect()) == want
