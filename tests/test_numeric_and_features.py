"""Exact rounding, line features and discount bands on small hand-built rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from salescope.functions.numeric import r2_ratio, round_ratio
from salescope.operators.features import add_features
from salescope.sources.tables import ORDER_LINE_COLUMNS


def _lines(spark, rows):
    """Order lines with only the money columns set; the rest NULL."""
    schema = ", ".join(f"{n} {t}" for n, t in ORDER_LINE_COLUMNS)
    full = []
    for i, (sales, qty, disc, profit) in enumerate(rows):
        r = [None] * len(ORDER_LINE_COLUMNS)
        r[0] = i
        r[17], r[18], r[19], r[20] = sales, qty, disc, profit
        full.append(tuple(r))
    return spark.createDataFrame(full, schema)


def test_round_ratio_ties_go_to_even(spark):
    cases = [(125, 1000, 0), (1015, 1000, 1), (545, 1000, 1), (-1, 1000, 0), (-25, 10, -2), (-35, 10, -4), (7, 0, None)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n") * 1, F.col("d"))).collect()]
    assert [None if g is None else int(g) for g in got] == [e for _, _, e in cases]


def test_r2_of_exact_halves(spark):
    # Exact halves go to the even neighbour: 0.125 -> 0.12, 1.015 -> 1.02, 0.545 -> 0.54; -0.001 -> 0.0
    df = spark.createDataFrame([(125, 1000), (1015, 1000), (545, 1000), (-1, 1000)], "n long, d long")
    got = [r[0] for r in df.select(r2_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.12, 1.02, 0.54, 0.0]


def _features(spark, **values):
    line = {"sales": D("1"), "qty": 1, "disc": D("0"), "profit": D("0")} | values
    return add_features(_lines(spark, [tuple(line.values())])).first()


def test_halves_of_margin_and_unit_revenue_round_to_even(spark):
    assert _features(spark, sales=D("800"), profit=D("1")).profit_margin_pct == 0.12
    assert _features(spark, sales=D("800"), profit=D("3")).profit_margin_pct == 0.38
    assert _features(spark, sales=D("800"), profit=D("-1")).profit_margin_pct == -0.12
    assert _features(spark, sales=D("0.25"), qty=2).revenue_per_unit == 0.12
    assert _features(spark, sales=D("0.75"), qty=2).revenue_per_unit == 0.38


def test_features_of_returns_empty_lines_and_missing_values(spark):
    returned = _features(spark, sales=D("-64"), qty=3, profit=D("16"))
    assert (returned.profit_margin_pct, returned.revenue_per_unit, returned.is_profitable) == (-25.0, -21.33, True)
    free = _features(spark, sales=D("0"), qty=0, profit=D("-7"))
    assert (free.profit_margin_pct, free.revenue_per_unit, free.is_profitable) == (0.0, 0.0, False)
    unknown = _features(spark, sales=None, qty=None, profit=None)
    assert (unknown.profit_margin_pct, unknown.revenue_per_unit, unknown.is_profitable) == (None, None, False)


def test_discount_band_edges(spark):
    edges = ["-0.001", "0", "0.1", "0.2", "0.3", "1", "1.01", "0.0001"]
    df = _lines(spark, [(D("1"), 1, D(e), D("0")) for e in edges])
    got = [r.discount_band for r in add_features(df).orderBy("row_id").collect()]
    assert got == [None, "No Discount", "0–10%", "10–20%", "20–30%", "30%+", None, "0–10%"]


def test_fast_and_exact_paths_agree(spark):
    import random

    from salescope.functions.numeric import round_ratio_long, unscaled_long

    rnd = random.Random(3)
    rows = []
    for _ in range(3000):
        s = D(rnd.randint(-10**9, 10**9)) / 10000
        p = D(rnd.randint(-10**9, 10**9)) / 10000
        rows.append((s if s != 0 else D("0.0001"), p))
    rows += [(D("8"), D("0.09")), (D("-8"), D("0.09")), (D("3"), D("0.0075")), (D("49999999999.9999"), D("-1.2345"))]
    df = spark.createDataFrame(rows, "s decimal(18,4), p decimal(18,4)")
    exact = round_ratio((F.col("p") * 10000).cast("decimal(38,0)") * F.lit(10000), (F.col("s") * 10000).cast("decimal(38,0)"))
    fast = round_ratio_long(unscaled_long("p") * F.lit(10000), unscaled_long("s"))
    bad = df.where(exact.cast("bigint") != fast).count()
    assert bad == 0
