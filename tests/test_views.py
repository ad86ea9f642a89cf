"""Measures that look past a selection, under views of one region, category or year. All rows are made up."""

import datetime
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from salescope.operators import slicers, views
from salescope.operators.reports import with_margin

FIELDS = ["region", "category", "order_year", "segment"]
SCHEMA = (
    "order_id string, order_date date, ship_date date, ship_mode string, country string, region string, segment string, "
    "category string, sub_category string, sales decimal(18,4), quantity bigint, discount decimal(9,4), profit decimal(18,4)"
)
VIEWS = {
    1: {"region": ["East"]},
    2: {"category": ["Chairs"]},
    3: {"order_year": ["2013"]},
    4: {"region": ["East", "West"], "order_year": ["2012", "2014"]},
    5: {"segment": ["Home"], "category": ["Desks"], "order_year": ["2011"]},
    6: {"region": ["Atlantis"]},
    7: {"order_year": ["2020"], "region": ["West"]},
    8: {"segment": ["Home", "Trade"]},
}


def _rows():
    rng = random.Random(11)
    for i in range(400):
        day = datetime.date(rng.randint(2011, 2014), rng.randint(1, 12), rng.randint(1, 28))
        money = [Decimal(rng.randint(-50, 400)) / 4, Decimal(rng.randint(-100, 100)) / 4]
        yield {
            "order_id": rng.choice([None, *[f"o{n}" for n in range(150)]]),
            "order_date": day if i % 19 else None,
            "ship_date": day + datetime.timedelta(rng.randint(0, 6)),
            "ship_mode": rng.choice(["Slow", "Fast", None]),
            "country": rng.choice(["A", "B"]),
            "region": rng.choice(["East", "West", "North", "South", None]),
            "segment": rng.choice(["Home", "Trade", "Office"]),
            "category": rng.choice(["Chairs", "Desks", "Lamps", None]),
            "sub_category": rng.choice("abc"),
            "sales": None if i % 23 == 0 else money[0],
            "quantity": rng.randint(0, 5),
            "discount": Decimal(rng.randint(0, 8)) / 10,
            "profit": money[1],
        }


ROWS = list(_rows())
# No lines of one region in the year before the latest, and a region that exists in one category only.
ROWS = [r for r in ROWS if not (r["region"] == "West" and r["order_date"] and r["order_date"].year == 2013)]
ROWS = [r for r in ROWS if r["region"] != "North" or r["category"] == "Chairs"]


def _year(row):
    return row["order_date"] and row["order_date"].year


def _passing(view, ignoring=None):
    def passes(row):
        values = row | {"order_year": _year(row)}
        return all(str(values[f]) in chosen and values[f] is not None for f, chosen in VIEWS[view].items() if f != ignoring)

    return [r for r in ROWS if passes(r)]


def _sum(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values) if values else None


def _margin(rows):
    sales, profit = _sum(rows, "sales"), _sum(rows, "profit")
    return Fraction(profit) / Fraction(sales) if sales and profit is not None else Fraction(0)


def _groups(rows, key):
    found = {}
    for r in rows:
        found.setdefault(key(r), []).append(r)
    return found


def _growth(now, before):
    return None if not before else (float(now or 0) - float(before)) / float(before)


@pytest.fixture(scope="module")
def bundle(spark):
    lines = with_margin(spark.createDataFrame([tuple(r.values()) for r in ROWS], SCHEMA).repartition(4))
    picks = [(v, f, x) for v, by in VIEWS.items() for f, chosen in by.items() for x in chosen]
    filters = spark.createDataFrame(picks, "view_id bigint, field string, value string")
    masks = slicers.view_masks(lines, filters, ignoring=views.IGNORED)
    masks = masks._replace(lines=masks.lines.checkpoint())
    return views.bundle(masks, F.lit(max(filter(None, map(_year, ROWS)))))


def _rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_regions_are_flagged_against_all_regions(bundle):
    want = []
    for view in VIEWS:
        limit = _margin(_passing(view, "region"))
        regions = {k: _margin(rows) for k, rows in _groups(_passing(view), lambda r: r["region"]).items()}
        for region, margin in regions.items():
            flag = "Underperformer" if margin < limit else "On Target"
            want.append((view, region, float(margin), flag, 1 + sum(m > margin for m in regions.values())))
    assert_same_rows(_rows_of(bundle["region_margin_ranking"]), want)


def test_cards_name_the_best_of_all_members(bundle):
    want = []
    for view in VIEWS:
        margins = {k: _margin(rows) for k, rows in _groups(_passing(view, "region"), lambda r: r["region"]).items() if k}
        profits = {k: _sum(rows, "profit") or 0 for k, rows in _groups(_passing(view, "category"), lambda r: r["category"]).items() if k}
        revenue = {k: _sum(rows, "sales") for k, rows in _groups(_passing(view, "order_year"), _year).items() if k}
        growth = {k: _growth(s, revenue.get(k - 1)) for k, s in revenue.items() if s is not None}
        growth = {k: g for k, g in growth.items() if g is not None}
        for card, members, best in [
            ("Top Region by Margin", margins, max),
            ("Margin Risk Region", margins, min),
            ("Top Category by Profit", profits, max),
            ("Strongest YoY Growth", growth, max),
        ]:
            if members:
                value = best(members.values())
                want.append((view, card, "".join(sorted(str(k) for k, v in members.items() if v == value)), float(value)))
    assert_same_rows(_rows_of(bundle["headline_cards"]), want)
    names = {(w[0], w[1]): w[2] for w in want}
    assert {names[1, "Top Region by Margin"], names[1, "Margin Risk Region"]} != {"East"}
    assert (3, "Strongest YoY Growth") in names


def test_growth_of_a_selected_year_reads_the_year_before(bundle):
    want = []
    for view in VIEWS:
        revenue = {k: _sum(rows, "sales") for k, rows in _groups(_passing(view, "order_year"), _year).items()}
        for year, rows in _groups(_passing(view), _year).items():
            if year:
                want.append((view, year, float(_sum(rows, "sales")), _growth(revenue[year], revenue.get(year - 1))))
    assert_same_rows(_rows_of(bundle["annual_revenue_growth"]), want)
    assert [w[3] for w in want if w[0] == 3] != [None]


def test_card_growth_compares_the_latest_year_of_all_data(bundle):
    want = []
    measures = {
        "Revenue": lambda rows: _sum(rows, "sales"),
        "Profit": lambda rows: _sum(rows, "profit"),
        "Margin": lambda rows: _margin(rows) if rows else None,
        "Orders": lambda rows: len({r["order_id"] for r in rows}) or None,
    }
    for view in VIEWS:
        years = _groups(_passing(view, "order_year"), _year)
        for kpi, measure in measures.items():
            if years:
                value = measure(_passing(view)) if _passing(view) or kpi != "Margin" else 0
                growth = _growth(measure(years.get(2014, [])), measure(years.get(2013, [])))
                want.append((view, kpi, None if value is None else float(value), growth))
    assert_same_rows(_rows_of(bundle["kpi_cards"]), want)
    assert any(w[3] is not None for w in want if w[0] == 4)


def test_orders_count_once_for_each_view_and_member(bundle):
    orders, modes = [], []
    for view in VIEWS:
        mine = _passing(view)
        for region, rows in _groups(mine, lambda r: r["region"]).items():
            orders.append((view, region, len({r["order_id"] for r in rows})))
        for mode, rows in _groups(mine, lambda r: r["ship_mode"]).items():
            n = len({r["order_id"] for r in rows})
            modes.append((view, mode, n, n / len({r["order_id"] for r in mine})))
    assert_same_rows(_rows_of(bundle["region_performance"].select("view_id", "region", "orders")), orders)
    assert_same_rows(_rows_of(bundle["shipping_analysis"].drop("avg_shipping_days")), modes)


def test_datasets_under_views_read_sums_in_place_of_lines(spark, tmp_path):
    lines = with_margin(spark.createDataFrame(ROWS, SCHEMA))
    filters = spark.createDataFrame([(1, "region", "East"), (2, "order_year", "2013")], "view_id bigint, field string, value string")
    masks = slicers.view_masks(lines, filters, ignoring=views.IGNORED)
    masks.lines.write.parquet(str(tmp_path / "lines"))
    stored = masks._replace(lines=spark.read.parquet(str(tmp_path / "lines")))
    assert stored.lines.inputFiles()
    read_lines = [name for name, df in views.bundle(stored, F.lit(2014)).items() if df.inputFiles()]
    assert read_lines == []
