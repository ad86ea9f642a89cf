"""Saved dashboard views (slicer selections) applied to order lines.

A view selects values for one or more fields: a line passes when, for every
field the view names, its value is one of the selected ones (OR within a
field, AND across fields).  ``order_year`` compares the four-digit year of
``order_date``; other fields compare the column of that name exactly.

Plan: views are numbered, 64 to a word, and the selections folded into one small
table: for each (field, value), the words whose bits say which views select it.  The
lines are joined once with each field's part of that table; then, word by word, the
masks of all fields are combined with integer operations and the bits left are the
views that the line passes.  Views that do not name a field pass it.  Lines are never
paired with views they do not match, and the plan is the same for any number of views.

Totals per view are taken from lines grouped by their mask first, and only those groups
are repeated for each view (``view_masks`` and ``per_view``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import year_month, year_text
from salescope.functions.numeric import distinct_with_null
from salescope.operators.measures import growth, margin_of
from salescope.operators.ranking import competition_rank
from salescope.session import work_dir

VIEWS_PER_WORD = 64


def field_value(lines: DataFrame, field: str) -> Column | None:
    """The line value a slicer field compares, or None for an unknown field."""
    if field == "order_year":
        return year_text(F.col("order_date"))
    if field in lines.columns:
        return F.col(field).cast("string")
    return None


def _words(masks: DataFrame, *keys: str) -> DataFrame:
    """One array of ``mask`` words for each key, indexed by ``word``, from rows (keys, word, mask, words)."""
    by_word = masks.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("_m"), F.first("words").alias("_n")
    )
    filled = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda w: F.coalesce(F.col("_m")[w], F.lit(0).cast("bigint")))
    return by_word.select(*keys, filled.alias("masks"))


class ViewMasks(NamedTuple):
    """Lines with the views they pass, as bits."""

    lines: DataFrame  # the lines with ``_word``, ``_pass`` and each ``_open_<field>``; those that pass nothing are left out
    ids: DataFrame  # a single value: all view ids in order
    views: int


def view_masks(lines: DataFrame, filters: DataFrame, ignoring: Sequence[str] = ()) -> ViewMasks:
    """Each line once per word of views, with the bits of the views it passes.

    Values are compared as text, exactly.  Selections with a null are ignored; a field that
    the lines do not have passes nothing.  For each field of ``ignoring``, ``_open_<field>`` holds
    the views passed when selections on that field do not count.
    """
    work_dir(lines.sparkSession)
    filters = (
        filters.select(F.col("view_id").cast("bigint").alias("view_id"), "field", "value")
        .where(F.col("view_id").isNotNull() & F.col("field").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )
    number = F.row_number().over(Window.orderBy("view_id")) - 1
    views = filters.select("view_id").distinct().withColumn("_i", number)
    views = views.withColumns(
        {"word": F.floor(F.col("_i") / VIEWS_PER_WORD).cast("int"), "bit": (F.col("_i") % VIEWS_PER_WORD).cast("int")}
    ).withColumn("words", F.max("word").over(Window.partitionBy()) + 1)
    views = views.checkpoint(eager=True)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    chosen = filters.join(views, "view_id").groupBy("field", "value", "word", "words").agg(F.bit_or(bit).alias("mask"))
    chosen = chosen.checkpoint(eager=True)
    fields = [r.field for r in chosen.select("field").distinct().orderBy("field").collect()]
    count = views.count()
    selected = _words(chosen, "field", "value")
    named = _words(chosen.groupBy("field", "word", "words").agg(F.bit_or("mask").alias("mask")), "field")
    # Two single values: all view ids in order, and for each field the views that name it.
    ids = views.agg(F.sort_array(F.collect_list("view_id")).alias("_ids"))
    by_field = named.groupBy().agg(F.sort_array(F.collect_list(F.struct("field", "masks"))).alias("_named"))
    df = lines
    for i, field in enumerate(fields):
        value = field_value(lines, field)
        own = selected.where(F.col("field") == field).select(F.col("value").alias(f"_value{i}"), F.col("masks").alias(f"_masks{i}"))
        key = F.lit(None).cast("string") if value is None else value
        df = df.withColumn(f"_key{i}", key).join(own, F.col(f"_key{i}") == F.col(f"_value{i}"), "left")
    words = -(-count // VIEWS_PER_WORD)
    df = df.withColumn("_word", F.explode(F.sequence(F.lit(0), F.lit(words - 1)))) if words > 1 else df.withColumn("_word", F.lit(0))
    passes = F.lit(-1 if fields else 0).cast("bigint")
    is_open = dict.fromkeys(ignoring, passes)
    for i, field in enumerate(fields):
        named_by = F.get(by_field.scalar()[i]["masks"], F.col("_word"))
        mine = F.coalesce(F.get(f"_masks{i}", F.col("_word")), F.lit(0).cast("bigint"))
        one = mine.bitwiseOR(F.bitwise_not(named_by))
        passes = passes.bitwiseAND(one)
        is_open = {other: mask if other == field else mask.bitwiseAND(one) for other, mask in is_open.items()}
    opened = {f"_open_{field}": mask for field, mask in is_open.items()}
    df = df.select(*lines.columns, "_word", passes.alias("_pass"), *[mask.alias(name) for name, mask in opened.items()])
    df = df.where(" or ".join(f"{name} <> 0" for name in ["_pass", *opened]))
    return ViewMasks(df, ids, count)


def per_view(groups: DataFrame, masks: ViewMasks, mask: str = "_pass") -> DataFrame:
    """Each row once per view whose bit is set in ``mask``: ``view_id`` and ``_bit``, then the row's columns."""
    last = min(VIEWS_PER_WORD, masks.views)
    bits = [F.when(F.shiftright(mask, b).bitwiseAND(F.lit(1)) == 1, F.lit(b)) for b in range(last)]
    df = groups.withColumn("_bit", F.explode(F.array_compact(F.array(*bits).cast("array<int>"))))
    view = F.get(masks.ids.scalar(), F.col("_word") * VIEWS_PER_WORD + F.col("_bit"))
    # The last word's spare bits belong to no view.
    return df.select(view.alias("view_id"), "_bit", *groups.columns).where("view_id is not null")


def apply_slicers(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """One row per (view, passing line): ``view_id`` followed by the line's columns."""
    masks = view_masks(lines, filters)
    return per_view(masks.lines, masks).select("view_id", *lines.columns)


def sliced_revenue_trend(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Monthly revenue of each view's passing lines (NULL date forms its own month)."""
    masks = view_masks(lines, filters)
    months = masks.lines.groupBy("_word", "_pass", year_month(F.col("order_date")).alias("order_yearmonth"))
    sums = per_view(months.agg(F.sum("sales").alias("_s")), masks)
    return sums.groupBy("view_id", "order_yearmonth").agg(F.sum("_s").cast("double").alias("revenue"))


def sliced_kpi_cards(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Revenue, profit, weighted margin and distinct orders per view.

    A view counts an order when any of its lines passes, so the masks of an order's lines are
    combined and orders are counted by mask; no order is repeated for each view.
    """
    masks = view_masks(lines, filters)
    parts = masks.lines.groupBy("_word", "order_id", "_pass").agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p"))
    sums = parts.groupBy("_word", "_pass").agg(F.sum("_s").alias("_s"), F.sum("_p").alias("_p"))
    orders = parts.groupBy("_word", "order_id").agg(F.bit_or("_pass").alias("_pass"))
    orders = orders.groupBy("_word", "_pass").agg(F.count("*").alias("_n"))
    groups = per_view(sums.unionByName(orders, allowMissingColumns=True), masks)
    return groups.groupBy("view_id").agg(
        F.sum("_s").cast("double").alias("revenue"),
        F.sum("_p").cast("double").alias("profit"),
        margin_of(F.sum("_p"), F.sum("_s")).alias("margin"),
        F.sum("_n").cast("bigint").alias("orders"),
    )


def sliced_growth(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Revenue and profit of each view against the year before the latest one among its lines.

    The prior year's lines must pass the view's selections on every field but ``order_year``,
    so a view of a single year is still compared with the year before it.
    """
    return growth_by_view(view_masks(lines, filters, ignoring=["order_year"]))


def growth_by_view(masks: ViewMasks) -> DataFrame:
    """``sliced_growth`` of lines whose masks look past the years."""
    groups = masks.lines.groupBy("_word", "_pass", "_open_order_year", F.year("order_date").alias("_y"))
    groups = per_view(groups.agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p")), masks, "_open_order_year")
    chosen = F.call_function("shiftright", F.col("_pass"), F.col("_bit")).bitwiseAND(F.lit(1)) == 1
    years = groups.groupBy("view_id", "_y").agg(
        F.sum("_s").alias("_open_s"),
        F.sum("_p").alias("_open_p"),
        F.sum(F.when(chosen, F.col("_s"))).alias("_s"),
        F.sum(F.when(chosen, F.col("_p"))).alias("_p"),
        F.bool_or(chosen).alias("_chosen"),
    )
    latest = F.max(F.when(F.col("_chosen"), F.col("_y"))).over(Window.partitionBy("view_id"))
    prior = F.col("_y") == F.col("latest_year") - 1
    out = years.withColumn("latest_year", latest).groupBy("view_id").agg(
        F.max("latest_year").alias("latest_year"),
        F.sum("_s").cast("double").alias("revenue"),
        F.sum("_p").cast("double").alias("profit"),
        F.sum(F.when(prior, F.col("_open_s"))).cast("double").alias("prior_revenue"),
        F.sum(F.when(prior, F.col("_open_p"))).cast("double").alias("prior_profit"),
        F.bool_or("_chosen").alias("_any"),
    )
    revenue, profit = F.coalesce("revenue", F.lit(0.0)), F.coalesce("profit", F.lit(0.0))
    return out.where("_any").drop("_any").withColumns(
        {
            "revenue_yoy": growth(revenue, F.col("prior_revenue")),
            "profit_yoy": growth(profit, F.col("prior_profit")),
        }
    )


def sliced_product_ranks(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Products of each view ranked by revenue and by loss among all product names.

    Names without a passing line count as 0: they rank before negative revenues and before
    profits.  They are counted, not listed.
    """
    return product_ranks_by_view(view_masks(lines, filters), lines)


def product_ranks_by_view(masks: ViewMasks, lines: DataFrame) -> DataFrame:
    """``sliced_product_ranks`` of lines with masks; ``lines`` has all product names."""
    groups = masks.lines.groupBy("_word", "_pass", "product_name")
    groups = per_view(groups.agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p")), masks)
    members = groups.groupBy("view_id", "product_name").agg(F.sum("_s").alias("_s"), F.sum("_p").alias("_p"))
    members = members.withColumns({"_s0": F.coalesce("_s", F.lit(0)), "_p0": F.coalesce("_p", F.lit(0))}).checkpoint()
    names = lines.agg(distinct_with_null("product_name").alias("_n")).scalar()
    unsold = members.groupBy("view_id").agg(F.count("*").alias("_sold")).withColumn("_unsold", names - F.col("_sold"))
    ranked = competition_rank(members, "_s0", ascending=False, rank_col="_by_sales", by=["view_id"])
    ranked = competition_rank(ranked, "_p0", ascending=True, rank_col="_by_profit", by=["view_id"]).join(unsold, "view_id")
    return ranked.select(
        "view_id",
        "product_name",
        F.col("_s").cast("double").alias("revenue"),
        F.col("_p").cast("double").alias("profit"),
        (F.col("_by_sales") + F.when(F.col("_s0") < 0, F.col("_unsold")).otherwise(0)).cast("int").alias("rank_by_sales"),
        (F.col("_by_profit") + F.when(F.col("_p0") > 0, F.col("_unsold")).otherwise(0)).cast("int").alias("rank_by_profit"),
    )
