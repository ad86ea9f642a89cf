"""Judge web addresses by allow and block rules for hosts and paths.

A rule such as ``example.org/es/`` covers its host with all subdomains, as far as the path
starts with the rule's.  Each address is expanded into the expressions that such a rule could
have: every suffix of its host that begins at a label, with every beginning of its path that
is as long as some rule's.  Expressions meet rules in an equi-join on the first digits of
their SHA-256; the full digests then confirm a hit, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.common import broadcast_if_small, free_name, kept

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PREFIX_DIGITS = 8

# Without a broadcast, copies of each rule over which the addresses that ask for it are spread.
SPREAD = 16

RULES = "verdict string, host string, path string"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address: both empty without ``://``; A-Z of the host in lower case.

    A user name or port stays part of the host; ``?`` and ``#`` end the path.
    """
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from pairs of verdict (allow or block) and text, such as ``("block", "example.org/es/")``."""
    parts = [(verdict, text.partition("/")) for verdict, text in rules]
    return spark.createDataFrame([(v, host, slash + path) for v, (host, slash, path) in parts], RULES)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``, by its ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``; rows with a null or an empty host are
    ignored.  Of the rules that fit, the longest text of host and path wins, then the longer
    host, then ``block``.  Where none fits, ``rule`` is null and the verdict is ``default``.
    Equal addresses are judged once, so repeated rows and a very common address cost no more.
    Columns of ``pages`` named like a result are replaced; all others stay, whatever their names.
    """
    results = {"host", "path", "rule", "verdict"}
    others = [c for c in pages.columns if c.lower() not in results]
    host, path = url_parts(F.col("url"))
    judged = pages.select(*others, host.alias("host"), path.alias("path"))
    found = best_rules(judged.select("host", "path"), rules)
    hit = free_name(judged, "_hit")
    found = found.select(F.col("host").alias(f"{hit}_h"), F.col("path").alias(f"{hit}_p"), F.col("best").alias(hit))
    same = (F.col("host") == F.col(f"{hit}_h")) & (F.col("path") == F.col(f"{hit}_p"))
    return judged.join(found, same, "left").select(
        *[F.col(f"`{c}`") for c in others],
        "host",
        "path",
        F.col(hit)["rule"].alias("rule"),
        F.coalesce(F.col(hit)["verdict"], F.lit(default)).alias("verdict"),
    )


def best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct ``host`` and ``path`` that any rule fits, as ``best``."""
    rules = rules.where("verdict is not null and host <> '' and path is not null").distinct()
    text = F.concat("host", "path")
    digest = F.sha2(text, 256)
    # The largest of these structs is the rule that wins.
    rank = F.struct(
        F.length(text).alias("length"), F.length("host").alias("host_length"), "verdict", text.alias("rule")
    )
    rules = kept(rules.select(digest.alias("_rule_digest"), _short(digest).alias("_short"), rank.alias("_rule")))
    # Different lengths of rule paths: a few numbers, however many rules there are.
    lengths = rules.select((F.col("_rule.length") - F.col("_rule.host_length")).alias("n")).distinct().orderBy("n")
    path_lengths = F.array(*[F.lit(r.n) for r in lengths.collect()]).cast("array<int>")

    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(
        F.filter(path_lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    asked = (
        urls.distinct()
        .where("host <> ''")
        .select("host", "path", F.explode(starts).alias("_start"), names.alias("_names"))
        .select("host", "path", "_start", F.explode("_names").alias("_name"))
        .select("host", "path", F.sha2(F.concat("_name", "_start"), 256).alias("_digest"))
        .withColumn("_short", _short(F.col("_digest")))
    )
    small = broadcast_if_small(rules, F.octet_length("_rule.rule") + 100)
    if small is rules:
        place = F.pmod(F.xxhash64("host", "path"), F.lit(SPREAD)).cast("int")
        asked = asked.withColumn("_place", place)
        small = rules.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    hits = asked.join(small, [c for c in ("_short", "_place") if c in asked.columns])
    hits = hits.where(F.col("_digest") == F.col("_rule_digest"))
    return hits.groupBy("host", "path").agg(F.max("_rule").alias("best"))


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, PREFIX_DIGITS)
