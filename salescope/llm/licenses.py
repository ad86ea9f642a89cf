"""Find the licence of every file from notices in its text or in a folder above it.

Sentences and lines of a file, and the whole text of files named like a licence, are compared with template
texts by the cosine of their TF-IDF weights: sentences with notices, whole licence files with
the full texts of licences too.  A file without a notice of its own takes the
licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

from math import log
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.common import broadcast_if_small, kept

# Notices as they are usually written above a file or on a page, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0"],
    "AGPL-3.0": [
        "GNU Affero General Public License",  # the title line, which sets its text apart from that of the GPL
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
}
# Full texts, one file for each SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"
# Lines that name the holders; they differ from one copy of a licence to the next.
HOLDER = r"(?im)^.*copyright\s*(\(c\)|©|[0-9]{4}).*$"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)([.-][^/]*)?$"


def notice_templates(spark: SparkSession) -> DataFrame:
    """``NOTICES`` and the full texts of licences as a table of ``license`` and ``text``."""
    notices = [(k, t) for k, texts in NOTICES.items() for t in texts]
    texts = [(f.stem, f.read_text(encoding="utf-8")) for f in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(notices + texts, "license string, text string")


def _terms(text: Column) -> Column:
    """Lower-case words and numbers, as often as they occur; a version such as 2.0 is one of them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _without_holders(text: Column) -> Column:
    return F.regexp_replace(text, HOLDER, "")


def term_weights(files: DataFrame) -> tuple[DataFrame, float]:
    """``term`` and ``idf`` of every word of the files, and the weight of a word that none has."""
    counts = files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").count()
    n = files.count()
    idf = F.log(F.lit(n + 1.0) / (F.col("count") + 1)) + 1
    return kept(counts.select("term", idf.alias("idf"))), log(n + 1) + 1


def template_weights(idf: DataFrame, unseen: float, templates: DataFrame) -> DataFrame:
    """The templates' terms: ``template`` (a number), ``license``, ``full``, ``term``, ``weight`` and the template's ``norm``.

    ``full`` templates, those of several lines, are whole licence texts.
    """
    terms = templates.select(
        F.xxhash64("license", "text").alias("template"),
        "license",
        F.col("text").contains("\n").alias("full"),
        F.explode(_terms(_without_holders(F.col("text")))).alias("term"),
    )
    terms = terms.groupBy(*terms.columns).agg(F.count("*").alias("times"))
    known = idf.join(F.broadcast(terms.select("term").distinct()), "term", "left_semi")
    weight = F.col("times") * F.coalesce("idf", F.lit(unseen))
    weighted = terms.join(F.broadcast(known), "term", "left").withColumn("weight", weight)
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.join(norms, "template").select("template", "license", "full", "term", "weight", "norm")


def _passages(files: DataFrame, telling: list[str]) -> DataFrame:
    """Terms of each sentence that has a telling one, and of the whole text of licence files as line -1."""
    sentences = F.split("text", r"\n|(?<=[.!?])\s+")
    lines = files.select("id", F.posexplode(sentences).alias("line", "passage")).select("id", "line", _terms(F.col("passage")).alias("terms"))
    whole = files.where(F.col("path").rlike(LICENSE_FILE)).select("id", F.lit(-1).alias("line"), _terms(_without_holders(F.col("text"))).alias("terms"))
    # Equal files have the same id and count once.
    return lines.where(F.arrays_overlap("terms", F.array(*map(F.lit, telling)))).union(whole).dropDuplicates(["id", "line"])


def license_scan(files: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """The licence of each file: ``path``, ``license``, ``score`` and ``found_in``.

    ``files`` has ``path`` (parts separated by "/") and ``text``; ``templates`` has ``license``
    and ``text``, and is small; texts of several lines are compared with whole licence files only.
    ``found_in`` is the file itself or the folder whose licence
    file counts; without a licence all three are null.  A text matches a template if their
    cosine is ``least`` or more; the best match counts, on a tie the first name.  Several
    licence files in a folder count as one, by the same rule.  Each row gives one row, equal
    paths included; a null path takes only the file's own licence, and other columns are ignored.
    """
    files = files.select("path", "text", F.xxhash64("path", "text").alias("id"))
    idf, unseen = term_weights(files)
    weights = kept(template_weights(idf, unseen, templates))
    # A match shares more weight with the template than its commonest terms hold together, so
    # it has one of the others; lines without them are passed over.
    by_weight = Window.partitionBy("template").orderBy("weight", "term")
    share = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(by_weight)) / F.col("norm")
    telling = weights.where("not full").withColumn("below", share)
    telling = [r.term for r in telling.where(F.col("below") >= least - 1e-9).select("term").distinct().collect()]
    words = _passages(files, telling).select("id", "line", F.explode("terms").alias("term"))
    words = kept(words.groupBy("id", "line", "term").agg(F.count("*").alias("times")))
    used = kept(idf.join(words.select("term").distinct(), "term", "left_semi"))
    words = words.join(broadcast_if_small(used, F.length("term") + 8), "term").withColumn("own", F.col("times") * F.col("idf"))
    norms = words.groupBy("id", "line").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("own_norm"))
    own = (
        words.join(F.broadcast(weights), "term")
        .where("line = -1 or not full")
        .groupBy("id", "line", "template", "license", "norm")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("shared"))
        .join(norms, ["id", "line"])
        .withColumn("score", F.col("shared") / F.col("own_norm") / F.col("norm"))
        .where(F.col("score") >= least - 1e-9)
        .groupBy("id")
        .agg(_best())
    )
    own = kept(own.select("id", "best.license", (-F.col("best.less")).alias("score")))
    own = broadcast_if_small(own, F.lit(48))
    found = kept(files.select("path", "id").join(own, "id", "left").drop("id"))
    return _inherited(found)


def _best() -> Column:
    return F.min(F.struct((-F.col("score")).alias("less"), "license")).alias("best")


def _inherited(found: DataFrame) -> DataFrame:
    """Give files without a licence that of the nearest folder above them that has one."""
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = (
        found.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(folder.alias("above"))
        .agg(_best())
        .select("above", "best.license", (-F.col("best.less")).alias("score"))
    )
    # Each folder once, with itself and all folders above it.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, 1, n)))
    folders = found.where("license is null and path is not null").select(folder.alias("folder")).distinct()
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("license", "score", "above"), F.length("above")).alias("from"))
    )
    joined = found.withColumn("folder", F.when(F.col("license").isNull(), folder)).join(nearest, "folder", "left")
    return joined.select(
        "path",
        F.coalesce("license", "from.license").alias("license"),
        F.coalesce("score", "from.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("found_in"),
    )
