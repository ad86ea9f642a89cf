"""Classifiers on held-out texts, page extraction, edit fingerprints and token ids. All texts are made up."""

import hashlib
import random
import statistics
import time

import pytest
import sentencepiece

from salescope.llm import edit_prints, html_text, pieces, quality, toxicity


def prose(rng, n, extra=()):
    common = ["the", "of", "and", "to", "in", "with", "river", "stone", "light", "market", "winter", "garden", "letter"]
    words = [rng.choice(common) for _ in range(n)] + list(extra)
    rng.shuffle(words)
    return ". ".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9)) + "."


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    good = [prose(rng, rng.randint(5, 300)) for _ in range(300)]
    bad = [prose(rng, rng.randint(20, 300)).upper().replace(" ", "!! ") for _ in range(300)]
    model = quality.fit([(t, 1) for t in good[:200]] + [(t, 0) for t in bad[:200]], steps=200)
    assert (model.probability(good[200:]) >= 0.5).mean() > 0.95 and (model.probability(bad[200:]) < 0.5).mean() > 0.95
    rows = [(1, None, "a"), (2, "", "a"), (3, "x", "a"), (4, good[0] * 400, "a"), (5, bad[0] * 400, "a")]
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, _score string"), model)
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in got.values()) and got[1] == got[2] and got[4] > 0.5 > got[5]
    assert quality.good_documents(scored.where("doc_id > 3"), model).columns == scored.columns
    assert abs(float(quality.fit([]).probability(["text"])[0]) - 0.5) < 0.5


def test_toxic_sentences_are_located(spark):
    rng = random.Random(2)
    slur = lambda: rng.choice(["blorp", "zazzle", "gronk"])  # stand-ins for insults
    sample = [(prose(rng, 60, [slur()] if i % 3 == 0 else []), int(i % 3 == 0)) for i in range(900)]
    model = toxicity.fit(sample[:600])
    judged = list(model.judge([t for t, _ in sample[600:]], 0.3))
    right = [(p >= 0.3) == bool(y) for (p, _), (_, y) in zip(judged, sample[600:])]
    assert sum(right) / len(right) > 0.97
    rows = [(1, "the river. you Blorp! the stone", 0.0), (2, None, 0.0), (3, "", 0.0), (4, prose(rng, 1500), 0.0)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).collect()
    got = {r.doc_id: r for r in got}
    assert got[1].toxic_sentences == ["you Blorp"] and got[2].score == got[3].score == 0 and got[4].score < 0.3
    assert toxicity.fit([]).weights == {}
    # Length alone does not make a text toxic, and does not hide an insult.
    clean = "The river is long.\n" * 10_000
    (p, blamed), (q, found) = model.judge([clean, clean + "you blorp"], 0.3)
    assert p < 0.01 and blamed == [] and q > 0.3 and found == ["you blorp"]


def test_marks_beyond_ascii_separate_words_and_sentences():
    model = toxicity.ToxicityModel({"blorp": 20.0})
    for text in ("you “Blorp”", "l’blorp’s", "«blorp»", "a—blorp…", "¡blorp", "「blorp」", "\ufeffblorp\u00a0b"):
        assert next(model.judge([text], 0.3))[1] == [text], text
    assert next(model.judge(["ein Fluß。 you blorp！ 石"], 0.3))[1] == ["you blorp"]
    assert next(model.judge(["éblorp blorpß"], 0.3))[1] == []  # other words


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head><body class="nav-open">
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookieNotice">We use cookies on this site, as you see.</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First   bold<br>line.<p>Second &eacute;&#33; with a <a href="x">link</a> in it.</p><p>Ok.</p>
<aside>Read this too, it is long enough to be text.</aside><form><p>Your name</p></form>
<div id="comments"><p>I am a reader and I disagree with all of this text.</p></div></article>
<div class="sidebar"><p>Popular stories that go on for a while.</p></div><footer>&copy; us</footer>"""


def test_main_text(spark):
    want = "Title & more\n\nFirst bold line.\n\nSecond é! with a link in it.\n\nOk."
    long = "<p>" + "word " * 300_000 + "</p>"
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<div><p>Only a plain paragraph of text", "x"), (5, "<<a <b", "x"), (6, long, "x")]
    pages = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    got = {r.page_id: r.text for r in pages.collect()}
    assert got[1] == want and got[2] == got[3] == "" and got[4] == "Only a plain paragraph of text"
    assert len(got[6]) == 5 * 300_000 - 1


def test_class_words_around_the_main_text():
    story = "<p>" + "A story of the river and its stones. " * 9 + "</p>"
    want = " ".join(html_text.main_text(story).split())
    beside = '<div class="sidebar"><p>Popular stories that go on for a while.</p></div>'
    reader = '<div id="comments"><article class="comment"><p>I disagree with all of this text.</p></article></div>'
    for page in (
        f'<html class="no-cookie"><body>{story}{beside}</body></html>',
        f'<main class="content with-sidebar">{story}{beside}</main>',
        f'<article class="post comments-open">{story}</article>{reader}',
        f'<div class="with-sidebar"><div id="nav-top"><article>{story}</article></div>{beside}</div>',
        f'<div class="content with-sidebar">{story}{beside}</div>',
    ):
        assert html_text.main_text(page) == want


def test_headings_and_short_parts_beside_the_long_text_stay():
    story = "<p>" + "A story of the river and its stones. " * 9 + "</p>"
    want = html_text.main_text(story)
    menu = '<div><a href="/a">Rivers</a> <a href="/b">Stones</a></div>'
    for page in (
        f"<body>{menu}<h1>Title</h1><div>{story}</div></body>",
        f"<body><section><h2>Title</h2></section><section>{story}</section></body>",
        f'<article><div class="header-text">Title</div>{story}</article>',
        f'<body><h1>Title</h1><div id="main-banner"><article>{story}</article></div></body>',
    ):
        assert html_text.main_text(page) == f"Title\n\n{want}", page
    two = f"<body><section>{story}</section><section><p>A short end.</p></section></body>"
    assert html_text.main_text(two) == f"{want}\n\nA short end."


@pytest.mark.parametrize("repeated", ["<div>", "<b>", "<i><div><b></i>", "<p><b></div></p>", "<b></p>", "<a><section></b>", '<div class="ad">'])
def test_unclosed_tags_take_no_more_time_each(repeated):
    start = time.perf_counter()
    html_text.main_text(repeated * 100_000 + "The end.")
    assert time.perf_counter() - start < 20


def test_edit_fingerprints_beside_the_next_document(spark, monkeypatch):
    rng = random.Random(4)
    texts = {i * 3: "".join(rng.choice("abcdé fgh𝒳") for _ in range(rng.choice([0, 1, 3, 400, 900]))) for i in range(80)}
    rows = [(i, t or None, "x") for i, t in texts.items()] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string").repartition(6)
    ordered = edit_prints.in_order
    monkeypatch.setattr(edit_prints, "in_order", lambda d: ordered(d, range_characters=3000))
    got = {r.doc_id: r for r in edit_prints.edit_survival(docs).collect()}
    assert set(got) == set(texts)
    ids = sorted(texts)
    for i, j in zip(ids, ids[1:] + ids[:1]):
        a, b, quarter = texts[i], texts[j], len(texts[i]) // 4
        edited = a[: len(a) - quarter] + b[:quarter]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(a)
        assert got[i].fingerprint == edit_prints.fingerprint(a).hex()
        assert got[i].edited_fingerprint == edit_prints.fingerprint(edited).hex()
    long = [r for r in got.values() if r.n_chars > 300]
    assert statistics.mean(r.near_edited for r in long) > 0.6 > 0.4 > statistics.mean(r.near_next for r in long)


def test_edited_copies_are_grouped(spark):
    rng = random.Random(6)
    rows = []
    for i in range(20):
        text = "".join(rng.choice("abcdefgh ") for _ in range(2000))
        rows += [(2 * i, text), (2 * i + 1, text[:1900] + "an edit" + text[1905:])]
    prints = edit_prints.edit_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = {r.doc_id: r.group_id for r in edit_prints.similar_documents(prints).collect()}
    assert groups == {d: d - d % 2 for d, _ in rows}


def test_alike_fingerprints_are_found_among_many_that_share_bits(spark):
    rng = random.Random(7)
    same, rows = rng.getrandbits(128), []
    for i in range(200):
        bits = same << 128 | rng.getrandbits(128)
        edited = bits ^ sum(1 << 4 * digit + rng.randrange(4) for digit in rng.sample(range(32), 25))
        rows += [(2 * i, f"{bits:064x}"), (2 * i + 1, f"{edited:064x}")]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    groups = {r.doc_id: r.group_id for r in edit_prints.similar_documents(prints).collect()}
    assert sum(groups[d] == d - d % 2 for d in groups) >= 398 and len(groups) == 400


def test_ids_equal_the_model_and_decode(spark, monkeypatch):
    texts = ["a  b", " a", "a ", "a  ", "", " ", "  ", "x\n\n y", "<s> x </s>", "  a   b  c   ", "naïve 𝒳 words, words", None]
    texts.append(" ".join(f"w{i % 97}  x{i}" for i in range(5000)))
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pieces.encode_checked(docs, pieces.default_model()).collect():
        assert r.ids == model.encode(texts[r.doc_id] or "") and r.n_ids == len(r.ids) and r.exact
    monkeypatch.setattr(pieces, "PART", 7)
    encoder = pieces.Encoder(pieces._read(pieces.default_model()))
    assert all(encoder.encode(t).tolist() == model.encode(t) for t in [*texts[:-2], texts[-1], "a▁b"])
