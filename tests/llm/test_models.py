"""Trained operators by held-out accuracy, and page extraction, on small made-up texts."""

from __future__ import annotations

import math
import re
import time

import numpy as np

from shopmarts.llm import pii
from shopmarts.llm.language_model import fit_language_model, group_sums, score_texts
from shopmarts.llm.page_text import extract_text, main_text
from shopmarts.llm.pii import find_personal_data, listed, redacted
from shopmarts.llm.quality import fit_quality, score_quality

rng = np.random.default_rng(8)


def _prose(words: list[str], n: int) -> str:
    return " ".join(rng.choice(words, n))


def test_quality_of_unseen_texts(spark):
    good, bad = ["the river", "runs", "down to", "a quiet", "harbour"], ["BUY!!!", "CHEAP###", "WIN$$$"]
    rows = [(k, _prose(good if k % 3 else bad, 30), int(k % 3 > 0)) for k in range(240)] + [(900, None, None), (901, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table.drop("quality"), table.where("doc_id < 120").select("doc_id", "quality"))
    scores = {x.doc.doc_id: x.score for x in score_quality(spark, table, model).collect()}
    assert all((scores[k] >= 0.5) == bool(y) for k, _, y in rows if k < 900)
    assert scores[900] == scores[901] == model.prior
    repeated = fit_quality(table.union(table), table.where("doc_id < 120").select("doc_id", "quality"))
    assert len(repeated.labels) == len(model.labels) == 120
    unlabelled = fit_quality(table, table.where("false").select("doc_id", "quality"))
    assert {x.score for x in score_quality(spark, table, unlabelled).collect()} == {0.5}


def test_group_sums_add_short_and_long_groups():
    keys = np.repeat(np.arange(6), [1, 2, 7, 8, 9, 400])
    rng.shuffle(keys)
    values = rng.integers(-50, 50, (len(keys), 5)).astype(np.float32)
    order = np.argsort(keys, kind="stable")
    first, n = np.searchsorted(keys[order], np.arange(6)), np.bincount(keys)
    expected = [values[keys == k].sum(axis=0) for k in range(6)]
    assert np.array_equal(group_sums(values, order, first, n), expected)


def test_language_model_beats_token_frequencies(spark):
    first, second = [f"a{k}" for k in range(60)], [f"b{k}x" for k in range(60)]
    rows = [(k, _prose(first if k % 2 else second, 800)) for k in range(400)] + [(900, None), (901, "never seen"), (901, "never seen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model, counts = fit_language_model(spark, table.where("doc_id < 300"), most_frequent=50)
    found = score_texts(spark, table, model, counts).collect()
    assert len(found) == len(rows)
    held_out = [x for x in found if 300 <= x.doc_id < 400]
    assert all(x.score > x.base_score for x in held_out)
    seen: dict[str, int] = {}
    for _, text in rows[:300]:
        for word in text.split():
            seen[word] = seen.get(word, 0) + 1
    assert model.tokens == 300 * 801 and model.distinct == len(seen) + 1
    texts = dict(rows)
    for x in held_out[:20]:
        tokens = [seen.get(w, 0) for w in texts[x.doc_id].split()] + [300]
        base = sum(math.log10((c + 0.1) / (model.tokens + 0.1 * (model.distinct + 1))) for c in tokens)
        assert abs(base - x.base_score) < 1e-6 and x.n_tokens == 801 and x.n_known == sum(c > 0 for c in tokens)
    assert {(x.n_tokens, x.n_known) for x in found if x.doc_id >= 900} == {(1, 1), (3, 1)}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this now, it is cheap.</div>
<article><h1>A  headline</h1><p>First &amp; <b>bold</b>
text, long enough to be the article of this page.<p>Short.<aside>Related</aside><p>Last one, it ends here.</article>
<div id="comments"><p>Reader says: a long comment, longer than the article itself, on and on and on.</p></div>
<form>Search</form><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    text = "A headline\n\nFirst & bold text, long enough to be the article of this page.\n\nShort.\n\nLast one, it ends here."
    assert main_text(PAGE) == text
    assert [main_text(x) for x in (None, "", "<nav>Menu</nav>", "plain text", "<p>cut <b")] == ["", "", "", "plain text", "cut <b"]
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y")], "page_id int, html string, text string")
    assert [(x.page.page_id, x.page.text, x.text) for x in extract_text(pages).collect()] == [(1, "x", text), (2, "y", "")]


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    kinds = ["write to ann{k}@mail.example.com now", "from 10.0.{k}.7 at night", "card 4111111111111111 used", "call +1 (555) 555-01{k:02d} today",
             "key = ab{k}4111111111111111cd ok", "nothing here"]
    rows = [(k, kinds[k % 6].format(k=k % 90)) for k in range(300)] + [(900, None), (901, "call 1 (555) 555-0199 today"), (902, ""),
        (903, "write to ann5 (at) mail.example.com now"), (904, "card 4111111111111112 used")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(spark, docs)
    listed_spans = {x.doc_id: (x.a, x.b) for x in found.select("doc_id", listed(found.strict).alias("a"), listed(found.spans).alias("b")).collect()}
    assert len(listed_spans) == len(rows)
    assert listed_spans[0][0] == "email:9:30" and listed_spans[1][0] == "ip:5:13" and listed_spans[2][0] == "card:5:21"
    assert listed_spans[5] == listed_spans[900] == listed_spans[902] == ("", "")
    assert listed_spans[901] == ("", "phone:5:21") and listed_spans[903] == ("", "email:9:35")
    assert listed_spans[904] == ("", "")  # the check digit is wrong
    assert all(set(a.split(",")) <= set(b.split(",")) for a, b in listed_spans.values() if a)
    joined = docs.join(found, "doc_id").where("doc_id = 0").select(redacted(docs.text, found.spans).alias("t"))
    assert joined.first().t == "write to <email> now"


def test_other_numbers_are_no_personal_data(spark):
    # All texts are made up for the test.
    known = ["write to ann{k}@mail.example.com now", "from 10.0.{k}.7 at night", "card 4111111111111111 used",
             "call +1 (555) 555-01{k:02d} today", "key = ab{k}4111111111111111cd ok", "order 20{k:02d}55512{k:02d}77 shipped"]
    others = ["Your order number is 100234567890.", "Tracking id 9400110200881234567890", "Invoice No. 2024-000123456",
              "ISBN 978-3-16-148410-1 in print", "2024-03-01 12:34:56 server started", "at 20240301123456 it ended",
              "card 4111111111111112", "version 10.0.300.7"]
    rows = [(k, known[k % 6].format(k=k % 90)) for k in range(600)] + [(900 + k, text) for k, text in enumerate(others)]
    found = find_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {x.doc_id: (x.strict, x.spans) for x in found.collect()}
    assert [text for k, text in enumerate(others) if spans[900 + k][1]] == []
    assert all(spans[k][0] for k in range(600) if k % 6 < 4)
    assert all(strict == every for strict, every in spans.values())
    assert find_personal_data(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_strict_spans_equal_the_plain_patterns():
    plain = [re.compile(x) for x in (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")]
    for _ in range(5000):
        text = "".join(rng.choice(list("a1@..-+ 9%(4x@"), rng.integers(0, 40)))
        assert pii.strict_spans(text) == sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(plain)
                                                for m in pattern.finditer(text) if pii._valid(kind, m[0]))


def test_personal_data_in_long_unbroken_texts():
    for part in ("a", "1", "1.", "a@", "+1"):
        started = time.process_time()
        pii._examined(part * (1_000_000 // len(part)) + " 1")
        assert time.process_time() - started < 60
    name = "x" * 5000
    assert (0, 0, 5011) in pii.proposals(f"{name} (at) a.org and more")
