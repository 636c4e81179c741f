"""Importance resampling against a plain version of its rule, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from shopmarts.llm import resampling
from shopmarts.llm.resampling import feature_codes, resample


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(rows, target, percent, least, buckets):
    bucket = lambda feature: crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, text in rows for f in _features(text, 2)[1])
    t = Counter(bucket(f) for text in target for f in _features(text, 2)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    out, ranked = [], []
    for name, text in rows:
        words, features = _features(text, 2)
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        noise = int(hashlib.sha256(f"7:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))
        out.append((name, len(features), weight, score))
        if len(words) >= least:
            ranked.append((-score, name is None, name or 0))
    drawn = sorted(ranked)[:percent * len(ranked) // 100]
    return Counter(out), [(None if no_id else name, k + 1) for k, (_, no_id, name) in enumerate(drawn)]


def test_equals_plain_version(spark):
    rows = [(k, " ".join(f"{'River' if (k * j) % 7 else 'naïve-ñ'}{(k + j) % 11}, x_{j}" for j in range(k % 40))) for k in range(300)]
    rows += [(k, text) for k, text in rows[30:40]] + [(900, None), (901, ""), (902, " .,;"), (None, "one two " * 30), (None, "one two " * 30)]
    target = ["river3 river4 x 5", None, "", "naïve ñ7"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS rank", "'a' AS score", "1 AS part")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(spark, docs.repartition(5), wanted, percent=30, least_words=20, buckets=100).collect()
    scores, ranks = _expected(rows, target, 30, 20, 100)
    assert Counter((x.doc_id, x.n_features, x.weight, x.score) for x in found) == scores
    assert sorted(((x.doc_id, x["rank"]) for x in found if x["rank"]), key=lambda x: x[1]) == ranks


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    assert resample(spark, docs.where("false"), docs).count() == 0
    found = resample(spark, docs, docs.where("false"), percent=100, least_words=0).collect()
    assert sorted(x["rank"] for x in found) == [1, 2]


def test_runs_cross_the_pieces_of_long_texts(monkeypatch):
    text = " ".join(f"w{k}É" for k in range(500)) + " " + "long" * 50 + "  end"
    for size in (1, 7, 64, 10_000):
        monkeypatch.setattr(resampling, "PIECE_BYTES", size)
        pieces = list(feature_codes(text.encode(), 3))
        assert Counter(int(c) for _, codes in pieces for c in codes) == Counter(
            crc32(f.encode()) for f in _features(text, 3)[1])
        assert sum(n for n, _ in pieces) == 502
