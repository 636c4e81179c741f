"""Text operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmarts.llm.components import connected_components
from shopmarts.llm.contamination import contaminated_documents
from shopmarts.llm.exact import exact_duplicates
from shopmarts.llm.lines import remove_repeated_lines
from shopmarts.llm.near import near_duplicates, sketches
from shopmarts.llm.packing import best_fit, lower_bound, pack, token_pieces
from shopmarts.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from shopmarts.llm.tokens import tokenizer_path
from shopmarts.llm.wordhash import mix

rng = np.random.default_rng(5)
WORDS = [f"w{k}" for k in range(400)]


def _prose(n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


def _edited(text: str, changes: int) -> str:
    words = text.split(" ")
    for k in rng.integers(0, len(words), changes):
        words[k] = "edited" + str(rng.integers(1e6))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made up for the test: families of copies, short, empty, null, long and repeated rows."""
    family = _prose(120)
    rows = [_edited(family, k % 9) for k in range(40)] + [_prose(n) for n in range(1, 40)]
    rows += ["", None, "  \n\t", "Same  text", "same text", "SAME TEXT\n", "é É é", _prose(20_000), family, family]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame([(k, t, "x", k) for k, t in texts], "doc_id long, text string, digest string, row long")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, digest string, row long")


def test_exact_duplicates(spark, docs, texts, none):
    groups = defaultdict(list)
    for k, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), k))
    expected = {k: (min(g)[1], len(g), k == min(g)[1], hashlib.sha256(c.encode()).hexdigest())
                for c, g in groups.items() for _, k in g}
    assert {x.doc_id: tuple(x)[1:] for x in exact_duplicates(spark, docs).collect()} == expected
    # A digest on which different texts collide changes nothing.
    weak = exact_duplicates(spark, docs, digest=lambda content: F.length(content) % 3)
    assert {x.doc_id: tuple(x)[1:] for x in weak.collect()} == expected
    assert exact_duplicates(spark, none).count() == 0


def _components(texts, words: int) -> dict[int, int]:
    sets = {}
    for k, text in texts:
        w = (text or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if x == high else x for k, x in label.items()}
    return label


@pytest.mark.parametrize("block", [1_000_000, 500])
def test_near_duplicates_lose_no_link(spark, docs, texts, block):
    found = near_duplicates(spark, docs, words=4, block_shingles=block).collect()
    assert {x.doc_id: x.component_id for x in found} == _components(texts, 4)
    assert all(x.kept == (x.doc_id == x.component_id) for x in found)


def test_sketches_are_filled_and_estimate_similarity():
    a = mix(np.arange(1, 1001, dtype=np.uint64))
    b = mix(np.arange(201, 1201, dtype=np.uint64))
    rows = sketches(np.concatenate((a, b, a[:1])), np.array([0, 1000, 2000, 2001]), 2000)
    assert (rows < np.uint64(2**63)).all()
    assert abs((rows[0] == rows[1]).mean() - 800 / 1200) < 0.05


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 50), (7, 7), (None, 3)], "a long, b long")
    assert {tuple(x) for x in connected_components(spark, links).collect()} == {(k, 1) for k in range(2, 31)} | {(50, 40)}


def test_repeated_lines(spark, none):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\n c \nd"), (4, None), (5, "a\nb"), (6, "q\nq\nq\nq"), (7, "x\n\nb\nc\n\nd"), (8, "")]
    docs = spark.createDataFrame([(k, t, "z") for k, t in rows], "doc_id long, text string, covered string")
    found = {x.doc_id: (x.text, x.n) for x in remove_repeated_lines(spark, docs, count_as="n").collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("", 3), 4: (None, 0), 5: ("a\nb", 0), 6: ("q", 3), 7: ("", 6), 8: ("", 0)}
    assert remove_repeated_lines(spark, none).count() == 0


def test_repeated_passages_in_one_or_two_lines(spark):
    one = " ".join(f"The {w} of this passage stands here again." for w in WORDS[:7])  # 56 words
    long = " ".join(WORDS[100:160])  # 60 words without a sentence end
    two = " ".join(WORDS[200:226]) + "\n" + " ".join(WORDS[230:255])  # 51 words
    own = "This sentence is  only in this text. "
    names = " ".join(WORDS[300:330]) + " by J. R. R. {} and others"
    rows = [(1, f"{one}\n{long}\n{two}"), (2, f"a\n{one}\nb"), (3, f"{long}\nb"), (4, two), (5, f"a\n{own}{one} And so it goes on.\n\nb  c"),
            (6, names.format("Ott")), (7, names.format("Ode").replace("w3", "v3"))]
    found = remove_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), count_as="n").collect()
    assert {x.doc_id: (x.text, x.n) for x in found} == {
        1: (rows[0][1], 0), 2: ("a\nb", 1), 3: ("b", 1), 4: ("", 2), 5: (f"a\n{own}And so it goes on.\n\nb  c", 1),
        6: (rows[5][1], 0), 7: (rows[6][1], 0)}


def test_contamination(spark):
    def split(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))

    passage = _prose(40)
    rows = [(1, f"{_prose(30)} {passage} {_prose(9)}"), (2, None), (3, ""), (4, "x ÉTÉ y été"), (5, "one two three four"),
            (6, passage[:60]), (7, "... B"), (8, passage.upper()), (8, passage.upper())]
    items = [(10, "b"), (11, "c a"), (12, "été"), (13, None), (14, "one two  THREE"), (15, passage), (16, "..")]
    found = contaminated_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id int, text string")).collect()
    expected = []
    for k, text in rows:
        words, hit, held = split(text), set(), set()
        for item, other in items:
            window = split(other)
            n = min(13, len(window))
            for i in range(len(window) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == window[i:i + n]:
                        hit |= set(range(at, at + n))
                        held.add(str(item))
        expected.append((k, len(words), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(words)))
    assert sorted((x.doc_id, x.n_words, x.n_hit, x.item_ids, x.contaminated) for x in found) == sorted(expected)


def test_variable_length_code_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 9], "<u4")
    for n in range(len(values) + 1):
        control, data = encode_ranks(values[:n])
        assert (decode_ranks(control, data, n) == values[:n]).all()


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in texts}


def test_token_files_hold_every_text(spark, docs, ids, none, tmp_path):
    write_token_files(spark, docs, str(tmp_path / "files"), tokenizer_path(), end_id=2)
    before = 0
    for row in read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (before, [*ids[row.doc_id], 2])
        before += row.n_tokens
    write_token_files(spark, none, str(tmp_path / "none"), tokenizer_path(), end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece(spark, docs, ids, none):
    pieces = token_pieces(docs, tokenizer_path(), end_id=1, capacity=256)
    sequences, lengths = defaultdict(list), Counter()
    for x in pack(spark, pieces, 256, group_pieces=40).collect():
        part = np.array([*ids[x.doc_id], 1], "<u4")[x.start:x.start + x.length]
        assert len(part) == x.length and zlib.crc32(part.tobytes()) == x.ids_crc32
        sequences[x.sequence_id].append((x.offset, x.length))
        lengths[x.doc_id] += x.length
    assert lengths == {k: len(v) + 1 for k, v in ids.items()}
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= sum(lengths.values()) / 256 * 1.05 + 2
    assert pack(spark, token_pieces(none, tokenizer_path(), 1, 256), 256).count() == 0


def test_bounds_never_exceed_a_packing():
    for _ in range(200):
        sizes = np.sort(rng.integers(1, 101, rng.integers(1, 60)))[::-1]
        used = best_fit(sizes, 100)
        assert np.bincount(used, sizes).max() <= 100
        assert lower_bound(sizes, 100) <= used.max() + 1
    assert lower_bound(np.full(10, 51), 100) == 10


def test_repeated_lines_equal_brute_force(spark):
    lines = [" ".join(rng.choice(WORDS[:9], rng.integers(0, 3))) for _ in range(14)]
    rows = [(int(k) if k % 9 else None, "\n".join(rng.choice(lines, rng.integers(0, 14)))) for k in rng.permutation(300)]
    seen: dict[tuple, tuple] = {}
    windows = []
    for k, text in rows:
        solid = [(at, line.strip()) for at, line in enumerate(text.split("\n")) if line.strip()]
        for i in range(len(solid) - 2):
            place = (k is not None, k or 0, text if k is None else "", solid[i][0])
            key = tuple(line for _, line in solid[i:i + 3])
            windows.append((key, place, (k, text), range(solid[i][0], solid[i + 2][0] + 1)))
            if k is not None:
                seen[key] = min(seen.get(key, place), place)
    unnamed = {key for key, place, _, _ in windows if not place[0]}
    cut: dict[tuple, set[int]] = {}
    for key, place, row, covered in windows:
        if place[0] and (key in unnamed or place != seen[key]):
            cut.setdefault(row, set()).update(covered)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {(x.doc_id, x.text) for x in remove_repeated_lines(spark, docs).collect() if x.doc_id is not None}
    assert found == {(k, "\n".join(line for at, line in enumerate(text.split("\n")) if at not in cut.get((k, text), ())))
                     for k, text in rows if k is not None}
