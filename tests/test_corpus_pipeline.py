"""Every stage of the text pipeline on small made-up documents with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

pytest.importorskip("shopmarts.llm", reason="the text operators are an optional part")
corpus_pipeline = pytest.importorskip("corpus_pipeline")
STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, removed_lines string, digest int"
GOOD = [f"the {w} runs down to a quiet harbour near the {w} bridge every morning" for w in ("river", "road", "track", "lane", "path")]
BAD = [f"WIN {k} CASH!!! CLICK $$$ NOW {k}{k}" for k in range(5)]
PASSAGE = " ".join(f"benchmark{k}" for k in range(20))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    labels = [(k, int(k < 5), 0) for k in range(10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _run(spark, folder, stage, rows):
    docs = spark.createDataFrame([(k, t, "kept", 7) for k, t in rows], SCHEMA)
    out = STAGES[stage](spark, docs, folder)
    if stage != "sequence packing":
        assert out.columns == docs.columns
    return out


def _left(spark, folder, stage, rows):
    found = _run(spark, folder, stage, rows).collect()
    assert all((x.removed_lines, x.digest) == ("kept", 7) for x in found)
    return Counter((x.doc_id, x.text) for x in found)


def test_quality_stage_keeps_good_rows(spark, folder):
    rows = list(enumerate(GOOD + BAD)) + [(None, GOOD[0]), (0, GOOD[0]), (20, GOOD[1]), (None, BAD[0]), (21, BAD[1])]
    assert _left(spark, folder, "quality classifier", rows) == Counter(row for row in rows if row[1] in GOOD)


def test_line_stage_cuts_later_passages(spark, folder):
    rows = [(1, "a\nb\nc"), (2, "x\na\nb\nc"), (3, "a\nb\nc"), (4, None), (5, ""), (5, "")]
    assert _left(spark, folder, "line dedup", rows) == Counter([(1, "a\nb\nc"), (2, "x"), (4, None), (5, ""), (5, "")])


def test_near_duplicate_stage_keeps_one_of_each_group(spark, folder):
    rows = [(3, GOOD[0]), (2, GOOD[0]), (2, GOOD[0]), (None, GOOD[0]), (5, GOOD[1]), (6, None), (7, None)]
    assert _left(spark, folder, "near-duplicate removal", rows) == Counter(row for row in rows if row[0] != 3)


def test_contaminated_rows_go_by_their_own_text(spark, folder):
    rows = [(1, f"so {PASSAGE}"), (1, GOOD[0]), (None, PASSAGE), (None, GOOD[1]), (2, None), (3, "")]
    assert _left(spark, folder, "benchmark decontamination", rows) == Counter(row for row in rows if PASSAGE not in (row[1] or ""))


def test_packing_places_every_row(spark, folder):
    rows = [(1, GOOD[0]), (1, GOOD[0]), (None, GOOD[1]), (2, None), (3, "word " * 5000)]
    found = _run(spark, folder, "sequence packing", rows).collect()
    assert Counter(x.doc_id for x in found if x.piece == 0) == Counter(k for k, _ in rows)


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables(spark, folder, stage):
    assert _run(spark, folder, stage, []).count() == 0
