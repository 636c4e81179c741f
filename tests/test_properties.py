"""Property tests: core operators against plain-Python brute force on small
generated tables (odd values included: nulls, repeats, negatives)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopmarts.operators import rules as R
from shopmarts.operators.aggregates import first_by_priority
from shopmarts.operators.cleaning import repair_chronology

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

keys = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
rows = st.lists(st.tuples(keys, values), min_size=0, max_size=25)
parents = st.lists(st.sampled_from(["a", "b", "x", None]), min_size=0, max_size=6)


@SETTINGS
@given(rows=rows, parent=parents)
def test_rule_counts_match_brute_force(spark, rows, parent):
    df = spark.createDataFrame(rows, "k string, v int")
    p = spark.createDataFrame([(x,) for x in parent], "k string")
    rules = [R.completeness("t", "v"), R.validity("t", "v", "v < 0"),
             R.UniqueKeyRule("t", ("k",)), R.ForeignKeyRule("t", "k", "p", "k")]
    got = {r["rule_id"]: (r["total_records"], r["failed_records"], r["status"])
           for r in R.score({"t": df, "p": p}, rules).collect()}
    n = len(rows)
    nulls = sum(1 for _, v in rows if v is None)
    present = [v for _, v in rows if v is not None]
    counts: dict = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    parent_keys = {x for x in parent if x is not None}
    orphans = sum(1 for k, _ in rows if k is None or k not in parent_keys)

    def status(failed):
        return "PASS" if failed == 0 else "FAIL"
    assert got["COMP-t-v"] == (n, nulls, status(nulls))
    neg = sum(1 for v in present if v < 0)
    assert got["DOM-t-v"] == (len(present), neg, status(neg))
    dups = sum(1 for c in counts.values() if c > 1)
    assert got["UNIQ-t"] == (n, dups, status(dups))
    assert got["REF-t-p"] == (n, orphans, status(orphans))


days = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


def _t(d):
    return None if d is None else dt.datetime(2022, 1, d)


@SETTINGS
@given(chains=st.lists(st.tuples(days, days, days, days), min_size=1, max_size=12))
def test_chronology_repair_matches_brute_force(spark, chains):
    cols = ["p", "a", "c", "d"]
    df = spark.createDataFrame([tuple(_t(x) for x in ch) for ch in chains],
                               "p timestamp_ntz, a timestamp_ntz, c timestamp_ntz, d timestamp_ntz")
    got = [tuple(r) for r in repair_chronology(df, cols).collect()]
    expected = []
    for ch in chains:
        raw = [_t(x) for x in ch]
        out = [raw[0]]
        for i in range(1, 4):
            s, prev = raw[i], raw[i - 1]
            if s is None:
                out += [None, None]
            elif prev is not None and s < prev:
                out += [False, None]
            else:
                out += [True, s]
        expected.append(tuple(out))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5),
                               st.sampled_from(["x", "y", "z"])), min_size=1, max_size=30))
def test_first_by_priority_picks_the_smallest_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k string, rank int, v string")
    from pyspark.sql import functions as F
    got = {r["k"]: (r["rank"], r["v"]) for r in
           first_by_priority(df, "k", [F.col("rank"), F.col("v")], ["rank", "v"]).collect()}
    expected: dict = {}
    for k, rank, v in rows:
        expected[k] = min(expected.get(k, (rank, v)), (rank, v))
    assert got == expected


@SETTINGS
@given(counts=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(1, 40)),
                       min_size=1, max_size=6, unique_by=lambda t: t[0]))
def test_expand_copies_makes_exactly_n_numbered_rows(spark, counts):
    from shopmarts.operators.aggregates import expand_copies
    df = spark.createDataFrame(counts, "k string, n long")
    got = sorted((r["k"], r["_copy"]) for r in expand_copies(df, "n", chunk=7).collect())
    assert got == sorted((k, i) for k, n in counts for i in range(1, n + 1))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["p", "q"]),
                               st.integers(1, 9)), min_size=1, max_size=12))
def test_share_of_total_per_group_and_overall(spark, rows):
    from shopmarts.operators.aggregates import share_of_total
    df = spark.createDataFrame(rows, "g string, h string, n long")
    per_group = {(r["g"], r["h"], r["n"], round(r["s"], 12)) for r in
                 share_of_total(df, "n", "s", ["g"], scale=1.0).collect()}
    totals: dict = {}
    for g, _, n in rows:
        totals[g] = totals.get(g, 0) + n
    assert per_group == {(g, h, n, round(n / totals[g], 12)) for g, h, n in rows}
    overall = sum(r["s"] for r in share_of_total(df, "n", "s").collect())
    assert abs(overall - 100.0) < 1e-9
