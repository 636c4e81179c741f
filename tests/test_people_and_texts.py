"""Baskets, people, cities and review words on small made-up exports with hand-checked or brute-force results."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from shopmarts.operators.aggregates import rows_below
from shopmarts.plans.baskets import products_bought_together
from shopmarts.plans.people import customer_rfm_scores, kpi_history_backfill, repeat_purchase_interval
from shopmarts.plans.wording import city_name_mapping, review_word_scores
from tests.builders import day, frame


def test_rows_below_equals_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randrange(-40, 40)) for _ in range(500)]
    found = rows_below(spark.createDataFrame(rows, "g string, v long"), "v", F.floor(F.col("v") / 7), ["g"]).collect()
    assert len(found) == len(set(rows))
    for x in found:
        group = [v for g, v in rows if g == x.g]
        assert (x.n, x.below, x.total) == (group.count(x.v), sum(v < x.v for v in group), len(group))


def test_pairs_of_a_huge_order_are_whole(spark):
    rng = random.Random(6)
    baskets = {"huge": range(60), **{f"o{k}": rng.sample(range(60), rng.randrange(1, 6)) for k in range(40)}}
    items = frame(spark, "order_items", [{"order_id": o, "product_id": f"p{p:02}"} for o, ps in baskets.items() for p in ps] * 2)
    expected: dict[tuple[str, str], int] = {}
    for ps in baskets.values():
        for pair in itertools.combinations(sorted(f"p{p:02}" for p in ps), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for size in (7, 500):
        found = products_bought_together(items, block_products=size).collect()
        assert {(x.product_a, x.product_b): x.orders_together for x in found} == expected and len(found) == len(expected)
        for x in found:
            assert abs(x.lift - x.orders_together * len(baskets) / (x.orders_a * x.orders_b)) < 1e-12


def _shop(spark, bought):
    """Orders of people: (person, order, time)."""
    customers = frame(spark, "customers", [{"customer_id": f"c-{o}", "customer_unique_id": p} for p, o, _ in bought])
    orders = frame(spark, "orders", [
        {"order_id": o, "customer_id": f"c-{o}", "order_purchase_timestamp": t} for _, o, t in bought])
    return customers, orders


def test_intervals_within_and_between_days(spark):
    customers, orders = _shop(spark, [
        ("u1", "a", day(1)), ("u1", "b", day(1, 6)), ("u1", "c", day(1, 6)), ("u1", "d", day(40)),
        ("u2", "e", day(5)), ("u3", "f", day(6)), ("u3", "g", None), ("u4", "h", day(35)), ("u4", "i", day(37))])
    found = [tuple(x) for x in repeat_purchase_interval(customers.union(customers), orders.union(orders)).collect()]
    assert found == [(dt.datetime(2022, 1, 1), 1, 3, 13.0, 0.25), (dt.datetime(2022, 2, 1), 1, 1, 2.0, 2.0)]


def test_scores_of_ties_and_missing_values(spark):
    customers, orders = _shop(spark, [(f"u{k}", f"o{k}", day(1 + k // 5)) for k in range(10)] + [("u9", "again", None), ("none", "x", None)])
    items = frame(spark, "order_items", [{"order_id": "o9", "price": 5.0}, {"order_id": "o9", "price": None}])
    found = {x.customer_unique_id: x for x in customer_rfm_scores(customers, orders, items).collect()}
    assert found.keys() == {f"u{k}" for k in range(10)}
    assert [found[f"u{k}"].recency_score for k in range(10)] == [1] * 5 + [3] * 5
    assert [found[f"u{k}"].frequency_score for k in range(10)] == [1] * 9 + [5]
    assert [float(found[f"u{k}"].total_gmv) for k in range(10)] == [0.0] * 9 + [5.0] and found["u9"].value_score == 5
    assert customer_rfm_scores(customers.where("false"), orders, items).count() == 0


def test_history_fills_empty_months(spark):
    customers, orders = _shop(spark, [("u1", "a", day(10)), ("u1", "b", day(100)), ("u2", "c", day(101)), ("u2", "d", None)])
    items = frame(spark, "order_items", [{"order_id": "b", "price": 2.5}, {"order_id": "b", "price": 2.5}, {"order_id": "d", "price": 9.0}])
    reviews = frame(spark, "order_reviews", [
        {"review_score": 1, "review_creation_date": day(-300)}, {"review_score": 4, "review_creation_date": day(40)},
        {"review_score": 5, "review_creation_date": day(400)}])
    found = [tuple(x)[1:] for x in kpi_history_backfill(orders, customers, items, reviews).collect()]
    assert [x[:4] for x in found] == [(1, 1, 0, 0)] * 3 + [(3, 2, 1, 2)]
    assert [x[4] and float(x[4]) for x in found] == [None, None, None, 5.0]
    assert [x[6] for x in found] == [1.0, 2.5, 2.5, 2.5]
    assert kpi_history_backfill(orders.where("false"), customers, items, reviews).count() == 0


def test_spellings_of_a_city(spark):
    names = ["São  Paulo", "são paulo ", "SAO PAULO", "São Paulo", "São Paulo", "São Paulo"]
    customers = frame(spark, "customers", [{"customer_state": "SP", "customer_city": c} for c in names]
                      + [{"customer_state": "RJ", "customer_city": "sao paulo"}, {"customer_state": "RJ"}])
    found = {(x.state, x.city): (x.standard_city, x.row_count)
             for x in city_name_mapping(customers, frame(spark, "sellers", [{"seller_state": "SP", "seller_city": "SAO PAULO"}])).collect()}
    assert {found["SP", c][0] for c in names} == {"São Paulo"} and found["SP", "SAO PAULO"][1] == 2
    assert found["RJ", "sao paulo"] == ("sao paulo", 1) and found["RJ", None] == (None, 1)


def test_words_of_reviews(spark):
    reviews = frame(spark, "order_reviews", [
        {"review_score": 5, "review_comment_title": "Ótimo!", "review_comment_message": "ótimo,ÓTIMO\n10x bom👍bom"},
        {"review_score": None, "review_comment_message": "Bom"}, {"review_score": 1, "review_comment_title": "не bom"}, {"review_score": 3}])
    found = {x.word: (x.reviews, x.average_review_score) for x in review_word_scores(reviews).collect()}
    assert found == {"ótimo": (1, 5.0), "x": (1, 5.0), "bom": (3, 3.0), "не": (1, 1.0)}
