"""Streaming jobs: restarts, arrival order and far-apart repeats give the batch answers."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.operators import rules as R
from shopmarts.plans import catalog as Q
from shopmarts.sources.schemas import DEFAULT_FILES
from shopmarts.streaming import ingest as SI
from shopmarts.streaming import monthly as SM
from shopmarts.streaming import quality as SQ
from shopmarts.streaming import referential as SR
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SRC = data_dir("sf0.01")


def _split(df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` files, optionally sorted so related rows land far apart."""
    out = df.repartitionByRange(parts, order_col) if order_col is not None else df.repartition(parts)
    out.write.mode("errorifexists").parquet(folder)


def _files(folder):
    import glob
    return sorted(glob.glob(f"{folder}/*.parquet"))


def test_ingest_survives_restart_without_loss_or_duplicates(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    orders = spark.read.parquet(f"{SRC}/shop_orders.parquet")
    _split(orders, f"{work}/all", 6)
    files = _files(f"{work}/all")
    import shutil
    incoming = f"{work}/incoming"
    shutil.os.makedirs(incoming)
    for f in files[:2]:
        shutil.copy(f, incoming)
    table, ck = f"{work}/staging", f"{work}/ck"
    first = SI.ingest_orders_until_caught_up(spark, incoming, table, ck, max_files_per_trigger=1)
    assert first.count() == sum(spark.read.parquet(f).count() for f in files[:2])
    for f in files[2:]:
        shutil.copy(f, incoming)
    # restart with the same checkpoint: only new files are read
    SI.ingest_orders_until_caught_up(spark, incoming, table, ck, max_files_per_trigger=2)
    # a third run with nothing new adds nothing
    final = SI.ingest_orders_until_caught_up(spark, incoming, table, ck)
    assert sorted(spark_rows(final)) == sorted(spark_rows(orders))


def test_monthly_sales_stream_matches_batch_whatever_arrival_order(spark):
    work = tempfile.mkdtemp(prefix="monthly-")
    orders = spark.read.parquet(f"{SRC}/shop_orders.parquet")
    items = spark.read.parquet(f"{SRC}/order_items.parquet")
    # items sorted descending by order id, orders ascending: many items arrive long before their order
    _split(orders, f"{work}/orders", 5, F.col("order_id"))
    _split(items, f"{work}/items", 5, F.col("order_id").desc())
    got = SM.streaming_monthly_sales(spark, f"{work}/orders", f"{work}/items", f"{work}/state",
                                     max_files_per_trigger=1)
    expected = jobs.monthly_sales(spark, SRC)
    assert_same_rows(got, spark_rows(expected))


def test_order_quality_stream_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="quality-")
    _split(spark.read.parquet(f"{SRC}/shop_orders.parquet"), f"{work}/orders", 4)
    got = SQ.streaming_order_quality(spark, f"{work}/orders", f"{work}/state", max_files_per_trigger=1)
    batch = jobs.dq_completeness(spark, SRC).filter("table_name = 'orders'").unionByName(
        jobs.dq_chronology(spark, SRC))
    assert got.count() == 11
    assert_same_rows(got, spark_rows(batch))


def test_key_uniqueness_stream_sees_repeats_far_apart(spark):
    work = tempfile.mkdtemp(prefix="keys-")
    orders = spark.read.parquet(f"{SRC}/shop_orders.parquet")
    # made-up repeats: every 50th order arrives again in a later file, plus a triple
    extra = orders.filter(F.abs(F.hash("order_id")) % 50 == 0)
    _split(orders, f"{work}/orders/a", 3)
    extra.write.parquet(f"{work}/orders/b")
    extra.limit(1).write.parquet(f"{work}/orders/c")
    import glob
    import shutil
    flat = f"{work}/flat"
    shutil.os.makedirs(flat)
    for i, f in enumerate(sorted(glob.glob(f"{work}/orders/*/*.parquet"))):
        shutil.copy(f, f"{flat}/part-{i:03d}.parquet")
    got = SQ.streaming_key_uniqueness(spark, flat, f"{work}/state", max_files_per_trigger=1).collect()[0]
    # folding the counter log changes nothing
    assert SQ.compact_key_counts(spark, f"{work}/state") is not None
    again = SQ.streaming_key_uniqueness(spark, flat, f"{work}/state").collect()[0]
    assert tuple(again) == tuple(got)
    all_rows = spark.read.parquet(flat)
    exact = all_rows.groupBy("order_id").count()
    assert got["total_records"] == all_rows.count()
    assert got["failed_records"] == exact.filter("count > 1").count()
    assert got["status"] == "FAIL"


def test_monthly_sales_stream_restarts_without_loss_or_duplicates(spark):
    import shutil
    work = tempfile.mkdtemp(prefix="monthly-restart-")
    _split(spark.read.parquet(f"{SRC}/shop_orders.parquet"), f"{work}/all_orders", 4)
    _split(spark.read.parquet(f"{SRC}/order_items.parquet"), f"{work}/all_items", 4)
    orders, items = _files(f"{work}/all_orders"), _files(f"{work}/all_items")
    os_dir, it_dir = f"{work}/orders", f"{work}/items"
    shutil.os.makedirs(os_dir)
    shutil.os.makedirs(it_dir)
    for f in orders[:1] + items[2:]:
        shutil.copy(f, os_dir if f in orders else it_dir)
    SM.streaming_monthly_sales(spark, os_dir, it_dir, f"{work}/state", max_files_per_trigger=1)
    # fold the first batches into a snapshot; later batches are read on top of it
    assert set(SM.compact_partials(spark, f"{work}/state")) == {"orders", "items"}
    assert SM.compact_partials(spark, f"{work}/state") == {}
    for f in orders[1:] + items[:2]:
        shutil.copy(f, os_dir if f in orders else it_dir)
    SM.streaming_monthly_sales(spark, os_dir, it_dir, f"{work}/state", max_files_per_trigger=1)
    got = SM.streaming_monthly_sales(spark, os_dir, it_dir, f"{work}/state")
    assert_same_rows(got, spark_rows(jobs.monthly_sales(spark, SRC)))
    SM.compact_partials(spark, f"{work}/state")
    assert_same_rows(SM.monthly_from_partials(spark, f"{work}/state"), spark_rows(jobs.monthly_sales(spark, SRC)))


def test_streaming_rules_on_odd_tables(spark):
    odd = data_dir("odd")
    keys = jobs.streaming_key_uniqueness(spark, odd)
    batch = jobs.dq_uniqueness(spark, odd).filter("rule_id = 'UNIQ-orders'")
    assert_same_rows(keys, spark_rows(batch))
    quality = jobs.streaming_order_quality(spark, odd)
    expected = jobs.dq_completeness(spark, odd).filter("table_name = 'orders'").unionByName(
        jobs.dq_chronology(spark, odd))
    assert_same_rows(quality, spark_rows(expected))
    ingested = jobs.streaming_order_ingest(spark, odd)
    assert sorted(spark_rows(ingested), key=repr) == sorted(
        spark_rows(spark.read.parquet(f"{odd}/shop_orders.parquet")), key=repr)


def test_late_parents_clear_their_orphans(spark):
    work = tempfile.mkdtemp(prefix="referential-")
    tables = {"orders": "order_id", "customers": "customer_id", "order_items": "order_id", "order_payments": "order_id",
              "order_reviews": "order_id", "products": "product_id", "sellers": "seller_id"}
    raw = {t: spark.read.parquet(f"{SRC}/{DEFAULT_FILES[t]}.parquet") for t in tables}
    children = ("order_items", "order_payments", "order_reviews")
    for t in tables:
        late = F.pmod(F.hash(tables[t]), F.lit(3)) == (0 if t in children else 1)
        raw[t].where(~late).repartition(2).write.parquet(f"{work}/{t}/first")
        raw[t].where(late).write.parquet(f"{work}/later/{t}")
    folders = {t: (f"{work}/{t}/first", None) for t in tables}

    def scores(source):
        return {r.rule_id: (r.total_records, r.failed_records) for r in source.collect()}

    def batch():
        return scores(R.score({t: spark.read.parquet(folders[t][0]) for t in tables}, Q.referential_rules()))

    first = scores(SR.streaming_referential_quality(spark, folders, f"{work}/state", max_files_per_trigger=1))
    assert first == batch() and first["REF-order_items-orders"][1] > 1000
    assert SR.compact_referential_keys(spark, f"{work}/state") is not None
    for t in tables:
        spark.read.parquet(f"{work}/later/{t}").write.mode("append").parquet(f"{work}/{t}/first")
    final = SR.streaming_referential_quality(spark, folders, f"{work}/state")
    assert scores(final) == batch()
    assert_same_rows(final, spark_rows(jobs.dq_referential(spark, SRC)))
    assert_same_rows(SR.streaming_referential_quality(spark, folders, f"{work}/state"), spark_rows(final))
