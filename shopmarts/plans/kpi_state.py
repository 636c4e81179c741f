"""The eight KPI datasets kept current from stored partial results.

Each batch of raw rows is reduced to one row per key: order ids, customer ids and product
ids with counts, exact sums and first and last times. Such results merge by adding them up,
whatever order the batches come in, and the datasets follow from the merged ones alone.
So rows that belong together, like an order and its items, may come in different batches,
and a batch's raw rows are read once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shopmarts.functions.columns import count_if, month_start, percentage, ratio, to_int
from shopmarts.operators.aggregates import one_row, share_of_total
from shopmarts.plans.clean import clean_order_items, clean_order_payments, clean_orders, payment_quarantine, product_quarantine
from shopmarts.plans.kpis import MONEY_TOTAL
from shopmarts.sources.schemas import RAW_SCHEMAS
from shopmarts.sources.warehouse import Warehouse
from shopmarts.streaming.partials import committed


@dataclass(frozen=True)
class Partial:
    """A stored table: its keys, and the columns that are added up, or kept as least or greatest."""

    keys: tuple[str, ...]
    sums: tuple[str, ...]
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row per key, in the column types of ``rows``."""
        kinds = dict(rows.dtypes)
        return rows.groupBy(*self.keys).agg(
            *[F.sum(c).cast(kinds[c]).alias(c) for c in self.sums], *[F.min(c).alias(c) for c in self.least],
            *[F.max(c).alias(c) for c in self.greatest])


PARTIALS = {
    "orders": Partial(("order_id", "customer_id", "order_status", "order_month"),
                      ("n", "anomalies", "approvals", "valid_approvals"), ("first_ts",), ("last_ts",)),
    "customers": Partial(("customer_id", "customer_unique_id"), ("n",)),
    "order_items": Partial(("order_id", "product_id"), ("n", "gmv", "freight", "merchandise_plus_freight")),
    "order_payments": Partial(("payment_type", "order_id"), ("n", "amounts", "amount", "invalid")),
    "order_reviews": Partial(("review_score",), ("n",)),
    "products": Partial(("product_id", "product_category_name"), ("n", "invalid")),
}


def _money(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY_TOTAL)


def _one() -> Column:
    return F.lit(1).cast("long").alias("n")


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def partial_rows(table: str, raw: DataFrame) -> DataFrame:
    """The raw rows of a table as rows of its partial result, not yet added up."""
    if table == "orders":
        rows = clean_orders(raw)
        valid = [F.col(f"is_{c}_valid") for c in (
            "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")]
        return rows.select(
            "order_id", "customer_id", "order_status", month_start("order_purchase_timestamp").alias("order_month"), _one(),
            _flag(~valid[0] | ~valid[1] | ~valid[2]).alias("anomalies"),
            _flag(valid[0].isNotNull()).alias("approvals"), _flag(valid[0]).alias("valid_approvals"),
            F.col("order_purchase_timestamp").alias("first_ts"), F.col("order_purchase_timestamp").alias("last_ts"))
    if table == "customers":
        return raw.select("customer_id", "customer_unique_id", _one())
    if table == "order_items":
        return clean_order_items(raw).select(
            "order_id", "product_id", _one(), _money("price").alias("gmv"), _money("freight_value").alias("freight"),
            _money(F.col("price") + F.col("freight_value")).alias("merchandise_plus_freight"))
    if table == "order_payments":
        zero = F.lit(0).cast("long")
        return clean_order_payments(raw).select(
            "payment_type", "order_id", _one(), _flag(F.col("payment_value").isNotNull()).alias("amounts"),
            _money("payment_value").alias("amount"), zero.alias("invalid")).unionAll(payment_quarantine(raw).select(
                F.lit(None).cast("string"), F.lit(None).cast("string"), zero, zero, F.lit(None).cast(MONEY_TOTAL), _one()))
    if table == "order_reviews":
        return raw.select(to_int("review_score").alias("review_score"), _one())
    zero = F.lit(0).cast("long")
    return raw.select("product_id", "product_category_name", _one(), zero.alias("invalid")).unionAll(
        product_quarantine(raw).select(F.lit(None).cast("string"), F.lit(None).cast("string"), zero, _one()))


def merge_batch(spark: SparkSession, root: str, batch_id: str, batch: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge a batch of raw rows into the state stored under ``root`` and return the state.

    ``batch`` maps table names to new raw rows; tables without any may be missing. A batch
    whose id was merged before is ignored. Every merge writes a new version of the state
    and lists it last, so one that fails half-way changes nothing and can be repeated. Of two merges
    at the same time one fails. Earlier versions stay until their owner removes them.
    """
    versions = committed(spark, f"{root}/versions", "version")
    listed = spark.read.parquet(f"{root}/versions/version={versions[-1]}") if versions else None
    folder = listed.first()["folder"] if versions else None
    if listed is not None and not listed.where(F.col("batch_id") == batch_id).isEmpty():
        return read_state(spark, root)
    new, merged = f"state/{uuid.uuid4().hex}", {}
    for table, partial in PARTIALS.items():
        rows = partial_rows(table, batch.get(table, spark.createDataFrame([], RAW_SCHEMAS[table])))
        if folder:
            rows = partial.merged(rows).unionByName(spark.read.parquet(f"{root}/{folder}/{table}"))
        merged[table] = partial.merged(rows)
    Warehouse(spark, root).write_all(merged, new)
    ids = spark.createDataFrame([(batch_id,)], "batch_id string")
    if listed is not None:
        ids = ids.unionAll(listed.select("batch_id"))
    ids.select(F.lit(new).alias("folder"), "batch_id").write.parquet(
        f"{root}/versions/version={versions[-1] + 1 if versions else 0}")
    return read_state(spark, root)


def read_state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The partial results of all batches merged so far."""
    last = committed(spark, f"{root}/versions", "version")[-1]
    folder = spark.read.parquet(f"{root}/versions/version={last}").first()["folder"]
    return {table: spark.read.parquet(f"{root}/{folder}/{table}") for table in PARTIALS}


def _customer_analysis(state: Mapping[str, DataFrame], totals: DataFrame) -> DataFrame:
    bought = state["orders"].groupBy("customer_id", "order_id").agg(
        F.sum("n").alias("rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    weight = (F.col("n") * F.col("rows")).cast("decimal(20,0)")
    return state["customers"].join(bought, "customer_id").join(totals.select("order_id", "gmv"), "order_id", "left").groupBy(
        "customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"), _money(F.sum(F.col("gmv").cast("decimal(18,2)") * weight)).alias("total_gmv"),
        F.min("first_ts").alias("first_order_date"), F.max("last_ts").alias("last_order_date")).withColumn(
        "customer_type", F.when(F.col("total_orders") > 1, "Repeat").otherwise("One-Time"))


def kpi_datasets(state: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight KPI datasets over all merged batches, equal to those of a full rebuild."""
    orders, items = state["orders"], state["order_items"]
    totals = items.groupBy("order_id").agg(_money(F.sum("gmv")).alias("gmv"), _money(F.sum("freight")).alias("freight"))
    people = _customer_analysis(state, totals)

    known = people.where("customer_unique_id IS NOT NULL").agg(
        F.count("*").alias("total_customers"), count_if(F.col("total_orders") > 1).alias("repeat_customers"))
    sold = items.agg(_money(F.sum("gmv")).alias("gmv"), _money(F.sum("freight")).alias("total_freight"),
                     F.coalesce(F.sum("n"), F.lit(0)).alias("total_items"))
    scored = state["order_reviews"].where("review_score IS NOT NULL").agg(
        ratio(F.sum(F.col("review_score") * F.col("n")), F.sum("n")).alias("average_review_score"))
    kpis = one_row(orders.agg(F.count_distinct("order_id").alias("total_orders")), known, sold, scored).select(
        "total_orders", "total_customers", "gmv", "total_freight",
        _money(F.col("gmv") + F.col("total_freight")).alias("merchandise_plus_freight"), ratio("gmv", "total_orders").alias("aov"),
        "total_items", "repeat_customers", "average_review_score")

    monthly = orders.groupBy("order_month", "order_id").agg(F.sum("n").cast("decimal(20,0)").alias("rows")).join(
        totals.select("order_id", *[F.col(c).cast("decimal(18,2)") for c in ("gmv", "freight")]), "order_id", "left").groupBy("order_month").agg(
        F.count("order_id").alias("total_orders"), _money(F.sum(F.col("gmv") * F.col("rows"))).alias("gmv"),
        _money(F.sum(F.col("freight") * F.col("rows"))).alias("total_freight"),
        _money(F.sum((F.col("gmv") + F.col("freight")) * F.col("rows"))).alias("merchandise_plus_freight")).withColumn(
        "aov", ratio("gmv", "total_orders"))

    copies = F.coalesce("copies", F.lit(1)).cast("decimal(10,0)")
    named = items.join(state["products"].where("n > 0").select(
        "product_id", "product_category_name", F.col("n").alias("copies")), "product_id", "left")
    categories = named.groupBy(F.coalesce("product_category_name", F.lit("Unknown")).alias("product_category")).agg(
        F.sum(F.col("n") * F.coalesce("copies", F.lit(1))).alias("total_items"),
        *[_money(F.sum(F.col(c).cast("decimal(18,2)") * copies)).alias(name) for c, name in (
            ("gmv", "gmv"), ("freight", "total_freight"), ("merchandise_plus_freight", "merchandise_plus_freight"))],
        F.count_distinct("order_id").alias("order_count"))

    payments = state["order_payments"].where("n > 0").groupBy("payment_type").agg(
        F.count("order_id").alias("total_orders"), F.sum("n").alias("payment_transaction_count"),
        _money(F.sum("amount")).alias("total_payment_value"), ratio(F.sum("amount"), F.sum("amounts")).alias("average_payment_value"))
    statuses = share_of_total(
        orders.groupBy("order_status").agg(F.sum("n").alias("total_orders")), "total_orders", "percentage_of_orders")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    quality = one_row(
        state["products"].agg(total("invalid").alias("invalid_product_records"), F.coalesce(F.sum(F.when(
            F.col("product_category_name").isNull(), F.col("n"))), F.lit(0)).alias("products_with_missing_category")),
        state["order_payments"].agg(total("invalid").alias("invalid_payment_records")),
        orders.agg(total("anomalies").alias("orders_with_timestamp_anomalies"),
                   percentage(F.sum("valid_approvals"), F.sum("approvals")).alias("valid_order_timestamp_percentage"))).select(
        (F.col("invalid_product_records") + F.col("invalid_payment_records")).alias("total_invalid_records"),
        "invalid_product_records", "invalid_payment_records", "orders_with_timestamp_anomalies",
        "products_with_missing_category", "valid_order_timestamp_percentage")
    return {"order_kpis": kpis, "monthly_sales": monthly, "category_sales": categories, "payment_analysis": payments,
            "review_analysis": state["order_reviews"].select("review_score", F.col("n").alias("review_count")),
            "order_status_share": statuses, "customer_analysis": people, "data_quality_summary": quality}


DATASET_KEYS = {"monthly_sales": "order_month", "category_sales": "product_category", "payment_analysis": "payment_type",
                "review_analysis": "review_score", "order_status_share": "order_status", "customer_analysis": "customer_unique_id"}


def measures(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """All numbers of the KPI datasets in one long table: ``dataset, row_key, measure, value``.

    ``row_key`` is the row's key as text, months as ``YYYY-MM``; one-row datasets have none.
    """
    out = None
    for name, data in datasets.items():
        key = DATASET_KEYS.get(name)
        text = F.lit(None).cast("string") if key is None else F.date_format(
            key, "yyyy-MM") if key == "order_month" else F.col(key).cast("string")
        numbers = [f.name for f in data.schema if isinstance(f.dataType, NumericType) and f.name != key]
        rows = data.select(F.lit(name).alias("dataset"), text.alias("row_key"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])).alias("m")).select(
            "dataset", "row_key", "m.*")
        out = rows if out is None else out.unionAll(rows)
    return out
