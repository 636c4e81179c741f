"""Correctness when single keys hold a third of all rows (a made-up export built
here with Spark): one buyer id, one seller, one product, null sellers, and one
order row repeated many times."""

from __future__ import annotations

import tempfile

import pytest

from shopmarts import jobs
from shopmarts.plans import baskets as BK
from shopmarts.plans import catalog as Q
from shopmarts.plans import extras as EX
from shopmarts.plans import insights as IN
from shopmarts.plans import kpis as K
from shopmarts.plans import people as PE
from tests.compare import assert_same_rows
from tests.conftest import duck_for

N = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    out = tempfile.mkdtemp(prefix="skewed-")
    ids = spark.range(N)
    orders = ids.selectExpr(
        "concat('o', CAST(id % 20000 AS STRING)) AS order_id",
        "CASE WHEN id % 3 = 0 THEN 'hot_customer' ELSE concat('c', CAST(id AS STRING)) END AS customer_id",
        "'delivered' AS order_status",
        "timestamp_ntz'2022-01-01 00:00:00' + make_interval(0, 0, 0, CAST(id % 700 AS INT)) AS order_purchase_timestamp",
        "timestamp_ntz'2022-01-01 06:00:00' + make_interval(0, 0, 0, CAST(id % 700 AS INT)) AS order_approved_at",
        "timestamp_ntz'2022-01-02 00:00:00' + make_interval(0, 0, 0, CAST(id % 700 AS INT)) AS order_delivered_carrier_date",
        "timestamp_ntz'2022-01-05 00:00:00' + make_interval(0, 0, 0, CAST(id % 700 AS INT)) AS order_delivered_customer_date",
        "timestamp_ntz'2022-01-09 00:00:00' + make_interval(0, 0, 0, CAST(id % 700 AS INT)) AS order_estimated_delivery_date")
    # the hot buyer id repeats in customers too (40 rows), so pairs multiply
    customers = spark.range(N).selectExpr(
        "CASE WHEN id % 750 = 0 THEN 'hot_customer' ELSE concat('c', CAST(id AS STRING)) END AS customer_id",
        "concat('u', CAST(id % 9000 AS STRING)) AS customer_unique_id",
        "'01001' AS customer_zip_code_prefix", "'city' AS customer_city",
        "CASE WHEN id % 2 = 0 THEN 'SP' ELSE 'RJ' END AS customer_state")
    items = spark.range(2 * N).selectExpr(
        "concat('o', CAST(id % 21000 AS STRING)) AS order_id", "CAST(id % 4 + 1 AS BIGINT) AS order_item_id",
        "CASE WHEN id % 3 = 0 THEN 'hot_product' ELSE concat('p', CAST(id % 500 AS STRING)) END AS product_id",
        "CASE WHEN id % 3 = 1 THEN NULL WHEN id % 3 = 2 AND id % 2 = 0 THEN 'hot_seller' "
        "ELSE concat('s', CAST(id % 50 AS STRING)) END AS seller_id",
        "timestamp_ntz'2022-01-03 00:00:00' + make_interval(0, 0, 0, CAST(id % 700 AS INT)) AS shipping_limit_date",
        "CAST(id % 1000 AS DOUBLE) / 10 AS price", "CAST(id % 70 AS DOUBLE) / 10 AS freight_value")
    products = spark.range(500).selectExpr(
        "concat('p', CAST(id AS STRING)) AS product_id", "concat('cat', CAST(id % 7 AS STRING)) AS product_category_name",
        "10.0 AS product_name_lenght", "100.0 AS product_description_lenght", "1.0 AS product_photos_qty",
        "100.0 AS product_weight_g", "10.0 AS product_length_cm", "10.0 AS product_height_cm", "10.0 AS product_width_cm")
    sellers = spark.range(50).selectExpr("concat('s', CAST(id AS STRING)) AS seller_id", "'01001' AS seller_zip_code_prefix",
                                         "'city' AS seller_city", "'SP' AS seller_state")
    reviews = spark.range(N).selectExpr(
        "concat('r', CAST(id AS STRING)) AS review_id", "concat('o', CAST(id % 20000 AS STRING)) AS order_id",
        "CAST(id % 5 + 1 AS BIGINT) AS review_score", "CAST(NULL AS STRING) AS review_comment_title",
        "CAST(NULL AS STRING) AS review_comment_message",
        "timestamp_ntz'2022-01-10 00:00:00' AS review_creation_date",
        "timestamp_ntz'2022-01-11 00:00:00' AS review_answer_timestamp")
    payments = spark.range(N).selectExpr(
        "concat('o', CAST(id % 20000 AS STRING)) AS order_id", "CAST(id % 3 + 1 AS BIGINT) AS payment_sequential",
        "'credit_card' AS payment_type", "CAST(id % 4 AS BIGINT) AS payment_installments",
        "CAST(id % 300 AS DOUBLE) AS payment_value")
    translation = spark.createDataFrame([("cat0", "zero")], "product_category_name string, product_category_name_english string")
    for name, df in (("shop_orders", orders), ("customers", customers), ("order_items", items),
                     ("products", products), ("sellers", sellers), ("order_reviews", reviews),
                     ("order_payments", payments), ("category_translation", translation)):
        df.repartition(6).write.parquet(f"{out}/{name}.parquet")
    return out


CASES = [("customer_analysis", K.CUSTOMER_ANALYSIS_SQL), ("order_kpis", K.ORDER_KPIS_SQL),
         ("monthly_sales", K.MONTHLY_SALES_SQL), ("category_sales", K.CATEGORY_SALES_SQL),
         ("sales_by_customer_state", IN.SALES_BY_CUSTOMER_STATE_SQL), ("top_sellers", IN.TOP_SELLERS_SQL),
         ("seller_monthly_sales", IN.SELLER_MONTHLY_SALES_SQL), ("dq_referential", Q.DQ_REFERENTIAL_SQL),
         ("dq_uniqueness", Q.DQ_UNIQUENESS_SQL), ("category_review_scores", EX.CATEGORY_REVIEW_SCORES_SQL),
         ("customer_cohorts", EX.CUSTOMER_COHORTS_SQL),
         ("products_bought_together", BK.PRODUCTS_BOUGHT_TOGETHER_SQL), ("customer_rfm_scores", PE.CUSTOMER_RFM_SCORES_SQL),
         ("repeat_purchase_interval", PE.REPEAT_PURCHASE_INTERVAL_SQL), ("kpi_history_backfill", PE.KPI_HISTORY_BACKFILL_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_hot_keys_give_exact_results(spark, skewed, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, skewed), duck_for(skewed).execute(sql).fetchall())


def test_enforcement_under_hot_keys(spark, skewed):
    summary = {r["table_name"]: r for r in jobs.enforce_rules(spark, skewed).collect()}
    for r in summary.values():
        assert r["kept_rows"] + r["quarantined_rows"] == r["input_rows"]
    # one row per order id survives
    assert summary["orders"]["kept_rows"] <= 20_000
