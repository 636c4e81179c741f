"""Each query matches its SQL statement of the same result, run in DuckDB over the same files."""

from __future__ import annotations

import pytest

from shopmarts import jobs
from shopmarts.plans import baskets as BK
from shopmarts.plans import catalog as Q
from shopmarts.plans import clean as C
from shopmarts.plans import extras as EX
from shopmarts.plans import facts as FX
from shopmarts.plans import insights as IN
from shopmarts.plans import investigation as IV
from shopmarts.plans import kpis as K
from shopmarts.plans import people as PE
from shopmarts.plans import reconciliation as RC
from shopmarts.plans import reports as P
from shopmarts.plans import wording as WO
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    ("clean_orders", C.CLEAN_ORDERS_SQL, (), False),
    ("clean_products", C.CLEAN_PRODUCTS_SQL, (), False),
    ("product_quarantine", C.PRODUCT_QUARANTINE_SQL, ("original_values_or_context",), False),
    ("clean_order_items", C.CLEAN_ORDER_ITEMS_SQL, (), False),
    ("clean_order_reviews", C.CLEAN_ORDER_REVIEWS_SQL, (), False),
    ("clean_order_payments", C.CLEAN_ORDER_PAYMENTS_SQL, (), False),
    ("payment_quarantine", C.PAYMENT_QUARANTINE_SQL, ("original_values_or_context",), False),
    ("order_item_totals", K.ORDER_ITEM_TOTALS_SQL, (), False),
    ("order_kpis", K.ORDER_KPIS_SQL, (), False),
    ("monthly_sales", K.MONTHLY_SALES_SQL, (), True),
    ("category_sales", K.CATEGORY_SALES_SQL, (), True),
    ("payment_analysis", K.PAYMENT_ANALYSIS_SQL, (), True),
    ("review_analysis", K.REVIEW_ANALYSIS_SQL, (), True),
    ("order_status_share", K.ORDER_STATUS_SHARE_SQL, (), True),
    ("customer_analysis", K.CUSTOMER_ANALYSIS_SQL, (), False),
    ("data_quality_summary", K.DATA_QUALITY_SUMMARY_SQL, (), False),
    ("dq_completeness", Q.DQ_COMPLETENESS_SQL, (), False),
    ("dq_uniqueness", Q.DQ_UNIQUENESS_SQL, (), False),
    ("dq_referential", Q.DQ_REFERENTIAL_SQL, (), False),
    ("dq_validity", Q.DQ_VALIDITY_SQL, (), False),
    ("dq_chronology", Q.DQ_CHRONOLOGY_SQL, (), False),
    ("dq_status_summary", Q.DQ_STATUS_SUMMARY_SQL, (), False),
    ("dq_delivered_without_date", Q.DQ_DELIVERED_WITHOUT_DATE_SQL, (), False),
    ("row_count_audit", RC.ROW_COUNT_AUDIT_SQL, (), False),
    ("quarantine_counts", RC.QUARANTINE_COUNTS_SQL, (), False),
    ("nullified_timestamp_counts", RC.NULLIFIED_TIMESTAMP_COUNTS_SQL, (), False),
    ("volume_reconciliation", RC.VOLUME_RECONCILIATION_SQL, (), False),
    ("kpi_reconciliation", RC.KPI_RECONCILIATION_SQL, (), False),
    ("report_gate", RC.REPORT_GATE_SQL, (), False),
    ("report_cross_checks", RC.REPORT_CROSS_CHECKS_SQL, (), False),
    ("payment_gap", RC.PAYMENT_GAP_SQL, (), False),
    ("order_facts", FX.ORDER_FACTS_SQL, (), False),
    ("order_payment_reconciliation", FX.ORDER_PAYMENT_RECONCILIATION_SQL, (), False),
    ("executive_summary", P.EXECUTIVE_SUMMARY_SQL, (), False),
    ("monthly_trend", P.MONTHLY_TREND_SQL, (), True),
    ("top_categories", P.TOP_CATEGORIES_SQL, (), True),
    ("customer_type_summary", P.CUSTOMER_TYPE_SUMMARY_SQL, (), False),
    ("top_customers", P.TOP_CUSTOMERS_SQL, (), True),
    ("quality_metrics_long", P.QUALITY_METRICS_LONG_SQL, (), False),
    ("order_frequency", P.ORDER_FREQUENCY_SQL, (), False),
    ("customer_gmv_histogram", P.CUSTOMER_GMV_HISTOGRAM_SQL, (), False),
    ("category_sales_english", P.CATEGORY_SALES_ENGLISH_SQL, (), False),
    ("delivery_time_by_month", IN.DELIVERY_TIME_BY_MONTH_SQL, (), True),
    ("sales_by_customer_state", IN.SALES_BY_CUSTOMER_STATE_SQL, (), False),
    ("best_selling_products", IN.BEST_SELLING_PRODUCTS_SQL, (), True),
    ("installment_usage", IN.INSTALLMENT_USAGE_SQL, (), False),
    ("review_score_by_delivery", IN.REVIEW_SCORE_BY_DELIVERY_SQL, (), False),
    ("top_sellers", IN.TOP_SELLERS_SQL, (), True),
    ("seller_monthly_sales", IN.SELLER_MONTHLY_SALES_SQL, (), False),
    ("timestamp_violations", IV.TIMESTAMP_VIOLATIONS_SQL, (), False),
    ("violation_overlap", IV.VIOLATION_OVERLAP_SQL, (), False),
    ("affected_orders", IV.AFFECTED_ORDERS_SQL, (), False),
    ("affected_status_share", IV.AFFECTED_STATUS_SHARE_SQL, (), False),
    ("violation_examples", IV.VIOLATION_EXAMPLES_SQL, (), True),
    ("anomaly_impact", IV.ANOMALY_IMPACT_SQL, (), False),
    ("product_defect_overlap", IV.PRODUCT_DEFECT_OVERLAP_SQL, (), False),
    ("affected_products", IV.AFFECTED_PRODUCTS_SQL, (), False),
    ("anomaly_investigation", IV.ANOMALY_INVESTIGATION_SQL, (), False),
    ("seller_delivery_performance", EX.SELLER_DELIVERY_PERFORMANCE_SQL, (), True),
    ("category_review_scores", EX.CATEGORY_REVIEW_SCORES_SQL, (), True),
    ("customer_cohorts", EX.CUSTOMER_COHORTS_SQL, (), True),
    ("seller_state_flows", EX.SELLER_STATE_FLOWS_SQL, (), True),
    ("review_response_times", EX.REVIEW_RESPONSE_TIMES_SQL, (), True),
    ("freight_share_by_category", EX.FREIGHT_SHARE_BY_CATEGORY_SQL, (), True),
    ("payment_type_by_state", EX.PAYMENT_TYPE_BY_STATE_SQL, (), True),
    ("late_delivery_by_seller_state", EX.LATE_DELIVERY_BY_SELLER_STATE_SQL, (), False),
    ("products_bought_together", BK.PRODUCTS_BOUGHT_TOGETHER_SQL, (), False),
    ("kpi_history_backfill", PE.KPI_HISTORY_BACKFILL_SQL, (), True),
    ("customer_rfm_scores", PE.CUSTOMER_RFM_SCORES_SQL, (), False),
    ("repeat_purchase_interval", PE.REPEAT_PURCHASE_INTERVAL_SQL, (), True),
    ("city_name_mapping", WO.CITY_NAME_MAPPING_SQL, (), False),
    ("review_word_scores", WO.REVIEW_WORD_SCORES_SQL, (), False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,json_cols,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, sql, json_cols, ordered):
    source = data_dir(scale)
    df = getattr(jobs, name)(spark, source)
    expected = duck_for(source).execute(sql).fetchall()
    assert_same_rows(df, expected, json_cols=json_cols, ordered=ordered)
