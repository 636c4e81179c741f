"""Runnable jobs: each takes a session and the folder of raw exports and returns
the job's result as a DataFrame.

These are the entry points a scheduler calls. They read the raw tables under
their declared schemas and compose the plans; writing jobs put their tables in
a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopmarts.operators import rules as R
from shopmarts.plans import approx as AX
from shopmarts.plans import baskets as BK
from shopmarts.plans import catalog as Q
from shopmarts.plans import clean as C
from shopmarts.plans import dataflow as DF
from shopmarts.plans import extras as EX
from shopmarts.plans import facts as FX
from shopmarts.plans import insights as IN
from shopmarts.plans import investigation as IV
from shopmarts.plans import kpis as K
from shopmarts.plans import people as PE
from shopmarts.plans import reconciliation as RC
from shopmarts.plans import reports as P
from shopmarts.plans import wording as WO
from shopmarts.session import run_dir
from shopmarts.streaming import ingest as SI
from shopmarts.streaming import monthly as SM
from shopmarts.streaming import quality as SQ
from shopmarts.streaming import referential as SR
from shopmarts.sources.schemas import DEFAULT_FILES
from shopmarts.sources.tables import RawTables
from shopmarts.sources.warehouse import Warehouse, is_folder


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def _warehouse(spark: SparkSession, purpose: str, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or run_dir(spark, purpose))


# ---- clean layer -------------------------------------------------------------

def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with each fulfilment time checked against its raw predecessor; offending times nulled, every row kept."""
    return C.clean_orders(_raw(spark, source_dir).orders)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products typed to cents, all four measures nulled when the weight is missing or not positive."""
    return C.clean_products(_raw(spark, source_dir).products)


def product_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine records for products with a missing measure or a non-positive weight."""
    return C.product_quarantine(_raw(spark, source_dir).products)


def clean_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payments with at least one installment."""
    return C.clean_order_payments(_raw(spark, source_dir).payments)


def payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine records for payments with fewer than one installment."""
    return C.payment_quarantine(_raw(spark, source_dir).payments)


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order items; every row kept, negative prices included."""
    return C.clean_order_items(_raw(spark, source_dir).items)


def clean_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed reviews; every row kept, out-of-range scores included."""
    return C.clean_order_reviews(_raw(spark, source_dir).reviews)


# ---- KPI views -----------------------------------------------------------------

def order_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item price and freight totals per order id (the step that prevents fan-out)."""
    return K.order_item_totals(_raw(spark, source_dir).items)


def order_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs in one row: orders, people, GMV, freight, order value, items, repeat people, review score."""
    r = _raw(spark, source_dir)
    return K.order_kpis(r.orders, r.customers, r.items, r.reviews)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, GMV, freight and order value per purchase month."""
    r = _raw(spark, source_dir)
    return K.monthly_sales(r.orders, r.items)


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, GMV, freight and distinct orders per native product category ('Unknown' included)."""
    r = _raw(spark, source_dir)
    return K.category_sales(r.items, r.products)


def payment_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, transactions, total and average value per payment type over clean payments."""
    return K.payment_analysis(_raw(spark, source_dir).payments)


def review_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows per score."""
    return K.review_analysis(_raw(spark, source_dir).reviews)


def order_status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows and their percentage per status text."""
    return K.order_status_share(_raw(spark, source_dir).orders)


def customer_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: distinct orders, item GMV, first and last purchase, one-time or repeat."""
    r = _raw(spark, source_dir)
    return K.customer_analysis(r.customers, r.orders, r.items)


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of quality outcomes: quarantine counts, repaired orders, missing categories, valid approvals."""
    r = _raw(spark, source_dir)
    invalid = C.invalid_records(r.products, r.payments)
    return K.data_quality_summary(invalid, C.clean_orders(r.orders), r.products)


# ---- quality rules -------------------------------------------------------------

def _score(spark: SparkSession, source_dir: str, rules) -> DataFrame:
    """Score some of the catalogued rules over the raw tables."""
    return R.score(_raw(spark, source_dir).as_dict(), rules)


def dq_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 42 completeness rules scored over the raw tables."""
    return _score(spark, source_dir, Q.completeness_rules())


def dq_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 8 key-uniqueness rules: key values held by more than one row."""
    return _score(spark, source_dir, Q.uniqueness_rules())


def dq_referential(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 6 referential rules: child rows whose key matches no parent (null keys included)."""
    return _score(spark, source_dir, Q.referential_rules())


def dq_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 numeric range rules over non-null values."""
    return _score(spark, source_dir, Q.validity_rules())


def dq_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 3 order-time consistency rules, counted where all four times exist."""
    return _score(spark, source_dir, Q.chronology_rules())


def dq_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules, passes, warnings and failures of a full scoring run."""
    return R.status_summary(_score(spark, source_dir, Q.all_rules()))


def dq_delivered_without_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders (exact status 'delivered') without a delivery time."""
    return Q.dq_delivered_without_date(_raw(spark, source_dir).orders)


# ---- quarantine and cleaning audit -------------------------------------------------

def invalid_records(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the run's quarantine table, replace the stored one, and return it as stored."""
    r = _raw(spark, source_dir)
    wh = _warehouse(spark, "invalid_records", warehouse_dir)
    return wh.write(C.invalid_records(r.products, r.payments), "quality", "invalid_records")


def _clean_tables(r: RawTables) -> dict[str, DataFrame]:
    return {"customers": C.clean_text_table(r.customers), "orders": C.clean_orders(r.orders),
            "order_items": C.clean_order_items(r.items),
            "order_payments": C.clean_order_payments(r.payments),
            "order_reviews": C.clean_order_reviews(r.reviews),
            "products": C.clean_products(r.products)}


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after cleaning for the six cleaned tables."""
    r = _raw(spark, source_dir)
    return RC.row_count_audit(r.as_dict(), _clean_tables(r))


def quarantine_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per source table."""
    r = _raw(spark, source_dir)
    return RC.quarantine_counts(C.invalid_records(r.products, r.payments))


def nullified_timestamp_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders whose carrier or delivery time was nulled for breaking chronology."""
    return RC.nullified_timestamp_counts(C.clean_orders(_raw(spark, source_dir).orders))


def volume_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price, freight and payment totals before and after cleaning."""
    r = _raw(spark, source_dir)
    return RC.volume_reconciliation(r.items, r.payments)


# ---- reconciliation of views -----------------------------------------------------

def kpi_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight informational comparisons of published views with their base tables."""
    r = _raw(spark, source_dir)
    return RC.kpi_reconciliation(
        K.order_kpis(r.orders, r.customers, r.items, r.reviews), K.monthly_sales(r.orders, r.items),
        K.category_sales(r.items, r.products), K.payment_analysis(r.payments),
        C.clean_order_items(r.items), C.clean_orders(r.orders), r.customers,
        C.clean_order_payments(r.payments))


def report_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three checks the report must pass (category and monthly GMV, monthly orders)."""
    r = _raw(spark, source_dir)
    return RC.report_gate(K.order_kpis(r.orders, r.customers, r.items, r.reviews),
                          K.category_sales(r.items, r.products), K.monthly_sales(r.orders, r.items))


def report_cross_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer order totals against KPI orders; reported payments against clean payments."""
    r = _raw(spark, source_dir)
    return RC.report_cross_checks(K.order_kpis(r.orders, r.customers, r.items, r.reviews),
                                  K.customer_analysis(r.customers, r.orders, r.items),
                                  K.payment_analysis(r.payments), C.clean_order_payments(r.payments))


def payment_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total clean payments minus merchandise plus freight."""
    r = _raw(spark, source_dir)
    return RC.payment_gap(r.items, r.payments)


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with item, clean-payment and review aggregates."""
    r = _raw(spark, source_dir)
    return FX.order_facts(r.orders, r.items, r.payments, r.reviews)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: amount due, amount paid, difference and status."""
    return FX.order_payment_reconciliation(order_facts(spark, source_dir))


# ---- report datasets ---------------------------------------------------------------

def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight labelled headline values for the report's summary cards."""
    return P.executive_summary(order_kpis(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales labelled 'YYYY-MM' for the trend chart."""
    return P.monthly_trend(monthly_sales(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the highest GMV, ranked."""
    return P.top_categories(category_sales(spark, source_dir))


def customer_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """People and GMV per customer type."""
    return P.customer_type_summary(customer_analysis(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 500 people with the highest item GMV, ranked."""
    return P.top_customers(customer_analysis(spark, source_dir))


def quality_metrics_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality summary as six metric-value rows."""
    return P.quality_metrics_long(data_quality_summary(spark, source_dir))


def order_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per count of distinct orders."""
    return P.order_frequency(customer_analysis(spark, source_dir))


def customer_gmv_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per 100.00-wide bucket of item GMV."""
    return P.customer_gmv_histogram(customer_analysis(spark, source_dir))


def category_sales_english(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sales with the English category name (native name as fallback)."""
    r = _raw(spark, source_dir)
    return P.category_sales_english(K.category_sales(r.items, r.products), r.translation)


# ---- business insights ---------------------------------------------------------------

def delivery_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late deliveries per purchase month."""
    return IN.delivery_time_by_month(clean_orders(spark, source_dir))


def sales_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, people and item GMV per customer state."""
    r = _raw(spark, source_dir)
    return IN.sales_by_customer_state(r.customers, r.orders, r.items)


def best_selling_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 products with the most units sold, ranked."""
    r = _raw(spark, source_dir)
    return IN.best_selling_products(r.items, r.products)


def installment_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, value and share of type per installment count and payment type."""
    return IN.installment_usage(_raw(spark, source_dir).payments)


def review_score_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review score: reviews, mean delivery days and late share."""
    r = _raw(spark, source_dir)
    return IN.review_score_by_delivery(r.reviews, C.clean_orders(r.orders))


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 sellers with the highest item GMV, ranked."""
    r = _raw(spark, source_dir)
    return IN.top_sellers(r.items, r.sellers)


def seller_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, distinct orders and GMV per seller and shipping-limit month."""
    return IN.seller_monthly_sales(_raw(spark, source_dir).items)


# ---- anomaly investigation -----------------------------------------------------------

def timestamp_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows in violation A (approval after handover) or B (handover after delivery)."""
    return IV.timestamp_violations(_raw(spark, source_dir).orders)


def violation_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders in A, in B, in both, in either and in neither."""
    return IV.violation_overlap(_raw(spark, source_dir).orders)


def affected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order in A or B, from its A row when it has one."""
    return IV.affected_orders(_raw(spark, source_dir).orders)


def affected_status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status mix of the affected orders."""
    return IV.affected_status_share(affected_orders(spark, source_dir))


def violation_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three example rows per violation."""
    return IV.violation_examples(timestamp_violations(spark, source_dir))


def anomaly_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many affected orders have items, positive prices, payments and a customer."""
    r = _raw(spark, source_dir)
    return IV.anomaly_impact(r.orders, r.items, r.payments, r.customers)


def product_defect_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products with missing measures, bad weight, both and either."""
    return IV.product_defect_overlap(_raw(spark, source_dir).products)


def affected_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per defective product with its four measures."""
    return IV.affected_products(_raw(spark, source_dir).products)


def anomaly_investigation(spark: SparkSession, source_dir: str,
                          warehouse_dir: str | None = None) -> DataFrame:
    """The investigation report: count findings, plus the status mix of affected
    orders and example rows written as side outputs."""
    r = _raw(spark, source_dir)
    wh = _warehouse(spark, "anomaly_investigation", warehouse_dir)
    wh.write(IV.affected_status_share(IV.affected_orders(r.orders)), "report", "affected_status_share")
    wh.write(IV.violation_examples(IV.timestamp_violations(r.orders)), "report", "violation_examples")
    findings = IV.investigation_findings(
        IV.violation_overlap(r.orders), IV.anomaly_impact(r.orders, r.items, r.payments, r.customers),
        IV.product_defect_overlap(r.products))
    return wh.write(findings, "report", "investigation_findings")


# ---- approximate statistics -------------------------------------------------------------

def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct people and orders per purchase month."""
    r = _raw(spark, source_dir)
    return AX.approx_monthly_customers(r.customers, r.orders)


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per month."""
    return AX.approx_delivery_quantiles(clean_orders(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 0.5% of item rows, with estimated units."""
    return AX.approx_top_products(_raw(spark, source_dir).items)


# ---- the layered dataflow --------------------------------------------------------------------
# Each job below runs the stages it depends on into one fresh warehouse folder
# (under the cluster's shared folder unless ``warehouse_dir`` is given).

def staging_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the raw exports into a fresh staging layer; returns the row-count audit."""
    return DF.staging_load(spark, source_dir, _warehouse(spark, "staging_load", warehouse_dir))


def _through_staging(spark: SparkSession, source_dir: str | Mapping[str, str], purpose: str,
                     warehouse_dir: str | None) -> Warehouse:
    wh = _warehouse(spark, purpose, warehouse_dir)
    DF.staging_load(spark, source_dir, wh)
    return wh


def quality_scoring_run(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage, then score all 69 rules and store the results."""
    return DF.quality_scoring_run(_through_staging(spark, source_dir, "quality_scoring_run", warehouse_dir))


def clean_layer_build(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage, then build the clean layer and the quarantine table; returns rows written."""
    return DF.clean_layer_build(_through_staging(spark, source_dir, "clean_layer_build", warehouse_dir))


def _through_publish(spark: SparkSession, source_dir: str | Mapping[str, str], purpose: str,
                     warehouse_dir: str | None) -> tuple[Warehouse, DataFrame]:
    wh = _through_staging(spark, source_dir, purpose, warehouse_dir)
    DF.clean_layer_build(wh)
    return wh, DF.analytics_publish(wh)


def analytics_publish(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage, clean and publish the eight views; returns their reconciliation checks."""
    return _through_publish(spark, source_dir, "analytics_publish", warehouse_dir)[1]


def report_export(spark: SparkSession, source_dir: str | Mapping[str, str], warehouse_dir: str | None = None) -> DataFrame:
    """Publish and export the report; raises when the report gate fails."""
    wh, _ = _through_publish(spark, source_dir, "report_export", warehouse_dir)
    return DF.report_export(wh)


def report_snapshot(spark: SparkSession, source_dir: str | Mapping[str, str], warehouse_dir: str | None = None,
                    at: _dt.datetime | None = None) -> DataFrame:
    """Export the report and keep a copy labelled with ``at`` (default: now)."""
    wh, _ = _through_publish(spark, source_dir, "report_snapshot", warehouse_dir)
    DF.report_export(wh)
    return DF.report_snapshot(wh, at or _dt.datetime.now().replace(microsecond=0))


def baseline_validation(spark: SparkSession, source_dir: str, expected: DataFrame,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Publish the views and compare the 14 metrics with ``expected``; raises on any miss."""
    wh, _ = _through_publish(spark, source_dir, "baseline_validation", warehouse_dir)
    return DF.baseline_validation(wh, expected)


def full_refresh(spark: SparkSession, source_dir: str | Mapping[str, str], expected: DataFrame,
                 warehouse_dir: str | None = None, snapshot_at: _dt.datetime | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Run the whole flow, from staging to the report snapshot; stops at the first stage that fails."""
    wh = _warehouse(spark, "full_refresh", warehouse_dir)
    return DF.full_refresh(spark, source_dir, wh, expected, snapshot_at, fmt=fmt)


def csv_to_report(spark: SparkSession, source_dir: str, expected: DataFrame,
                  warehouse_dir: str | None = None) -> DataFrame:
    """Run the whole flow on CSV exports; returns the validated report metrics beside the expected ones."""
    target = warehouse_dir or run_dir(spark, "csv_to_report")
    full_refresh(spark, source_dir, expected, target, fmt="csv")
    return DF.baseline_validation(Warehouse(spark, target), expected)


# ---- streaming ---------------------------------------------------------------------------------
# A raw export, one file or a folder of files, is read as a stream; progress and
# state live in a fresh folder under the cluster's shared folder.

def _export(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to stream a raw table from, and the file name to look for if it is a single file."""
    name = DEFAULT_FILES[table] + ".parquet"
    path = f"{source_dir.rstrip('/')}/{name}"
    return (path, None) if is_folder(spark, path) else (source_dir, name)


def streaming_order_ingest(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream order rows into a staging table exactly once; returns the table."""
    d = state_dir or run_dir(spark, "streaming_order_ingest")
    folder, name = _export(spark, source_dir, "orders")
    return SI.ingest_orders_until_caught_up(spark, folder, f"{d}/staging/orders", f"{d}/_checkpoints/ingest",
                                            file_glob=name)


def streaming_monthly_sales(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly sales kept current from order and item streams."""
    d = state_dir or run_dir(spark, "streaming_monthly_sales")
    (orders, orders_name), (items, items_name) = (_export(spark, source_dir, t) for t in ("orders", "order_items"))
    return SM.streaming_monthly_sales(spark, orders, items, d, orders_glob=orders_name, items_glob=items_name)


def streaming_order_quality(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Order completeness and chronology scores kept current from a stream."""
    d = state_dir or run_dir(spark, "streaming_order_quality")
    folder, name = _export(spark, source_dir, "orders")
    return SQ.streaming_order_quality(spark, folder, d, file_glob=name)


def streaming_key_uniqueness(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Order-id uniqueness over everything a stream has delivered."""
    d = state_dir or run_dir(spark, "streaming_key_uniqueness")
    folder, name = _export(spark, source_dir, "orders")
    return SQ.streaming_key_uniqueness(spark, folder, d, file_glob=name)


def streaming_referential_quality(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Referential rule scores kept current while parents and children arrive as streams."""
    tables = {t: _export(spark, source_dir, t) for t in DEFAULT_FILES}
    return SR.streaming_referential_quality(spark, tables, state_dir or run_dir(spark, "streaming_referential_quality"))


# ---- external database --------------------------------------------------------------------------

def warehouse_table_roundtrip(spark: SparkSession, source_dir: str, url: str | None = None,
                              table: str = "CLEAN_ORDERS") -> DataFrame:
    """Write clean orders to a relational table (replacing it) and read it back.

    Without ``url`` the database is a private in-memory one created for the run.
    """
    from shopmarts.sources import jdbc
    target = url or jdbc.private_database_url()
    # Order ids are hexadecimal; the first part also takes the rows without one.
    parts = ["\"order_id\" < '4' OR \"order_id\" IS NULL", "\"order_id\" >= '4' AND \"order_id\" < '8'",
             "\"order_id\" >= '8' AND \"order_id\" < 'c'", "\"order_id\" >= 'c'"]
    return jdbc.roundtrip(clean_orders(spark, source_dir), target, table, predicates=parts,
                          driver=jdbc.DERBY_DRIVER if target.startswith("jdbc:derby:") else None)


# ---- rule enforcement ---------------------------------------------------------------------------

def enforce_rules(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Apply every catalogued rule's action and return per-table counts.

    Each table is tagged once and stored once in the ``enforced`` layer; kept
    and quarantined rows are read from the stored table.
    """
    from shopmarts.plans import enforce as EN
    raw = _raw(spark, source_dir).as_dict()
    wh = _warehouse(spark, "enforce_rules", warehouse_dir)
    written = wh.write_all(EN.tag_tables(raw), "enforced")
    stored = {t: EN.split_tagged(t, df) for t, df in written.items()}
    return EN.enforcement_summary(raw, stored)


# ---- further views ----------------------------------------------------------------------------

def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: items, orders, late carrier handovers and carrier-to-customer days."""
    r = _raw(spark, source_dir)
    return EX.seller_delivery_performance(r.items, C.clean_orders(r.orders))


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and mean score per product category."""
    r = _raw(spark, source_dir)
    return EX.category_review_scores(r.items, r.products, r.reviews)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per first-purchase month and how many bought again later."""
    r = _raw(spark, source_dir)
    return EX.customer_cohorts(r.customers, r.orders)


def seller_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, orders, GMV and delivery days per (seller state, customer state)."""
    r = _raw(spark, source_dir)
    return EX.seller_state_flows(r.items, r.sellers, C.clean_orders(r.orders), r.customers)


def late_delivery_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders delivered after the estimate per seller state and purchase month."""
    r = _raw(spark, source_dir)
    return EX.late_delivery_by_seller_state(r.items, r.sellers, C.clean_orders(r.orders))


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and answer delays per review month."""
    return EX.review_response_times(_raw(spark, source_dir).reviews)


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight share of price plus freight per category and month."""
    r = _raw(spark, source_dir)
    return EX.freight_share_by_category(r.items, r.products)


def payment_type_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, value and share of payments per customer state and payment type."""
    r = _raw(spark, source_dir)
    return EX.payment_type_by_state(r.payments, r.orders, r.customers)


# ---- people, baskets and wording ----------------------------------------------------------------

def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products held by a common order, with their lift over chance."""
    return BK.products_bought_together(_raw(spark, source_dir).items)


def kpi_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline KPIs as they stood at the end of every past month."""
    r = _raw(spark, source_dir)
    return PE.kpi_history_backfill(r.orders, r.customers, r.items, r.reviews)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """People scored from 1 to 5 by recency, frequency and value of their orders."""
    r = _raw(spark, source_dir)
    return PE.customer_rfm_scores(r.customers, r.orders, r.items)


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and median days between people's consecutive purchases per first-purchase month."""
    r = _raw(spark, source_dir)
    return PE.repeat_purchase_interval(r.customers, r.orders)


def city_name_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a city with the standard name of that city."""
    r = _raw(spark, source_dir)
    return WO.city_name_mapping(r.customers, r.sellers)


def review_word_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of review comments with the number and mean score of the reviews that use them."""
    return WO.review_word_scores(_raw(spark, source_dir).reviews)
