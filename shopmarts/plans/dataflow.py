"""The full refresh dataflow as rerunnable Spark stages over a layered warehouse.

stage -> score -> clean -> publish -> gate + export -> validate -> snapshot

Each stage reads the layer written by the one before and replaces its own
outputs in full, so rerunning any stage (or the whole flow, after a stop)
leaves the same tables. Only small results reach the driver: row counts,
three gate checks and fourteen baseline metrics.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopmarts.functions.columns import ntz_literal
from shopmarts.operators import rules as R
from shopmarts.operators.reconcile import CheckFailed, require_all_passed
from shopmarts.plans import catalog as Q
from shopmarts.plans import clean as C
from shopmarts.plans import kpis as K
from shopmarts.plans import reconciliation as RC
from shopmarts.plans import reports as P
from shopmarts.sources.schemas import DEFAULT_FILES, RAW_SCHEMAS
from shopmarts.sources.tables import raw_path, read_raw
from shopmarts.sources.warehouse import Warehouse, path_exists

AUDIT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("source_rows", LongType()),
                           StructField("staged_rows", LongType()), StructField("status", StringType())])


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


# ---- stage 1: staging ---------------------------------------------------------------

def staging_load(spark: SparkSession, source_dir: str | Mapping[str, str], wh: Warehouse,
                 files: Mapping[str, str] | None = None, fmt: str = "parquet",
                 concurrency: int = 4, on_missing: str = "skip") -> DataFrame:
    """Load each raw export under its declared schema into ``staging/<input name>``.

    ``fmt`` names the export format (``parquet``, ``csv`` with a header line and
    quoted multi-line text, or any Spark source). ``source_dir`` is the folder of all
    exports, or the folder of each table by logical name.

    Values are stored unchanged. Source rows are counted while the table is
    written (an observed metric, no second pass); the stored table is counted
    when read back. A missing input is reported (status ``MISSING``) and
    skipped while the others load; with ``on_missing="raise"`` a missing input
    fails the load before anything is written.
    """
    files = dict(files or DEFAULT_FILES)
    present, rows = {}, []
    for logical, stem in files.items():
        if path_exists(spark, raw_path(source_dir, logical, files, fmt)):
            present[stem] = logical
        else:
            rows.append((stem, None, None, "MISSING"))
    if rows and on_missing == "raise":
        raise FileNotFoundError("missing raw exports: " + ", ".join(r[0] for r in rows))

    def load(item):
        stem, logical = item
        obs = Observation(f"staging_{stem}_{uuid.uuid4().hex}")
        df = read_raw(spark, source_dir, logical, files, fmt)
        stored = wh.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), "staging", stem)
        source_rows = int(obs.get["rows"])
        staged_rows = stored.count()
        return (stem, source_rows, staged_rows, "OK" if source_rows == staged_rows else "MISMATCH")

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        rows += list(pool.map(load, present.items()))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def staged_tables(wh: Warehouse, files: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Staging tables by logical name."""
    files = dict(files or DEFAULT_FILES)
    return {logical: wh.read("staging", stem) for logical, stem in files.items()}


# ---- stage 2: quality scoring ------------------------------------------------------------

def quality_scoring_run(wh: Warehouse, files: Mapping[str, str] | None = None,
                        detected_at: _dt.datetime | None = None) -> DataFrame:
    """Score staging against all 69 rules and replace ``quality/data_quality_results``.

    No outcome stops the run. Scores depend only on staging contents.
    """
    results = R.score(staged_tables(wh, files), Q.all_rules()).withColumn(
        "detected_at", ntz_literal(detected_at or _now()))
    return wh.write(results, "quality", "data_quality_results")


# ---- stage 3: clean layer -----------------------------------------------------------------

def clean_layer_build(wh: Warehouse, files: Mapping[str, str] | None = None,
                      detected_at: _dt.datetime | None = None) -> DataFrame:
    """Write the eight clean tables and the quarantine table; return rows written.

    Only payments lose rows. Every table is replaced in full.
    """
    files = dict(files or DEFAULT_FILES)
    s = staged_tables(wh, files)
    builders = {
        "customers": C.clean_text_table, "orders": C.clean_orders,
        "order_items": C.clean_order_items, "order_payments": C.clean_order_payments,
        "order_reviews": C.clean_order_reviews, "products": C.clean_products,
        "sellers": C.clean_text_table, "product_category_name_translation": C.clean_text_table,
    }
    spark = wh.spark
    invalid = C.invalid_records(s["products"], s["order_payments"], detected_at or _now())
    with ThreadPoolExecutor(max_workers=1) as side:
        quarantine = side.submit(lambda: wh.write(invalid, "quality", "invalid_records").count())
        counts = wh.write_all({files[t]: build(s[t]) for t, build in builders.items()}, "clean",
                              after=lambda name, stored: stored.count())
        out = [(files[t], counts[files[t]]) for t in builders]
        out.append(("invalid_records", quarantine.result()))
    # Batches that were added to an earlier build are part of this one.
    spark.createDataFrame([(uuid.uuid4().hex,)], "build string").coalesce(1).write.mode("overwrite").parquet(
        wh.path("clean", "_build"))
    return spark.createDataFrame(out, "table_name string, rows_written long")


def clean_tables(wh: Warehouse, files: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    files = dict(files or DEFAULT_FILES)
    return {logical: wh.read("clean", stem) for logical, stem in files.items()}


# ---- stage 4: analytics ----------------------------------------------------------------------

VIEW_NAMES = ("order_kpis", "monthly_sales", "category_sales", "payment_analysis", "review_analysis",
              "order_status_share", "customer_analysis", "data_quality_summary")


def build_views(clean: Mapping[str, DataFrame], invalid: DataFrame,
                people: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight KPI views over clean tables (re-typing clean input is a no-op).

    ``people`` is the customer view, if it is stored already.
    """
    o, c, i = clean["orders"], clean["customers"], clean["order_items"]
    return {
        "order_kpis": K.order_kpis(o, c, i, clean["order_reviews"], people),
        "monthly_sales": K.monthly_sales(o, i),
        "category_sales": K.category_sales(i, clean["products"]),
        "payment_analysis": K.payment_analysis(clean["order_payments"]),
        "review_analysis": K.review_analysis(clean["order_reviews"]),
        "order_status_share": K.order_status_share(o),
        "customer_analysis": K.customer_analysis(c, o, i) if people is None else people,
        "data_quality_summary": K.data_quality_summary(invalid, o, clean["products"]),
    }


def write_views(wh: Warehouse, clean: Mapping[str, DataFrame], invalid: DataFrame) -> dict[str, DataFrame]:
    """Replace the eight KPI views.

    The customer view is stored first: the headline KPIs count its people instead of
    joining customers and orders again.
    """
    people = wh.write(K.customer_analysis(clean["customers"], clean["orders"], clean["order_items"]),
                      "analytics", "customer_analysis")
    views = build_views(clean, invalid, people)
    written = wh.write_all({name: v for name, v in views.items() if name != "customer_analysis"}, "analytics")
    return views | written


def analytics_publish(wh: Warehouse, files: Mapping[str, str] | None = None,
                      register_views: bool = True) -> DataFrame:
    """Publish the eight views to ``analytics/<view>`` and return the eight
    informational view-against-base-table checks over the published data.

    With ``register_views`` each published dataset is also registered under its
    name, so later steps and SQL users read it with ``spark.table(name)``.
    """
    clean = clean_tables(wh, files)
    invalid = wh.read("quality", "invalid_records")
    published = write_views(wh, clean, invalid)
    if register_views:
        for name, df in published.items():
            df.createOrReplaceTempView(name)
    return RC.kpi_reconciliation(
        published["order_kpis"], published["monthly_sales"], published["category_sales"],
        published["payment_analysis"], clean["order_items"], clean["orders"], clean["customers"],
        clean["order_payments"])


def published_views(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("analytics", name) for name in VIEW_NAMES}


# ---- stage 5: gate and report export ------------------------------------------------------------

# (section, source query, grain, purpose)
REPORT_SECTIONS = [
    ("Executive Summary", "executive_summary", "one row per headline value", "summary cards"),
    ("Monthly Trend", "monthly_trend", "one row per purchase month", "GMV trend chart"),
    ("Category Sales", "top_categories", "one row per category, top ten", "category bar chart"),
    ("Payment Analysis", "payment_analysis", "one row per payment type", "payment mix"),
    ("Review Analysis", "review_analysis", "one row per review score", "review distribution"),
    ("Order Status", "order_status_share", "one row per order status", "status share chart"),
    ("Customer Analysis", "customer_type_summary", "one row per customer type", "one-time vs repeat"),
    ("Top Customers", "top_customers", "one row per person, top 500", "customer table"),
    ("Data Quality", "quality_metrics_long", "one row per quality metric", "quality summary"),
]


def report_datasets(views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "executive_summary": P.executive_summary(views["order_kpis"]),
        "monthly_trend": P.monthly_trend(views["monthly_sales"]),
        "top_categories": P.top_categories(views["category_sales"]),
        "payment_analysis": views["payment_analysis"],
        "review_analysis": views["review_analysis"],
        "order_status_share": views["order_status_share"],
        "customer_type_summary": P.customer_type_summary(views["customer_analysis"]),
        "top_customers": P.top_customers(views["customer_analysis"]),
        "quality_metrics_long": P.quality_metrics_long(views["data_quality_summary"]),
    }


def report_export(wh: Warehouse, csv_dir: str | None = None) -> DataFrame:
    """Run the report gate; on success write one dataset per section and the manifest.

    Raises :class:`CheckFailed` (and writes nothing) when any gate check fails.
    With ``csv_dir`` each section is also written there as one CSV file with a
    header (sections are small by construction: at most a few hundred rows),
    for people who open the report in a spreadsheet.
    """
    views = published_views(wh)
    gate = RC.report_gate(views["order_kpis"], views["category_sales"], views["monthly_sales"])
    require_all_passed(gate, "report gate")
    data = report_datasets(views)
    counts = wh.write_all(data, "report", after=lambda name, stored: stored.count())
    rows = [(section, source, grain, purpose, counts[source])
            for section, source, grain, purpose in REPORT_SECTIONS]
    if csv_dir:
        for _, source, _, _ in REPORT_SECTIONS:
            (wh.read("report", source).coalesce(1).write.mode("overwrite").option("header", True)
             .option("escape", '"').csv(f"{csv_dir.rstrip('/')}/{source}"))
    manifest = wh.spark.createDataFrame(
        rows, "section string, source string, grain string, purpose string, rows long")
    return wh.write(manifest, "report", "_manifest")


# ---- stage 6: baseline validation -------------------------------------------------------------------

class BaselineFailed(CheckFailed):
    """Raised after all baseline metrics were computed, when any of them missed."""

    def __init__(self, message: str, rows: list):
        super().__init__(message)
        self.rows = rows


def baseline_validation(wh: Warehouse, expected: DataFrame) -> DataFrame:
    """Compare the 14 published metrics with ``expected`` (metric, expected).

    All rows are computed first; then any miss raises :class:`BaselineFailed`.
    """
    clean = clean_tables(wh)
    views = published_views(wh)
    metrics = RC.baseline_metrics(views["order_kpis"], clean["order_payments"],
                                  views["data_quality_summary"], wh.read("quality", "invalid_records"))
    result = RC.baseline_validation(metrics, expected)
    rows = result.collect()
    missed = [r["metric"] for r in rows if not r["passed"]]
    if missed:
        raise BaselineFailed("baseline validation failed: " + ", ".join(missed), rows)
    return wh.spark.createDataFrame(rows, result.schema)


# ---- stage 7: snapshot -------------------------------------------------------------------------------

def report_snapshot(wh: Warehouse, at: _dt.datetime, history_dir: str | None = None) -> DataFrame:
    """Replace the latest report copy and add a copy labelled with ``at``.

    The label is ``YYYYmmdd_HHMMSS``; when it exists already ``_1``, ``_2``, ...
    is appended, and copies are written with ``errorifexists``, so no earlier
    copy is ever overwritten. A manifest row per section is appended to
    ``<history>/manifest`` (partitioned by snapshot): reading it lists every copy.
    """
    spark = wh.spark
    history = (history_dir or f"{wh.root}/report_history").rstrip("/")
    base = at.strftime("%Y%m%d_%H%M%S")
    label, k = base, 0
    while path_exists(spark, f"{history}/copies/{label}"):
        k += 1
        label = f"{base}_{k}"
    def copy(section_source):
        section, source = section_source
        data = wh.read("report", source)
        data.write.mode("overwrite").parquet(f"{history}/latest/{source}")
        data.write.mode("errorifexists").parquet(f"{history}/copies/{label}/{source}")
        return (label, section, spark.read.parquet(f"{history}/copies/{label}/{source}").count())

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(copy, [(section, source) for section, source, _, _ in REPORT_SECTIONS]))
    manifest = spark.createDataFrame(rows, "snapshot string, section string, rows long")
    manifest.drop("snapshot").write.mode("errorifexists").parquet(f"{history}/manifest/snapshot={label}")
    return manifest


def snapshot_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Every snapshot taken so far: (snapshot, section, rows)."""
    return spark.read.parquet(f"{history_dir.rstrip('/')}/manifest").select("snapshot", "section", "rows")


# ---- the whole flow ------------------------------------------------------------------------------------

def full_refresh(spark: SparkSession, source_dir: str | Mapping[str, str], wh: Warehouse, expected: DataFrame,
                 snapshot_at: _dt.datetime | None = None, history_dir: str | None = None,
                 files: Mapping[str, str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Stage, score, clean, publish, gate and export, validate, then snapshot.

    ``source_dir`` and ``fmt`` name the raw exports, as for ``staging_load``.

    The first failing stage raises and stops the later ones (earlier outputs
    remain); the snapshot is taken only after validation passes. Returns one
    row per stored output: (layer, name, rows).
    """
    files = dict(files or DEFAULT_FILES)
    run_at = snapshot_at or _now()
    audit = staging_load(spark, source_dir, wh, files, fmt)
    missing = [r["table_name"] for r in audit.collect() if r["status"] != "OK"]
    if missing:
        raise CheckFailed("staging load incomplete: " + ", ".join(missing))
    quality_scoring_run(wh, files, run_at)
    clean_layer_build(wh, files, run_at)
    analytics_publish(wh, files)
    report_export(wh)
    baseline_validation(wh, expected)
    report_snapshot(wh, run_at, history_dir)
    outputs = ([("staging", stem) for stem in files.values()]
               + [("quality", "data_quality_results"), ("quality", "invalid_records")]
               + [("clean", stem) for stem in files.values()]
               + [("analytics", v) for v in VIEW_NAMES]
               + [("report", source) for _, source, _, _ in REPORT_SECTIONS])
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(lambda o: (o[0], o[1], wh.read(o[0], o[1]).count()), outputs))
    return spark.createDataFrame(rows, "layer string, name string, rows long")


STAGING_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{stem}' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS staged_rows, 'OK' AS status FROM {stem}"
    for stem in DEFAULT_FILES.values())

CLEAN_LAYER_BUILD_SQL = " UNION ALL ".join(
    [f"SELECT '{stem}' AS table_name, COUNT(*) AS rows_written FROM {stem}"
     + (" WHERE payment_installments >= 1" if stem == "order_payments" else "")
     for stem in DEFAULT_FILES.values()]
    + ["SELECT 'invalid_records', (SELECT COUNT(*) FROM products WHERE product_weight_g IS NULL "
       "OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL "
       "OR product_weight_g <= 0) + (SELECT COUNT(*) FROM order_payments WHERE payment_installments < 1)"])


# ---- incremental refresh -----------------------------------------------------------------------------

CLEAN_BUILDERS = {
    "customers": C.clean_text_table, "orders": C.clean_orders, "order_items": C.clean_order_items,
    "order_payments": C.clean_order_payments, "order_reviews": C.clean_order_reviews,
    "products": C.clean_products, "sellers": C.clean_text_table,
    "product_category_name_translation": C.clean_text_table,
}


def incremental_clean_refresh(wh: Warehouse, new_rows: Mapping[str, DataFrame], batch_id: str,
                              files: Mapping[str, str] | None = None,
                              detected_at: _dt.datetime | None = None) -> DataFrame:
    """Clean only newly arrived raw rows, then republish the analytics views.

    Cleaning is row-wise, so the new rows' clean output is written as its own
    ``batch_id=<id>`` partition beside the tables of the last full build (if there
    is one); rerunning a batch replaces exactly that partition, so a retried refresh
    never duplicates rows. Tables without new rows stay as they are. The views are
    then rebuilt from the clean layer, which now equals what a full rebuild over all
    raw rows gives. Returns (layer, name, rows) for every clean table and view.
    """
    files = dict(files or DEFAULT_FILES)
    spark = wh.spark
    build = spark.read.parquet(wh.path("clean", "_build")).first()["build"] if wh.exists("clean", "_build") else "first"
    batches = f"{wh.path('clean_batches', build)}"
    for logical, df in new_rows.items():
        CLEAN_BUILDERS[logical](df).write.mode("overwrite").parquet(f"{batches}/{files[logical]}/batch_id={batch_id}")
    nothing = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in files}
    if "products" in new_rows or "order_payments" in new_rows:
        C.invalid_records(*(new_rows.get(t, nothing[t]) for t in ("products", "order_payments")), detected_at or _now(),
                          ).write.mode("overwrite").parquet(f"{batches}/invalid_records/batch_id={batch_id}")

    def whole(layer: str, name: str, empty: DataFrame) -> DataFrame:
        """The table of the last full build with all batches added since."""
        built = wh.read(layer, name) if build != "first" else empty
        if not path_exists(spark, f"{batches}/{name}"):
            return built
        return built.unionByName(spark.read.parquet(f"{batches}/{name}").drop("batch_id"))

    clean = {t: whole("clean", stem, CLEAN_BUILDERS[t](nothing[t])) for t, stem in files.items()}
    invalid = whole("quality", "invalid_records", C.invalid_records(
        nothing["products"], nothing["order_payments"], detected_at or _now()))
    views = write_views(wh, clean, invalid)
    rows = [("clean", files[t], clean[t].count()) for t in files] + \
        [("quality", "invalid_records", invalid.count())] + \
        [("analytics", name, v.count()) for name, v in views.items()]
    return spark.createDataFrame(rows, "layer string, name string, rows long")
