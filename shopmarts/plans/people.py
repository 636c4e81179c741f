"""What people buy over time: value scores, repeat intervals and the history of the headline KPIs.

An order belongs to a person when any of its rows carries a customer id of theirs. Its
time is that of all its rows together, however often they repeat. A person with a great
many orders is never one task's work: orders are added up per month or day before those
of one person meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.columns import count_if, month_start, ratio
from shopmarts.operators.aggregates import rows_below
from shopmarts.plans.clean import clean_order_items, clean_order_reviews
from shopmarts.plans.kpis import MONEY_TOTAL, order_item_totals

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def micros(ts: str) -> Column:
    """A zone-less time as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def person_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and order: ``customer_unique_id, order_id, first_ts, last_ts``."""
    times = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("first_ts"), F.max("order_purchase_timestamp").alias("last_ts"))
    people = customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id").distinct()
    pairs = orders.select("order_id", "customer_id").distinct().join(people, "customer_id")
    return pairs.select("customer_unique_id", "order_id").distinct().join(times, "order_id").select(
        "customer_unique_id", "order_id", "first_ts", "last_ts")


def customer_rfm_scores(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Score people from 1 to 5 by how recently, how often and for how much they bought.

    A score is 1 plus the number of whole fifths of all people who are strictly below, so
    equal people share a score. People without any purchase time are left out; missing
    prices count as 0. Only the four values at which each score rises leave the ranking,
    so people aren't joined with their ranks.
    """
    totals = order_item_totals(items).select("order_id", "gmv")
    people = person_orders(customers, orders).join(totals, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("last_ts").alias("last_order_date"), F.count("*").alias("total_orders"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY_TOTAL).alias("total_gmv")).where("last_order_date IS NOT NULL")
    # Per measure its whole-number value and the size of a step of values.
    measures = {"recency_score": (micros("last_order_date"), HOUR_MICROS), "frequency_score": (F.col("total_orders"), 1000),
                "value_score": ((F.col("total_gmv") * 100).cast("long"), 100_000)}
    values = people.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value"), F.lit(size).cast("long").alias("size"))
        for name, (value, size) in measures.items()])).alias("m")).select("m.*")
    ranked = rows_below(values, "value", F.floor(F.col("value") / F.col("size")), ["measure", "size"])
    score = 1 + F.floor(5 * F.col("below") / F.col("total"))
    rises = ranked.groupBy("measure").agg(F.array(*[
        F.min(F.when(score >= s, F.col("value"))) for s in range(2, 6)]).alias("at"))
    marks = rises.agg(F.map_from_entries(F.collect_list(F.struct("measure", "at"))).alias("marks"))

    def passed(name: str, value: Column) -> Column:
        return F.size(F.filter(F.col("marks")[name], lambda at: at <= value))

    return people.withColumn("marks", marks.scalar()).select(
        "customer_unique_id", "last_order_date", "total_orders", "total_gmv",
        *[(1 + passed(name, value)).alias(name) for name, (value, _) in measures.items()])


def repeat_purchase_interval(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days between people's consecutive purchases, per month of their first purchase.

    Orders without a purchase time are ignored; purchases at the same time are 0 days
    apart. Orders are put in order within each day of a person, and then the days, so that
    a reseller's orders are spread over many tasks.
    """
    bought = person_orders(customers, orders).where("first_ts IS NOT NULL").select(
        "customer_unique_id", micros("first_ts").alias("at"), F.to_date("first_ts").alias("day"))
    within = Window.partitionBy("customer_unique_id", "day").orderBy("at")
    person = Window.partitionBy("customer_unique_id")
    days = bought.groupBy("customer_unique_id", "day").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n")).select(
        "customer_unique_id", "day", F.min("day").over(person).alias("start"), F.sum("n").over(person).alias("orders"),
        (F.col("first") - F.lag("last").over(person.orderBy("day"))).alias("gap")).where("orders > 1").withColumn(
        "cohort_month", F.trunc("start", "month").cast("timestamp_ntz"))
    same_day = bought.withColumn("gap", F.col("at") - F.lag("at").over(within)).where("gap IS NOT NULL")
    gaps = days.where("gap IS NOT NULL").select("cohort_month", "gap").unionAll(
        same_day.select("customer_unique_id", "day", "gap").join(
            days.select("customer_unique_id", "day", "cohort_month"), ["customer_unique_id", "day"]).select("cohort_month", "gap"))
    ranked = rows_below(gaps, "gap", F.floor(F.col("gap") / HOUR_MICROS), ["cohort_month"])
    middle = [F.floor((F.col("total") - k) / 2) for k in (1, 0)]
    holds = [F.when((F.col("below") <= m) & (m < F.col("below") + F.col("n")), F.col("gap")) for m in middle]
    summary = ranked.groupBy("cohort_month").agg(
        F.sum("n").alias("intervals"),
        (F.sum(F.col("gap").cast("decimal(19,0)") * F.col("n")).cast("double") / F.sum("n") / DAY_MICROS).alias("avg_days"),
        ((F.max(holds[0]) + F.max(holds[1])) / 2 / DAY_MICROS).alias("median_days"))
    people = days.where("day = start").groupBy("cohort_month").agg(F.count("*").alias("repeat_customers"))
    return people.join(summary, "cohort_month").select(
        "cohort_month", "repeat_customers", "intervals", "avg_days", "median_days").orderBy("cohort_month")


def kpi_history_backfill(orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The headline KPIs as they stood at the end of every month, from the first purchase to the last.

    An order counts from its earliest purchase time; orders without one are left out.
    People count from their first order and as repeat buyers from their second, so running
    totals give distinct people without counting them again for each month. Reviews count
    from their creation, whatever their order.
    """
    once = orders.groupBy("order_id").agg(month_start(F.min("order_purchase_timestamp")).alias("month")).where(
        "month IS NOT NULL")
    per_order = clean_order_items(items).groupBy("order_id").agg(F.count("*").alias("items"), F.sum("price").alias("gmv"))
    sales = once.join(per_order, "order_id", "left").groupBy("month").agg(
        F.count("*").alias("orders"), F.sum("items").alias("items"), F.sum("gmv").alias("gmv"))

    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("customer_unique_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    people = person_orders(customers, orders).where("first_ts IS NOT NULL").groupBy(
        "customer_unique_id", month_start("first_ts").alias("month")).agg(F.count("*").alias("n")).withColumn(
        "earlier", earlier).groupBy("month").agg(
        count_if(F.col("earlier") == 0).alias("people"),
        count_if((F.col("earlier") <= 1) & (F.col("earlier") + F.col("n") > 1)).alias("repeat_people"))
    reviewed = clean_order_reviews(reviews).where("review_creation_date IS NOT NULL").groupBy(
        month_start("review_creation_date").alias("month")).agg(
        F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))

    months = once.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"), F.lit(True).alias("listed"))
    added = months
    for part in (sales, people, reviewed):
        added = added.unionByName(part, allowMissingColumns=True)
    names = ["orders", "people", "repeat_people", "items", "gmv", "score", "scores"]
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = added.groupBy("month").agg(F.max("listed").alias("listed"), *[F.sum(c).alias(c) for c in names]).select(
        "month", "listed", *[F.sum(c).over(so_far).alias(c) for c in names])

    def count(name: str, alias: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(alias)

    return running.where("listed").select(
        "month", count("orders", "total_orders"), count("people", "total_customers"),
        count("repeat_people", "repeat_customers"), count("items", "total_items"), F.col("gmv").cast(MONEY_TOTAL).alias("gmv"),
        ratio("gmv", "orders").alias("aov"), ratio("score", "scores").alias("average_review_score")).orderBy("month")


_PERSON_ORDERS_SQL = """
t AS (SELECT order_id, MIN(order_purchase_timestamp) AS first_ts, MAX(order_purchase_timestamp) AS last_ts
      FROM shop_orders GROUP BY order_id),
po AS (SELECT DISTINCT c.customer_unique_id, t.* FROM customers c JOIN shop_orders o USING (customer_id)
       JOIN t ON t.order_id = o.order_id WHERE c.customer_unique_id IS NOT NULL)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_PERSON_ORDERS_SQL},
g AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2))) AS gmv FROM order_items GROUP BY order_id),
p AS (SELECT customer_unique_id, MAX(last_ts) AS last_order_date, COUNT(*) AS total_orders,
        CAST(COALESCE(SUM(gmv), 0) AS DECIMAL(28,2)) AS total_gmv
      FROM po LEFT JOIN g USING (order_id) GROUP BY customer_unique_id HAVING MAX(last_ts) IS NOT NULL)
SELECT *,
  CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY total_orders) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY total_gmv) - 1) // COUNT(*) OVER () AS INT) AS value_score
FROM p
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH {_PERSON_ORDERS_SQL},
s AS (SELECT customer_unique_id, MIN(first_ts) OVER w AS start, COUNT(*) OVER w AS n,
        epoch_us(first_ts) - LAG(epoch_us(first_ts)) OVER (PARTITION BY customer_unique_id ORDER BY first_ts) AS gap
      FROM po WHERE first_ts IS NOT NULL WINDOW w AS (PARTITION BY customer_unique_id))
SELECT CAST(date_trunc('month', start) AS TIMESTAMP) AS cohort_month, COUNT(DISTINCT customer_unique_id) AS repeat_customers,
  COUNT(gap) AS intervals, AVG(gap) / 86400e6 AS avg_days, MEDIAN(gap) / 86400e6 AS median_days
FROM s WHERE n > 1 GROUP BY 1 ORDER BY 1
"""

KPI_HISTORY_BACKFILL_SQL = f"""
WITH {_PERSON_ORDERS_SQL},
d AS (SELECT * FROM t WHERE first_ts IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(first_ts))::TIMESTAMP, MAX(first_ts), INTERVAL 1 MONTH))
             AS TIMESTAMP) AS month FROM d),
i AS (SELECT first_ts, CAST(price AS DECIMAL(18,2)) AS price FROM order_items JOIN d USING (order_id)),
pm AS (SELECT month, customer_unique_id, COUNT(*) AS n FROM m JOIN po ON first_ts < month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT month,
  (SELECT COUNT(*) FROM d WHERE first_ts < month + INTERVAL 1 MONTH) AS total_orders,
  (SELECT COUNT(*) FROM pm WHERE pm.month = m.month) AS total_customers,
  (SELECT COUNT(*) FROM pm WHERE pm.month = m.month AND n > 1) AS repeat_customers,
  (SELECT COUNT(*) FROM i WHERE first_ts < month + INTERVAL 1 MONTH) AS total_items,
  (SELECT CAST(SUM(price) AS DECIMAL(28,2)) FROM i WHERE first_ts < month + INTERVAL 1 MONTH) AS gmv,
  (SELECT SUM(price) FROM i WHERE first_ts < month + INTERVAL 1 MONTH)::DOUBLE
    / (SELECT COUNT(*) FROM d WHERE first_ts < month + INTERVAL 1 MONTH) AS aov,
  (SELECT AVG(review_score) FROM order_reviews WHERE review_creation_date < month + INTERVAL 1 MONTH) AS average_review_score
FROM m ORDER BY month
"""
