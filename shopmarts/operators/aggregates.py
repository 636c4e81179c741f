"""Aggregation building blocks that stay exact and skew-safe at any scale.

* A distinct count next to other aggregates is planned by Spark as a
  two-level aggregation (group by key + counted column, then by key) with
  map-side combining; views keep to one distinct count per aggregate, and
  where two are needed the input is reduced first.
* "First row per key" is an ordinary aggregate of a struct (min of
  ``(priority, tie-break, payload)``), so a hot key is combined map-side
  instead of being sorted inside one window partition.
* Top-n uses ``orderBy().limit()``, which Spark runs as a per-partition
  bounded heap (``TakeOrderedAndProject``), never a global sort.
* Totals and one-row aggregates are attached by joins on group keys or as
  scalar subqueries, never by a cross join or an unpartitioned window.
* Repeated rows are re-expanded in bounded ranges spread over tasks.
* Ranks and medians come from counts per value and running totals in two
  levels, so no task ever sorts all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by_priority(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                      payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row that sorts first by ``order``.

    Implemented as ``min(struct(order..., payload...))`` per key: an algebraic
    aggregate with map-side combining, safe for keys that hold many rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def ranked_top(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank column in front.

    ``order`` must be a total order (end it with a unique key) so ranks are
    deterministic. Only ``n`` rows ever meet in one partition.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def share_of_total(df: DataFrame, count_col: str, out_col: str,
                   partition_by: Sequence[str] = (), scale: float = 100.0) -> DataFrame:
    """Add ``count * scale / total``, the total being the sum of ``count_col``
    over all rows (or per ``partition_by`` group, nulls grouping together).

    The total is an aggregate attached back (per group by a join on the group
    keys, overall as a scalar subquery), so no window gathers the rows into a
    single task however many groups exist.
    """
    keys = list(partition_by)
    totals = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        F.sum(count_col).alias("_total"))
    if keys:
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_key_{k}"))
            cond = c if cond is None else (cond & c)
        joined = df.join(totals, cond, "left")
    else:
        joined = df.withColumn("_total", totals.select("_total").scalar())
    share = F.col(count_col).cast("double") * scale / F.col("_total").cast("double")
    return joined.select(*[F.col(c) for c in df.columns], share.alias(out_col))


def expand_copies(df: DataFrame, count_col: str, index_col: str = "_copy",
                  chunk: int = 100_000) -> DataFrame:
    """One row per copy: a row with ``count_col = n`` becomes ``n`` rows numbered 1..n.

    Rows of at most ``chunk`` copies expand where they are. Larger counts are cut into
    ranges of that size, which are spread over tasks before they expand, so a row repeated
    a great many times is shared by many tasks.
    """
    n = F.col(count_col).cast("long")
    few = df.where((n > 0) & (n <= chunk)).withColumn(index_col, F.explode(F.sequence(F.lit(1).cast("long"), n)))
    ranges = df.where(n > chunk).withColumn("_range", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    spread = ranges.repartition(F.xxhash64(*ranges.columns))
    first = F.col("_range") * chunk + 1
    last = F.least(n, F.col("_range") * chunk + chunk)
    return few.unionByName(spread.withColumn(index_col, F.explode(F.sequence(first, last))).drop("_range"))


def broadcast_if_few(stored: DataFrame, most: int = 500_000) -> DataFrame:
    """A stored table of keys, marked for a broadcast join if it has at most ``most`` rows.

    The table joined to it is then not shuffled; a longer list of keys is joined by a shuffle.
    """
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored


def rows_below(values: DataFrame, value: str, step: Column, groups: Sequence[str]) -> DataFrame:
    """How many rows of its group hold a lower value, for every distinct value.

    Returns ``groups..., value, n, below, total``: the rows holding the value, those
    holding a lower one, and all rows of the group. ``step`` must not fall where the value
    grows, and splits each group into parts: values are put in order within a part, and
    parts within their group, so neither may grow with the number of rows. Groups and values
    must not be null.
    """
    keys = [*groups, "_step"]
    counts = values.groupBy(*groups, value).agg(F.count("*").alias("n")).withColumn("_step", step)
    group = Window.partitionBy(*groups)
    before = group.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy(*keys).agg(F.sum("n").alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(group).alias("total"))
    lower = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_lower", F.coalesce(F.sum("n").over(lower), F.lit(0))).join(starts, keys).select(
        *groups, value, "n", (F.col("_start") + F.col("_lower")).alias("below"), "total")


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side, as one row.

    Each frame becomes one struct-valued scalar subquery (Spark runs every
    aggregate once, also when frames nest), so no join of any kind is
    involved. Column names must be unique across the frames.
    """
    base = frames[0].sparkSession.range(1)
    packed = base.select(*[f.select(F.struct(*[F.col(c) for c in f.columns])).scalar().alias(f"_row{i}")
                           for i, f in enumerate(frames)])
    return packed.select(*[F.col(f"_row{i}.{c}").alias(c) for i, f in enumerate(frames) for c in f.columns])
