"""Enforcing the rule catalog's actions on staging rows (opt-in).

The default clean layer only quarantines bad product measures and payments
with fewer than one installment. Enforcement applies every rule's documented
action instead, splitting each table into kept rows and quarantined rows that
carry the ids of *every* rule they failed:

* HIGH-severity row rules (completeness, ranges, chronology) and referential
  rules: quarantine the row;
* key uniqueness: quarantine duplicates; per key the row that sorts first by
  all its columns survives (one copy of it, if it is repeated verbatim);
* LOW-severity completeness: keep; a missing product category is mapped to
  'Unknown' on the kept row.

The keys that break a key rule (repeated keys, references without a parent) are
found and stored first. They are normally few, so the tables themselves are then
split by broadcast joins, without a shuffle of whole rows. Only rows with a
repeated key take part in choosing a survivor.

Duplicates are found without windows or row ids: rows are first counted per
distinct content (map-side combined), the survivor per key is a ``min`` of the
row struct, and copies are re-expanded from their counts (in bounded ranges
spread over tasks, so even a row repeated billions of times never builds one
huge array). Everything is deterministic, so a recomputed partition gives the
same split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import row_json
from shopmarts.operators.aggregates import broadcast_if_few, expand_copies, one_row
from shopmarts.operators import rules as R
from shopmarts.plans import catalog as Q
from shopmarts.session import run_dir
from shopmarts.sources.warehouse import Warehouse

QUARANTINE_ROW = "quarantine_row"
QUARANTINE_DUPLICATE = "quarantine_duplicate"
KEEP = "keep"
MAP_UNKNOWN = "map_unknown"


@dataclass(frozen=True)
class Enforced:
    kept: DataFrame
    quarantined: DataFrame


def default_actions(rules: Sequence[R.Rule]) -> dict[str, str]:
    """The catalog's action per rule id."""
    out = {}
    for r in rules:
        if isinstance(r, R.UniqueKeyRule):
            out[r.rule_id] = QUARANTINE_DUPLICATE
        elif r.rule_id == "COMP-products-product_category_name":
            out[r.rule_id] = MAP_UNKNOWN
        elif r.severity == "LOW":
            out[r.rule_id] = KEEP
        else:
            out[r.rule_id] = QUARANTINE_ROW
    return out


def _failing_keys(children: Mapping[str, DataFrame], tables: Mapping[str, DataFrame],
                  rules: Sequence[R.Rule], actions: Mapping[str, str]) -> dict[str, DataFrame]:
    """The stored key values that break each quarantining key rule of ``children``, by rule id.

    All rules about one parent key are answered by one pass over the keys of its tables.
    """
    unique = {(r.table, r.keys): r for r in rules if isinstance(r, R.UniqueKeyRule)
              and r.table in children and actions.get(r.rule_id) == QUARANTINE_DUPLICATE}
    parents: dict[tuple[str, str], list[R.ForeignKeyRule]] = {}
    for r in rules:
        if isinstance(r, R.ForeignKeyRule) and r.child in children and actions.get(r.rule_id) == QUARANTINE_ROW:
            parents.setdefault((r.parent, r.parent_column), []).append(r)
    frames, wanted = {}, {}
    for (parent, column), group in parents.items():
        name, own = f"{parent}-{column}", unique.pop((parent, (column,)), None)
        usage = R.key_usage((children if own else tables)[parent], column, [(children[r.child], r.column) for r in group])
        frames[name] = usage.where("parents != 1" if own else "parents = 0")
        for i, r in enumerate(group):
            wanted[r.rule_id] = name, f"parents = 0 AND children{i} > 0 AND _key IS NOT NULL", [f"_key AS `{r.column}`"]
        if own:
            wanted[own.rule_id] = name, "parents > 1", [f"_key AS `{column}`"]
    for r in unique.values():
        frames[r.rule_id] = children[r.table].groupBy(*r.keys).agg(F.count("*").alias("parents")).where("parents > 1")
        wanted[r.rule_id] = r.rule_id, "parents > 1", [f"`{k}`" for k in r.keys]
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    stored = Warehouse(spark, run_dir(spark, "failing_keys")).write_all(frames, "keys")
    return {rule: broadcast_if_few(stored[name].where(condition).selectExpr(*columns))
            for rule, (name, condition, columns) in wanted.items()}


def _same_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(other[f"{prefix}{k}"])
        cond = c if cond is None else (cond & c)
    return cond


def _with_duplicate_flag(df: DataFrame, keys: Sequence[str], repeated: DataFrame) -> DataFrame:
    """All rows with ``_dup``: true for rows of the ``repeated`` keys other than each key's survivor."""
    cols = df.columns
    repeated = repeated.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    again = _same_keys(df, repeated, keys, "_r_")
    distinct = df.join(repeated, again, "left_semi").groupBy(*cols).agg(F.count("*").alias("_copies"))
    survivors = distinct.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.min(F.struct(*cols)).alias("_survivor"))
    joined = distinct.join(survivors, _same_keys(distinct, survivors, keys, "_k_"), "left")
    is_survivor = F.struct(*[joined[c] for c in cols]).eqNullSafe(F.col("_survivor"))
    flagged = joined.select(*[joined[c] for c in cols], is_survivor.alias("_is_survivor"), "_copies")
    expanded = expand_copies(flagged, "_copies").select(
        *cols, (~(F.col("_is_survivor") & (F.col("_copy") == 1))).alias("_dup"))
    return df.join(repeated, again, "left_anti").withColumn("_dup", F.lit(False)).unionByName(expanded)


def tag_table(table: str, df: DataFrame, tables: Mapping[str, DataFrame], rules: Sequence[R.Rule],
              actions: Mapping[str, str], failing: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The table's rows (copies re-expanded) with ``failed_rule_ids``, the ids of
    every quarantining rule the row fails, and ``quarantined`` (any failure).

    Rows with no failure already carry their mapped values (for example a
    missing category read as 'Unknown'); quarantined rows keep the raw values.
    ``failing`` holds the keys that break each key rule, if they are known already.
    """
    if failing is None:
        failing = _failing_keys({table: df}, tables, rules, actions)
    raw_cols = df.columns
    work = df
    failures: list[str] = []
    for r in rules:
        if isinstance(r, R.UniqueKeyRule) and r.table == table and actions.get(r.rule_id) == QUARANTINE_DUPLICATE:
            work = _with_duplicate_flag(work.select(*raw_cols), r.keys, failing[r.rule_id])
            failures.append(f"CASE WHEN _dup THEN '{r.rule_id}' END")
    for i, r in enumerate(rules):
        if isinstance(r, R.ForeignKeyRule) and r.child == table and actions.get(r.rule_id) == QUARANTINE_ROW:
            orphans = failing[r.rule_id].select(F.col(r.column).alias(f"_orphan{i}"))
            work = work.join(orphans, work[r.column] == orphans[f"_orphan{i}"], "left")
            failures.append(f"CASE WHEN `{r.column}` IS NULL OR _orphan{i} IS NOT NULL THEN '{r.rule_id}' END")
    for r in rules:
        if isinstance(r, R.RowRule) and r.table == table and actions.get(r.rule_id) == QUARANTINE_ROW:
            cond = r.fails if r.in_scope is None else f"({r.in_scope}) AND ({r.fails})"
            rid = r.rule_id.replace("'", "\\'")
            failures.append(f"CASE WHEN coalesce({cond}, false) THEN '{rid}' END")
    failed = (f"filter(array({', '.join(failures)}), x -> x IS NOT NULL)" if failures
              else "CAST(array() AS array<string>)")
    tagged = work.selectExpr(*[f"`{c}`" for c in raw_cols], f"{failed} AS failed_rule_ids")
    mapped = {r.column_name for r in rules if isinstance(r, R.RowRule) and r.table == table
              and actions.get(r.rule_id) == MAP_UNKNOWN}
    out = [f"CASE WHEN size(failed_rule_ids) = 0 THEN coalesce(`{c}`, 'Unknown') ELSE `{c}` END AS `{c}`"
           if c in mapped else f"`{c}`" for c in raw_cols]
    return tagged.selectExpr(*out, "failed_rule_ids", "size(failed_rule_ids) > 0 AS quarantined")


def split_tagged(table: str, tagged: DataFrame) -> Enforced:
    """Kept and quarantined rows of a tagged table (stored or not)."""
    raw_cols = [c for c in tagged.columns if c not in ("failed_rule_ids", "quarantined")]
    kept = tagged.filter(~F.col("quarantined")).select(*raw_cols)
    quarantined = tagged.filter(F.col("quarantined")).select(
        F.lit(table).alias("source_table"), "failed_rule_ids",
        row_json(raw_cols).alias("original_values_or_context"))
    return Enforced(kept, quarantined)


def enforce_table(table: str, df: DataFrame, tables: Mapping[str, DataFrame],
                  rules: Sequence[R.Rule], actions: Mapping[str, str]) -> Enforced:
    """Split one table into kept and quarantined rows under the given actions."""
    return split_tagged(table, tag_table(table, df, tables, rules, actions))


def tag_tables(tables: Mapping[str, DataFrame], rules: Sequence[R.Rule] | None = None,
               actions: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Tagged rows of every table under the catalog's actions (see :func:`tag_table`)."""
    rules = list(rules or Q.all_rules())
    acts = dict(default_actions(rules))
    acts.update(actions or {})
    failing = _failing_keys(tables, tables, rules, acts)
    return {t: tag_table(t, df, tables, rules, acts, failing) for t, df in tables.items()}


def enforce_rules(tables: Mapping[str, DataFrame], rules: Sequence[R.Rule] | None = None,
                  actions: Mapping[str, str] | None = None) -> dict[str, Enforced]:
    """Kept and quarantined rows of every table under the catalog's actions."""
    return {t: split_tagged(t, tagged) for t, tagged in tag_tables(tables, rules, actions).items()}


def enforcement_summary(tables: Mapping[str, DataFrame], result: Mapping[str, Enforced]) -> DataFrame:
    """Per table: input rows, kept rows and quarantined rows (kept + quarantined = input)."""
    parts = []
    for t, df in tables.items():
        e = result[t]
        parts.append(one_row(df.agg(F.count("*").alias("input_rows")),
                             e.kept.agg(F.count("*").alias("kept_rows")),
                             e.quarantined.agg(F.count("*").alias("quarantined_rows")))
                     .select(F.lit(t).alias("table_name"), "input_rows", "kept_rows", "quarantined_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
