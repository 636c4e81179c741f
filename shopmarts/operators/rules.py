"""Declarative data-quality rules and their scoring.

A rule is plain data (names and SQL predicate text), so a catalog can be built
before any session exists. Scoring compiles the rules into few Spark jobs:

* Row-level rules (completeness, validity, chronology, scoped completeness) of
  one table become conditional counts inside **one** aggregate over that table:
  one scan per table however many rules it has.
* Key rules pre-aggregate to one row per key value (map-side combined), so a
  key held by a third of all rows, or the null key, costs one row downstream.
  All rules about one parent key share a single aggregate over the parent and
  its children, so each table's keys are shuffled once and nothing is joined.

Every rule yields ``total_records`` and ``failed_records``; :func:`finalize`
adds the percentage and the PASS / WARN / FAIL status.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import with_short_ids


RESULT_COLUMNS = ("rule_id", "table_name", "column_name", "quality_dimension", "severity",
                  "total_records", "failed_records", "failure_percentage", "status")


@dataclass(frozen=True)
class RowRule:
    """A rule decided row by row.

    ``in_scope`` selects the rows counted in the total (SQL text, ``None`` = all
    rows); ``fails`` is true for a failing row in scope (SQL text).
    """

    rule_id: str
    table: str
    column_name: str
    dimension: str
    fails: str
    in_scope: str | None = None
    severity: str = "HIGH"

    def total_sql(self) -> str:
        return "count(*)" if self.in_scope is None else f"count(CASE WHEN {self.in_scope} THEN 1 END)"

    def failed_sql(self) -> str:
        cond = self.fails if self.in_scope is None else f"({self.in_scope}) AND ({self.fails})"
        return f"count(CASE WHEN {cond} THEN 1 END)"


def completeness(table: str, column: str, severity: str = "HIGH") -> RowRule:
    """Failed = rows where the column is null; total = all rows."""
    return RowRule(f"COMP-{table}-{column}", table, column, "COMPLETENESS",
                   fails=f"`{column}` IS NULL", severity=severity)


def validity(table: str, column: str, violation: str) -> RowRule:
    """Failed = non-null values meeting ``violation``; total = non-null values."""
    return RowRule(f"DOM-{table}-{column}", table, column, "VALIDITY",
                   fails=f"({violation})", in_scope=f"`{column}` IS NOT NULL")


def chronology(table: str, earlier: str, later: str, required: Sequence[str]) -> RowRule:
    """Failed = all ``required`` columns present and ``earlier`` strictly after ``later``."""
    present = " AND ".join(f"`{c}` IS NOT NULL" for c in required)
    name = f"{earlier} <= {later}"
    return RowRule(f"DATE-{name}", table, name, "CONSISTENCY",
                   fails=f"({present}) AND `{earlier}` > `{later}`")


def scoped_completeness(rule_id: str, table: str, column: str, scope: str,
                        severity: str = "HIGH") -> RowRule:
    """Conditional completeness: among rows in ``scope``, the column must be present."""
    return RowRule(rule_id, table, column, "COMPLETENESS", fails=f"`{column}` IS NULL",
                   in_scope=scope, severity=severity)


@dataclass(frozen=True)
class UniqueKeyRule:
    """Failed = distinct key values held by more than one row (nulls group together)."""

    table: str
    keys: tuple[str, ...]
    severity: str = "HIGH"

    @property
    def rule_id(self) -> str:
        return f"UNIQ-{self.table}"

    @property
    def column_name(self) -> str:
        return ", ".join(self.keys)

    dimension = "UNIQUENESS"


@dataclass(frozen=True)
class ForeignKeyRule:
    """Failed = child rows whose key equals no parent key; a null key always fails."""

    child: str
    column: str
    parent: str
    parent_column: str
    severity: str = "HIGH"

    @property
    def rule_id(self) -> str:
        return f"REF-{self.child}-{self.parent}"

    @property
    def table(self) -> str:
        return self.child

    @property
    def column_name(self) -> str:
        return self.column

    dimension = "REFERENTIAL"


Rule = RowRule | UniqueKeyRule | ForeignKeyRule


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _meta_sql(rule: Rule) -> list[str]:
    return [f"{_sql_text(rule.rule_id)} AS rule_id", f"{_sql_text(rule.table)} AS table_name",
            f"{_sql_text(rule.column_name)} AS column_name",
            f"{_sql_text(rule.dimension)} AS quality_dimension",
            f"{_sql_text(rule.severity)} AS severity"]


def row_rule_counts(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Totals and failures of several row rules of one table in a single aggregate.

    The result has one row per rule (meta columns, ``total_records``,
    ``failed_records``). Counts are additive, so partial results over disjoint
    slices of a table (micro-batches, for instance) can be summed. The
    aggregate is written as SQL expressions, parsed once by Spark.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs += [f"{r.total_sql()} AS t{i}", f"{r.failed_sql()} AS f{i}"]
    rows = ", ".join(
        "struct(" + ", ".join(_meta_sql(r) + [f"CAST(t{i} AS BIGINT) AS total_records",
                                            f"CAST(f{i} AS BIGINT) AS failed_records"]) + ")"
        for i, r in enumerate(rules))
    return df.selectExpr(*aggs).selectExpr(f"inline(array({rows}))")


def unique_key_counts(df: DataFrame, rule: UniqueKeyRule) -> DataFrame:
    per_key = with_short_ids(df.select(*rule.keys), *rule.keys).groupBy(*rule.keys).agg(F.count("*").alias("n"))
    return per_key.selectExpr("CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records",
                              "count(CASE WHEN n > 1 THEN 1 END) AS failed_records").selectExpr(
        *_meta_sql(rule), "total_records", "failed_records")


def key_usage(parent: DataFrame, parent_column: str, children: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """How often each key value occurs: ``_key``, ``parents`` (parent rows holding it) and
    ``children0``, ``children1``... (rows of each child table). Nulls form one group."""
    counts = ["parents", *[f"children{i}" for i in range(len(children))]]
    keys = None
    for name, (df, column) in zip(counts, [(parent, parent_column), *children]):
        part = df.selectExpr(f"`{column}` AS _key", *[f"{int(c == name)}L AS {c}" for c in counts])
        keys = part if keys is None else keys.unionByName(part)
    return keys.groupBy("_key").agg(*[F.sum(c).alias(c) for c in counts])


def parent_key_counts(tables: Mapping[str, DataFrame], rules: Sequence[ForeignKeyRule],
                      unique: UniqueKeyRule | None = None) -> DataFrame:
    """Totals and failures of the referential rules that share a parent key, and of the
    uniqueness rule of that key if given, in a single aggregate."""
    first = rules[0]
    usage = key_usage(with_short_ids(tables[first.parent], first.parent_column), first.parent_column,
                      [(with_short_ids(tables[r.child], r.column), r.column) for r in rules])
    aggs, rows = [], []
    for i, r in enumerate(rules):
        aggs += [f"coalesce(sum(children{i}), 0) AS t{i}",
                 f"coalesce(sum(CASE WHEN _key IS NULL OR parents = 0 THEN children{i} END), 0) AS f{i}"]
        rows.append((r, f"t{i}", f"f{i}"))
    if unique:
        aggs += ["coalesce(sum(parents), 0) AS t", "count(CASE WHEN parents > 1 THEN 1 END) AS f"]
        rows.append((unique, "t", "f"))
    structs = ["struct(" + ", ".join(_meta_sql(r) + [f"CAST({total} AS BIGINT) AS total_records",
                                                   f"CAST({failed} AS BIGINT) AS failed_records"]) + ")"
               for r, total, failed in rows]
    return usage.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(structs)}))")


def finalize(counts: DataFrame) -> DataFrame:
    """Add ``failure_percentage`` (0 over an empty total) and the outcome status.

    PASS when nothing failed; otherwise FAIL for HIGH severity and WARN for LOW.
    """
    return counts.selectExpr(
        "rule_id", "table_name", "column_name", "quality_dimension", "severity", "total_records",
        "failed_records",
        "coalesce(try_divide(CAST(failed_records AS DOUBLE) * 100.0, CAST(total_records AS DOUBLE)), 0.0)"
        " AS failure_percentage",
        "CASE WHEN failed_records = 0 THEN 'PASS' WHEN severity = 'LOW' THEN 'WARN' ELSE 'FAIL' END AS status")


def rule_counts(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Unscored counts of every rule, one row each, in catalog order of tables."""
    rules = list(rules)
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowRule]] = {}
    for r in rules:
        if isinstance(r, RowRule):
            by_table.setdefault(r.table, []).append(r)
    for table, group in by_table.items():
        parts.append(row_rule_counts(tables[table], group))
    unique = {(r.table, r.keys): r for r in rules if isinstance(r, UniqueKeyRule)}
    by_parent: dict[tuple[str, str], list[ForeignKeyRule]] = {}
    for r in rules:
        if isinstance(r, ForeignKeyRule):
            by_parent.setdefault((r.parent, r.parent_column), []).append(r)
    for (parent, column), group in by_parent.items():
        parts.append(parent_key_counts(tables, group, unique.pop((parent, (column,)), None)))
    for r in unique.values():
        parts.append(unique_key_counts(tables[r.table], r))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Score rules into result rows. A failing rule never stops anything."""
    return finalize(rule_counts(tables, rules))


def status_summary(results: DataFrame) -> DataFrame:
    """One row: number of rules and how many passed, warned and failed."""
    return results.selectExpr("count(*) AS total_rules",
                              "count(CASE WHEN status = 'PASS' THEN 1 END) AS passed",
                              "count(CASE WHEN status = 'WARN' THEN 1 END) AS warned",
                              "count(CASE WHEN status = 'FAIL' THEN 1 END) AS failed")
