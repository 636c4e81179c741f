"""Generic cleaning operators: typing, masking, chronology repair and quarantine.

They are row-wise projections and filters, so each compiles into a single
pipelined stage with no shuffle, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import row_json


def conform(df: DataFrame, types: Mapping[str, str] | None = None,
            exprs: Mapping[str, str] | None = None) -> DataFrame:
    """Select every column in order, casting those named in ``types`` (column ->
    Spark type name) and computing those in ``exprs`` (column -> SQL expression).

    The projection is one SQL select list, so it costs one call to build.
    """
    types, exprs = dict(types or {}), dict(exprs or {})
    out = []
    for name in df.columns:
        q = f"`{name}`"
        if name in exprs:
            out.append(f"{exprs[name]} AS {q}")
        elif name in types:
            out.append(f"CAST({q} AS {types[name]}) AS {q}")
        else:
            out.append(q)
    return df.selectExpr(*out)


def mask(df: DataFrame, condition: str, cols: Sequence[str]) -> DataFrame:
    """Null the given columns on rows where the SQL ``condition`` holds; all rows are kept."""
    return conform(df, exprs={c: f"CASE WHEN {condition} THEN NULL ELSE `{c}` END" for c in cols})


def repair_chronology(df: DataFrame, chain: Sequence[str]) -> DataFrame:
    """Flag and null each step of an event chain that precedes its raw predecessor.

    For each step ``S`` after the first, with predecessor ``P``:
    ``is_<S>_valid`` is null when S is null, false when both are present and S is
    strictly earlier than P, else true (also when P is null); S is nulled when its
    flag is false. Predecessors are always the raw values, never repaired ones, so
    all steps are compared in one projection. The flag stands just before its step.
    """
    pairs = {step: prev for prev, step in zip(chain, chain[1:])}
    out = []
    for name in df.columns:
        if name in pairs:
            s, p = f"`{name}`", f"`{pairs[name]}`"
            broken = f"({s} IS NOT NULL AND {p} IS NOT NULL AND {s} < {p})"
            out.append(f"CASE WHEN {s} IS NULL THEN CAST(NULL AS BOOLEAN) WHEN {broken} THEN false "
                       f"ELSE true END AS `is_{name}_valid`")
            out.append(f"CASE WHEN {broken} THEN NULL ELSE {s} END AS {s}")
        else:
            out.append(f"`{name}`")
    return df.selectExpr(*out)


QUARANTINE_COLUMNS = ("source_table", "record_identifier", "rule_id", "rule_name",
                      "failure_reason", "original_values_or_context")


def quarantine(df: DataFrame, source_table: str, condition: Column, identifier: Column,
               rule_id: Column | str, rule_name: Column | str,
               failure_reason: Column | str) -> DataFrame:
    """Quarantine records for the rows matching ``condition``.

    Each record names its source, the row's identifier, the rule and reason, and
    carries the whole raw row as a JSON object with nulls kept.
    """
    def lit(v: Column | str) -> Column:
        return F.lit(v) if isinstance(v, str) else v

    return df.filter(condition).select(
        F.lit(source_table).alias("source_table"),
        identifier.cast("string").alias("record_identifier"),
        lit(rule_id).alias("rule_id"),
        lit(rule_name).alias("rule_name"),
        lit(failure_reason).alias("failure_reason"),
        row_json(df.columns).alias("original_values_or_context"),
    )
