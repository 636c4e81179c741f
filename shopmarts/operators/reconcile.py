"""Reconciliation: compare pairs of one-row measures and report each comparison.

A check is (name, expected, actual, rule). Expected and actual are SQL
expressions over one-row aggregates; every check becomes a row with
``expected``, ``actual``, ``difference = actual - expected`` and ``passed``.
Differences are computed on the exact values (decimals stay decimals) and only
the reported numbers are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopmarts.operators.aggregates import one_row

__all__ = ["Check", "CheckFailed", "one_row", "reconcile", "require_all_passed"]

CHECK_COLUMNS = ("check_name", "expected", "actual", "difference", "passed")


@dataclass(frozen=True)
class Check:
    """A comparison of two SQL expressions over a one-row frame of measures.

    ``mode``: 'exact' (null equals null), 'within' (|diff| <= tol, a null fails),
    'below' (|diff| < tol, a null fails) or 'equal' (equal and both non-null).
    """

    name: str
    expected: str
    actual: str
    mode: str = "exact"
    tolerance: float = 0.0

    def passed_sql(self) -> str:
        e, a = f"({self.expected})", f"({self.actual})"
        if self.mode == "exact":
            return f"{e} <=> {a}"
        if self.mode == "equal":
            return f"coalesce({e} = {a}, false)"
        if self.mode == "within":
            return f"coalesce(abs({a} - {e}) <= {self.tolerance!r}, false)"
        if self.mode == "below":
            return f"coalesce(abs({a} - {e}) < {self.tolerance!r}, false)"
        raise ValueError(f"unknown check mode {self.mode!r}")

    def row_sql(self) -> str:
        name = self.name.replace("'", "\\'")
        return (f"struct('{name}' AS check_name, CAST(({self.expected}) AS DOUBLE) AS expected, "
                f"CAST(({self.actual}) AS DOUBLE) AS actual, "
                f"CAST(({self.actual}) - ({self.expected}) AS DOUBLE) AS difference, "
                f"{self.passed_sql()} AS passed)")


def reconcile(measures: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check over a one-row frame of measures."""
    return measures.selectExpr("inline(array(" + ", ".join(c.row_sql() for c in checks) + "))")


class CheckFailed(RuntimeError):
    """Raised by a gate when one or more checks did not pass."""


def require_all_passed(checks: DataFrame, what: str = "checks") -> list:
    """Collect the (few) check rows and raise if any failed; returns the rows."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(str(r[0]) for r in failed)
        raise CheckFailed(f"{what} failed: {names}")
    return rows
