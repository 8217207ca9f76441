"""Data-quality expectations: named rules with a drop, fail or warn action.

A rule is a SQL predicate; a row violates it when the predicate is false or
NULL.  All rules are counted together in a single pass:

* ``fail`` rules are checked by one aggregate *before* anything is written, and
  any violation raises :class:`ExpectationFailed` naming the rule;
* ``drop`` and ``warn`` rules are counted with ``observe`` while the rows are
  written, so counting costs no extra scan unless no row is left to write; dropped rows are filtered out,
  warned rows are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ACTIONS = ("drop", "fail", "warn")


class ExpectationFailed(RuntimeError):
    def __init__(self, rule: str, failed: int):
        super().__init__(f"expectation '{rule}' failed on {failed} record(s); nothing was written")
        self.rule = rule
        self.failed = failed


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; use one of {ACTIONS}")

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def count_violations(df: DataFrame, rules: list[Expectation]) -> dict[str, int]:
    """Violations per rule and the row count, from one aggregate pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(~r.passes()).alias(r.name) for r in rules]
    ).first()
    out = {r.name: int(row[r.name]) for r in rules}
    out["__rows"] = int(row["__rows"])
    return out


def check_before_write(df: DataFrame, rules: list[Expectation]) -> dict[str, int]:
    """Raise if any ``fail`` rule is violated; returns the counts."""
    fail_rules = [r for r in rules if r.action == "fail"]
    if not fail_rules:
        return {}
    counts = count_violations(df, fail_rules)
    for r in fail_rules:
        if counts[r.name] > 0:
            raise ExpectationFailed(r.name, counts[r.name])
    return counts


class Checked:
    """Rows after the drop rules, with violation counts observed during the write."""

    def __init__(self, df: DataFrame, rules: list[Expectation]):
        self.rules = rules
        self.source = df
        self.observation = Observation()
        metrics = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(~r.passes()).alias(r.name) for r in rules if r.action in ("drop", "warn")
        ]
        observed = df.observe(self.observation, *metrics)
        keep = F.lit(True)
        for r in rules:
            if r.action == "drop":
                keep = keep & r.passes()
        self.df = observed.filter(keep)

    def metrics(self) -> list[dict]:
        """After an action on :attr:`df`: rows read, passed and failed per rule."""
        try:
            got = self.observation.get
        except Py4JJavaError:  # no row was left to write, so Spark dropped the counting step with its input
            got = count_violations(self.source, self.rules)
        rows = int(got["__rows"])
        return [
            {"rule": r.name, "action": r.action, "failed": int(got.get(r.name, 0)), "passed": rows - int(got.get(r.name, 0)), "rows": rows}
            for r in self.rules
        ]


def expect(df: DataFrame, rules: list[Expectation]) -> Checked:
    """Apply rules: ``fail`` ones are checked now, the rest while ``.df`` is consumed."""
    check_before_write(df, rules)
    return Checked(df, rules)
