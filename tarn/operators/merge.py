"""MERGE into a versioned table, as DataFrame joins.

A merge that can update writes all rows to a new version; one that only inserts
appends the new rows.  The source side of every join is the small one, so
adaptive execution can broadcast it once its measured size allows, and the
target is then never shuffled as a whole.

Semantics follow SQL MERGE: NULL keys never match, a NULL clause condition
counts as false, all assignments read the old row, columns outside ``SET`` keep
their values, and two source rows matching one target row is an error.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarn.operators.versioned import Version, VersionedTable


class MergeConflictError(ValueError):
    """More than one source row matched the same target row."""


@dataclass
class MergeResult:
    inserted: int
    updated: int
    version: Version


def _keys_not_null(df: DataFrame, on: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in on:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def _check_unique_matches(target_keys: DataFrame, source: DataFrame, on: list[str]) -> None:
    dup = (
        _keys_not_null(source, on)
        .groupBy(*on)
        .count()
        .filter(F.col("count") > 1)
        .join(target_keys, on, "left_semi")
        .limit(1)
        .collect()
    )
    if dup:
        raise MergeConflictError(
            f"several source rows match the target row with key {dict(zip(on, dup[0][: len(on)]))}"
        )


def merge(
    target: VersionedTable,
    source: DataFrame,
    on: list[str],
    update_set: dict[str, Column] | None = None,
    update_when: Column | None = None,
    insert_when: Column | None = None,
    insert: bool = True,
) -> MergeResult:
    """``MERGE INTO target t USING source s ON t.k = s.k
    WHEN MATCHED [AND update_when] THEN UPDATE SET ...
    WHEN NOT MATCHED [AND insert_when] THEN INSERT *``.

    Expressions refer to target columns as ``t.<col>`` and source columns as
    ``s.<col>``.  Returns the inserted and updated row counts.
    """
    current = target.read()
    cols = current.columns
    src = source.select(*cols)
    src_keys = _keys_not_null(src, on).select(*on).distinct()
    # of the target's keys, only those that the source mentions go on
    target_keys = _keys_not_null(current, on).select(*on).join(src_keys, on, "left_semi").distinct()

    new = src.join(target_keys, on, "left_anti") if insert else src.limit(0)
    if insert_when is not None:
        new = new.alias("s").filter(F.coalesce(insert_when, F.lit(False)))
    out = new.select(*cols, F.lit("insert").alias("__action"))
    if update_set:
        _check_unique_matches(target_keys, src, on)
        same_key = reduce(and_, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in on])
        joined = current.alias("t").join(src.withColumn("__matched", F.lit(True)).alias("s"), same_key, "left")
        hit = F.coalesce(F.col("s.__matched"), F.lit(False))
        if update_when is not None:
            hit = hit & F.coalesce(update_when, F.lit(False))
        values = {c: F.when(hit, update_set[c]).otherwise(F.col(f"t.{c}")) if c in update_set else F.col(f"t.{c}") for c in cols}
        kept = joined.select(
            *[value.cast(current.schema[c].dataType).alias(c) for c, value in values.items()], F.when(hit, F.lit("update")).alias("__action")
        )
        out = kept.unionByName(out)

    seen = Observation()
    counted = out.observe(
        seen,
        F.count_if(F.col("__action") == "insert").alias("inserted"),
        F.count_if(F.col("__action") == "update").alias("updated"),
    ).drop("__action")
    write = target.overwrite if update_set else target.append
    version = write(
        counted,
        "merge",
        affected=lambda: seen.get["inserted"] + seen.get["updated"],
        inserted=lambda: seen.get["inserted"],
        updated=lambda: seen.get["updated"],
    )
    return MergeResult(version.parameters["inserted"], version.parameters["updated"], version)
