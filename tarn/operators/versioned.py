"""Parquet tables whose earlier contents stay readable: every write is a numbered version.

A table folder holds one Parquet partition per write, ``rows/version=N``, and a
small table of JSON lines, ``history``, with one line per version: what was
done, when, how many rows it touched, and which partitions hold the rows.

* Reading a version scans its partitions alone, so old versions cost no more than the current one.
* An append adds a partition to those of the version before; an update, a
  conditional delete, a merge or a compaction writes all rows to a new one.
* Restoring a version names its partitions again and copies nothing.
* A write counts once its history line exists. One that fails before that
  leaves a partition that no version reads, and its number is not used again.

A table has one writer at a time; of two that race for one number, one fails.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.operators.layout import zorder_value
from tarn.sources import storage

DEFAULT_RETENTION_HOURS = 168.0
RETENTION_CHECK_CONF = "tarn.versions.retentionDurationCheck.enabled"
TARGET_FILE_BYTES = 128 * 1024 * 1024
HISTORY_COLUMNS = "version bigint, time_ms bigint, operation string, affected_rows bigint, rows_after bigint, parameters string"


class VersionError(RuntimeError):
    """A version that does not exist or can no longer be read."""


class RetentionCheckError(ValueError):
    """A retention window shorter than the safety minimum while the guard is on."""


@dataclass
class Version:
    """One line of a table's history."""

    version: int
    operation: str
    affected_rows: int
    rows_after: int
    columns: str  # the schema as JSON
    partitions: list[int]  # the writes whose rows make up this version
    batch: int = -1  # the last batch of a stream that it includes
    parameters: dict = field(default_factory=dict)
    time_ms: int = field(default_factory=lambda: int(time.time() * 1000))

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.columns))


def _is_true(condition: Column) -> Column:
    """A predicate where NULL counts as false, as in SQL's WHERE."""
    return F.coalesce(condition, F.lit(False))


class VersionedTable:
    """A Parquet table with numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --------------------------------------------------------------- history

    def versions(self) -> list[int]:
        return [int(name.split(".")[0]) for name in storage.list_names(self.spark, f"{self.root}/history") if name.endswith(".json")]

    def exists(self) -> bool:
        return bool(self.versions())

    def entry(self, version: int | None = None) -> Version:
        """The history line of ``version`` (default: the current one)."""
        known = self.versions()
        if not known or version is not None and version not in known:
            raise VersionError(f"{self.root} has no version {'at all' if version is None else version}")
        return Version(**json.loads(storage.read_text(self.spark, self._line(known[-1] if version is None else version))))

    def history(self) -> DataFrame:
        """One row per version: operation, affected and resulting row counts."""
        lines = self.spark.read.schema(HISTORY_COLUMNS).json(f"{self.root}/history")
        return lines.withColumn("timestamp", F.timestamp_millis("time_ms")).drop("time_ms")

    def _line(self, version: int) -> str:
        return f"{self.root}/history/{version:010d}.json"

    def _next(self) -> int:
        written = [int(name.split("=")[1]) for name in storage.list_names(self.spark, f"{self.root}/rows") if "=" in name]
        return max([*written, *self.versions()], default=-1) + 1

    def _record(self, new: Version) -> Version:
        storage.write_text(self.spark, self._line(new.version), json.dumps(asdict(new)), overwrite=False)
        return new

    # --------------------------------------------------------------- reading

    def _partition(self, version: int) -> str:
        return f"{self.root}/rows/version={version}"

    def _first_readable(self) -> int:
        return max(map(int, storage.list_names(self.spark, f"{self.root}/readable_from")), default=0)

    def readable(self, version: int) -> bool:
        known = self.versions()
        return version in known and (version == known[-1] or version >= self._first_readable())

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the current one)."""
        wanted = self.entry(version)
        if version is not None and not self.readable(version):
            raise VersionError(f"version {version} of {self.root} has expired")
        if not wanted.partitions:
            return self.spark.createDataFrame([], wanted.schema)
        return self.spark.read.schema(wanted.schema).parquet(*map(self._partition, wanted.partitions))

    def read_versions(self, versions: list[int] | None = None) -> DataFrame:
        """Rows of several versions (default: all) below each other, each with its ``version``."""
        first, *others = [
            self.read(v).select(F.lit(v).cast("bigint").alias("version"), "*") for v in (self.versions() if versions is None else versions)
        ]
        for rows in others:
            first = first.unionByName(rows)
        return first

    def readability(self) -> DataFrame:
        """One row per version: whether it can still be read."""
        return self.spark.createDataFrame([(v, self.readable(v)) for v in self.versions()], "version bigint, readable boolean")

    def detail(self) -> dict:
        """Files, bytes and rows of the current version."""
        current = self.entry()
        sizes = [f.size for v in current.partitions for f in storage.list_files(self.spark, self._partition(v))]
        return {"num_files": len(sizes), "size_in_bytes": sum(sizes), "num_rows": current.rows_after}

    # --------------------------------------------------------------- writing

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: StructType | str) -> "VersionedTable":
        """Create an empty table (version 0)."""
        table = cls(spark, root)
        if table.exists():
            raise VersionError(f"a table already exists at {root}")
        table._record(Version(table._next(), "create", 0, 0, spark.createDataFrame([], schema).schema.json(), []))
        return table

    @classmethod
    def create_from(cls, df: DataFrame, root: str, operation: str = "create") -> "VersionedTable":
        """Create a table holding ``df``'s rows as version 0."""
        table = cls(df.sparkSession, root)
        if table.exists():
            raise VersionError(f"a table already exists at {root}")
        table._write(df, operation)
        return table

    @classmethod
    def create_or_replace(cls, df: DataFrame, root: str, operation: str = "replace") -> "VersionedTable":
        """Let ``df``'s rows and columns be the current version of the table at ``root``, new or not."""
        table = cls(df.sparkSession, root)
        table._write(df, operation)
        return table

    def _write(
        self, df: DataFrame, operation: str, after: Version | None = None, affected: Callable[[], int] | None = None, batch: int = -1, **parameters
    ) -> Version:
        """Write ``df`` as the partition of a new version, which also keeps the rows of ``after``.

        ``affected`` and parameters that are functions are called after the write, for counts observed by it.
        """
        version, seen = self._next(), Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(self._partition(version))
        rows = seen.get["rows"]
        return self._record(
            Version(
                version,
                operation,
                affected() if affected else rows,
                rows + (after.rows_after if after else 0),
                df.schema.json(),
                [*(after.partitions if after else []), version],
                batch,
                {name: value() if callable(value) else value for name, value in parameters.items()},
            )
        )

    def _check_schema(self, df: DataFrame, schema: StructType) -> None:
        if [(f.name, f.dataType) for f in df.schema] != [(f.name, f.dataType) for f in schema]:
            raise ValueError(
                f"schema mismatch writing {self.root}: data has {df.schema.simpleString()}, table has {schema.simpleString()}"
            )

    def append(self, df: DataFrame, operation: str = "insert", batch: int | None = None, **parameters) -> Version:
        """Add ``df``'s rows, whose schema must match; ``batch`` is the number of a stream's batch."""
        current = self.entry()
        self._check_schema(df, current.schema)
        return self._write(df, operation, current, batch=current.batch if batch is None else batch, **parameters)

    def overwrite(self, df: DataFrame, operation: str = "overwrite", **parameters) -> Version:
        """Replace all rows with ``df``'s, whose schema must match."""
        current = self.entry()
        self._check_schema(df, current.schema)
        return self._write(df, operation, batch=current.batch, **parameters)

    def update(self, assignments: dict[str, Column], condition: Column | None = None, **parameters) -> Version:
        """``UPDATE t SET c = expr, ... [WHERE condition]``.

        All assignments see the old row; a NULL condition leaves the row unchanged.
        """
        hit, hits = _is_true(F.lit(True) if condition is None else condition), Observation()
        rows = self.read().observe(hits, F.count_if(hit).alias("rows"))
        changed = {c: F.when(hit, value).otherwise(F.col(c)).cast(rows.schema[c].dataType) for c, value in assignments.items()}
        return self.overwrite(rows.withColumns(changed), "update", affected=lambda: hits.get["rows"], **parameters)

    def delete(self, condition: Column | None = None, **parameters) -> Version:
        """``DELETE FROM t [WHERE condition]``; rows where it is NULL stay."""
        current = self.entry()
        if condition is None:
            return self._record(
                Version(self._next(), "delete", current.rows_after, 0, current.columns, [], current.batch, parameters)
            )
        hit, hits = _is_true(condition), Observation()
        rows = self.read().observe(hits, F.count_if(hit).alias("rows"))
        return self.overwrite(rows.filter(~hit), "delete", affected=lambda: hits.get["rows"], **parameters)

    def restore(self, version: int) -> Version:
        """Make ``version``'s rows current again, as a new version."""
        if not self.readable(version):
            raise VersionError(f"version {version} of {self.root} does not exist or has expired")
        old = self.entry(version)
        return self._record(
            Version(self._next(), "restore", old.rows_after, old.rows_after, old.columns, old.partitions, self.entry().batch, {"version": version})
        )

    # ------------------------------------------------------ layout, retention

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> Version:
        """Write the current rows to fewer files near the target size, without a shuffle."""
        now = self.detail()
        files = min(math.ceil(now["size_in_bytes"] / target_file_bytes), now["num_files"] - 1)
        return self.overwrite(self.read().coalesce(max(1, files)), "optimize", affected=lambda: 0)

    def cluster_by(self, columns: list[str], target_file_bytes: int = TARGET_FILE_BYTES) -> Version:
        """Rewrite the current rows so that nearby values of ``columns`` share files.

        With one column, the files' ranges do not overlap; several are interleaved to one Z-order value.
        """
        files = max(1, math.ceil(self.detail()["size_in_bytes"] / target_file_bytes))
        rows = self.read()
        order = F.col(columns[0]) if len(columns) == 1 else zorder_value(rows, columns)
        return self.overwrite(
            rows.repartitionByRange(files, order).sortWithinPartitions(order), "optimize", affected=lambda: 0, zorder_by=columns
        )

    def vacuum(self, retention_hours: float = DEFAULT_RETENTION_HOURS) -> DataFrame:
        """Expire versions that were replaced longer ago than the retention window.

        Windows shorter than the default are refused while the session setting
        ``tarn.versions.retentionDurationCheck.enabled`` is true.  Returns the
        partitions that no readable version needs, for the storage's own rules
        to remove; the current rows never change.
        """
        guarded = self.spark.conf.get(RETENTION_CHECK_CONF, "true").lower() != "false"
        if guarded and retention_hours < DEFAULT_RETENTION_HOURS:
            raise RetentionCheckError(
                f"retention of {retention_hours} hours is below the {DEFAULT_RETENTION_HOURS:.0f}-hour minimum; "
                f"set {RETENTION_CHECK_CONF}=false to allow it"
            )
        entries = [self.entry(v) for v in self.versions()]
        horizon = (time.time() - retention_hours * 3600) * 1000
        oldest = max([new.version for new in entries[1:] if new.time_ms <= horizon], default=0)
        if oldest > self._first_readable():
            storage.write_text(self.spark, f"{self.root}/readable_from/{oldest}", "", overwrite=False)
        needed = {p for e in entries if self.readable(e.version) for p in e.partitions}
        unused = sorted({p for e in entries for p in e.partitions} - needed)
        return self.spark.createDataFrame([(self._partition(p),) for p in unused], "path string")
