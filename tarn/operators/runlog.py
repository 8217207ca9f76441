"""Run log: an append-only table of the events each pipeline refresh writes.

Event types: ``progress`` (rows written and resulting row count per dataset),
``lineage`` (which datasets a dataset read), ``data_quality`` (passed and failed
records per rule) and ``error`` (a failed refresh and its message).  Events are
a handful of small rows per refresh, appended as new Parquet files; reading the
log is an ordinary Spark scan.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.sources import storage

EVENT_SCHEMA = (
    "run_id string, event_time_ms bigint, round int, dataset string, event_type string, "
    "rule string, passed_records bigint, failed_records bigint, rows_written bigint, "
    "row_count bigint, inputs string, message string"
)


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._pending: list[tuple] = []

    def new_run(self) -> str:
        return uuid.uuid4().hex[:12]

    def add(
        self,
        run_id: str,
        dataset: str,
        event_type: str,
        round_no: int | None = None,
        rule: str | None = None,
        passed: int | None = None,
        failed: int | None = None,
        rows_written: int | None = None,
        row_count: int | None = None,
        inputs: list[str] | None = None,
        message: str | None = None,
    ) -> None:
        self._pending.append(
            (
                run_id,
                int(time.time() * 1000),
                round_no,
                dataset,
                event_type,
                rule,
                passed,
                failed,
                rows_written,
                row_count,
                json.dumps(inputs) if inputs is not None else None,
                message,
            )
        )

    def flush(self) -> None:
        if not self._pending:
            return
        df = self.spark.createDataFrame(self._pending, EVENT_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path)
        self._pending = []

    def last_quality_version(self, dataset: str) -> int:
        """The latest table version of ``dataset`` whose rule counts are in the log (-1 if none)."""
        own = [int(e[11].split()[1]) for e in self._pending if e[3] == dataset and e[5] is not None and e[11]]
        if storage.exists(self.spark, self.path):
            events = self.read().filter((F.col("dataset") == dataset) & (F.col("event_type") == "data_quality"))
            own.append(events.agg(F.max(F.regexp_extract("message", r"version (\d+)", 1).try_cast("int"))).first()[0] or -1)
        return max(own, default=-1)

    def read(self) -> DataFrame:
        df = self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)
        return df.withColumn("event_time", F.timestamp_millis("event_time_ms")).drop("event_time_ms")


def quality_summary(log: DataFrame) -> DataFrame:
    """Passed and failed records per (dataset, rule) over all logged refreshes."""
    q = log.filter(F.col("event_type") == "data_quality")
    return q.groupBy("dataset", "rule").agg(
        F.sum("passed_records").cast("bigint").alias("passed_records"),
        F.sum("failed_records").cast("bigint").alias("failed_records"),
    )
