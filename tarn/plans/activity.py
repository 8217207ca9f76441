"""Queries over the cloud activity log: filters, per-operation averages,
summary statistics and earliest/latest events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarn.functions.profile import column_profile
from tarn.session import read_table

LOG_COLUMNS = ["log_id", "event_time", "level", "operation_name", "resource_group", "duration_ms"]


def events_of_operation(log: DataFrame, operation: str) -> DataFrame:
    """Level (renamed ``lev``) and resource group of every event of one operation."""
    return log.filter(F.col("operation_name") == F.lit(operation)).select(
        F.col("level").alias("lev"), "resource_group"
    )


def numeric_averages(df: DataFrame, key: str) -> DataFrame:
    """``groupBy(key).avg()`` over every numeric column, named ``avg_<column>``."""
    nums = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != key]
    return df.groupBy(key).agg(*[F.avg(c).alias(f"avg_{c}") for c in nums])


def time_order(df: DataFrame, descending: bool = False) -> list:
    """Event time then id; NULL times first in ascending order."""
    if descending:
        return [F.col("event_time").desc_nulls_last(), F.col("log_id").desc()]
    return [F.col("event_time").asc_nulls_first(), F.col("log_id").asc()]


def first_events(log: DataFrame, n: int) -> DataFrame:
    """The first ``n`` events in time order (a top-k, not a full sort)."""
    return log.orderBy(*time_order(log)).limit(n)


def last_events(log: DataFrame, n: int) -> DataFrame:
    """The last ``n`` events, returned in ascending time order."""
    return log.orderBy(*time_order(log, descending=True)).limit(n).orderBy(*time_order(log))


def logs_delete_ops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Level and resource group of every 'Delete SQL database' event."""
    return events_of_operation(read_table(spark, sf_dir, "activity_log"), "Delete SQL database")


LOGS_DELETE_OPS_SQL = """
SELECT level AS lev, resource_group FROM activity_log WHERE operation_name = 'Delete SQL database'
"""


def logs_op_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average of every numeric column per operation name."""
    return numeric_averages(read_table(spark, sf_dir, "activity_log"), "operation_name")


LOGS_OP_AVG_SQL = """
SELECT operation_name, avg(log_id) AS avg_log_id, avg(duration_ms) AS avg_duration_ms
FROM activity_log GROUP BY operation_name
"""


def logs_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of each log column."""
    log = read_table(spark, sf_dir, "activity_log")
    cols = {c: c for c in ["log_id", "level", "operation_name", "resource_group", "duration_ms"]}
    return column_profile(log, cols, numeric={"log_id", "duration_ms"})


def _describe_sql(table: str, cols: list[tuple[str, str, bool]]) -> str:
    parts = []
    for name, expr, numeric in cols:
        mean = f"avg({expr})" if numeric else "NULL::DOUBLE"
        sd = f"stddev_samp({expr})" if numeric else "NULL::DOUBLE"
        parts.append(
            f"SELECT '{name}' AS column_name, count({expr}) AS count, {mean} AS mean, {sd} AS stddev, "
            f"CAST(min({expr}) AS VARCHAR) AS min, CAST(max({expr}) AS VARCHAR) AS max FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


LOGS_DESCRIBE_SQL = _describe_sql(
    "activity_log",
    [
        ("log_id", "log_id", True),
        ("level", "level", False),
        ("operation_name", "operation_name", False),
        ("resource_group", "resource_group", False),
        ("duration_ms", "duration_ms", True),
    ],
)


def logs_earliest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first five events in ascending time order."""
    return first_events(read_table(spark, sf_dir, "activity_log").select(*LOG_COLUMNS), 5)


LOGS_EARLIEST_SQL = """
SELECT log_id, event_time::TIMESTAMP AS event_time, level, operation_name, resource_group, duration_ms
FROM activity_log ORDER BY event_time ASC NULLS FIRST, log_id ASC LIMIT 5
"""


def logs_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last two events, in ascending time order."""
    return last_events(read_table(spark, sf_dir, "activity_log").select(*LOG_COLUMNS), 2)


LOGS_LATEST_SQL = """
SELECT * FROM (
  SELECT log_id, event_time::TIMESTAMP AS event_time, level, operation_name, resource_group, duration_ms
  FROM activity_log ORDER BY event_time DESC NULLS LAST, log_id DESC LIMIT 2
) ORDER BY event_time ASC NULLS FIRST, log_id ASC
"""
