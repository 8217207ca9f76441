"""Stateful streaming aggregates whose full result replaces a table each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.versioned import VersionedTable
from tarn.session import unique_name
from tarn.streaming.sinks import replace_each_batch, run_foreach_batch


def books_per_author(books: DataFrame) -> DataFrame:
    """Rows with a non-NULL book id per author (NULL authors form one group), as SQL over a view of a batch or a stream."""
    view = unique_name("books")
    books.createOrReplaceTempView(view)
    return books.sparkSession.sql(f"SELECT author, count(book_id) AS total_books FROM {view} GROUP BY author")


def keep_author_counts(books_stream: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None):
    """Complete-mode books-per-author totals; every micro-batch replaces ``table``.

    With ``trigger=None`` the query drains available input and stops; with a
    trigger such as ``{"processingTime": "4 seconds"}`` it returns the running
    query.  Either way a restart on the same checkpoint resumes the totals.
    """
    counts = books_per_author(books_stream)
    return run_foreach_batch(counts, replace_each_batch(table), checkpoint, "complete", trigger)


def keep_alert_counts(spark: SparkSession, log_table: str, levels_table: str, alerts: VersionedTable, checkpoint: str) -> int:
    """Daily events and alerts per resource group from a log table, read as a stream by its name.

    A log row is an alert if ``levels_table`` lists its level, whatever its
    case and surrounding spaces.  Rows appended to the log are added by the
    next run on the same checkpoint.
    """
    view = unique_name("log")
    spark.readStream.table(log_table).createOrReplaceTempView(view)
    counts = spark.sql(f"""
        SELECT resource_group, timestamp_seconds(unix_seconds(event_time) - pmod(unix_seconds(event_time), 86400)) AS log_date,
               count(*) AS events, count(l.level) AS alerts
        FROM {view} LEFT JOIN (SELECT DISTINCT lower(trim(level)) AS level FROM {levels_table}) l ON lower(trim({view}.level)) = l.level
        GROUP BY ALL
    """)
    return run_foreach_batch(counts, replace_each_batch(alerts), checkpoint, "complete")
