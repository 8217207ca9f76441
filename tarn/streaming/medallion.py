"""Bronze, silver and gold order tables as Structured Streaming queries.

* bronze: raw order files appended as they land, with arrival time and source
  file (:func:`ingest_bronze`);
* silver: bronze read as a stream, inner-joined to the customer lookup (a
  static DataFrame re-read every micro-batch, so a refreshed lookup is picked
  up), names extracted from the profile JSON, epoch converted, orders with no
  books dropped (:func:`enrich_silver`);
* gold: books per customer and day, a complete-mode aggregate over all silver
  rows, so late orders update their own old day; each batch replaces the gold
  table (:func:`refresh_gold`).

Every query runs with ``availableNow`` on its own checkpoint: a rerun reads
only input it has not processed and keeps its aggregation state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tarn.functions.columns import SECONDS_PER_DAY, epoch_to_timestamp, parse_profile
from tarn.operators.versioned import VersionedTable
from tarn.streaming.ingest import append_files_to_folder, ingest_folder, run_to_completion, with_audit_columns
from tarn.streaming.sinks import replace_each_batch, run_foreach_batch

LINE_TYPE = StructType(
    [StructField("book_id", StringType()), StructField("quantity", LongType()), StructField("subtotal", LongType())]
)
ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_timestamp", LongType()),
        StructField("customer_id", StringType()),
        StructField("quantity", LongType()),
        StructField("books", ArrayType(LINE_TYPE)),
        StructField("landed_file", StringType()),
    ]
)

SILVER_COLUMNS = ["order_id", "quantity", "customer_id", "f_name", "l_name", "order_timestamp", "books"]


def utc_day(ts: Column | str) -> Column:
    """A timestamp truncated to midnight UTC, whatever the session time zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_DAY)))


def customer_names(customers: DataFrame, with_country: bool = False) -> DataFrame:
    """``customer_id``, ``f_name``, ``l_name`` (and ``country``) from profile JSON.

    Joins hash these few columns instead of sorting both sides, so the orders
    of a customer who places very many of them needn't fit into memory.
    """
    names = [F.col("profile.first_name").alias("f_name"), F.col("profile.last_name").alias("l_name")]
    if with_country:
        names.append(F.col("profile.address.country").alias("country"))
    # A column of its own, so that each profile is parsed once and not for every name.
    parsed = customers.select("customer_id", parse_profile("profile").alias("profile"))
    return parsed.select("customer_id", *names).hint("shuffle_hash")


def enrich_silver(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with books from known customers, with names and a timestamp."""
    known = orders.filter(F.col("quantity") > 0).join(customer_names(customers), "customer_id", "inner")
    return known.select(
        "order_id",
        "quantity",
        "customer_id",
        "f_name",
        "l_name",
        epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
        "books",
    )


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders left-joined to customers: names and country where known, epoch as timestamp."""
    joined = orders.join(customer_names(customers, with_country=True), "customer_id", "left")
    return joined.select(
        "order_id",
        "quantity",
        "customer_id",
        "f_name",
        "l_name",
        epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
        "books",
        "country",
    )


def daily_books(silver: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Sum of ``quantity`` per customer (and ``extra_keys``) and UTC day."""
    keys = (extra_keys or []) + ["customer_id", "f_name", "l_name", utc_day("order_timestamp").alias("order_date")]
    return silver.groupBy(*keys).agg(F.sum("quantity").alias("books_counts"))


def ingest_bronze(spark: SparkSession, source: str, bronze: str, checkpoint: str, fmt: str = "json", schema=None) -> int:
    """Append newly landed order files to the bronze folder with audit columns."""
    return ingest_folder(
        spark, source, bronze, checkpoint, fmt=fmt, schema=schema, transform=with_audit_columns
    )


def refresh_silver(spark: SparkSession, bronze_stream: DataFrame, customers: DataFrame, silver: str, checkpoint: str) -> int:
    """Stream new bronze rows through :func:`enrich_silver` into the silver folder."""
    return append_files_to_folder(enrich_silver(bronze_stream, customers), silver, checkpoint)


def refresh_gold(spark: SparkSession, silver_stream: DataFrame, gold: VersionedTable, checkpoint: str) -> int:
    """Complete-mode daily totals over all silver rows; each batch replaces gold."""
    agg = daily_books(silver_stream)
    return run_foreach_batch(agg, replace_each_batch(gold), checkpoint, output_mode="complete")


def running_count(stream: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None):
    """Keep ``row_count`` -- rows read so far -- current in ``table``."""
    counts = stream.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
    return run_foreach_batch(counts, replace_each_batch(table), checkpoint, "complete", trigger)


def stream_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by a streaming file sink as a stream."""
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).parquet(folder)


def drain(query) -> int:
    return run_to_completion(query)
