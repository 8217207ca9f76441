"""Streaming order tables run over a data folder's tables.

Each function streams the folder's order table (a one-file glob, read as a
file stream) through the library's bronze/silver/gold or live-table jobs into
fresh tables under the work folder, then returns what those tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.quality import Expectation, count_violations
from tarn.operators.runlog import quality_summary
from tarn.operators.versioned import VersionedTable
from tarn.session import new_work_dir, read_table, stream_table, table_path
from tarn.streaming.live_tables import ORDER_ID_RULE, BookstoreLiveTables, Source
from tarn.streaming.medallion import SILVER_COLUMNS, refresh_gold, refresh_silver, running_count, stream_folder


def _glob(sf_dir: str, name: str) -> str:
    path = table_path(sf_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def live_tables_over(spark: SparkSession, sf_dir: str, rule: Expectation = ORDER_ID_RULE) -> BookstoreLiveTables:
    """Live tables fed directly by the folder's order, customer and change tables."""
    return BookstoreLiveTables(
        spark,
        new_work_dir(spark, "live"),
        orders=Source(_glob(sf_dir, "book_orders"), "parquet"),
        customers=Source(table_path(sf_dir, "shop_customers"), "parquet"),
        changes=Source(_glob(sf_dir, "book_changes"), "parquet"),
        order_rule=rule,
    )


def silver_over(spark: SparkSession, sf_dir: str) -> str:
    root = new_work_dir(spark, "medallion")
    silver = f"{root}/silver"
    refresh_silver(
        spark,
        stream_table(spark, sf_dir, "book_orders"),
        read_table(spark, sf_dir, "shop_customers"),
        silver,
        f"{root}/_checkpoints/silver",
    )
    return silver


def orders_silver_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders streamed into silver: known customers, books ordered, names added."""
    return spark.read.parquet(silver_over(spark, sf_dir)).select(*SILVER_COLUMNS)


ORDERS_SILVER_ENRICH_SQL = """
SELECT o.order_id, o.quantity, o.customer_id,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.first_name') END AS f_name,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.last_name') END AS l_name,
       make_timestamp(o.order_timestamp * 1000000) AS order_timestamp, o.books
FROM book_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.quantity > 0
"""


def daily_customer_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold books per customer and day, a complete-mode aggregate over silver."""
    silver = silver_over(spark, sf_dir)
    gold = VersionedTable(spark, f"{silver}_gold")
    refresh_gold(spark, stream_folder(spark, silver), gold, f"{silver}_gold_checkpoint")
    return gold.read()


DAILY_CUSTOMER_BOOKS_SQL = f"""
WITH silver AS ({ORDERS_SILVER_ENRICH_SQL})
SELECT customer_id, f_name, l_name,
       make_timestamp((epoch(order_timestamp)::BIGINT - ((epoch(order_timestamp)::BIGINT % 86400) + 86400) % 86400) * 1000000) AS order_date,
       CAST(SUM(quantity) AS BIGINT) AS books_counts
FROM silver GROUP BY ALL
"""


def orders_bronze_running_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the raw order stream read so far."""
    root = new_work_dir(spark, "running_count")
    table = VersionedTable(spark, f"{root}/count")
    running_count(stream_table(spark, sf_dir, "book_orders"), table, f"{root}/_checkpoint")
    return table.read()


ORDERS_BRONZE_RUNNING_COUNT_SQL = "SELECT count(*) AS row_count FROM book_orders"


def orders_cleaned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders without an order id dropped, customer attributes attached."""
    live = live_tables_over(spark, sf_dir)
    live.refresh(datasets=["orders_raw", "customers", "orders_cleaned"])
    return live.orders_cleaned.read()


def orders_quality_warn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As the cleaned orders, but rows failing the order-id rule are kept and counted."""
    rule = Expectation(ORDER_ID_RULE.name, ORDER_ID_RULE.predicate, "warn")
    live = live_tables_over(spark, sf_dir, rule)
    live.refresh(datasets=["orders_raw", "customers", "orders_cleaned"])
    return live.orders_cleaned.read()


ORDERS_QUALITY_WARN_SQL = """
SELECT o.order_id, o.quantity, o.customer_id,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.first_name') END AS f_name,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.last_name') END AS l_name,
       make_timestamp(o.order_timestamp * 1000000) AS order_timestamp,
       o.books,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.address.country') END AS country
FROM book_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def orders_quality_fail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail-mode order-id rule: a violation stops the refresh before anything is written."""
    rule = Expectation(ORDER_ID_RULE.name, ORDER_ID_RULE.predicate, "fail")
    live = live_tables_over(spark, sf_dir, rule)
    failed_run = False
    try:
        live.refresh(datasets=["orders_raw", "customers", "orders_cleaned"])
    except Exception as exc:  # the streaming query re-raises the rule's error
        if rule.name not in str(exc):
            raise
        failed_run = True
    failed = count_violations(spark.read.parquet(live.folder("orders_raw")), [rule])[rule.name]
    target_rows = live.orders_cleaned.entry().rows_after if live.orders_cleaned.exists() else 0
    return spark.createDataFrame(
        [(rule.name, failed, failed_run, target_rows)],
        "rule string, failed_records bigint, run_failed boolean, target_rows bigint",
    )


ORDERS_QUALITY_FAIL_SQL = """
SELECT 'valid_order_number' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS failed_records,
       count(*) FILTER (WHERE order_id IS NULL) > 0 AS run_failed,
       CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 0
            ELSE count(*) END::BIGINT AS target_rows
FROM book_orders
"""


def run_quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passed and failed records per dataset and rule, read from the run log."""
    live = live_tables_over(spark, sf_dir)
    live.refresh(datasets=["orders_raw", "customers", "orders_cleaned"])
    return quality_summary(live.log.read())


RUN_QUALITY_METRICS_SQL = """
SELECT 'orders_cleaned' AS dataset, 'valid_order_number' AS rule,
       count(*) FILTER (WHERE order_id IS NOT NULL) AS passed_records,
       count(*) FILTER (WHERE order_id IS NULL) AS failed_records
FROM book_orders
"""


def run_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every event a full refresh of the live order and book tables writes."""
    live = live_tables_over(spark, sf_dir)
    live.refresh()
    return live.log.read().orderBy("event_time", "dataset", "event_type")
