"""What orders tell about the next ones: sequences, connected books, reorder gaps and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.columns import SECONDS_PER_DAY
from tarn.operators.forecast import choose_method, forecast, period_counts
from tarn.operators.influence import influence
from tarn.operators.sequences import frequent_sequences
from tarn.operators.versioned import VersionedTable
from tarn.plans.order_feed import counted_baskets, pairs_in_baskets
from tarn.session import read_table, saved, stored_table_dir

#: Days that a demand forecast covers.
FORECAST_DAYS = 28


def purchase_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequences of books that at least a tenth of all customers bought one after another."""
    lines = read_table(spark, sf_dir, "book_orders").select(
        F.col("customer_id").alias("buyer"), F.col("order_timestamp").alias("time"), F.explode("books.book_id").alias("item")
    )
    found = frequent_sequences(lines.dropna())
    return found.select(F.col("items").alias("books"), F.col("buyers").alias("customers"))


def book_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Books ranked by how strongly shared orders connect them to other well-connected books."""
    pairs = pairs_in_baskets(counted_baskets(read_table(spark, sf_dir, "book_orders")))
    return influence(pairs.withColumnRenamed("orders_both", "weight")).withColumnRenamed("node", "book_id")


def customer_reorder_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days between each customer's order days, and the day on which the next order is due."""
    orders = read_table(spark, sf_dir, "book_orders").dropna(subset=["customer_id", "order_timestamp"])
    day = F.floor(F.col("order_timestamp") / SECONDS_PER_DAY).cast("int")
    days = orders.groupBy("customer_id").agg(F.sort_array(F.collect_set(day)).alias("days"))
    gaps = F.zip_with(F.slice("days", 2, F.size("days")), F.slice("days", 1, F.size("days") - 1), lambda later, day: later - day)
    first, last, count = F.element_at("days", 1), F.element_at("days", -1), F.size("gap_days")
    average = F.when(count > 0, (last - first) / count)
    rounded = F.when(count > 0, F.floor((2 * (last - first) + count) / (2 * F.greatest(count, F.lit(1)))).cast("int"))
    return days.withColumn("gap_days", gaps).select(
        "customer_id", "gap_days", average.alias("average_gap"), F.date_from_unix_date(last).alias("last_order_day"),
        F.date_from_unix_date(last + rounded).alias("next_order_day"),
    )


CUSTOMER_REORDER_GAP_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, CAST(floor(order_timestamp / 86400) AS INT) AS day FROM book_orders
  WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
SELECT customer_id, coalesce(list(gap ORDER BY day) FILTER (gap IS NOT NULL), []) AS gap_days, avg(gap) AS average_gap,
       DATE '1970-01-01' + max(day) AS last_order_day, DATE '1970-01-01' + max(day) + CAST(floor(avg(gap) + 0.5) AS INT) AS next_order_day
FROM gaps GROUP BY customer_id
"""


def book_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of each book ordered in the latest four weeks, beside a forecast made from earlier days only.

    Also replaces the stored table ``book_demand_forecast``, which forecasts
    the four weeks after the newest order from all days.
    """
    orders = read_table(spark, sf_dir, "book_orders").where("order_timestamp is not null")
    orders = orders.dropDuplicates([c for c in orders.columns if c != "landed_file"])  # redelivered orders count once
    lines = orders.select(F.floor(F.col("order_timestamp") / SECONDS_PER_DAY).alias("day"), F.explode("books").alias("line"))
    daily = lines.where("line.book_id is not null").groupBy(F.col("line.book_id").alias("item"), "day").agg(
        F.coalesce(F.sum("line.quantity"), F.lit(0)).alias("copies")
    )
    daily = saved(daily, "daily_copies")
    newest = orders.agg(F.max(F.floor(F.col("order_timestamp") / SECONDS_PER_DAY))).first()[0] or 0
    past = saved(period_counts(daily, newest - FORECAST_DAYS, FORECAST_DAYS), "demand_periods")
    method = choose_method(past)
    coming = forecast(period_counts(daily, newest, FORECAST_DAYS), method).select(F.col("item").alias("book_id"), "forecast")
    VersionedTable.create_or_replace(coming, stored_table_dir(spark, "book_demand_forecast"))
    recent = daily.groupBy("item").agg(F.coalesce(F.sum(F.when(F.col("day") > newest - FORECAST_DAYS, F.col("copies"))), F.lit(0)).alias("copies"))
    joined = recent.join(forecast(past, method), "item", "left")
    return joined.select(F.col("item").alias("book_id"), "copies", F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
