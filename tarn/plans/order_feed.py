"""Audits of the raw order feed and the book changes behind it.

Late files, redelivered and contradictory orders, prices in force when an order
was placed, the full history of each book, and books that are bought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.columns import epoch_to_timestamp
from tarn.session import new_work_dir, read_table

ORDER_VALUES = ["order_timestamp", "customer_id", "quantity", "books"]


def orders_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: orders older than the newest order of an earlier file, and how far back they reach.

    The windows and the last join work on one row per file.
    """
    orders = read_table(spark, sf_dir, "book_orders").select("landed_file", "order_timestamp")
    earlier = Window.orderBy("landed_file").rowsBetween(Window.unboundedPreceding, -1)
    newest = orders.groupBy("landed_file").agg(F.max("order_timestamp").alias("newest"))
    files = newest.withColumn("newest_before", F.max("newest").over(earlier))
    late = F.col("order_timestamp") < F.col("newest_before")
    counts = orders.join(files.drop("newest"), "landed_file").groupBy("landed_file").agg(
        F.count("*").alias("orders"), F.count_if(late).alias("late_orders"), F.min(F.when(late, F.col("order_timestamp"))).alias("oldest")
    )
    other = newest.select(F.col("landed_file").alias("other_file"), F.col("newest").alias("other_newest"))
    reach = (F.col("other_file") < F.col("landed_file")) & (F.col("other_newest") > F.col("oldest"))
    return counts.join(other, reach, "left").groupBy("landed_file", "orders", "late_orders", "oldest").agg(
        F.count("other_file").alias("files_back")
    ).select("landed_file", "orders", "late_orders", epoch_to_timestamp("oldest").alias("oldest_late"), "files_back")


ORDERS_LATE_ARRIVALS_SQL = """
WITH files AS (SELECT landed_file, max(order_timestamp) AS newest FROM book_orders GROUP BY 1),
late AS (
  SELECT o.landed_file, min(o.order_timestamp) AS oldest, count(*) AS n FROM book_orders o
  WHERE o.order_timestamp < (SELECT max(newest) FROM files f WHERE f.landed_file < o.landed_file) GROUP BY 1
)
SELECT o.landed_file, count(*) AS orders, coalesce(any_value(n), 0) AS late_orders,
       make_timestamp(any_value(oldest) * 1000000) AS oldest_late,
       (SELECT count(*) FROM files f WHERE f.landed_file < o.landed_file AND f.newest > any_value(l.oldest)) AS files_back
FROM book_orders o LEFT JOIN late l ON o.landed_file = l.landed_file GROUP BY o.landed_file
"""


def change_history(changes: DataFrame) -> DataFrame:
    """Every change of every book in sequence order; copies of a change count once."""
    values = ["row_status", "title", "author", "category", "price"]
    once = changes.groupBy("book_id", "row_time").agg(F.first(F.struct(*values)).alias("change")).select("book_id", "row_time", "change.*")
    by_time = Window.partitionBy("book_id").orderBy("row_time")
    last = F.lead("row_time").over(by_time).isNull()
    return once.select(
        "book_id", F.row_number().over(by_time).alias("change_no"), "row_status", "row_time", "title", "author", "category", "price",
        (last & (F.col("row_status") != "DELETE")).alias("is_current"),
    )


def books_change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The change feed as a history per book, with the current change marked."""
    return change_history(read_table(spark, sf_dir, "book_changes"))


BOOKS_CHANGE_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT book_id, row_status, row_time, title, author, category, price FROM book_changes)
SELECT book_id, CAST(row_number() OVER w AS INT) AS change_no, row_status, row_time, title, author, category, price,
       row_time = max(row_time) OVER (PARTITION BY book_id) AND row_status <> 'DELETE' AS is_current
FROM once WINDOW w AS (PARTITION BY book_id ORDER BY row_time)
"""


def order_lines_priced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines with the book price in force when the order was placed.

    Lines and changes of a book are sorted together day by day, so the work
    doesn't grow with the number of changes that a line could meet, and a best
    seller is split over many tasks.  Each day opens with the book's last
    change of the days before.
    """
    price = F.when(F.col("row_status") != "DELETE", F.col("price")).alias("price")
    history = change_history(read_table(spark, sf_dir, "book_changes")).where("book_id is not null and row_time is not null")
    changes = history.select("book_id", F.unix_date(F.to_date("row_time")).alias("day"), F.col("row_time").alias("time"), F.struct(price, F.col("row_time").alias("changed_at")).alias("change"))
    lines = read_table(spark, sf_dir, "book_orders").select(
        "order_id", epoch_to_timestamp("order_timestamp").alias("order_time"), F.explode("books").alias("line")
    ).select("order_id", "order_time", "line.book_id", "line.quantity", "line.subtotal")
    datable = F.col("book_id").isNotNull() & F.col("order_time").isNotNull()
    dated = lines.where(datable).select("book_id", F.unix_date(F.to_date("order_time")).alias("day"), F.col("order_time").alias("time"), F.struct("order_id", "quantity", "subtotal").alias("line"))

    days = dated.select("book_id", "day").distinct().withColumn("change", F.lit(None).cast(changes.schema["change"].dataType))
    last = changes.groupBy("book_id", "day").agg(F.max_by("change", "time").alias("change"))
    ends = days.union(last).groupBy("book_id", "day").agg(F.first("change", ignorenulls=True).alias("change"))
    before = Window.partitionBy("book_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = ends.withColumn("change", F.last("change", ignorenulls=True).over(before)).where("change is not null")

    events = dated.unionByName(changes, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    so_far = Window.partitionBy("book_id", "day").orderBy("time", F.col("line").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    priced = events.withColumn("change", F.last("change", ignorenulls=True).over(so_far)).where("line is not null")
    undated = lines.where(~datable).withColumns({"price": F.lit(None).cast("double"), "changed_at": F.lit(None).cast("timestamp")})
    return priced.select("line.order_id", F.col("time").alias("order_time"), "book_id", "line.quantity", "line.subtotal", "change.price", "change.changed_at").union(undated)


ORDER_LINES_PRICED_SQL = """
WITH lines AS (SELECT order_id, make_timestamp(order_timestamp * 1000000) AS order_time, unnest(books) AS line FROM book_orders),
changes AS (SELECT DISTINCT book_id, row_time, row_status, price FROM book_changes)
SELECT l.order_id, l.order_time, l.line.book_id AS book_id, l.line.quantity AS quantity, l.line.subtotal AS subtotal,
       CASE WHEN c.row_status <> 'DELETE' THEN c.price END AS price, c.row_time AS changed_at
FROM lines l ASOF LEFT JOIN changes c ON l.line.book_id = c.book_id AND l.order_time >= c.row_time
"""


def split_deliveries(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per order whose deliveries agree, and all rows of the others or without an id."""
    versions = orders.filter("order_id IS NOT NULL").groupBy("order_id", *ORDER_VALUES).agg(
        F.min("landed_file").alias("first_file"), F.count("*").alias("deliveries")
    )
    kept = [*ORDER_VALUES, "first_file", "deliveries"]
    agreed = versions.groupBy("order_id").agg(F.count("*").alias("versions"), F.first(F.struct(*kept)).alias("order"))
    agreed = agreed.filter("versions = 1").select("order_id", "order.*")
    return agreed, orders.join(agreed.select("order_id"), "order_id", "left_anti").select(*orders.columns)


def orders_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per order; contradictory and unidentifiable deliveries go to a quarantine table beside the result."""
    work = new_work_dir(spark, "orders_deduplicated")
    agreed, quarantined = split_deliveries(read_table(spark, sf_dir, "book_orders"))
    quarantined.write.parquet(f"{work}/quarantine")
    agreed.write.parquet(f"{work}/orders")
    return spark.read.parquet(f"{work}/orders")


ORDERS_DEDUPLICATED_SQL = """
WITH versions AS (
  SELECT order_id, order_timestamp, customer_id, quantity, books, min(landed_file) AS first_file, count(*) AS deliveries
  FROM book_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY order_id) = 1
"""


def counted_baskets(orders: DataFrame) -> DataFrame:
    """Each set of books that was ordered together, in order, and the number ``n`` of such orders."""
    lines = orders.filter("order_id IS NOT NULL").select("order_id", F.explode("books.book_id").alias("book"))
    baskets = lines.filter("book IS NOT NULL").groupBy("order_id").agg(F.array_sort(F.collect_set("book")).alias("books"))
    return baskets.groupBy("books").agg(F.count("*").alias("n"))


def pairs_in_baskets(baskets: DataFrame) -> DataFrame:
    """Pairs of books ``a`` < ``b`` and the number ``orders_both`` of orders with both."""
    after = F.transform("books", lambda a, i: F.transform(F.slice("books", i + 2, F.size("books")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    return baskets.select(F.explode(F.flatten(after)).alias("pair"), "n").groupBy("pair.a", "pair.b").agg(F.sum("n").alias("orders_both"))


def books_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of books that share orders, and how much more often than chance.

    Orders with the same set of books are counted first, so popular baskets
    make their pairs once.
    """
    baskets = counted_baskets(read_table(spark, sf_dir, "book_orders"))
    single = baskets.select(F.explode("books").alias("book"), "n").groupBy("book").agg(F.sum("n").alias("orders"))
    pairs = pairs_in_baskets(baskets)
    total = baskets.agg(F.sum("n").alias("total"))
    first, second = (single.select(F.col("book").alias(x), F.col("orders").alias(f"orders_{x}")) for x in ("a", "b"))
    lift = F.col("orders_both") * F.col("total") / (F.col("orders_a") * F.col("orders_b"))
    joined = pairs.join(first, "a").join(second, "b").join(F.broadcast(total))  # the total is one row
    return joined.select(F.col("a").alias("book_a"), F.col("b").alias("book_b"), "orders_both", "orders_a", "orders_b", lift.alias("lift"))


BOOKS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, line.book_id AS book FROM (SELECT order_id, unnest(books) AS line FROM book_orders WHERE order_id IS NOT NULL)
  WHERE line.book_id IS NOT NULL
),
single AS (SELECT book, count(*) AS n FROM lines GROUP BY 1)
SELECT a.book AS book_a, b.book AS book_b, count(*) AS orders_both, any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines)::DOUBLE / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.book < b.book
JOIN single sa ON sa.book = a.book JOIN single sb ON sb.book = b.book GROUP BY 1, 2
"""
