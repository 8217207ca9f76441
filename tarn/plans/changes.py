"""Merges, change feeds and the tables derived from them (batch form).

These functions run the bookstore's change-handling jobs over whole tables:
merging customer updates and new-book deliveries into versioned tables,
applying the book change feed, and the current-books reports built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.columns import epoch_to_timestamp
from tarn.operators.cdc import apply_changes
from tarn.operators.merge import merge
from tarn.operators.versioned import VersionedTable
from tarn.session import new_work_dir, read_table, stored_table_dir
from tarn.streaming.live_tables import CONTROL_COLUMNS, author_counts, book_sales, title_totals
from tarn.streaming.medallion import customer_names, utc_day

CUSTOMER_COLUMNS = ["customer_id", "email", "profile", "updated"]
BOOK_COLUMNS = ["book_id", "title", "author", "category", "price"]


def current_books(changes: DataFrame) -> DataFrame:
    """Latest change per book wins; deleted books are absent; control columns dropped."""
    return apply_changes(
        changes,
        keys=["book_id"],
        sequence="row_time",
        delete_when=F.col("row_status") == F.lit("DELETE"),
        except_columns=CONTROL_COLUMNS,
    ).select(*BOOK_COLUMNS)


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders passing the order-id rule (the rows the cleaned orders table keeps)."""
    return orders.filter(F.col("order_id").isNotNull())


def fill_missing_emails(target: VersionedTable, updates: DataFrame):
    """MERGE customer updates: fill a NULL email (and ``updated``) from a non-NULL
    source email for existing customers; insert new customers."""
    return merge(
        target,
        updates.select(*CUSTOMER_COLUMNS),
        on=["customer_id"],
        update_set={"email": F.col("s.email"), "updated": F.col("s.updated")},
        update_when=F.col("t.email").isNull() & F.col("s.email").isNotNull(),
    )


def insert_new_books(target: VersionedTable, delivery: DataFrame, category: str = "Computer Science"):
    """Insert-only MERGE on (book_id, title): add unmatched books of one category."""
    return merge(
        target,
        delivery.select(*BOOK_COLUMNS),
        on=["book_id", "title"],
        insert_when=F.col("s.category") == F.lit(category),
    )


# ------------------------------------------------------------------- queries


def books_silver_apply_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current books after the whole change feed, written as a table."""
    books = current_books(read_table(spark, sf_dir, "book_changes"))
    t = VersionedTable.create_from(books, f"{new_work_dir(spark, 'books_silver')}/books", operation="apply_changes")
    return t.read()


BOOKS_SILVER_APPLY_CHANGES_SQL = """
SELECT book_id, title, author, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_time DESC) AS rn FROM book_changes
) WHERE rn = 1 AND row_status <> 'DELETE'
"""


def author_counts_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current books per author, recomputed, with the refresh time."""
    books = current_books(read_table(spark, sf_dir, "book_changes"))
    t = VersionedTable.create_from(author_counts(books), f"{new_work_dir(spark, 'author_counts')}/author_counts")
    return t.read()


def books_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines of current books with title, order quantity and line quantity (a view)."""
    from tarn.session import unique_name

    orders = valid_orders(read_table(spark, sf_dir, "book_orders"))
    books = current_books(read_table(spark, sf_dir, "book_changes"))
    name = unique_name("books_sales")
    book_sales(orders, books).createOrReplaceTempView(name)
    return spark.table(name)


_CURRENT_BOOKS_CTE = f"current_books AS ({BOOKS_SILVER_APPLY_CHANGES_SQL})"

BOOKS_SALES_SQL = f"""
WITH {_CURRENT_BOOKS_CTE},
lines AS (SELECT quantity, unnest(books) AS line FROM book_orders WHERE order_id IS NOT NULL)
SELECT b.title, l.quantity, l.line.quantity AS line_quantity
FROM lines l JOIN current_books b ON l.line.book_id = b.book_id
"""


def title_sales_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Books sold and order lines per current title."""
    orders = valid_orders(read_table(spark, sf_dir, "book_orders"))
    return title_totals(orders, current_books(read_table(spark, sf_dir, "book_changes")))


TITLE_SALES_TOTALS_SQL = f"""
WITH {_CURRENT_BOOKS_CTE},
lines AS (SELECT unnest(books) AS line FROM book_orders WHERE order_id IS NOT NULL)
SELECT b.title, CAST(SUM(l.line.quantity) AS BIGINT) AS books_sold, CAST(COUNT(*) AS BIGINT) AS order_lines
FROM lines l JOIN current_books b ON l.line.book_id = b.book_id GROUP BY b.title
"""


def country_daily_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily books per customer for every country at once.

    Orders are summed per customer and day before customers are joined, so a
    customer with very many orders brings one row a day to the join.
    """
    orders = valid_orders(read_table(spark, sf_dir, "book_orders"))
    day = utc_day(epoch_to_timestamp("order_timestamp")).alias("order_date")
    daily = orders.groupBy("customer_id", day).agg(F.sum("quantity").alias("quantity"))
    named = daily.join(customer_names(read_table(spark, sf_dir, "shop_customers"), with_country=True), "customer_id", "left")
    keys = ["country", "customer_id", "f_name", "l_name", "order_date"]
    return named.groupBy(*keys).agg(F.sum("quantity").alias("books_counts"))


def _store_country(spark: SparkSession, sf_dir: str, country: str, table: str) -> DataFrame:
    daily = country_daily_books(spark, sf_dir).where(F.col("country") == country).drop("country")
    return VersionedTable.create_or_replace(daily, stored_table_dir(spark, table)).read()


def cn_daily_customer_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily books per customer in China; the stored table is recomputed from all valid orders."""
    return _store_country(spark, sf_dir, "China", "cn_daily_customer_books")


def fr_daily_customer_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily books per customer in France; the stored table is recomputed from all valid orders."""
    return _store_country(spark, sf_dir, "France", "fr_daily_customer_books")


CLEANED_ORDERS_SQL = """
SELECT o.order_id, o.quantity, o.customer_id,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.first_name') END AS f_name,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.last_name') END AS l_name,
       make_timestamp(o.order_timestamp * 1000000) AS order_timestamp,
       o.books,
       CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.address.country') END AS country
FROM book_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL
"""

_DAY = "make_timestamp((epoch(order_timestamp)::BIGINT - ((epoch(order_timestamp)::BIGINT % 86400) + 86400) % 86400) * 1000000)"


def _daily_sql(where: str, with_country: bool) -> str:
    country = "country, " if with_country else ""
    return f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL})
SELECT {country}customer_id, f_name, l_name, {_DAY} AS order_date, CAST(SUM(quantity) AS BIGINT) AS books_counts
FROM cleaned {where}
GROUP BY ALL
"""


CN_DAILY_CUSTOMER_BOOKS_SQL = _daily_sql("WHERE country = 'China'", False)
FR_DAILY_CUSTOMER_BOOKS_SQL = _daily_sql("WHERE country = 'France'", False)
COUNTRY_DAILY_BOOKS_SQL = _daily_sql("", True)


def customers_merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the customer update file into the customers table."""
    root = f"{new_work_dir(spark, 'customers')}/customers"
    t = VersionedTable.create_from(read_table(spark, sf_dir, "shop_customers").select(*CUSTOMER_COLUMNS), root)
    fill_missing_emails(t, read_table(spark, sf_dir, "customer_updates"))
    return t.read()


CUSTOMERS_MERGE_UPSERT_SQL = """
SELECT t.customer_id,
       CASE WHEN t.email IS NULL AND s.email IS NOT NULL THEN s.email ELSE t.email END AS email,
       t.profile,
       CASE WHEN t.email IS NULL AND s.email IS NOT NULL THEN s.updated ELSE t.updated END AS updated
FROM shop_customers t LEFT JOIN customer_updates s ON t.customer_id = s.customer_id
UNION ALL
SELECT s.customer_id, s.email, s.profile, s.updated
FROM customer_updates s WHERE s.customer_id NOT IN (SELECT customer_id FROM shop_customers)
"""


def books_merge_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new Computer Science books of the delivery into the catalog."""
    root = f"{new_work_dir(spark, 'catalog')}/book_catalog"
    t = VersionedTable.create_from(read_table(spark, sf_dir, "book_catalog").select(*BOOK_COLUMNS), root)
    insert_new_books(t, read_table(spark, sf_dir, "book_updates"))
    return t.read()


BOOKS_MERGE_INSERT_ONLY_SQL = """
SELECT book_id, title, author, category, price FROM book_catalog
UNION ALL
SELECT u.book_id, u.title, u.author, u.category, u.price FROM book_updates u
WHERE u.category = 'Computer Science'
  AND NOT EXISTS (SELECT 1 FROM book_catalog c WHERE c.book_id = u.book_id AND c.title = u.title)
"""
