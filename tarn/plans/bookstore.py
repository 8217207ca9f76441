"""Batch queries over the bookstore's raw order feed, customers and catalog.

Every function either transforms DataFrames (``orders``, ``catalog``, ...) or,
for the functions named after a query, reads the tables of a data folder and
returns that query's result.  Reference SQL constants beside each query state
the same result in DuckDB's dialect and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.columns import (
    discounted_subtotals,
    epoch_to_utc_day,
    lines_with_copies,
    parse_profile,
    parse_profile_with_sample_schema,
)
from tarn.functions.sql_functions import email_domain_url_query, email_site_type_query
from tarn.operators.versioned import VersionedTable
from tarn.session import read_table, stored_table_dir, unique_name

ORDER_COLUMNS = ["order_id", "order_timestamp", "customer_id", "quantity", "books", "landed_file"]

# The twelve best-selling books, one pivot column each.
BEST_SELLERS = ["B01", "B02", "B03", "B04", "B05", "B06", "B07", "B08", "B09", "B10", "B11", "B12"]


# ---------------------------------------------------------------- transforms


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """One row per element of ``books``; empty and NULL arrays give no rows."""
    return orders.select("order_id", "customer_id", F.explode("books").alias("book"))


def pivot_best_sellers(orders: DataFrame, catalog: DataFrame, book_ids: list[str] = BEST_SELLERS) -> DataFrame:
    """Per customer, total quantity of each listed book, one column per book.

    Every customer with at least one catalog line gets a row.  The catalog is
    only a filter here, so it is joined as a semi join on its key; the pivot is
    one hash aggregate with a conditional sum per book (what ``pivot`` with an
    explicit value list compiles to), combined map-side before the shuffle.
    """
    lines = orders.select("customer_id", F.explode("books").alias("book")).select(
        "customer_id", F.col("book.book_id").alias("book_id"), F.col("book.quantity").alias("qty")
    )
    known = lines.join(catalog.select("book_id"), "book_id", "left_semi")
    sums = [F.sum(F.when(F.col("book_id") == F.lit(b), F.col("qty"))).alias(b) for b in book_ids]
    return known.groupBy("customer_id").agg(*sums)


def orders_with_many_copies(orders: DataFrame, min_copies: int = 2) -> DataFrame:
    """Orders keeping only lines with ``min_copies`` or more copies of a book."""
    kept = orders.select("order_id", lines_with_copies("books", min_copies).alias("many_books"))
    return kept.filter(F.size("many_books") > 0)


def discount_order_lines(orders: DataFrame, keep: str = "0.8") -> DataFrame:
    """Every line's subtotal after the discount, truncated to a whole number."""
    return orders.select("order_id", "books", discounted_subtotals("books", keep).alias("subtotal_after_discount"))


def daily_category_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Books sold, revenue and line count per catalog category and UTC day.

    Lines are first aggregated per (book_id, day) -- map-side combined, so a
    best seller's millions of lines shrink to one row per day before any
    shuffle -- and only those partial sums are joined to the catalog, whose
    ``book_id`` is unique.  The second aggregate rolls books up to categories.
    """
    lines = orders.select(epoch_to_utc_day("order_timestamp").alias("order_date"), F.explode("books").alias("b"))
    per_book = lines.groupBy(F.col("b.book_id").alias("book_id"), "order_date").agg(
        F.sum("b.quantity").alias("qty"), F.sum("b.subtotal").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    joined = per_book.join(catalog.select("book_id", "category"), "book_id", "inner")
    return joined.groupBy("category", "order_date").agg(
        F.sum("qty").alias("books_sold"), F.sum("amount").alias("revenue"), F.sum("n").alias("lines")
    )


def order_sets_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer, sorted distinct order ids and sorted distinct book-id lists.

    ``collect_set`` deduplicates within each partition before the shuffle, so a
    customer holding a large share of the orders ships one partial set per
    partition rather than every row.
    """
    return orders.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("order_id")).alias("orders_set"),
        F.sort_array(F.collect_set(F.transform("books", lambda b: b["book_id"]))).alias("books_set"),
    )


def distinct_books_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer, the sorted distinct book ids over all their order lines.

    ``explode_outer`` keeps customers without lines (they get an empty list);
    the set is built from (customer, book) pairs, bounded by the catalog size
    per partition, not by the customer's number of orders.
    """
    pairs = orders.select("customer_id", F.explode_outer("books.book_id").alias("book_id"))
    return pairs.groupBy("customer_id").agg(F.sort_array(F.collect_set("book_id")).alias("books"))


def profile_fields(customers: DataFrame) -> DataFrame:
    """First name and country taken from the profile JSON text by path."""
    prof = parse_profile("profile")
    return customers.select(
        "customer_id", prof["first_name"].alias("first_name"), prof["address"]["country"].alias("country")
    )


def parse_profiles(customers: DataFrame) -> DataFrame:
    """Profile JSON parsed with the schema derived from one sample profile."""
    return customers.select("customer_id", parse_profile_with_sample_schema("profile").alias("profile_struct"))


def flatten_profiles(parsed: DataFrame) -> DataFrame:
    """Expand a parsed profile one level: address stays a struct."""
    return parsed.select("customer_id", "profile_struct.*")


# ------------------------------------------------------------------- queries


def orders_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines with their order's columns and the book's catalog details, as a stored view."""
    view = unique_name("orders_enriched")
    orders_path = f"{sf_dir.rstrip('/')}/book_orders.parquet"
    catalog_path = f"{sf_dir.rstrip('/')}/book_catalog.parquet"
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT l.order_id, l.order_timestamp, l.customer_id, l.quantity, l.books, l.landed_file,
               l.book, c.book_id, c.title, c.author, c.category, c.price
        FROM (SELECT o.*, explode(o.books) AS book FROM parquet.`{orders_path}` AS o) AS l
        JOIN parquet.`{catalog_path}` AS c ON l.book.book_id = c.book_id
        """
    )
    return spark.table(view)


ORDERS_ENRICHED_SQL = """
WITH l AS (SELECT order_id, order_timestamp, customer_id, quantity, books, landed_file,
                  unnest(books) AS book FROM book_orders)
SELECT l.order_id, l.order_timestamp, l.customer_id, l.quantity, l.books, l.landed_file, l.book,
       c.book_id, c.title, c.author, c.category, c.price
FROM l JOIN book_catalog c ON l.book.book_id = c.book_id
"""


def customer_book_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity of each best seller per customer; the result replaces a stored table."""
    pivot = pivot_best_sellers(read_table(spark, sf_dir, "book_orders"), read_table(spark, sf_dir, "book_catalog"))
    return VersionedTable.create_or_replace(pivot, stored_table_dir(spark, "customer_book_pivot")).read()


CUSTOMER_BOOK_PIVOT_SQL = (
    """
WITH l AS (SELECT customer_id, unnest(books) AS book FROM book_orders),
     e AS (SELECT l.customer_id, l.book FROM l JOIN book_catalog c ON l.book.book_id = c.book_id)
SELECT customer_id,
"""
    + ",\n".join(
        f"  CAST(SUM(CASE WHEN book.book_id = '{b}' THEN book.quantity END) AS BIGINT) AS {b}" for b in BEST_SELLERS
    )
    + "\nFROM e GROUP BY customer_id\n"
)


def orders_many_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders with lines of two or more copies of a book, keeping only those lines."""
    return orders_with_many_copies(read_table(spark, sf_dir, "book_orders"))


ORDERS_MANY_BOOKS_SQL = """
SELECT order_id, list_filter(books, lambda b: b.quantity >= 2) AS many_books
FROM book_orders
WHERE len(list_filter(books, lambda b: b.quantity >= 2)) > 0
"""


def order_discounted_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each line's subtotal after a 20% discount, truncated to an integer."""
    return discount_order_lines(read_table(spark, sf_dir, "book_orders"))


ORDER_DISCOUNTED_SUBTOTALS_SQL = """
SELECT order_id, books,
       list_transform(books, lambda b: CAST(trunc(b.subtotal * 0.8) AS INTEGER)) AS subtotal_after_discount
FROM book_orders
"""


def category_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Books sold, revenue and lines per catalog category and day."""
    return daily_category_sales(read_table(spark, sf_dir, "book_orders"), read_table(spark, sf_dir, "book_catalog"))


CATEGORY_DAILY_SALES_SQL = """
WITH l AS (SELECT order_timestamp, unnest(books) AS b FROM book_orders)
SELECT c.category,
       make_timestamp((l.order_timestamp - ((l.order_timestamp % 86400) + 86400) % 86400) * 1000000) AS order_date,
       CAST(SUM(l.b.quantity) AS BIGINT) AS books_sold,
       CAST(SUM(l.b.subtotal) AS BIGINT) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM l JOIN book_catalog c ON l.b.book_id = c.book_id
GROUP BY 1, 2
"""


def order_lines_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per order line."""
    return explode_order_lines(read_table(spark, sf_dir, "book_orders"))


ORDER_LINES_EXPLODE_SQL = """
SELECT order_id, customer_id, unnest(books) AS book FROM book_orders
"""


def customer_order_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer, the set of order ids and the set of per-order book-id lists."""
    return order_sets_per_customer(read_table(spark, sf_dir, "book_orders"))


CUSTOMER_ORDER_SETS_SQL = """
SELECT customer_id,
       list_sort(list_distinct(list(order_id))) AS orders_set,
       list_sort(list_distinct(list(list_transform(books, lambda b: b.book_id)))) AS books_set
FROM book_orders GROUP BY customer_id
"""


def customer_books_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer, every distinct book id they ordered, sorted."""
    return distinct_books_per_customer(read_table(spark, sf_dir, "book_orders"))


CUSTOMER_BOOKS_FLATTEN_SQL = """
SELECT customer_id,
       list_sort(list_distinct(flatten(list(list_transform(books, lambda b: b.book_id))))) AS books
FROM book_orders GROUP BY customer_id
"""


def customer_profile_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First name and country pulled out of each profile by JSON path."""
    return profile_fields(read_table(spark, sf_dir, "shop_customers"))


CUSTOMER_PROFILE_FIELDS_SQL = """
SELECT customer_id,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS first_name,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
FROM shop_customers
"""


def customer_profile_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles parsed into a typed nested struct."""
    return parse_profiles(read_table(spark, sf_dir, "shop_customers"))


_PROFILE_STRUCT_SQL = """
CASE WHEN profile IS NULL THEN NULL
     WHEN json_valid(profile) THEN struct_pack(
        address := CASE WHEN json_type(profile, '$.address') = 'OBJECT' THEN struct_pack(
            city := json_extract_string(profile, '$.address.city'),
            country := json_extract_string(profile, '$.address.country'),
            street := json_extract_string(profile, '$.address.street')) END,
        first_name := json_extract_string(profile, '$.first_name'),
        gender := json_extract_string(profile, '$.gender'),
        last_name := json_extract_string(profile, '$.last_name'))
     ELSE struct_pack(
        address := CAST(NULL AS STRUCT(city VARCHAR, country VARCHAR, street VARCHAR)),
        first_name := CAST(NULL AS VARCHAR), gender := CAST(NULL AS VARCHAR), last_name := CAST(NULL AS VARCHAR))
END
"""

CUSTOMER_PROFILE_PARSE_SQL = f"SELECT customer_id, {_PROFILE_STRUCT_SQL} AS profile_struct FROM shop_customers"


def customer_profile_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed profiles flattened one level."""
    return flatten_profiles(parse_profiles(read_table(spark, sf_dir, "shop_customers")))


CUSTOMER_PROFILE_FLATTEN_SQL = f"""
SELECT customer_id, s.address AS address, s.first_name AS first_name, s.gender AS gender, s.last_name AS last_name
FROM (SELECT customer_id, {_PROFILE_STRUCT_SQL} AS s FROM shop_customers)
"""


def customer_email_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web address from each customer's email domain, through a stored SQL function."""
    return email_domain_url_query(spark, read_table(spark, sf_dir, "shop_customers"))


CUSTOMER_EMAIL_URL_SQL = """
SELECT customer_id, email, 'https://www.' || str_split(email, '@')[2] AS domain FROM shop_customers
"""


def customer_site_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Email top-level domain labelled through a stored SQL function."""
    return email_site_type_query(spark, read_table(spark, sf_dir, "shop_customers"))


CUSTOMER_SITE_TYPE_SQL = """
SELECT customer_id, email,
       CASE WHEN email LIKE '%.com' THEN 'Commercial business'
            WHEN email LIKE '%.org' THEN 'Non-profits organization'
            WHEN email LIKE '%.edu' THEN 'Educational institution'
            ELSE 'Unknow extenstion for domain: ' || str_split(email, '@')[2] END AS domain_category
FROM shop_customers
"""


# Email rules for the customers table; each must hold for every present email.
EMAIL_RULES = [
    ("email_present", "email IS NOT NULL"),
    ("email_has_at", "email IS NULL OR email LIKE '%@%'"),
    ("email_trimmed", "email IS NULL OR email = trim(email)"),
    ("email_lower_case", "email IS NULL OR email = lower(email)"),
    ("email_known_domain", "email IS NULL OR lower(trim(email)) RLIKE '\\\\.(com|org|edu|net|io)$'"),
]


def email_quality(customers: DataFrame) -> DataFrame:
    """Passed and failed customers per email rule, all rules counted in one pass."""
    from tarn.operators.quality import Expectation, count_violations

    rules = [Expectation(name, pred, "warn") for name, pred in EMAIL_RULES]
    counts = count_violations(customers, rules)
    total = counts["__rows"]
    return customers.sparkSession.createDataFrame(
        [(r.name, total - counts[r.name], counts[r.name]) for r in rules],
        "rule string, passed_records bigint, failed_records bigint",
    )


def customer_email_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many customer emails pass and fail each email rule."""
    return email_quality(read_table(spark, sf_dir, "shop_customers"))


CUSTOMER_EMAIL_QUALITY_SQL = """
SELECT rule, count(*) FILTER (WHERE ok) AS passed_records, count(*) FILTER (WHERE NOT ok) AS failed_records
FROM (
  SELECT 'email_present' AS rule, coalesce(email IS NOT NULL, false) AS ok FROM shop_customers
  UNION ALL SELECT 'email_has_at', coalesce(email IS NULL OR email LIKE '%@%', false) FROM shop_customers
  UNION ALL SELECT 'email_trimmed', coalesce(email IS NULL OR email = trim(email), false) FROM shop_customers
  UNION ALL SELECT 'email_lower_case', coalesce(email IS NULL OR email = lower(email), false) FROM shop_customers
  UNION ALL SELECT 'email_known_domain',
         coalesce(email IS NULL OR regexp_matches(lower(trim(email)), '\\.(com|org|edu|net|io)$'), false) FROM shop_customers
) GROUP BY rule
"""
