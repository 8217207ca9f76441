"""Reusable SQL functions (``CREATE FUNCTION ... RETURN expr``) over email text.

SQL functions are inlined by the analyzer into plain projections, so they run
inside whole-stage codegen like any built-in expression; there is no Python in
the execution path.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarn.session import unique_name

# 'https://www.' followed by the text between the first and second '@'.
EMAIL_URL_BODY = "concat('https://www.', get(split(email, '@'), 1))"

# Labels for the three recognised top-level domains, and the prefix used for
# any other domain; wording kept exactly as the bookstore's reports expect it.
SITE_TYPE_BODY = """CASE
    WHEN email LIKE '%.com' THEN 'Commercial business'
    WHEN email LIKE '%.org' THEN 'Non-profits organization'
    WHEN email LIKE '%.edu' THEN 'Educational institution'
    ELSE concat('Unknow extenstion for domain: ', get(split(email, '@'), 1))
END"""


def create_email_function(spark: SparkSession, name: str, body: str) -> None:
    """``CREATE OR REPLACE FUNCTION name(email STRING) RETURNS STRING RETURN body``."""
    spark.sql(f"CREATE OR REPLACE FUNCTION {name}(email STRING) RETURNS STRING RETURN {body}")


def describe_function(spark: SparkSession, name: str) -> list[str]:
    """Lines of ``DESCRIBE FUNCTION EXTENDED`` (includes a creation time)."""
    return [r[0] for r in spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect()]


def drop_function(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP FUNCTION IF EXISTS {name}")


@contextmanager
def temporary_sql_function(spark: SparkSession, prefix: str, body: str):
    """Create a stored SQL function under a unique name, drop it on exit."""
    name = unique_name(prefix)
    create_email_function(spark, name, body)
    try:
        yield name
    finally:
        drop_function(spark, name)


def _apply(spark: SparkSession, customers: DataFrame, prefix: str, body: str, out: str) -> DataFrame:
    view = unique_name("customers")
    customers.createOrReplaceTempView(view)
    try:
        with temporary_sql_function(spark, prefix, body) as fn:
            info = describe_function(spark, fn)
            if not any(fn in line for line in info):
                raise RuntimeError(f"function {fn} was not registered")
            # The analyzer inlines the function here, so the plan stays valid
            # after the function is dropped.
            return spark.sql(f"SELECT customer_id, email, {fn}(email) AS {out} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def email_domain_url_query(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """``customer_id, email, domain`` via a stored ``get_url``-style function."""
    return _apply(spark, customers, "get_url", EMAIL_URL_BODY, "domain")


def email_site_type_query(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """``customer_id, email, domain_category`` via a stored ``site_type``-style function."""
    return _apply(spark, customers, "site_type", SITE_TYPE_BODY, "domain_category")
