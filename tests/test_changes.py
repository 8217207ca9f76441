import pytest

from tarn.plans import changes as c
from tests.oracle import assert_matches

CASES = [
    ("books_silver_apply_changes", c.books_silver_apply_changes, c.BOOKS_SILVER_APPLY_CHANGES_SQL),
    ("books_sales", c.books_sales, c.BOOKS_SALES_SQL),
    ("title_sales_totals", c.title_sales_totals, c.TITLE_SALES_TOTALS_SQL),
    ("cn_daily_customer_books", c.cn_daily_customer_books, c.CN_DAILY_CUSTOMER_BOOKS_SQL),
    ("fr_daily_customer_books", c.fr_daily_customer_books, c.FR_DAILY_CUSTOMER_BOOKS_SQL),
    ("country_daily_books", c.country_daily_books, c.COUNTRY_DAILY_BOOKS_SQL),
    ("customers_merge_upsert", c.customers_merge_upsert, c.CUSTOMERS_MERGE_UPSERT_SQL),
    ("books_merge_insert_only", c.books_merge_insert_only, c.BOOKS_MERGE_INSERT_ONLY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, fn, sql):
    assert_matches(fn(spark, sf_odd), sql, sf_odd)
