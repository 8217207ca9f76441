import pytest

from tarn.plans import bookstore as q
from tests.oracle import assert_matches

CASES = [
    ("orders_enriched", q.orders_enriched, q.ORDERS_ENRICHED_SQL),
    ("customer_book_pivot", q.customer_book_pivot, q.CUSTOMER_BOOK_PIVOT_SQL),
    ("orders_many_books", q.orders_many_books, q.ORDERS_MANY_BOOKS_SQL),
    ("order_discounted_subtotals", q.order_discounted_subtotals, q.ORDER_DISCOUNTED_SUBTOTALS_SQL),
    ("category_daily_sales", q.category_daily_sales, q.CATEGORY_DAILY_SALES_SQL),
    ("order_lines_explode", q.order_lines_explode, q.ORDER_LINES_EXPLODE_SQL),
    ("customer_order_sets", q.customer_order_sets, q.CUSTOMER_ORDER_SETS_SQL),
    ("customer_books_flatten", q.customer_books_flatten, q.CUSTOMER_BOOKS_FLATTEN_SQL),
    ("customer_profile_fields", q.customer_profile_fields, q.CUSTOMER_PROFILE_FIELDS_SQL),
    ("customer_profile_parse", q.customer_profile_parse, q.CUSTOMER_PROFILE_PARSE_SQL),
    ("customer_profile_flatten", q.customer_profile_flatten, q.CUSTOMER_PROFILE_FLATTEN_SQL),
    ("customer_email_url", q.customer_email_url, q.CUSTOMER_EMAIL_URL_SQL),
    ("customer_site_type", q.customer_site_type, q.CUSTOMER_SITE_TYPE_SQL),
    ("customer_email_quality", q.customer_email_quality, q.CUSTOMER_EMAIL_QUALITY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, fn, sql):
    assert_matches(fn(spark, sf_odd), sql, sf_odd)


@pytest.mark.parametrize("name,fn,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_reference_sql_small_scale(spark, sf_small, name, fn, sql):
    assert_matches(fn(spark, sf_small), sql, sf_small)
