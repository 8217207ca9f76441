"""Order-feed audits against their reference SQL."""

import pytest

from tarn.plans import order_feed
from tarn.session import read_table
from tests.oracle import assert_matches

NAMES = ["orders_late_arrivals", "books_change_history", "order_lines_priced", "orders_deduplicated", "books_bought_together"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, name, folder):
    sf_dir = request.getfixturevalue(folder)
    assert_matches(getattr(order_feed, name)(spark, sf_dir), getattr(order_feed, f"{name.upper()}_SQL"), sf_dir)


def test_no_delivery_is_lost(spark, sf_odd):
    orders = read_table(spark, sf_odd, "book_orders")
    agreed, quarantined = order_feed.split_deliveries(orders)
    assert sum(r.deliveries for r in agreed.collect()) + quarantined.count() == orders.count()


def test_lines_are_not_compared_with_all_changes_of_their_book(spark, tmp_dir):
    hours, start = 2000, 1_767_225_600
    spark.range(hours).selectExpr(
        "'B01' AS book_id", "'t' AS title", "'a' AS author", "'c' AS category", "double(id) AS price", "'UPDATE' AS row_status",
        f"timestamp_seconds({start} + id * 3600) AS row_time", "'01.json' AS landed_file",
    ).write.parquet(f"{tmp_dir}/book_changes.parquet")
    spark.range(-1, hours).selectExpr(
        "string(id) AS order_id", f"{start} + id * 3600 + 1800 AS order_timestamp", "array(named_struct('book_id', 'B01', 'quantity', 1L, 'subtotal', 9L)) AS books"
    ).write.parquet(f"{tmp_dir}/book_orders.parquet")
    priced = order_feed.order_lines_priced(spark, tmp_dir)
    assert "Join" not in priced._jdf.queryExecution().executedPlan().toString()
    assert {int(r.order_id): r.price for r in priced.collect()} == {-1: None, **{h: float(h) for h in range(hours)}}
