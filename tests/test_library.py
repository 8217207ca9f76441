"""Library behaviour on small inputs built here, including odd rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarn.operators.cdc import apply_changes
from tarn.operators.merge import MergeConflictError, merge
from tarn.operators.quality import Expectation, ExpectationFailed, expect
from tarn.operators.versioned import RETENTION_CHECK_CONF, RetentionCheckError, VersionError, VersionedTable
from tarn.sources.copy_into import copy_new_files
from tarn.streaming.ingest import ingest_folder
from tarn.streaming.medallion import ORDERS_SCHEMA
from tarn.streaming.sinks import append_each_batch, replace_each_batch, run_foreach_batch

CHANGE_DDL = "book_id string, title string, author string, category string, price double, row_status string, row_time timestamp, landed_file string"


def ts(s):
    return dt.datetime.fromisoformat(s)


def changes(spark):
    # made-up change feed: B1 deleted then re-inserted, B2 deleted last, late older update of B2
    rows = [
        ("B1", "t1", "a", "c", 1.0, "INSERT", ts("2026-01-01 00:00:00"), "01.json"),
        ("B1", None, None, None, None, "DELETE", ts("2026-01-02 00:00:00"), "02.json"),
        ("B1", "t1b", "a", "c", 2.0, "INSERT", ts("2026-01-03 00:00:00"), "03.json"),
        ("B2", "t2", None, "c", None, "INSERT", ts("2026-01-01 00:00:00"), "01.json"),
        ("B2", "t2", None, None, None, "DELETE", ts("2026-01-05 00:00:00"), "02.json"),
        ("B2", "t2x", "b", "c", 5.0, "UPDATE", ts("2026-01-04 00:00:00"), "03.json"),
        ("B3", "t3", "b", "c", 3.0, "INSERT", ts("2026-01-01 00:00:00"), "01.json"),
        ("B3", "t3", "b", "c", 3.0, "INSERT", ts("2026-01-01 00:00:00"), "01.json"),
    ]
    return spark.createDataFrame(rows, CHANGE_DDL)


def apply(df):
    return apply_changes(df, ["book_id"], "row_time", F.col("row_status") == "DELETE", ["row_status", "row_time", "landed_file"])


def test_apply_changes_latest_wins_and_deletes_remove(spark):
    got = sorted(tuple(r) for r in apply(changes(spark)).collect())
    assert got == [("B1", "t1b", "a", "c", 2.0), ("B3", "t3", "b", "c", 3.0)]


@pytest.mark.parametrize("order", [["01.json", "02.json", "03.json"], ["03.json", "01.json", "02.json"], ["02.json", "03.json", "01.json"]])
def test_streamed_changes_equal_the_batch_for_any_arrival_order(spark, tmp_dir, order):
    df = changes(spark)
    source, table = f"{tmp_dir}/changes", VersionedTable(spark, f"{tmp_dir}/books")
    for i, f in enumerate(order):
        df.filter(F.col("landed_file") == f).write.mode("append").parquet(source)
        run_foreach_batch(apply(spark.readStream.schema(df.schema).parquet(source)), replace_each_batch(table), f"{tmp_dir}/checkpoint", "complete")
        seen = sorted(tuple(r) for r in apply(df.filter(F.col("landed_file").isin(order[: i + 1]))).collect())
        assert sorted(tuple(r) for r in table.read().collect()) == seen
    run_foreach_batch(apply(spark.readStream.schema(df.schema).parquet(source)), replace_each_batch(table), f"{tmp_dir}/checkpoint", "complete")
    assert sorted(tuple(r) for r in table.read().collect()) == seen  # a restart with nothing new


def test_replayed_batches_are_added_once(spark, tmp_dir):
    table = VersionedTable.create(spark, f"{tmp_dir}/t", "id bigint")
    sink = append_each_batch(table)
    for batch_id in (0, 0, 1, 1):
        sink(spark.range(3), batch_id)
    table.restore(1)
    sink(spark.range(3), 1)
    assert table.read().count() == 3 and table.read(2).count() == 6


def test_a_write_that_failed_is_never_read(spark, tmp_dir):
    table = VersionedTable.create_from(spark.range(3), f"{tmp_dir}/t")
    spark.range(5).write.parquet(f"{tmp_dir}/t/rows/version=1")  # written, but its history line is missing
    assert table.read().count() == 3
    table.append(spark.range(2))
    assert table.versions() == [0, 2] and table.read().count() == 5


def test_versioned_table_sequence_history_restore_and_retention(spark, tmp_dir):
    # made-up employees
    rows = spark.createDataFrame([(1, "Ann", 10.0), (2, "ann", None), (3, None, 5.0), (4, "Jan", 1.0)], "id bigint, name string, salary double")
    t = VersionedTable.create(spark, f"{tmp_dir}/emp", "id bigint, name string, salary double")
    t.append(rows)
    t.update({"salary": F.col("salary") + 100}, F.col("name").like("A%"))
    t.delete()
    t.restore(2)
    hist = [(r.version, r.operation, r.affected_rows, r.rows_after) for r in t.history().orderBy("version").collect()]
    assert hist == [(0, "create", 0, 0), (1, "insert", 4, 4), (2, "update", 1, 4), (3, "delete", 4, 0), (4, "restore", 4, 4)]
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "Ann", 110.0), (2, "ann", None), (3, None, 5.0), (4, "Jan", 1.0)]
    assert t.read(3).count() == 0 and t.read(1).count() == 4
    with pytest.raises(RetentionCheckError):
        t.vacuum(0)
    assert all(t.readable(v) for v in range(5))
    spark.conf.set(RETENTION_CHECK_CONF, "false")
    try:
        removable = t.vacuum(0)
    finally:
        spark.conf.set(RETENTION_CHECK_CONF, "true")
    assert [t.readable(v) for v in range(5)] == [False, False, False, False, True]
    with pytest.raises(VersionError):
        t.read(1)
    assert t.read().count() == 4
    assert removable.count() >= 1  # the version-1 file no current version uses


def test_conditional_delete_keeps_null_predicate_rows(spark, tmp_dir):
    rows = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "id bigint, v double")
    t = VersionedTable.create_from(rows, f"{tmp_dir}/t")
    t.delete(F.col("v") > 2)
    assert sorted(r.id for r in t.read().collect()) == [1, 2]
    assert t.entry().affected_rows == 1


def test_compaction_reduces_files_and_keeps_rows(spark, tmp_dir):
    rows = spark.range(100).selectExpr("id", "cast(id % 7 as string) as name")
    t = VersionedTable.create_from(rows.repartition(6), f"{tmp_dir}/t")
    before = t.detail()["num_files"]
    t.compact(10 * 1024 * 1024)
    assert t.detail()["num_files"] < before
    assert sorted(t.read().collect()) == sorted(rows.collect())


def test_merge_upsert_and_conflict(spark, tmp_dir):
    target = spark.createDataFrame([("C1", None, "p1", "u1"), ("C2", "x@y.com", "p2", "u2")], "customer_id string, email string, profile string, updated string")
    src = spark.createDataFrame([("C1", "new@a.org", "q1", "v1"), ("C2", "other@b.com", "q2", "v2"), ("C3", None, "q3", "v3")], "customer_id string, email string, profile string, updated string")
    t = VersionedTable.create_from(target, f"{tmp_dir}/c")
    res = merge(t, src, ["customer_id"], {"email": F.col("s.email"), "updated": F.col("s.updated")},
                F.col("t.email").isNull() & F.col("s.email").isNotNull())
    assert (res.inserted, res.updated) == (1, 1)
    got = sorted(tuple(r) for r in t.read().collect())
    assert got == [("C1", "new@a.org", "p1", "v1"), ("C2", "x@y.com", "p2", "u2"), ("C3", None, "q3", "v3")]
    again = merge(t, src, ["customer_id"], {"email": F.col("s.email"), "updated": F.col("s.updated")},
                  F.col("t.email").isNull() & F.col("s.email").isNotNull())
    assert (again.inserted, again.updated) == (0, 0)
    dup = src.unionByName(src.filter("customer_id = 'C2'"))
    with pytest.raises(MergeConflictError):
        merge(t, dup, ["customer_id"], {"email": F.col("s.email")})


def test_fail_expectation_raises_before_writing(spark, tmp_dir):
    df = spark.createDataFrame([("1",), (None,)], "order_id string")
    with pytest.raises(ExpectationFailed) as err:
        expect(df, [Expectation("valid_order_number", "order_id IS NOT NULL", "fail")])
    assert "valid_order_number" in str(err.value)
    checked = expect(df, [Expectation("valid_order_number", "order_id IS NOT NULL", "drop")])
    assert checked.df.count() == 1
    assert checked.metrics()[0]["failed"] == 1


def _write_json_batch(spark, rows, folder, name):
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    tmp = f"{folder}_stage_{name}"
    df.coalesce(1).write.json(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".json")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def test_incremental_ingest_reads_each_file_once_across_restarts(spark, tmp_dir):
    # made-up orders, including an exact repeat and a NULL key
    a = [("1", 10, "C1", 1, [("B01", 1, 5)], "01.json"), ("1", 10, "C1", 1, [("B01", 1, 5)], "01.json"), (None, 11, "C2", 0, [], "01.json")]
    b = [("2", 20, "C1", 2, None, "02.json")]
    landing, target, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/bronze", f"{tmp_dir}/ckpt"
    _write_json_batch(spark, a, landing, "01.json")
    assert ingest_folder(spark, landing, target, ckpt, schema=ORDERS_SCHEMA) == 3
    assert ingest_folder(spark, landing, target, ckpt, schema=ORDERS_SCHEMA) == 0
    _write_json_batch(spark, b, landing, "02.json")
    assert ingest_folder(spark, landing, target, ckpt, schema=ORDERS_SCHEMA) == 1
    assert spark.read.parquet(target).count() == 4

    copied = VersionedTable(spark, f"{tmp_dir}/copied")
    assert copy_new_files(spark, landing, copied, ORDERS_SCHEMA) == 4
    assert copy_new_files(spark, landing, copied, ORDERS_SCHEMA) == 0


def test_merge_counts_are_recorded_in_the_version(spark, tmp_dir):
    target = spark.createDataFrame([("B1", "t", "a", "Computer Science", 1.0)], "book_id string, title string, author string, category string, price double")
    delivery = spark.createDataFrame(
        [("B1", "t", "a", "Computer Science", 1.0), ("B1", "t2", "a", "Computer Science", 2.0),
         ("B2", "u", None, "Computer Science", None), ("B2", "u", None, "Computer Science", None), ("B3", "v", "b", "History", 3.0)],
        "book_id string, title string, author string, category string, price double",
    )
    t = VersionedTable.create_from(target, f"{tmp_dir}/cat")
    res = merge(t, delivery, ["book_id", "title"], insert_when=F.col("s.category") == "Computer Science")
    assert (res.inserted, res.updated) == (3, 0)
    assert t.entry().parameters["inserted"] == 3
    assert merge(t, delivery, ["book_id", "title"], insert_when=F.col("s.category") == "Computer Science").inserted == 0
    assert t.read().count() == 4


def test_silver_stream_equals_batch_across_restarts(spark, tmp_dir):
    from tarn.streaming.medallion import enrich_silver, refresh_gold, refresh_silver, stream_folder

    # made-up customers: one truncated profile, one without names
    customers = spark.createDataFrame(
        [("C1", '{"first_name": "Ana", "last_name": "Ruiz"}'), ("C2", '{"first_name": "Bo'), ("C3", '{"gender": "x"}')],
        "customer_id string, profile string",
    )
    orders = [
        ("1", 86399, "C1", 2, [("B01", 2, 10)], "01.json"),
        ("1", 86399, "C1", 2, [("B01", 2, 10)], "01.json"),
        ("2", 86400, "C2", 1, [("B02", 1, 3)], "01.json"),
        ("3", None, "C3", 1, [], "02.json"),
        ("4", 5, "C9", 1, None, "02.json"),
        ("5", 7, None, 3, None, "02.json"),
        ("6", 9, "C1", 0, [], "02.json"),
        ("7", 9, "C1", None, [], "02.json"),
        ("8", 9, "C1", 5, [], "02.json"),
    ]
    df = spark.createDataFrame(orders, ORDERS_SCHEMA)
    src, silver, ckpt = f"{tmp_dir}/bronze", f"{tmp_dir}/silver", f"{tmp_dir}/ckpt"
    gold = VersionedTable(spark, f"{tmp_dir}/gold")
    for f in ["01.json", "02.json"]:
        df.filter(F.col("landed_file") == f).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(ORDERS_SCHEMA).parquet(src)
        refresh_silver(spark, stream, customers, silver, ckpt)
        refresh_gold(spark, stream_folder(spark, silver), gold, f"{tmp_dir}/gold_ckpt")
    refresh_gold(spark, stream_folder(spark, silver), gold, f"{tmp_dir}/gold_ckpt")  # nothing new
    want = sorted(map(repr, enrich_silver(df, customers).collect()))
    assert sorted(map(repr, spark.read.parquet(silver).collect())) == want
    assert len(want) == 5
    days = [(r.customer_id, r.f_name, r.order_date and int(r.order_date.timestamp()), r.books_counts) for r in gold.read().collect()]
    # the late order 8 adds to the first day
    assert sorted(days, key=repr) == [("C1", "Ana", 0, 9), ("C2", None, 86400, 1), ("C3", None, None, 1)]


def test_orders_of_a_frequent_customer_are_not_sorted(spark):
    from tarn.streaming.medallion import clean_orders, enrich_silver

    orders = spark.createDataFrame([("1", 5, "C1", 1, [], "01.json")], ORDERS_SCHEMA)
    customers = spark.createDataFrame([("C1", None)], "customer_id string, profile string")
    for joined in (enrich_silver(orders, customers), clean_orders(orders, customers)):
        assert "ShuffledHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
