"""Cases that once lost data: odd folder names, later columns, rewrites of change tables, empty batches."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tarn.functions.columns import parse_profile, parse_profile_with_sample_schema
from tarn.operators.layout import zorder_value
from tarn.operators.merge import merge
from tarn.operators.versioned import VersionedTable
from tarn.streaming.ingest import SchemaChangeError, ingest_folder
from tarn.streaming.live_tables import BookstoreLiveTables, Source
from tarn.streaming.medallion import customer_names


def people(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, salary double").repartition(3)


def test_folder_names_that_need_escaping(spark, tmp_dir):
    table = VersionedTable.create_from(people(spark, [(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)]), f"{tmp_dir}/a b 100%/t")
    assert table.update({"salary": F.col("salary") + 10}, F.col("id") >= 2).affected_rows == 2
    assert table.delete(F.col("id") == 1).affected_rows == 1
    result = merge(table, people(spark, [(2, "B", 0.0), (9, "z", 9.0)]), ["id"], {"name": F.col("s.name")})
    assert (result.updated, result.inserted) == (1, 1)
    assert sorted(map(tuple, table.read().collect())) == [(2, "B", 12.0), (3, "c", 13.0), (9, "z", 9.0)]


def write_lines(folder, name, *rows):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in rows))


def test_later_columns_and_types(spark, tmp_path):
    source, target, checkpoint = tmp_path / "in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    write_lines(source, "1.json", {"price": 10})
    assert ingest_folder(spark, str(source), target, checkpoint) == 1
    write_lines(source, "2.json", {"price": 11, "quantity": 2})
    assert ingest_folder(spark, str(source), target, checkpoint) == 1
    rows = spark.read.option("mergeSchema", "true").parquet(target).collect()
    assert sorted((r.price, r.quantity) for r in rows if r.quantity) == [(11, 2)] and len(rows) == 2
    write_lines(source, "3.json", {"price": 10.5})
    with pytest.raises(SchemaChangeError, match="price"):
        ingest_folder(spark, str(source), target, checkpoint)
    assert spark.read.parquet(target).count() == 2


def test_columns_are_inferred_from_each_file_once(spark, tmp_path):
    source, target, checkpoint = tmp_path / "in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    write_lines(source, "1.json", {"price": 10})
    ingest_folder(spark, str(source), target, checkpoint)
    first = (source / "1.json").stat()
    write_lines(source, "1.json", {"price": "text"})  # would be refused if it were read again
    os.utime(source / "1.json", ns=(first.st_atime_ns, first.st_mtime_ns))
    for name in ("2 [a].json", "3{b}*%20.json"):
        write_lines(source, name, {"price": 11, name[0]: 2})
        assert ingest_folder(spark, str(source), target, checkpoint) == 1
    assert set(spark.read.option("mergeSchema", "true").parquet(target).columns) == {"price", "2", "3"}


def test_profiles_are_parsed_once_for_all_names(spark):
    customers = spark.createDataFrame([("C1", "{}")], "customer_id string, profile string")
    plan = customer_names(customers, with_country=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("size(from_json") == 1


def test_rows_are_counted_over_all_batches(spark, tmp_path):
    for n in range(3):
        write_lines(tmp_path / "in", f"{n}.json", {"n": n})
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        assert ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint", max_files_per_trigger=1) == 3
        assert spark.conf.get("spark.sql.streaming.numRecentProgressUpdates") == "1"
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_tables_are_replaced_with_their_columns(spark, tmp_dir):
    VersionedTable.create_or_replace(people(spark, [(1, "a", 1.0)]), f"{tmp_dir}/t")
    table = VersionedTable.create_or_replace(spark.range(3), f"{tmp_dir}/t")
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2] and table.read(0).columns == ["id", "name", "salary"]


def test_text_after_a_profile_makes_it_invalid(spark):
    # made-up profiles
    texts = ['{"first_name": "Ana"}', ' {"first_name": "Ana"} ', '{"first_name": "Ana"} x', '{"first_name": "Ana"}, {}', '{"first_name"', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, profile string").orderBy("i")
    for parse in (parse_profile, parse_profile_with_sample_schema):
        names = [r.p and r.p.first_name for r in rows.select(parse("profile").alias("p")).collect()]
        assert names == ["Ana", "Ana", None, None, None, None, None]


def test_interleaved_values_stay_positive(spark):
    names = [f"c{i}" for i in range(70)]
    rows = spark.createDataFrame([[float(n)] * 70 for n in range(4)], names)
    for width in (2, 3, 4, 5, 63, 70):
        values = [r.z for r in rows.orderBy("c0").select(zorder_value(rows, names[:width]).alias("z")).collect()]
        assert values == sorted(values) and values[0] == 0 < values[-1]


def test_rule_counts_of_batches_without_valid_rows(spark, tmp_path):
    # made-up orders and customers
    orders, customers, changes = tmp_path / "orders", tmp_path / "customers", tmp_path / "changes"
    line = {"order_timestamp": 1, "customer_id": "C1", "quantity": 1, "books": [{"book_id": "B01", "quantity": 1, "subtotal": 5}]}
    write_lines(orders, "1.json", {"order_id": "1", **line}, line)
    write_lines(customers, "1.json", {"customer_id": "C1", "email": "a@b.c", "profile": "{}", "updated": "2026-01-01T00:00:00Z"})
    live = BookstoreLiveTables(spark, f"{tmp_path}/live", Source(str(orders)), Source(str(customers)), Source(str(changes)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        live.refresh(1, ["orders_raw", "customers", "orders_cleaned"])
        write_lines(orders, "2.json", line, line)
        live.refresh_orders_raw()
        live.refresh_orders_cleaned(2, "stopped")  # this refresh stops before its log is written
        live.log._pending = []
        live.refresh(3, ["orders_cleaned"])
        live.refresh(4, ["orders_cleaned"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    counts = live.log.read().filter("event_type = 'data_quality'").orderBy("message").collect()
    assert [(r["round"], r.passed_records, r.failed_records) for r in counts] == [(1, 1, 1), (3, 0, 2)]
    assert live.orders_cleaned.read().count() == 1
