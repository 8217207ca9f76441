"""Numbers, JSON texts, record matching and the configured load."""

import pytest
from pyspark.sql import functions as F

from tarn.functions.columns import parse_profile, rating_value
from tarn.functions.json_fields import count_fields, fields_of
from tarn.operators.matching import match_records
from tarn.plans import raw_texts
from tarn.session import read_table
from tarn.sources import datasets


def test_only_finite_decimal_numbers_are_ratings(spark):
    cases = {"4": 4.0, " 3.5 ": 3.5, "+.5": 0.5, "1e1": 10.0, "NaN": None, "5d": None, "5f": None, "0x1p3": None, "Infinity": None, "1e999": None, "": None, "N/A": None, "4,5": None, None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", rating_value("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == cases


def test_profiles_must_be_valid_json(spark):
    good = ['{"first_name": "Ann"}', ' {"first_name": "Ann", "tags": ["]", [1]]}\n', '{"first_name":"Ann","x":1,"x":2}']
    bad = ["{'first_name':'Ann'}", '{"first_name": "Ann"} x', '{"first_name": "Ann"}],[{}', '{"first_name": "Ann"', '{"first_name": "Ann", "n": NaN}', "", "{first_name: 1}"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_profile("t").alias("p")).collect()
    assert {r.t: r.p.first_name for r in rows} == dict.fromkeys(good, "Ann") | dict.fromkeys(bad)


def test_fields_of_json_texts():
    text = ' {"a": [1, "x", [null], {"b": true}], "a": {}, "K": -1.5e3, "": 12345678901234567890' + "0" * 5000 + "} "
    assert fields_of(text) == {
        ((), "object"), (("a",), "array"), (("a",), "object"), (("a", "[]"), "number"), (("a", "[]"), "string"), (("a", "[]"), "array"),
        (("a", "[]"), "object"), (("a", "[]", "[]"), "null"), (("a", "[]", "b"), "boolean"), (("K",), "number"), (("",), "number"),
    }
    assert fields_of("null") == {((), "null")} and fields_of('"x"') == {((), "string")}
    for broken in ("", " ", "{'a': 1}", '{"a": 1', '{"a": NaN}', "[1,]", "01", '{"a": 1} {}', '"\n"', "[" * 200_000, "﻿{}"):
        assert fields_of(broken) == {((), "invalid")}


def test_json_fields_found(spark, sf_odd):
    rows = raw_texts.json_fields_found(spark, sf_odd).collect()
    for table, column in raw_texts.JSON_COLUMNS:
        texts = [r[0] for r in read_table(spark, sf_odd, table).select(column).collect() if r[0] is not None]
        want = {}
        for text in texts:
            for field in fields_of(text):
                want[field] = want.get(field, 0) + 1
        own = {(tuple(r.path), r.type): r.texts for r in rows if r.source == f"{table}.{column}"}
        assert own == want and sum(n for (path, _), n in own.items() if not path) == len(texts)
    assert count_fields(spark.createDataFrame([], "source string, text string")).count() == 0


def test_matching_learns_what_fields_tell(spark):
    # made-up people; the colour is the same for a third of them and tells little
    people = [(n, f"name{n // 2}", f"mail{n}", ("red", "blue", "green")[n % 3]) for n in range(300)]
    schema = "id long, name string, mail string, colour string"
    other = [(n + 1000, name, "" if n % 3 == 0 else mail, None if n % 5 == 0 else colour) for n, name, mail, colour in people if n < 200]
    links = match_records(
        spark.createDataFrame(other + [(5000, None, None, None), (5001, "nobody", "", "red")], schema), spark.createDataFrame(people, schema),
        ["name", "mail", "colour"], [["name"], ["mail"]],
    ).collect()
    assert len({r.left_id for r in links}) == len({r.right_id for r in links}) == len(links) > 130
    assert all(r.left_id - 1000 == r.right_id for r in links)
    empty = spark.createDataFrame([], schema)
    assert match_records(empty, empty, ["name", "mail"], [["name"]]).count() == 0


def test_datasets_load_from_the_configured_root(spark, tmp_dir):
    with pytest.raises(ValueError, match="dataset.bookstore"):
        datasets.load_datasets(spark, f"{tmp_dir}/none")
    odd = ["", None, " a;b ", 'say "hi"; \\"', "two\nlines\r\nand\rmore", "'", "\\N", "null", '"', "é "]
    for root in ("one", "two"):
        for name, form, columns in datasets.DATASETS:
            empty = spark.createDataFrame([], columns)
            texts = [f.name for f in empty.schema if f.dataType.simpleString() == "string"]
            rows = spark.createDataFrame([(t,) for t in odd + odd[: len(root)]], "t string")
            rows = rows.select(*(F.col("t").alias(c) if c in texts else F.lit(None).cast(empty.schema[c].dataType).alias(c) for c in empty.columns))
            rows.write.format(form).options(**datasets.FORMAT_OPTIONS[form]).save(f"{tmp_dir}/{root}/{name}")
        spark.conf.set(datasets.ROOT_SETTING, f"{tmp_dir}/{root}")
        try:
            got = datasets.load_datasets(spark, f"{tmp_dir}/{root}-tables").collect()
        finally:
            spark.conf.unset(datasets.ROOT_SETTING)
        assert {(r.dataset, r.format, r.rows) for r in got} == {(n, f, 13) for n, f, _ in datasets.DATASETS}
        for name, _, columns in datasets.DATASETS:
            table = spark.read.parquet(f"{tmp_dir}/{root}-tables/{name}")
            assert table.columns == spark.createDataFrame([], columns).columns
            assert sorted(map(repr, (r.landed_file if "landed_file" in r else r[0] for r in table.collect()))) == sorted(map(repr, odd + odd[:3]))
