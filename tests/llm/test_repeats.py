"""Removal of repeated byte strings against a direct search over all windows."""

import hashlib

import numpy as np
import pytest

from tarn.llm.repeats import document_repeats, without_repeats


def expected(rows, length):
    """Results by keeping every window seen so far in a set."""
    seen, out = set(), []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    for i in order:
        data = (rows[i][1] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((rows[i][0], kept, len(data), spans))
    return sorted(out, key=repr)


def texts():
    random = np.random.default_rng(5)
    word = lambda n: "".join(random.choice(list("abcdeé "), n))
    shared, other = word(150), word(400)
    return [
        (1, word(300) + shared), (2, shared + word(80)), (3, word(50) + shared[:99]), (4, shared[20:130]), (5, "a" * 700),
        (6, "a" * 99), (7, "xy" * 200 + shared), (8, None), (9, ""), (10, other), (11, other), (12, other[:200] + "Z" + other[200:]),
        (13, word(120) * 3), (14, "ab\0" * 60), (15, "a" * 110), (None, other[100:]), (16, shared[:100]), (17, "é" * 130), (-5, word(101)),
    ]


@pytest.mark.parametrize("length,shard_pieces", [(100, 20_000), (64, 20_000), (100, 2), (64, 0)])
def test_matches_direct_search(spark, length, shard_pieces):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_spans) for r in without_repeats(docs, length, shard_pieces).collect()]
    assert sorted(got, key=repr) == expected(rows, length)


def test_whole_table(spark, sf_small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in document_repeats(spark, sf_small).collect()}
    want = {d: (n, n - len(kept), spans, hashlib.sha256(kept).hexdigest()) for d, kept, n, spans in expected(rows, 100)}
    assert got == want and any(removed for _, removed, _, _ in want.values())


def test_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(none).count() == 0
    twice = spark.createDataFrame([(1, "abc " * 9 + "d" * 90)] * 2, "doc_id long, text string")
    assert [r.n_spans for r in without_repeats(twice).collect()] == [0, 0]


@pytest.mark.parametrize("length", [23, 279])
def test_lengths_out_of_range_are_refused(spark, length):
    with pytest.raises(ValueError, match="length must be"):
        without_repeats(spark.createDataFrame([], "doc_id long, text string"), length)


def test_longest_length(spark):
    rows = [(1, "".join(map(str, range(400)))), (2, "x" + "".join(map(str, range(400))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_spans) for r in without_repeats(docs, 278).collect()]
    assert sorted(got, key=repr) == expected(rows, 278)
