"""Helpers shared by the text operators: saved steps, size-checked broadcasts, row groups, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.session import saved, work_root

__all__ = ["components", "free_name", "join_labels", "saved", "small_side", "table", "whole_groups"]

#: A side of at most this many short rows (a few dozen bytes each) may be broadcast.
BROADCAST_ROWS = 100_000


def small_side(df: DataFrame) -> DataFrame:
    """Mark a saved table of short rows for broadcast if counting shows that it is small, else leave it as it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 200_000) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into tables of about ``rows`` rows that never divide the rows of one key."""
    held: list[pa.Table] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.concat_tables(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield table.slice(0, cut)
            table = table.slice(cut)
        held, count = [table], table.num_rows
    if count:
        yield pa.concat_tables(held)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that links ``a[i]``-``b[i]`` connect; ``labels`` holds each item's smallest known member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter


def _checkpoint(df: DataFrame) -> DataFrame:
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)`` between long ids.

    Returns ``(node, root)`` for every node that is not the smallest of its
    component.  Each round points all neighbours of a node at the smallest of
    them, first those above the node and then those below; the number of
    rounds grows with the logarithm of the longest chain.  Only two numbers
    per round, a count and a checksum, reach the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = _checkpoint(below.select("e.u", "e.v").where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small DataFrame of rows that the driver has computed."""
    return spark.createDataFrame(rows, schema)
