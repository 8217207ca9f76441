"""SimHash near-duplicates with a hierarchical index in Gray order.

Each distinct fingerprint is filed under every pair of bit blocks, so that two
fingerprints within the distance share at least one file.  Inside a file the
fingerprints are sorted by their rank in the Gray code, where neighbours differ
in few bits.  Nodes over runs of neighbours hold the bits that all members
share; a search adds up the differences on the way down and drops whole nodes
once the sum exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.common import components, free_name, join_labels, saved, small_side, whole_groups
from tarn.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Children of a node.
FAN = 8
#: Fingerprints under one key that a task compares at once; larger files are split into blocks and compared block by block.
BLOCK = 20_000
#: Pairs of a fingerprint and a possible partner that one step of the search starts with at most.
STEP_PAIRS = 4_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_near(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect codes of the same group that differ in at most ``max_bits`` bits.

    Returns the codes in index order and, for each, the position of the first
    member of its connected set.
    """
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    new_group = np.r_[True, groups[1:] != groups[:-1]]
    group_start = np.flatnonzero(new_group)
    group_of = np.cumsum(new_group) - 1
    place = np.arange(len(codes)) - group_start[group_of]
    group_size = np.diff(np.r_[group_start, len(codes)])
    labels = np.arange(len(codes))

    levels = [(np.arange(len(codes)), codes, np.full(len(codes), ~np.uint64(0)))]
    width = 1
    while len(levels[-1][0]) > len(group_start):
        width *= FAN
        first = np.flatnonzero(place % width == 0)
        shared, present = np.bitwise_and.reduceat(codes, first), np.bitwise_or.reduceat(codes, first)
        mask = ~(shared ^ present)
        levels.append((first, shared & mask, mask))
        tight = 64 - np.bitwise_count(mask) <= max_bits  # all members are near each other
        head = np.repeat(first, np.diff(np.r_[first, len(codes)]))
        inside = np.repeat(tight, np.diff(np.r_[first, len(codes)]))
        labels = join_labels(labels, np.flatnonzero(inside), head[inside])

    cost = np.cumsum(group_size[group_of])
    cuts = np.unique(np.r_[0, np.searchsorted(cost, np.arange(STEP_PAIRS, cost[-1], STEP_PAIRS)), len(codes)])
    for low, high in zip(cuts[:-1], cuts[1:]):
        query = np.arange(low, high)
        node, above = group_of[query], None
        summed = np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            first, pattern, mask = levels[depth]
            if above is not None:  # to the children of the nodes that are left
                parent_first, parent_mask = above
                child = np.searchsorted(first, np.r_[parent_first, len(codes)])
                count = child[node + 1] - child[node]
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                query, summed, known = np.repeat(query, count), np.repeat(summed, count), np.repeat(parent_mask[node], count)
                node = np.repeat(child[node], count) + inner
            else:
                known = np.uint64(0)
            summed = summed + np.bitwise_count((codes[query] ^ pattern[node]) & mask[node] & ~known)
            end = np.r_[first, len(codes)][node + 1]
            left = (summed <= max_bits) & (end > query + 1)
            query, node, summed = query[left], node[left], summed[left]
            above = first, mask
        labels = join_labels(labels, query, node)
    return codes, labels


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``code`` within ``max_bits`` bits of each other.

    Chains of links reach every near pair; not every pair has a link of its
    own.  With ``max_bits + 2`` blocks of bits, at least two blocks of a near
    pair are equal, so each pair of blocks makes one file.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned("code", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    files = F.array(*[F.xxhash64(F.lit(i), part[a], part[b]) for i, (a, b) in enumerate(combinations(range(blocks), 2))])
    filed = codes.select("code", F.explode(files).alias("file"))

    large = filed.groupBy("file").count().where(F.col("count") > BLOCK)
    large = small_side(saved(large.select("file", F.ceil(F.col("count") / BLOCK).alias("n")), "simhash_files"))
    own = F.pmod(F.xxhash64("code", F.lit(1)), F.col("n"))
    cell = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda i: F.xxhash64("file", F.least(i, own), F.greatest(i, own)))
    cells = filed.join(large, "file", "left").select(
        "code", F.explode(F.when(F.col("n").isNull(), F.array("file")).otherwise(cell)).alias("cell")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            found, labels = link_near(table["code"].to_numpy().view(np.uint64), table["cell"].to_numpy(), max_bits)
            linked = labels != np.arange(len(labels))
            a, b = found[linked].view(np.int64), found[labels[linked]].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")


def near_groups(hashed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add the group of near fingerprints to rows ``(doc_id, code, ...)``.

    ``root`` names the group and ``component_id`` is its smallest ``doc_id``.
    ``hashed`` should be a saved table, as it is read several times.  Copies
    are folded into one fingerprint before any search or join.
    """
    codes = saved(hashed.groupBy("code").agg(F.min("doc_id").alias("low")), "simhash_codes")
    roots = components(near_links(codes.select("code"), max_bits))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "low", F.coalesce("root", "code").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return hashed.join(rooted.join(lowest, "root").select("code", "root", "component_id"), "code")


def one_of_each_group(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each group stays, with the group's smallest ``doc_id``.

    Rows without a ``doc_id`` come last in their group.  Of rows that agree in
    id and text, one stays.
    """
    first, second = free_name(docs, "row_hash"), free_name(docs, "row_check")
    text = F.col(text_col)
    named = docs.withColumns({first: F.xxhash64("doc_id", text), second: F.xxhash64(text, F.lit(1), "doc_id")})
    hashed = saved(named.select("doc_id", first, second, simhash(text, shingle_words).alias("code")), "simhash")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(first).alias("first"), F.col(second).alias("second"))
    best = near_groups(hashed, max_bits).groupBy("root").agg(F.min(order).alias("best"))
    best = best.select(F.col("best.first").alias(first), F.col("best.second").alias(second))
    return named.join(best, [first, second], "left_semi").dropDuplicates([first, second]).select(*docs.columns)


def document_near_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Null, empty and blank texts share fingerprint zero and link like any
    other.  Repeated rows get equal results.
    """
    docs = read_table(spark, sf_dir, "documents")
    hashed = saved(docs.select("doc_id", simhash("text").alias("code")), "simhash")
    return near_groups(hashed).select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
