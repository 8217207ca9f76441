"""Removal of repeated byte strings over a whole corpus with sharded suffix arrays.

Every window of ``length`` bytes is filed under the smallest hash of the short
strings in it, so equal windows meet in the same shard wherever they stand.
Runs of windows under one hash travel as one piece of text.  Pieces whose hash
occurs only once cannot repeat and are dropped; equal pieces travel once.  Each
shard then sorts the suffixes of its pieces by induced sorting, and permuted
common prefixes show which windows are equal.

A short string that occurs very often may stand in more different texts than
one task can sort.  The windows filed under it are grouped by their own text
instead, with equal ones folded before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.common import saved, small_side, whole_groups
from tarn.llm.suffix_array import common_prefixes, suffix_array
from tarn.session import read_table

LENGTH = 100
#: Stands for a missing id.
NO_ID = -(2**63)
#: Bytes of the short strings that are hashed; a multiple of 8.
GRAM = 24
#: Bytes of text that are hashed at once, and pieces in one suffix array.
BATCH_BYTES, BATCH_PIECES = 2_000_000, 10_000
#: A hash that occurs more often than this gets no suffix array.
SHARD_PIECES = 20_000
#: A byte that no UTF-8 text holds.
NO_TEXT = 0xF5
#: Odd numbers that spread the bits of a product.
MIXERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash for each string of :data:`GRAM` bytes."""
    count = len(data) - GRAM + 1
    words = np.ndarray((len(data) - 7,), np.uint64, data, 0, (1,))
    hashed = words[:count] * MIXERS[0]
    for i in range(1, GRAM // 8):
        hashed ^= hashed >> np.uint64(29)
        hashed *= MIXERS[i % 4]
        hashed ^= words[8 * i : 8 * i + count] * MIXERS[(i + 1) % 4]
    hashed ^= hashed >> np.uint64(32)
    hashed *= MIXERS[2]
    return hashed ^ (hashed >> np.uint64(29))


def pieces(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest hash in texts that lie one after another in ``data``.

    ``ends`` are the texts' ends.  Returns hash, first byte and number of
    windows of each run, and whether the run may repeat within itself.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes = gram_hashes(data)
    width = length - GRAM + 1
    lowest = slide(np.minimum, hashes, width)
    # a hash that is the smallest around it twice within one window may stand for a repeat inside a run
    padded = np.r_[np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)]
    chosen = np.flatnonzero(hashes == slide(np.maximum, padded, width))
    near = (np.diff(chosen) < width) & (hashes[chosen[1:]] == hashes[chosen[:-1]])
    periodic = np.unique(hashes[chosen[1:][near]])

    # windows across the end of a text belong to none
    inside = np.ones(len(lowest), bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - length + 1) : end] = False
    cut = np.flatnonzero((lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])) + 1
    first = np.r_[0, cut]
    windows = np.diff(np.r_[first, len(lowest)])[inside[first]]
    first = first[inside[first]]
    # long runs come from periodic text; they travel in parts
    parts = -(-windows // width)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + within * width
    windows = np.minimum(np.repeat(windows, parts) - within * width, width)
    found = lowest[start]
    return found, start, windows, np.isin(found, periodic)


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[bytes]]]:
    """Documents of about :data:`BATCH_BYTES` together, as lists of ids, hashes and texts."""
    docs, checks, texts, size = [], [], [], 0
    for batch in batches:
        for doc, check, text in zip(batch["doc"].to_pylist(), batch["check"].to_pylist(), batch["text"]):
            data = text.as_buffer()
            docs.append(doc)
            checks.append(check)
            texts.append(bytes(data) if data else b"")
            size += len(texts[-1])
            if size >= BATCH_BYTES:
                yield docs, checks, texts
                docs, checks, texts, size = [], [], [], 0
    if docs:
        yield docs, checks, texts


def _piece_rows(length: int, located: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, checks, texts in _text_groups(batches):
            data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            found, start, windows, periodic = pieces(data, ends, length)
            if not located:
                found, order = np.unique(np.r_[found, found[periodic]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(order.astype(np.int32))], ["hash", "n"])
                continue
            owner = np.searchsorted(ends, start, "right")
            place = start - np.r_[0, ends[:-1]][owner]
            digest = xxhash.xxh3_64_intdigest
            content = np.array([digest(data[a:b]) for a, b in zip(start.tolist(), (start + windows + length - 1).tolist())], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.view(np.int64)), pa.array(content.view(np.int64)), pa.array(np.array(docs, np.int64)[owner]),
                    pa.array(np.array(checks, np.int64)[owner]), pa.array(place << 8 | windows),
                ],
                ["hash", "content", "doc", "check", "spot"],
            )

    return rows


def first_windows(table: pa.Table, length: int) -> pa.RecordBatch:
    """Windows of a shard's pieces that stand nowhere earlier, as runs ``(doc, check, spot)``."""
    table = table.sort_by([("doc", "ascending"), ("check", "ascending"), ("place", "ascending")])
    texts = [t.as_py() for t in table["piece"]]
    end = bytes([NO_TEXT])
    symbols = np.frombuffer(end.join(texts) + end, np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(symbols)
    prefixes = common_prefixes(symbols, order, stop=NO_TEXT)
    kind = np.empty(len(symbols), np.int64)
    kind[order] = np.cumsum(prefixes[order] < length)

    windows = sizes - length
    owner = np.repeat(np.arange(len(texts)), windows)
    shift = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    kind = kind[begins[owner] + shift]
    first_of = np.zeros(len(symbols) + 1, np.int64)
    first_of[kind[::-1]] = np.arange(len(kind))[::-1]  # pieces lie in document order, and the first window is written last
    first = first_of[kind] == np.arange(len(kind))
    doc, check = (table[c].to_numpy()[owner] for c in ("doc", "check"))
    place = table["place"].to_numpy()[owner] + shift

    starts = np.flatnonzero(first & np.r_[True, ~first[:-1] | (owner[1:] != owner[:-1])])
    lengths = np.add.reduceat(first.astype(np.int64), starts)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[starts]), pa.array(check[starts]), pa.array(place[starts] << 8 | lengths)], ["doc", "check", "spot"]
    )


def cut_text(data: bytes, repeated: list[tuple[int, int]], first: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """Text without the bytes of repeated windows, and the number of runs removed.

    Both lists hold ``(place, windows)``; windows in ``first`` stay.
    """
    change = np.zeros(len(data) + 1, np.int32)
    gone = np.zeros(len(data), bool)
    for place, windows in repeated:
        gone[place : place + windows] = True
    for place, windows in first:
        gone[place : place + windows] = False
    starts = np.flatnonzero(gone)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    removed = np.cumsum(change[:-1]) > 0
    spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), spans


def _first_pieces(texts: DataFrame, hits: DataFrame, length: int, single: bool) -> DataFrame:
    """The first piece of each content in ``hits`` with its text; with ``single``, one row for each of its windows."""
    firsts = hits.groupBy("hash", "content").agg(F.min(F.struct("doc", "check", "spot")).alias("at"))
    wanted = firsts.groupBy("at.doc", "at.check").agg(F.collect_set(F.struct("hash", "at.spot")).alias("wanted"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, check, text, runs in zip(batch["doc"].to_pylist(), batch["check"].to_pylist(), batch["text"], batch["wanted"]):
                data = text.as_py()
                for run in runs.as_py():
                    place, windows = run["spot"] >> 8, run["spot"] & 255
                    if single:
                        rows += [(run["hash"], doc, check, i, data[i : i + length]) for i in range(place, place + windows)]
                    else:
                        rows.append((run["hash"], doc, check, place, data[place : place + windows + length - 1]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["hash", "doc", "check", "place", "piece"])

    # all joins read the texts from one shuffle, so they must ask for the same columns
    sent = texts.join(wanted.hint("shuffle_hash"), ["doc", "check"])
    return sent.mapInArrow(send, "hash long, doc long, check long, place long, piece binary")


def without_repeats(docs: DataFrame, length: int = LENGTH, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Remove from each text every byte in a ``length``-byte string that also starts earlier.

    ``docs`` has ``doc_id`` and ``text``.  Earlier means a smaller ``doc_id``
    (null comes first) or an earlier start in the same document.  Returns
    ``(doc_id, kept binary, n_bytes, n_spans)``.  Rows that agree in id and text
    are one document and get equal results; of other rows with one id, the
    order is fixed by a hash of the text.  ``length`` is from 24 to 278, as a
    run of windows is counted in 8 bits.
    """
    if not GRAM <= length < GRAM + 255:
        raise ValueError(f"length must be from {GRAM} to {GRAM + 254}, not {length}")
    texts = _named_texts(docs)
    source = texts.where(F.octet_length("text") >= length)
    counts = source.mapInArrow(_piece_rows(length, False), "hash long, n int")
    repeated = counts.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash", (F.col("n") > shard_pieces).alias("crowded"))
    # a spot is a place and, in its last 8 bits, the number of windows from there on
    located = source.mapInArrow(_piece_rows(length, True), "hash long, content long, doc long, check long, spot long")
    hits = saved(located.join(repeated, "hash"), "repeat_hits")

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "hash", BATCH_PIECES):
            yield first_windows(table, length)

    shards = _first_pieces(texts, hits.where("not crowded"), length, single=False).repartition("hash").sortWithinPartitions("hash")
    windows = _first_pieces(texts, hits.where("crowded"), length, single=True)
    firsts = windows.groupBy("piece").agg(F.min(F.struct("doc", "check", "place")).alias("at"))
    kept = shards.mapInArrow(sort_shard, "doc long, check long, spot long").union(
        firsts.select("at.doc", "at.check", F.shiftleft("at.place", 8).bitwiseOR(F.lit(1)))
    )
    runs = hits.select("doc", "check", F.lit(True).alias("hit"), "spot").union(kept.select("doc", "check", F.lit(False), "spot"))
    runs = runs.groupBy("doc", "check").agg(F.collect_set(F.struct("hit", "spot")).alias("runs"))

    @F.arrow_udf("struct<kept: binary, n_spans: long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for data, found in batches:
            rows = []
            for text, runs in zip(data, found):
                text, both = text.as_py(), ([], [])
                for run in runs.as_py() or ():
                    both[not run["hit"]].append((run["spot"] >> 8, run["spot"] & 255))
                rows.append(cut_text(text, *both, length) if both[0] else (text, 0))
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["kept", "n_spans"]
            )

    result = texts.join(runs.hint("shuffle_hash"), ["doc", "check"], "left").select("doc", "text", cut("text", "runs").alias("cut"))
    return result.select(
        F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "cut.kept", F.octet_length("text").cast("long").alias("n_bytes"), "cut.n_spans"
    )


def _named_texts(docs: DataFrame) -> DataFrame:
    """Rows ``(doc, check, text)``; ``check`` tells texts with the same id apart and is 0 for all others."""
    ids = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    own = F.xxhash64("text")
    shared = ids.groupBy("doc").agg(F.min(own).alias("low"), F.max(own).alias("high")).where("low <> high").select("doc", F.lit(True).alias("shared"))
    shared = small_side(saved(shared, "repeat_shared_ids"))
    check = F.coalesce(F.when(F.col("shared"), own), F.lit(0).cast("long"))
    return ids.join(shared, "doc", "left").select("doc", check.alias("check"), "text")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and spans that each document loses to earlier text, and a digest of the rest.

    Null and empty texts, and those shorter than 100 bytes, lose nothing.
    """
    cut = without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
