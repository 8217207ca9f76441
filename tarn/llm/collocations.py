"""Collocations: phrases whose words stand together far more often than chance.

Every word opens one window of the longest phrase length, padded where its
piece of text ends.  Only these windows are counted; ROLLUP then sums the
counts of all shorter phrases, which are prefixes of windows.  Most windows
occur once.  So phrases are counted by their hashes first, and a window ends
as well where one more word would make it too rare to be reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.llm.common import saved, whole_groups
from tarn.session import read_table

#: Characters that no phrase crosses; spaces and tabs part words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
MAX_WORDS, MIN_COUNT = 3, 10
#: A phrase is dropped if a longer one makes up at least this percentage of its occurrences.
COVERED = 50
#: Phrases reported per language.
TOP = 2000
#: Parts in which a language's phrases are ranked before the best of all parts are.
PARTS = 64
#: Words of a language that a task counts at a time.
CHUNK = 500_000
#: Logarithm of the bits that mark frequent phrases: 16 MB at any size.  If they fill up, more rare windows are counted.
FILTER_BITS = 27

_PLAIN = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
#: Numbers of the empty word, which pads windows, and of the end of a piece.
_PAD, _END = 0, 1


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def numbered_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[str]]]:
    """Words of ``(lang, text)`` rows in text order as numbers, with the words that they stand for, chunk by chunk."""
    held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
    sizes: Counter[str] = Counter()

    def chunk(lang: str) -> tuple[str, np.ndarray, list[str]]:
        numbers, parts = held.pop(lang)
        del sizes[lang]
        return lang, np.concatenate(parts), list(numbers)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if not text.is_valid:
                continue
            if lang not in held:
                held[lang] = Numbers({"": _PAD, "\n": _END}), []
            numbers, parts = held[lang]
            plain = text.as_buffer().to_pybytes().lower().translate(_PLAIN).decode()  # bytes.lower() changes only A-Z
            words = np.array([*map(numbers.__getitem__, plain.replace("\n", " \n ").split(" ")), _END], np.int64)
            parts.append(words[words != _PAD])
            sizes[lang] += len(words)
            if sizes[lang] >= CHUNK:
                yield chunk(lang)
    yield from map(chunk, list(held))


def phrase_codes(lang: str, numbers: np.ndarray, words: list[str], max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 2 to ``max_words`` words: the places where a phrase of that length starts, and a hash of each phrase."""
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)[numbers]
    starts = np.flatnonzero(numbers != _END)
    codes = hashes[starts]
    for ahead in range(1, max_words):
        inside = numbers[starts + ahead] != _END  # the last number is an end
        starts = starts[inside]
        codes = codes[inside] * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + ahead]
        codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        codes ^= codes >> np.uint64(32)
        yield starts, codes


def filter_bits(codes: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for each 32-bit code within its slot."""
    return codes & np.uint64((1 << FILTER_BITS) - 1)


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int) -> np.ndarray:
    """Bits that are set for the hash of every phrase of 2 to ``max_words`` words found ``min_count`` times or more.

    Hashes are dealt to as many slots as there are shuffle partitions, and
    travel as 4 bytes each; a task sorts one slot at a time.  Phrases whose
    hashes agree are counted together, which can only set more bits.
    """
    slots = np.uint64(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = np.uint64(32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in numbered_words(batches):
            codes = np.concatenate([c for _, c in phrase_codes(lang, numbers, words, max_words)])
            codes = np.sort((codes >> half) % slots << half | codes & np.uint64(0xFFFFFFFF))
            codes = np.r_[codes[:min_count], codes[min_count:][codes[min_count:] != codes[:-min_count]]]  # more repeats tell nothing
            slot = (codes >> half).astype(np.int32)
            cuts = np.r_[0, np.flatnonzero(np.diff(slot)) + 1, len(slot)]
            low = codes.astype(np.uint32)
            if len(low):
                packed = [low[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(slot[cuts[:-1]]), pa.array(packed, pa.binary())], ["slot", "codes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "slot", 1):
            slot = table["slot"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(slot)) + 1, len(slot)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                codes = np.sort(np.frombuffer(b"".join(table["codes"].slice(low, high - low).to_pylist()), np.uint32))
                frequent = codes[min_count - 1 :][codes[min_count - 1 :] == codes[: len(codes) - min_count + 1]]
                bit = filter_bits(np.unique(frequent).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(bit.astype(np.int64))], ["bit"])

    found = texts.mapInArrow(deal, "slot int, codes binary").repartition("slot").sortWithinPartitions("slot").mapInArrow(count, "bit long")
    cells = found.groupBy(F.shiftright("bit", 6).cast("int").alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits.view(np.uint64)


def windows(texts: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Counted windows ``(lang, w1, w2, ..., n)`` of ``(lang, text)``: each word with those after it, padded with ``""``.

    A window ends with its piece of text, and before a word that would make it
    a phrase found less than ``min_count`` times.  Windows are counted within chunks.
    """
    columns = [f"w{i + 1}" for i in range(max_words)]
    shared = texts.sparkSession.sparkContext.broadcast(frequent_phrases(texts, max_words, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for lang, numbers, words in numbered_words(batches):
            starts = np.flatnonzero(numbers != _END)
            window, going = [numbers[starts]], np.ones(len(numbers), bool)
            codes = window[0]
            for ahead, (places, hashes) in enumerate(phrase_codes(lang, numbers, words, max_words), 1):
                bit = filter_bits(hashes)
                frequent = np.zeros(len(numbers), bool)
                frequent[places] = (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                going &= frequent
                window.append(np.where(going[starts], numbers[np.minimum(starts + ahead, len(numbers) - 1)], _PAD))
                codes = np.unique(codes, return_inverse=True)[1] * len(words) + window[-1]
            _, place, counts = np.unique(codes, return_index=True, return_counts=True)
            names = pa.array(words, pa.string())
            taken = [names.take(pa.array(column[place])) for column in window]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(place), pa.string()), *taken, pa.array(counts)], ["lang", *columns, "n"])

    return texts.mapInArrow(count, ", ".join(["lang string", *(f"{c} string" for c in columns), "n long"]))


def phrase_counts(texts: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Occurrences ``n`` of every phrase of up to ``max_words`` words found ``min_count`` times or more, as ``(lang, phrase, words, n)``.

    The empty phrase, of 0 words, counts all words of a language, however few.
    """
    columns = [f"w{i + 1}" for i in range(max_words)]
    longest = saved(windows(texts, max_words, min_count).groupBy("lang", *columns).agg(F.sum("n").alias("n")), "phrase_windows")
    shorter = longest.rollup("lang", *columns[:-1]).agg(F.sum("n").alias("n")).where("lang is not null").withColumn(columns[-1], F.lit(None).cast("string"))
    counts = longest.unionByName(shorter)
    padded = F.lit(False)
    for name in columns:
        padded = padded | F.coalesce(F.col(name) == "", F.lit(False))
    counts = counts.where(~padded & ((F.col("n") >= min_count) | F.col("w1").isNull()))
    size = sum(F.col(name).isNotNull().cast("int") for name in columns)
    return counts.select("lang", F.concat_ws(" ", *columns).alias("phrase"), size.alias("words"), "n")


def scored(counts: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Phrases of two or more words at their weakest cut: ``(lang, phrase, words, a, l, r, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts before and after the
    cut.  The score is a million times ``a * a / (l * r)``, rounded down, in
    decimals that are exact up to about 10**15 occurrences.
    """
    phrases = counts.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    first = F.expr("substring_index(phrase, ' ', cut)")
    phrases = phrases.withColumn("first", first).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))
    for part, name in (("first", "l"), ("rest", "r")):
        sizes = counts.where(f"words between 1 and {max_words - 1}").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
        phrases = phrases.join(sizes, ["lang", part])
    exact = {name: F.col(name).cast("decimal(16,0)") for name in ("n", "l", "r")}
    phrases = phrases.withColumn("top", exact["n"] * exact["n"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", exact["l"] * exact["r"])
    phrases = phrases.withColumn("score", F.expr("top div under"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return phrases.groupBy("lang", "phrase", "words", F.col("n").alias("a")).agg(weakest).select(
        "lang", "phrase", "words", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def not_covered(phrases: DataFrame, max_words: int = MAX_WORDS, covered: int = COVERED) -> DataFrame:
    """Phrases that are not mostly part of one longer phrase."""
    inner = []
    for size in range(2, max_words):
        parts = F.expr(f"transform(sequence(0, words - {size}), i -> array_join(slice(split(phrase, ' '), i + 1, {size}), ' '))")
        inner.append(phrases.where(F.col("words") > size).select("lang", F.explode(parts).alias("phrase"), "a"))
    if not inner:
        return phrases
    longer = inner[0]
    for part in inner[1:]:
        longer = longer.union(part)
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left")
    return kept.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")


def collocations(texts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language of rows ``(lang, text)``.

    Null texts have no words, a null language is ``und``.  Returns ``(lang,
    rank, phrase, a, l, r, n, score)``, where ``n`` counts the language's
    words; equal scores are ranked by count, then by the phrase's bytes.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = saved(phrase_counts(texts), "phrase_counts")
    phrases = not_covered(saved(scored(counts), "phrase_scores"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = F.row_number()
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part")
    best = phrases.withColumn("rank", rank.over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", rank.over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = F.broadcast(counts.where("words = 0").select("lang", F.col("n").alias("total")))  # one row per language
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of two and three words in each language of ``documents``."""
    return collocations(read_table(spark, sf_dir, "documents").select("lang", "text"))
