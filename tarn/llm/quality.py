"""Document quality by compression bands.

Natural text compresses to a narrow range of ratios that depends on its
length.  Text below the band repeats itself; text above it is noise, such as
encoded data.  Whole documents and fixed chunks of them are both measured, so
that a long good document cannot hide a long bad passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.common import free_name
from tarn.session import read_table

#: From so many bytes on, the compressed share of the bytes (zstandard, level 3) must lie between the two limits.
BANDS = ((0, 0.0, 99.0), (128, 0.45, 0.90), (192, 0.45, 0.82), (256, 0.45, 0.79), (512, 0.40, 0.80), (2048, 0.33, 0.70), (8192, 0.28, 0.66))
#: Below so many bytes, the upper limit holds for the compressed bytes without those that every zstandard frame has.
SHORT_BYTES, FRAME_BYTES = 512, 9
CHUNK_BYTES = 4096
#: A document fails if more than this share of its chunks is out of band.
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks long"
)


def in_band(ratio: float, size: int) -> bool:
    """Whether a compressed share fits text of ``size`` bytes."""
    low, high = next((low, high) for start, low, high in reversed(BANDS) if size >= start)
    return low <= ratio <= high + (FRAME_BYTES / size if 0 < size < SHORT_BYTES else 0)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    windows, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)[1:]
    twice = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The fields of :data:`REPORT` for one text; a missing text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()  # on bytes: space and \t to \r, nothing else
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 2 * repeats > len(words)
    ratio = len(compressor.compress(data)) / len(data) if data else 0.0
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    bad = sum(not in_band(len(compressor.compress(c)) / len(c), len(c)) for c in chunks)
    kept = not failed and in_band(ratio, len(data)) and bad <= MAX_BAD_CHUNKS * len(chunks)
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeats, failed, kept, ratio, bad,
    )


def quality_report(text: str | Column) -> Column:
    """A struct of :data:`REPORT` for a text column."""
    names, kinds = zip(*(f.split() for f in REPORT.split(", ")))
    arrow = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}

    @F.arrow_udf(f"struct<{', '.join(f'{n}: {k}' for n, k in zip(names, kinds))}>")
    def report(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            rows = [measure(t.as_py(), compressor) for t in texts]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays([pa.array(c, arrow[k]) for c, k in zip(columns, kinds)], names)

    return report(text)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only."""
    name = free_name(docs, "quality")
    return docs.withColumn(name, quality_report(F.col(text_col))).where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document.

    Null and empty texts have no words and fail.  Rows are judged one by one,
    so repeated rows get equal results.
    """
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", quality_report("text").alias("q")).select("doc_id", "q.*")
