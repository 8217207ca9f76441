"""Secret scan: known formats, and strings that a primed compressor finds new.

Three patterns find secrets of known form.  Other secrets are random strings in
a sensitive place, such as after the word "key".  A compressor that already
knows the surrounding text and common code identifiers needs few bytes for a
name or a path, but almost the full length for random characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.session import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

SENSITIVE_WORDS = (
    b"auth", b"bearer", b"credential", b"key", b"passphrase", b"passwd", b"password", b"private", b"pwd", b"secret",
    b"session", b"signature", b"token",
)
SENSITIVE = re.compile("|".join(w.decode() for w in SENSITIVE_WORDS), re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
#: Names and values of a candidate such as ``name=value``; only at its end does "=" belong to a value, as padding.
PART = re.compile(r"[^=]+(?:=+$)?")
#: A sensitive word stands in so many characters before a candidate, and this much text beside it primes the compressor.
REACH = 40
CONTEXT = 400
#: New bytes that a candidate must add, in all and for each of its characters.
MIN_NEW_BYTES = 12
MIN_NEW_SHARE = 0.6

#: Names that are common in code and configuration files.
IDENTIFIERS = b"""
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 access_token accessToken api_key apiKey application
authorization authenticate authentication base64 bearer certificate client_id client_secret clientSecret configuration
connectionString container credentials database default description development document encryption endpoint environment
example function getElementById github google header http:// https:// index initialize instance interface internal
localhost password permission placeholder private_key privateKey production properties public_key publicKey
refresh_token refreshToken repository request response sample secret_key secretKey security service session_id sessionId
settings signature staging storage string template test testing timestamp undefined username value variable version www.
"""

KINDS = ("assign", "access", "hex", "novel")


def new_bytes(candidate: str, around: str) -> int:
    """Compressed bytes that ``candidate`` adds when ``around`` and common identifiers are known."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))


def is_novel(candidate: str, around: str) -> bool:
    """Whether a candidate holds letters and digits and stays incompressible."""
    if candidate.isalpha() or not any(map(str.isdigit, candidate)) or not any(map(str.isalpha, candidate)):
        return False
    return new_bytes(candidate, around) >= max(MIN_NEW_BYTES, MIN_NEW_SHARE * len(candidate))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then by kind in the order of :data:`KINDS`."""
    if not text:
        return []
    lower = text.encode().lower()
    found = [("access", *m.span()) for m in ACCESS.finditer(text)] if b"akia" in lower else []
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if any(w in lower for w in SENSITIVE_WORDS):
        known = sorted((start, end) for _, start, end in found)
        starts, furthest = [s for s, _ in known], list(accumulate((e for _, e in known), max))
        for m in (part for c in CANDIDATE.finditer(text) for part in PART.finditer(text, *c.span())):
            before = bisect_left(starts, m.end())
            if before and furthest[before - 1] > m.start() or not SENSITIVE.search(text, max(0, m.start() - REACH), m.start()):
                continue
            if is_novel(m[0], text[max(0, m.start() - CONTEXT) : m.start()] + text[m.end() : m.end() + CONTEXT]):
                found.append(("novel", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: str | Column) -> Column:
    """The spans of :func:`find_secrets` for a text column."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in texts], kind)

    return scan(text)


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with each run of overlapping spans replaced by ``mark``; ``spans`` come sorted by start."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by a mark; rows and columns stay.

    Secrets are found and replaced in one call, so that a task needs one Python worker.
    """

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([redact(t, find_secrets(t)) for t in (text.as_py() for text in texts)], pa.string())

    return docs.withColumn(text_col, clean(F.col(text_col)))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans as text.

    Null and empty texts have no spans; repeated rows get equal results.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", secret_spans("text").alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("s", lambda s: s["kind"] != "novel")
    return docs.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"), count("novel"),
    )
