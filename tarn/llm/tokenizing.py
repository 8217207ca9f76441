"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch of texts are written one after another and indexed by a
suffix array.  Each vocabulary piece finds all its places with two binary
searches.  The places become edges between positions, and one pass over the
edges by position finds the encoding of every prefix of every word.

For byte-pair models that pass needs no scores.  The last piece of a prefix is
the one that stays whole when it is merged together with the piece before it,
and the answer for each pair of pieces is remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.suffix_array import suffix_array
from tarn.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words with their pieces, and pairs of pieces, that a worker remembers; a word takes about 200 bytes.
MEMORY = 500_000
#: Characters of text that are split into words at once, and of new words that are indexed at once.
BATCH_CHARS, INDEX_CHARS = 1_000_000, 200_000


class Pieces:
    """Vocabulary and merge rules of a byte-pair SentencePiece model without text normalisation."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i) for i in ids]
        self.texts = [processor.id_to_piece(i) for i in ids]
        self.ids = {self.texts[i]: i for i in ids if not special[i]}
        self.scores = {self.texts[i]: processor.get_score(i) for i in self.ids.values()}
        self.unknown = processor.unk_id()
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in ids if processor.is_byte(i)}
        self.shown = [b"" if processor.is_control(i) else text.replace(SPACE, " ").encode() for i, text in enumerate(self.texts)]
        for value, i in self.bytes.items():
            self.shown[i] = bytes([value])
        self.word = self._word_pattern()
        self.names = sorted(self.ids)
        width = max(map(len, self.names))
        self.table = np.full((len(self.names), width), -1, np.int64)
        for row, name in enumerate(self.names):
            self.table[row, : len(name)] = [ord(c) for c in name]
        self.lengths = np.array([len(n) for n in self.names])
        if not all(c in self.ids for c in set("".join(self.names))):
            raise ValueError("every character of a piece must be a piece itself")
        self.numbers = np.array([self.ids[n] for n in self.names])
        self.fits: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers

    def _word_pattern(self) -> re.Pattern:
        """Cut texts where no piece can reach across: before spaces and, if the vocabulary allows, between letters and others."""
        letter = re.compile(r"[^\W\d_]")
        mixed = set()
        for piece in self.ids:
            for pair in zip(piece, piece[1:]):
                kinds = [bool(letter.match(c)) for c in pair]
                if SPACE not in pair and kinds[0] != kinds[1]:
                    mixed.add(pair[kinds[1]])
        letters = rf"[^\W\d_{re.escape(''.join(sorted(mixed)))}]"
        for pattern in (rf"{SPACE}*{letters}+|{SPACE}*(?:(?!{letters})[^{SPACE}])+|{SPACE}+", f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"):
            word = re.compile(pattern)
            if all(map(word.fullmatch, self.ids)):
                return word
        return re.compile(".+", re.DOTALL)

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging of a short text, best score first and then from the left."""
        parts = list(text)
        while True:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scored:
                return parts
            at = min(scored)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def stays(self, before: int, piece: int) -> bool:
        """Whether ``piece`` follows ``before`` in the encoding of both together; ``before`` is -1 where nothing can merge."""
        parts = [self.texts[i] for i in (before, piece) if i >= 0]
        return self.merge("".join(parts)) == parts

    def edges(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Start, end and id of every occurrence of every piece in ``text``, by end and then from the longest."""
        symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        distinct, dense = np.unique(symbols, return_inverse=True)
        order = suffix_array(dense)
        padded = np.r_[symbols, np.full(self.table.shape[1], -1)]
        low, high = np.zeros(len(self.names), np.int64), np.full(len(self.names), len(order))
        for depth in range(self.table.shape[1]):
            rows = np.flatnonzero((self.lengths > depth) & (low < high))
            if not len(rows):
                break
            wanted = self.table[rows, depth]
            start, stop = low[rows], high[rows]
            low[rows] = self._search(padded, order, depth, start, stop, wanted)
            high[rows] = self._search(padded, order, depth, start, stop, wanted + 1)
        counts = high - low
        place = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        starts, ids = order[place], np.repeat(self.numbers, counts)
        ends = starts + np.repeat(self.lengths, counts)
        by_end = np.argsort(ends * (len(text) + 1) + starts)
        return starts[by_end].tolist(), ends[by_end].tolist(), ids[by_end].tolist()

    @staticmethod
    def _search(text: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """First place in each range of ``order`` whose suffix has a symbol >= ``wanted`` at ``depth``."""
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) // 2
            smaller = text[order[np.minimum(middle, len(order) - 1)] + depth] < wanted
            open_ = low < high
            low = np.where(open_ & smaller, middle + 1, low)
            high = np.where(open_ & ~smaller, middle, high)
        return low

    def encode_words(self, words: list[str]) -> None:
        """Find and remember the pieces of new words."""
        text = "\0".join(words)
        last = [-1] * (len(text) + 1)  # the last piece of the encoding up to each position
        fits, size = self.fits, len(self.texts)
        for start, end, piece in zip(*self.edges(text)):
            if last[end] < 0:
                pair = last[start] * size + piece
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = self.stays(last[start], piece)
                if good:
                    last[end] = piece
        lengths = list(map(len, self.texts))
        begin = 0
        for word in words:
            at, ids = begin + len(word), []
            while at > begin:
                if last[at] < 0:
                    at -= 1
                    ids += self.spell(text[at])
                else:
                    ids.append(last[at])
                    at -= lengths[last[at]]
            ids.reverse()
            self.words[word] = np.array(ids, np.int32).tobytes()
            begin += len(word) + 1
        if len(fits) > MEMORY:
            fits.clear()

    def spell(self, character: str) -> list[int]:
        """Ids for a character outside the vocabulary from the last to the first: its bytes, if the model has them."""
        return [self.bytes[b] for b in reversed(character.encode())] if self.bytes else [self.unknown]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text; new words of all texts are indexed together."""
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > MEMORY:
            self.words.clear()
        new, size = {}, 0
        for word in chain.from_iterable(split):
            if word not in self.words and word not in new:
                new[word] = None
                size += len(word)
                if size >= INDEX_CHARS:
                    self.encode_words(list(new))
                    new, size = {}, 0
        if new:
            self.encode_words(list(new))
        for words in split:
            yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.shown.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def read_model(folder: str | None = None) -> bytes:
    """The model file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """Texts of about :data:`BATCH_CHARS` characters together; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= BATCH_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """The vocabulary of a model, kept with the words it has seen for all tasks of a worker process."""
    return Pieces(model)


def encode(text: str | Column, model: bytes) -> Column:
    """A struct of a text column's piece ids and whether they decode to the same text; the model travels with the tasks."""

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pieces_of(model)
        for texts in batches:
            ids, same = [], []
            for part in portions(texts):
                for text, found in zip(part, pieces.encode(part)):
                    ids.append(found)
                    same.append(pieces.decode(found) == text)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["ids", "restored"])

    return encoded(text)


def decode(ids: str | Column, model: bytes) -> Column:
    """The text of a column of piece ids."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pieces_of(model)
        for lists in batches:
            yield pa.array([pieces.decode(np.array(i.as_py() or [], np.int32)) for i in lists], pa.string())

    return decoded(ids)


def tokenized(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, n_ids, restored)`` for each row; ``restored`` tells whether the ids decode to the text."""
    coded = docs.select("doc_id", encode(F.col(text_col), model).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").cast("long").alias("n_ids"), "coded.restored")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the round trip checked.

    Null and empty texts have no ids.  A text that holds the model's own mark
    for spaces gets plain spaces back and counts as not restored.
    """
    return tokenized(read_table(spark, sf_dir, "documents"), read_model())
