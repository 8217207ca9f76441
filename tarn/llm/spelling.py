"""Group spelling variants: words that differ by one letter, with the commonest as their form.

An index over grams of variable length finds the pairs.  A gram is read from
each place of a word and grows while it is frequent among all words, so its
list of words stays short.  One edit affects only the grams that cover its
place; the most that any place has is the word's bound.  Two near words share
all other grams, so a word waits in the lists of its rarest grams only, one
more than its bound, and every near word meets it there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, islice, takewhile
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.common import saved, whole_groups

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters of a word and occurrences in the corpus that it needs.
MIN_LETTERS, MIN_COUNT = 5, 3
#: Lengths of grams.  Words of five letters have six grams with their ends, and an edit affects at most MAX_GRAM of them.
MIN_GRAM, MAX_GRAM = 2, 5
#: A gram is frequent if more words hold it than this number and than one in SHARE; that bounds the dictionary at any size.
FREQUENT, SHARE = 50, 10_000
#: Up to so many words are compared with each other.
FEW = 12
#: A form is at least so many times as common as its variant.
FORM_RATIO = 2


@lru_cache(maxsize=1_000_000)
def hash_gram(gram: str) -> int:
    """A 63-bit hash."""
    return xxhash.xxh64_intdigest(gram) >> 1


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of a text column with A-Z in lower case and their occurrences ``(word, n)``; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0):
                if text.is_valid:  # bytes.lower() changes only A-Z
                    seen.update(WORD.findall(text.as_buffer().to_pybytes().lower().decode()))
            yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    return texts.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """Grams that more words hold than a gram's list should have.

    With ``SHARE`` as a floor, at most ``SHARE`` times the letters of a word
    times the lengths of grams can pass, however many words there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for word in batch.column(0).to_pylist():
                ends = f"^{word}$"
                for size in range(MIN_GRAM, MAX_GRAM):
                    seen.update([ends[i : i + size] for i in range(len(ends) - size + 1)])
            yield pa.RecordBatch.from_pydict({"gram": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    least = max(FREQUENT, words.count() // SHARE)
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return frozenset(r.gram for r in grams.where(F.col("n") > least).collect())


def signature(word: str, frequent: frozenset[str]) -> list[tuple[int, int, int]]:
    """Hash, start and end of the rarest grams of ``^word$``, rarest first, one more than an edit can affect.

    Of a gram's places the first and the last are listed.  An unaffected one
    before the edit makes the first place the same in both words, and one
    after it the last.
    """
    ends = f"^{word}$"
    size = len(ends)
    cover = [0] * (size + 1)  # changes of the number of grams over each letter
    grams = []
    for start in range(size - 1):
        end = start + MIN_GRAM
        while end < size and end - start < MAX_GRAM and ends[start:end] in frequent:
            end += 1
        gram = ends[start:end]
        cover[start] += 1
        cover[end] -= 1
        grams.append((gram in frequent, hash_gram(gram), start, end))
    grams.sort()
    bound = max(accumulate(cover))
    rarest = [list(places) for _, places in groupby(grams[: bound + 1], key=itemgetter(1))]
    last = rarest[-1][-1][1]
    rarest[-1] += takewhile(lambda gram: gram[1] == last, islice(grams, bound + 1, None))
    return [place[1:] for places in rarest for place in (places[:1] if len(places) == 1 else (places[0], places[-1]))]


def one_edit(a: str, b: str) -> bool:
    """Whether two different words differ by exactly one letter inserted, left out or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = 0
    for x, y in zip(a, b):
        if x != y:
            break
        same += 1
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Indices of all words that differ by exactly one letter inserted, left out or replaced; each pair once.

    Few words are compared with each other, many by what is left of them
    without one letter.
    """
    if len(words) <= FEW:
        yield from ((i, j) for i, word in enumerate(words) for j in range(i) if one_edit(word, words[j]))
        return
    place = {word: i for i, word in enumerate(words)}
    masked = defaultdict(list)
    for i, word in enumerate(words):
        for at in range(len(word)):
            masked[word[:at], word[at + 1 :]].append(i)
            if word[at : at + 1] != word[at + 1 : at + 2]:  # of equal letters in a row, leave out the last
                shorter = place.get(word[:at] + word[at + 1 :])
                if shorter is not None:
                    yield i, shorter
    for group in masked.values():
        for k, i in enumerate(group):
            for j in group[:k]:
                yield i, j


def list_pairs(words: list[str], starts: list[int], ends: list[int]) -> Iterator[tuple[int, int]]:
    """Near pairs in the list of one gram that the edit doesn't affect.

    Both words then agree in all letters before the gram or in all after it,
    so only words that share one of these are compared, by their other letters.
    """
    left, right = defaultdict(list), defaultdict(list)
    marked = [f"^{word}$" for word in words]
    for i, word in enumerate(marked):
        left[word[: ends[i]]].append(i)
        right[word[starts[i] :]].append(i)
    for groups, rest in ((left, lambda i: marked[i][ends[i] : -1]), (right, lambda i: marked[i][1 : starts[i]])):
        for group in groups.values():
            if len(group) > 1:
                for a, b in near_pairs([rest(i) for i in group]):
                    yield group[a], group[b]


def meeting_place(a: str, b: str, grams_a: list[int], grams_b: list[int]) -> tuple[int, int, int]:
    """Hash and starts in both words of the first gram through which two near words meet; the pair counts only there."""
    a, b = f"^{a}$", f"^{b}$"
    shift = len(b) - len(a)
    places = set(zip(grams_b[::3], grams_b[1::3]))
    for code, start, end in zip(grams_a[::3], grams_a[1::3], grams_a[2::3]):
        if (code, start) in places and a[:end] == b[:end]:
            return code, start, start
        if (code, start + shift) in places and a[start:] == b[start + shift :]:
            return code, start, start + shift
    raise AssertionError("near words share a gram")


def near_words(words: DataFrame) -> DataFrame:
    """For rows ``(word, n)``, the number ``n_near`` of near words and the commonest of them as ``near`` with ``near_n``."""
    frequent = frequent_grams(words)
    fields = [("gram", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("word", pa.string()), ("n", pa.int64()), ("grams", pa.list_(pa.int64()))]
    schema = pa.schema(fields)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[] for _ in schema]
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                grams = signature(word, frequent)
                flat = [x for gram in grams for x in gram]
                for gram in grams:
                    for column, value in zip(rows, (*gram, word, n, flat)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            codes, starts, ends, words, counts, flat = (column.to_pylist() for column in table.columns)
            found: dict[str, tuple[int, int, str]] = {}
            low = 0
            for high in range(1, len(codes) + 1):
                if high < len(codes) and codes[high] == codes[low]:
                    continue
                for a, b in list_pairs(words[low:high], starts[low:high], ends[low:high]) if high - low > 1 else ():
                    a, b = sorted((a + low, b + low), key=words.__getitem__)  # so that all lists judge the pair alike
                    if meeting_place(words[a], words[b], flat[a], flat[b]) != (codes[low], starts[a], starts[b]):
                        continue
                    for one, other in ((a, b), (b, a)):
                        near, n, best = found.get(words[one], (0, 0, ""))
                        if (counts[other], best) > (n, words[other]):
                            n, best = counts[other], words[other]
                        found[words[one]] = (near + 1, n, best)
                low = high
            values = list(zip(*found.values())) or [(), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), *map(pa.array, values, kinds)], ["word", "n_near", "near_n", "near"])

    lists = words.mapInArrow(index, "gram long, start int, end int, word string, n long, grams array<long>")
    found = lists.repartition("gram").sortWithinPartitions("gram").mapInArrow(merge, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")  # the commonest, then the first in code point order
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def follow(links: DataFrame) -> DataFrame:
    """The last word ``root`` reached from each ``word`` of links ``(word, next)`` without cycles.

    Each round doubles the steps taken, so the rounds grow with the logarithm of the longest chain.
    """
    links = saved(links, "spelling_links")
    while True:
        further = links.select(F.col("word").alias("from"), F.col("next").alias("further"))
        joined = links.join(further, F.col("next") == F.col("from"), "left")
        links = saved(joined.select("word", F.coalesce("further", "next").alias("next"), F.col("further").isNotNull().alias("moved")), "spelling_links")
        if links.where("moved").isEmpty():
            return links.select("word", F.col("next").alias("root"))
        links = links.drop("moved")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Each word of ``(word, n)`` with its commoner spelling.

    Words need ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences.  A
    word's ``form`` is its commonest near word, the first in code point order
    of equally common ones, if that is ``FORM_RATIO`` times as common;
    ``root`` is the last form reached from there, or the word itself.  Returns
    ``(word, form, root, n, n_near, form_n)``; no words give no rows.
    """
    words = saved(counts.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)), "spelling_words")
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    near = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("near")).alias("form"),
        F.when(has_form, F.col("near_n")).alias("form_n"),
    )
    near = saved(near, "spelling_near")
    roots = follow(near.where("form is not null").select("word", F.col("form").alias("next")))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
