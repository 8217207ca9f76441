"""Collocations and spelling variants against plain versions."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tarn.llm import collocations, spelling


def plain_collocations(rows, top):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in count.items():
        found, longer = [], [(p, n) for p, n in f.items() if len(p) == 3 and n >= 10]
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= 10:
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                if not any(2 * n >= a and phrase in (p[:2], p[1:]) for p, n in longer):
                    found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_definition(spark, sf_odd, top):
    source = random.Random(4)
    texts = [" ".join(source.choices(["New", "york", "city", "a", "b", "É", "the\tof", "x.", "hot-dog,"], k=60)) for _ in range(40)]
    rows = [("en", t) for t in texts] + [(None, t) for t in texts[:20]] + [("und", texts[0]), ("de", None), ("de", ""), ("fr", " . \x0b "), ("it", "solo una volta")]
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), top).collect()
    want = set(plain_collocations(rows, top))
    assert len(got) == len(want) >= 2 * min(top, 20) and {tuple(r) for r in got} == want
    if top == 2000:
        docs = [tuple(r) for r in spark.read.parquet(f"{sf_odd}/documents.parquet").select("lang", "text").where("length(text) < 1500 or text is null").collect()]
        got = collocations.collocations(spark.createDataFrame(docs, "lang string, text string")).collect()
        assert {tuple(r) for r in got} == {r for r in plain_collocations(docs, 2000)} and got


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v is not None and words[v] >= 2 * words[w] else None for w, v in best.items()}
    for w in words:
        root = w
        while form[root] is not None:
            root = form[root]
        yield w, form[w], root, words[w], len(near[w]), None if form[w] is None else words[form[w]]


@pytest.mark.parametrize("frequent,few", [(50, 12), (3, 0), (10**6, 3)])
def test_variants_match_all_pairs(spark, monkeypatch, frequent, few):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    monkeypatch.setattr(spelling, "FEW", few)
    source = random.Random(5)
    counts = {"".join(source.choices("aab", k=source.randint(4, 8))): source.randint(1, 40) for _ in range(250)}
    counts |= {"aaaaa" + "a" * i: 3 * 2**i for i in range(9)}  # a long chain of forms
    counts |= {"straße": 3, "strasse": 9, "strase": 4, "x" * 3000: 5, "x" * 2999 + "y": 10, "élève": 3, "eleve": 3}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = set(plain_variants(counts))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_word_counts(spark):
    rows = [("The the, THE\tÉcole école x2y", 1), (None, 2), ("", 3), ("the", 4)]
    got = spelling.word_counts(spark.createDataFrame(rows, "text string, word int")).collect()
    assert {r.word: r.n for r in got} == {"the": 4, "École": 1, "école": 1, "x": 1, "y": 1}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
