"""License templates against plain searches."""

import itertools
import re

import pytest

from tarn.llm import licenses


def matches(template, words):
    automaton, accepting = licenses.compile_template(template)
    states = {0}
    for word in words:
        states = {t for s in states for key in (word, None) for t in automaton[s].get(key, ())}
    return bool(states & accepting)


@pytest.mark.parametrize(
    "template,pattern",
    [("a [b] a", "a (b )?a "), ("a {2} b", r"a (\w ){0,2}b "), ("a [b [a] {1} b] [b]", r"a (b (a )?(\w )?b )?(b )?"), ("[a {1}] b", r"(a (\w )?)?b ")],
)
def test_automaton_equals_a_pattern(template, pattern):
    for size in range(7):
        for words in itertools.product("abc", repeat=size):
            assert matches(template, words) == bool(re.fullmatch(pattern, "".join(f"{w} " for w in words))), words


def test_every_template_accepts_its_own_wording_only():
    scanner = licenses.Scanner({}, licenses.TEMPLATES)
    for label, group in licenses.TEMPLATES.items():
        for template in group:
            shortest = re.sub(r"\{\d+\}", " ", re.sub(r"\[[^\]]*\]", " ", template))
            full = re.sub(r"\{(\d+)\}", lambda m: " any" * int(m[1]), re.sub(r"[\[\]]", " ", template))
            for text in (shortest, full):  # optional parts left out, and all there
                words = licenses.words_of(f"some words. {text.upper()}! more")
                spans = [m for m in scanner.scan(words)[1] if m[2] == label]
                assert spans and max(end - start for start, end, _ in spans) >= len(licenses.words_of(shortest))
            words = licenses.words_of(shortest)
            changed = words[: len(words) // 2] + ["not"] + words[len(words) // 2 :]
            assert label not in {m[2] for m in scanner.scan(changed)[1] if m[:2] == (0, len(changed))} or "{" in template


def test_documents_match_a_plain_search(spark, sf_odd):
    docs = {}
    for row in spark.read.parquet(f"{sf_odd}/documents.parquet").collect():
        docs.setdefault(row.doc_id, []).append(row.text)
    seen = set()
    for row in licenses.document_licenses(spark, sf_odd).collect():
        if len(docs[row.doc_id]) > 1:
            continue
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), docs[row.doc_id][0] or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        base = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(base) and set(base) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
        seen.update(row.labels.split(","))
    assert {"gpl", "apache", "cc-by", "mit", "apache-2.0", "cc-by-nc"} <= seen


def test_odd_texts(spark):
    long = "mit " * 300_000 + "license"
    rows = [(1, None), (2, ""), (3, "cc-by cc.by CC BY"), (4, long), (5, "Schöne MIT License"), (6, "cc by " * 2)]
    df = spark.createDataFrame(rows, "labels long, text string")
    got = {r.labels: r.found for r in df.select("labels", licenses.find_licenses("text").alias("found")).collect()}
    assert got[1] == got[2] and (got[1].n_words, got[1].first_word, got[1].labels, got[1].score) == (0, None, "", 0.0)
    assert (got[3].n_base, got[3].first_word, got[3].last_word, got[3].score) == (3, 0, 4, 1.0)
    assert (got[4].n_words, got[4].n_base, got[4].first_word) == (300_001, 1, 299_999)
    assert got[5].n_base == 0 and got[6].n_base == 2  # a no-break space is part of a word
    assert df.where("false").select(licenses.find_licenses("text").alias("found")).count() == 0
