"""Find licenses in texts with templates that mark what may vary.

A template is a license's wording with ``[...]`` around optional parts and
``{n}`` where up to ``n`` words of any kind may stand, such as a holder's
name.  It is compiled into an automaton over words.  Spacing, case and
punctuation don't count; all other wording must match exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Phrases that name a license, wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND {12} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {12} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
#: Licenses and license notices by label.
TEMPLATES = {
    "mit": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be
included in all copies or substantial portions of the Software. [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.]""",
        "[This {3} is] released under the [terms of the] MIT License"],
    "isc": ["""Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. """ + _WARRANTY],
    "0bsd": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. " + _WARRANTY],
    "bsd-2-clause": [f"{_BSD_START} {_BSD_END}"],
    "bsd-3-clause": [f"""{_BSD_START} [3.] Neither the name of {{12}} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. {_BSD_END}"""],
    "apache-2.0": ["[This {3} is] licensed under the Apache License, Version 2.0 [(the \"License\")]"],
    "gpl-notice": ["""This program is free software[:] you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation""", "[This {3} is] licensed under the [terms of the] GNU General Public License, version {1}"],
    "cc-by-nc": ["licensed under [a] CC BY NC {2}", "licensed under [a] Creative Commons Attribution NonCommercial {3} License"],
    "cc-by-sa": ["licensed under [a] CC BY SA {2}", "licensed under [a] Creative Commons Attribution ShareAlike {3} License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: For each state, the next states by word; ``None`` stands for any word.
Automaton = list[dict[str | None, frozenset[int]]]


def words_of(text: str) -> list[str]:
    """Words of a text with A-Z in lower case."""
    return WORD.findall(text.encode("utf-8", "replace").lower().decode())


def compile_template(template: str) -> tuple[Automaton, frozenset[int]]:
    """The automaton of a template and the states in which all mandatory wording has been read.

    State 0 is the start.  Parts that may be left out are links that read no
    word; they are resolved here, so running the automaton never follows them.
    """
    reads: list[tuple[int, str | None, int]] = []
    skips: dict[int, set[int]] = defaultdict(set)
    state, opened = 0, []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
        if part == "[":
            opened.append(state)
        elif part == "]":
            skips[opened.pop()].add(state)
        elif part[0] == "{":
            first, count = state, int(part[1:-1])
            for _ in range(count):
                reads.append((state, None, state + 1))
                state += 1
            for early in range(first, state):
                skips[early].add(state)
        else:
            for word in words_of(part):
                reads.append((state, word, state + 1))
                state += 1

    def reach(start: int) -> set[int]:
        found, waiting = {start}, [start]
        while waiting:
            new = skips[waiting.pop()] - found
            found |= new
            waiting += new
        return found

    automaton: Automaton = []
    for start in range(state + 1):
        steps = defaultdict(set)
        within = reach(start)
        for source, word, target in reads:
            if source in within:
                steps[word].add(target)
        automaton.append({word: frozenset(targets) for word, targets in steps.items()})
    return automaton, frozenset(s for s in range(state + 1) if state in reach(s))


class Scanner:
    """Finds phrases and templates in the words of a text."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]) -> None:
        self.phrases = [(phrase.split(), label) for phrase, label in phrases.items()]
        self.automata = [(label, *compile_template(t)) for label, group in templates.items() for t in group]
        self.starts = defaultdict(list)  # what can begin with a word
        for words, label in self.phrases:
            self.starts[words[0]].append((words, label))
        self.template_starts = defaultdict(list)
        for template in self.automata:
            for word in template[1][0]:
                if word is None:
                    raise ValueError("a template can't begin with a replaceable part")
                self.template_starts[word].append(template)
        self.first_words = frozenset(self.starts) | frozenset(self.template_starts)

    def scan(self, words: list[str]) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """Places ``(start, end, label)`` of phrases and of templates; a template's place is the longest from its start."""
        named, matched = [], []
        for start in [i for i, word in enumerate(words) if word in self.first_words]:
            for phrase, label in self.starts.get(words[start], ()):
                if words[start : start + len(phrase)] == phrase:
                    named.append((start, start + len(phrase), label))
            for label, automaton, accepting in self.template_starts.get(words[start], ()):
                states, end = frozenset([0]), None
                for at in range(start, len(words)):
                    states = frozenset(t for s in states for key in (words[at], None) for t in automaton[s].get(key, ()))
                    if not states:
                        break
                    if not states.isdisjoint(accepting):
                        end = at + 1
                if end is not None:
                    matched.append((start, end, label))
        return named, matched


def covered(places: Sequence[tuple[int, int, str]]) -> int:
    """Words inside at least one place."""
    count = upto = 0
    for start, end, _ in sorted(places):
        count += max(end - max(start, upto), 0)
        upto = max(upto, end)
    return count


def find_licenses(
    text: str | Column, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> Column:
    """A struct of what a text column says about licenses; null texts count as empty.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and
    ``last_word`` are the smallest and largest place where one starts,
    ``base_labels`` and ``labels`` name the licenses found by phrases and by
    both ways, and ``score`` is the share of words that belong to a phrase or
    a template.  ``spans`` lists the templates' places.
    """
    place = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())])
    kinds = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    kinds += [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(place))]

    @F.arrow_udf(
        "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double,"
        " spans: array<struct<start: long, end: long, label: string>>>"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(phrases, templates)
        for texts in batches:
            rows = []
            for value in texts:
                words = words_of(value.as_py() or "")
                named, matched = scanner.scan(words)
                starts = [start for start, *_ in named]
                base, labels = ({label for *_, label in found} for found in (named, named + matched))
                score = covered(named + matched) / max(len(words), 1)
                spans = [dict(zip(("start", "end", "label"), m)) for m in matched]
                ends = (min(starts), max(starts)) if starts else (None, None)
                rows.append((len(words), len(named), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score, spans))
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])

    return scan(text)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that each document names or contains."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", find_licenses("text").alias("found")).select("doc_id", "found.*")
