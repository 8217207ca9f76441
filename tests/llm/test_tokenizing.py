"""Encoding against the SentencePiece library, and the round trip."""

import os
import random

import pytest
import sentencepiece

from tarn.llm.tokenizing import Pieces, document_pieces, read_model

ODD = [
    "", " ", "   ", "a", "Hello world", "  two  spaces ", "tab\tand\nbreaks\r\n\n", "Grüße, naïve café", "日本語のテキスト", "emoji 👩‍👩‍👧 x",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "1234567890", "\u0000\u0001", "<s> </s> <unk> <0x0A>", "word" * 60, "é", "\n", "x\n y",
    "http://example.com/a?b=c&d=e", "    indented = {'code': [1, 2]}", "ſ K", "a" + " " * 40 + "b",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_same_ids_as_library(library):
    pieces = Pieces(read_model())
    source = random.Random(3)
    letters = "abcdefghij ABC  .,'\n-éüß019_"
    texts = ODD + ["".join(source.choice(letters) for _ in range(source.randrange(1, 200))) for _ in range(300)]
    got = list(pieces.encode(texts))
    assert [ids.tolist() for ids in got] == [library.encode(t) for t in texts]
    assert [pieces.decode(ids) for ids in got] == texts


def test_documents(spark, sf_odd, library):
    texts = {}
    for row in spark.read.parquet(f"{sf_odd}/documents.parquet").collect():
        texts.setdefault(row.doc_id, []).append(library.encode(row.text or ""))
    rows = document_pieces(spark, sf_odd).collect()
    assert len(rows) == sum(map(len, texts.values()))
    assert all(r.ids in texts[r.doc_id] and r.n_ids == len(r.ids) and r.restored for r in rows)
