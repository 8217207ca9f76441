"""The corpus pipeline on small tables built here: planted rows and a stopped run."""

import pytest

import corpus_pipeline
from tarn.session import unique_name

# made-up documents of many different words
WORDS = [f"{a}{b}" for a in ("river", "stone", "cloud", "garden", "winter", "market", "paper", "signal") for b in ("ing", "side", "less", "like", "ward", "ful", "ed", "s")]
FIRST, SECOND = " ".join(WORDS), " ".join(reversed(WORDS))


@pytest.fixture()
def corpus(spark, tmp_dir):
    rows = [
        (1, FIRST, "en", "web", len(FIRST)),
        (2, FIRST, "en", "web", len(FIRST)),
        (3, f"{SECOND} password = made0up1value", "en", None, len(SECOND) + 26),
        (4, "", "en", "web", 0),
        (5, None, None, None, None),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    return tmp_dir


def test_a_stopped_run_goes_on_after_its_last_stage(spark, corpus, monkeypatch):
    calls, name = [], unique_name("mix")

    def counted(label, stage):
        def call(*args):
            calls.append(label)
            if label == "mixing" and calls.count("mixing") == 1:
                raise RuntimeError("stopped")
            return stage(*args)

        return label, call

    # token ids need a model file, so the run ends with the mix
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in corpus_pipeline.STAGES[:4]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, corpus, name)
    rows = corpus_pipeline.run(spark, corpus, name)
    assert calls == ["quality rules", "near-duplicates", "secrets", "mixing", "mixing"]
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = {r.doc_id: r.text for r in rows.collect()}
    assert set(texts) <= {1, 3} and "made0up1value" not in texts.get(3, "")


def test_empty_table(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:4])
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
