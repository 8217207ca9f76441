"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage reads what the one before it has written, so a lost executor costs
only tasks of the current stage.  All stages but the last return the columns of
``documents``; null and empty texts are dropped by the quality rules, and an
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm import mixing, quality, secrets, simhash, tokenizing
from tarn.operators.versioned import VersionedTable
from tarn.session import read_table, stored_table_dir, unique_name


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced by a mark."""
    clean = secrets.without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until each source has its share."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return tokenizing.tokenized(docs, tokenizing.read_model())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("mixing", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``.

    A run with a ``name`` that stopped can be called again with the same name and
    tables: it goes on after the last stage that was written whole.
    """
    folder = f"{stored_table_dir(spark, 'corpus_runs')}/{name or unique_name('run')}"
    docs = read_table(spark, sf_dir, "documents")
    for label, stage in STAGES:
        step = VersionedTable(spark, f"{folder}/{label.replace(' ', '_')}")
        if not step.exists():
            VersionedTable.create_from(stage(spark, docs, sf_dir), step.root)
        docs = step.read()
    return docs
