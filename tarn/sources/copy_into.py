"""Idempotent batch loading of a landing folder (``COPY INTO`` semantics).

Spark's file stream remembers the loaded files in a checkpoint beside the
table's rows, so each file is loaded once and no list of all files is compared.
A rerun with nothing new adds no version.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tarn.operators.versioned import VersionedTable
from tarn.streaming.ingest import read_file_stream
from tarn.streaming.sinks import append_each_batch, run_foreach_batch


def copy_new_files(
    spark: SparkSession, source: str, target: VersionedTable, schema: StructType, fmt: str = "json"
) -> int:
    """Load the files of ``source`` not loaded before; returns rows added."""
    if not target.exists():
        VersionedTable.create(spark, target.root, schema)
    before = target.entry().rows_after
    run_foreach_batch(read_file_stream(spark, source, fmt, schema), append_each_batch(target, "copy_into"), f"{target.root}/loaded_files")
    return target.entry().rows_after - before
