"""Incremental file ingestion with Structured Streaming.

Each landed file is read exactly once: the file source records processed files
in the query's checkpoint, so a rerun -- under any trigger -- reads only files
it has not seen.  Runs use ``availableNow`` (drain the backlog, then stop), the
batch-friendly way to schedule an incremental job.

Schemas are remembered: the first run infers from the files present and saves
the schema as JSON next to the checkpoint; later runs look at new files only and
extend it, or stop if a column's new values do not fit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tarn.sources import storage

SCHEMA_FILE = "schema.json"
#: Unseen files this much older than the last look at the schema are still looked at, as clocks of stores differ.
CLOCK_MARGIN = timedelta(minutes=10)
#: What a path must escape to name one file only.
GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")
PROGRESS_CONF = "spark.sql.streaming.numRecentProgressUpdates"


class SchemaChangeError(ValueError):
    """New files hold a column that the remembered type cannot keep."""


def _widened(known: DataType, new: DataType, name: str) -> DataType:
    """``known`` with the fields that ``new`` adds; raises if a value of ``new`` would be lost."""
    if isinstance(known, StructType) and isinstance(new, StructType):
        fields = {f.name: f for f in new.fields}
        kept = [StructField(f.name, _widened(f.dataType, fields.pop(f.name).dataType, f"{name}.{f.name}") if f.name in fields else f.dataType) for f in known.fields]
        return StructType(kept + list(fields.values()))
    if isinstance(known, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(_widened(known.elementType, new.elementType, name))
    if known == new or isinstance(known, StringType) or (isinstance(known, DoubleType) and isinstance(new, (LongType, IntegerType))):
        return known
    if isinstance(new, StringType) and new != known or not isinstance(new, type(known)):
        raise SchemaChangeError(
            f"column {name.lstrip('.')} was {known.simpleString()} and is {new.simpleString()} in new files; "
            "nothing was loaded. Pass a schema that holds both"
        )
    return known


def remembered_schema(
    spark: SparkSession, source: str, fmt: str, schema_location: str, options: dict | None = None
) -> StructType:
    """The schema saved at ``schema_location``, kept up with new files.

    The first run infers it from all files, later runs from files that are new or
    changed since.  New columns extend it; a column whose new values do not fit
    its type raises :class:`SchemaChangeError` before anything is loaded.
    """
    path = f"{schema_location.rstrip('/')}/{SCHEMA_FILE}"
    reader = spark.read.format(fmt).options(**(options or {}))
    now = datetime.now(UTC)
    saved = json.loads(storage.read_text(spark, path)) if storage.exists(spark, path) else None
    since = datetime.fromtimestamp(saved["checked"] if saved else now.timestamp(), UTC) - CLOCK_MARGIN
    recent = _modified_since(spark, source, since, options)
    if saved is None:
        schema = reader.load(source).schema
    else:
        schema, seen = StructType.fromJson(saved["schema"]), saved.get("seen", {})
        unseen = [GLOB_CHARACTERS.sub(r"\\\g<0>", name) for name, modified in recent.items() if seen.get(name) != modified]
        if not unseen:
            return schema
        schema = _widened(schema, reader.load(unseen).schema, "")
    limit = (now - CLOCK_MARGIN).timestamp() * 1000
    looked_at = {"checked": now.timestamp(), "seen": {name: modified for name, modified in recent.items() if modified >= limit}}
    storage.write_text(spark, path, json.dumps({"schema": schema.jsonValue(), **looked_at}), overwrite=True)
    return schema


def _modified_since(spark: SparkSession, source: str, since: datetime, options: dict | None) -> dict[str, int]:
    """Files of ``source`` modified after ``since``, with their times in milliseconds; none is opened."""
    files = spark.read.format("binaryFile").options(**(options or {})).option("timeZone", "UTC")
    found = files.option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S")).load(source)
    return {f.path: f.modified for f in found.select("path", F.unix_millis("modificationTime").alias("modified")).collect()}


def read_file_stream(
    spark: SparkSession,
    source: str,
    fmt: str,
    schema: StructType,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add ``arrival_time`` (processing time) and ``source_file`` (full path)."""
    return df.withColumn("arrival_time", F.current_timestamp()).withColumn(
        "source_file", F.col("_metadata.file_path")
    )


def drain(spark: SparkSession, writer: DataStreamWriter, target: str | None = None) -> int:
    """Run a query until its backlog is empty; returns the rows it read.

    The session keeps the progress of every batch meanwhile, so that all rows are counted.
    """
    before = spark.conf.get(PROGRESS_CONF, None)
    spark.conf.set(PROGRESS_CONF, str(2**31 - 1))
    try:
        return run_to_completion(writer.trigger(availableNow=True).start(target))
    finally:
        if before is None:
            spark.conf.unset(PROGRESS_CONF)
        else:
            spark.conf.set(PROGRESS_CONF, before)


def run_to_completion(query: StreamingQuery) -> int:
    """Wait for an ``availableNow`` query to finish; returns the rows it read."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def append_files_to_folder(
    stream: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", query_name: str | None = None
) -> int:
    """Append a stream into a file folder (exactly once via the sink's log); drain and stop."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return drain(stream.sparkSession, writer, target)


def ingest_folder(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "json",
    schema: StructType | None = None,
    infer_options: dict | None = None,
    read_options: dict | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
) -> int:
    """Load every not-yet-seen file of ``source`` into the ``target`` folder.

    ``schema`` fixes the read schema; otherwise it is inferred once (with
    ``infer_options``) and remembered under the checkpoint.  Returns the number
    of rows this run added.
    """
    if schema is None:
        schema = remembered_schema(spark, source, fmt, f"{checkpoint}/_schema", infer_options)
    stream = read_file_stream(spark, source, fmt, schema, read_options, max_files_per_trigger)
    if transform is not None:
        stream = transform(stream)
    return append_files_to_folder(stream, target, checkpoint)
