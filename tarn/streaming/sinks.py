"""``foreachBatch`` sinks into versioned tables that are safe to replay.

A micro-batch can be delivered twice after a failure.  Appends record the
number of the batch in the table's history and skip one that it includes; a
complete-mode result replaces the table, which is naturally idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.operators.versioned import VersionedTable
from tarn.streaming.ingest import drain


def replace_each_batch(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        VersionedTable.create_or_replace(batch, table.root, operation="stream_complete")

    return sink


def append_each_batch(table: VersionedTable, operation: str = "stream_append") -> Callable[[DataFrame, int], None]:
    """Append to a table that exists."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.entry().batch < batch_id:
            table.append(batch, operation, batch=batch_id)

    return sink


def run_foreach_batch(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery | int:
    """Start ``stream`` into ``sink``; with the default trigger, drain and stop."""
    writer = stream.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger is None:
        return drain(stream.sparkSession, writer)
    return writer.trigger(**trigger).start()
