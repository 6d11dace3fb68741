"""Helpers for idempotent micro-batch processing with `foreachBatch`.

Each table commit records its batch ID, so a retry skips tables that have already committed that
batch. A job that derives one table from another table's pre-batch state commits the derived table
first, so that a retry still sees the source table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, explode
from pyspark.sql.streaming import StreamingQuery

from tillworks.jobs.maintenance import compact
from tillworks.operators.lookup import Lookup
from tillworks.runtime import get_int_setting
from tillworks.sinks.table import Properties, VersionedTable, get_distinct_partitions
from tillworks.sinks.writes import fold

# Keyword arguments of `DataStreamWriter.trigger`.
Trigger = Mapping[str, Any]

# Process all available data, then stop. For a long-running stream, pass for example
# {"processingTime": "1 minute"}.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Session config key for the number of micro-batches between compactions of a stream's tables.
COMPACT_EVERY_SETTING = "spark.tillworks.compactEvery"
DEFAULT_COMPACT_EVERY = 60

# A table to compact, or a table of appended changes paired with the function that aggregates them.
CompactionTarget = (
    VersionedTable | tuple[VersionedTable, Callable[[DataFrame], DataFrame]]
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and IDs. `stream_id` is stable for the lifetime of the checkpoint."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def stream(self) -> str:
        """The unique name of the stream."""
        return f"stream-{self.stream_id}"

    @property
    def load_id(self) -> str:
        """An identifier for this micro-batch that is unique across all streams."""
        return f"{self.stream}-{self.number:010d}"

    @property
    def mark(self) -> Properties:
        """The table properties that record this micro-batch as applied."""
        return {self.stream: self.number}

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return True if this micro-batch has not yet been committed to `table`."""
        current = table.current()
        return current is None or current.properties.get(self.stream, -1) < self.number

    def skip(self) -> None:
        """Write to the noop sink, since the state store commits only after all rows are read."""
        self.rows.write.format("noop").mode("append").save()


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `batch_time`, which is stable across retries."""
    return stream_df.withColumn("batch_time", current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate expression that is true for keys first seen in this micro-batch.

    Use it in a stateful aggregation over the output of `with_batch_time`.
    """
    return F.min("batch_time") == F.max("batch_time")


def read_entries_for_events(
    events: DataFrame, keys: Sequence[str], table: VersionedTable
) -> DataFrame:
    """Read the rows of a date-partitioned table that match `events` on `keys`.

    `events` should be cached. Only the partitions listed in its `dates` column are read.
    """
    partitions = get_distinct_partitions(
        events.select(explode("dates").alias("day")), ["day"]
    )
    pruned_df = table.read(table.version().only(partitions))
    return (
        Lookup(events.select(*keys), keys).join(pruned_df, "left_semi")
        if partitions
        else pruned_df
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    compaction_targets: Sequence[CompactionTarget],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `handler` on each micro-batch.

    Every micro-batch writes small files, so `compaction_targets` are compacted periodically.
    Compaction runs between micro-batches to avoid conflicts with the stream's own writes.
    """
    compaction_interval = get_int_setting(
        stream_df.sparkSession, COMPACT_EVERY_SETTING, DEFAULT_COMPACT_EVERY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, stream_id, batch_id))
        if (batch_id + 1) % compaction_interval == 0:
            for target in compaction_targets:
                if isinstance(target, tuple):
                    fold(*target)
                elif target.current():
                    compact(target)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)
