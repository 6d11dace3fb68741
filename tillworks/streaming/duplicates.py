"""Streaming deduplication: drop exact duplicates, or keep the latest delivery of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillworks.contracts import Contract
from tillworks.files import Folder
from tillworks.operators.frames import balanced, literal_frame
from tillworks.operators.latest import keep_latest
from tillworks.operators.lookup import Lookup
from tillworks.operators.standardize import event_date, get_valid_deliveries
from tillworks.runtime import cached
from tillworks.sinks.table import TableVersion, VersionedTable, get_distinct_partitions
from tillworks.sinks.warehouse import Warehouse
from tillworks.streaming.micro_batches import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    for_each_batch,
    is_new_key,
    with_batch_time,
)


def filter_new_rows(
    df: DataFrame, seen_table: VersionedTable, id_column: str
) -> DataFrame:
    """Return the distinct rows of `df` that are not in `seen_table`, using null-safe equality.

    `df` should be cached. Duplicates share a partition, so only the partitions in `df` are read.
    Those are pre-filtered on the non-null `id_column` to avoid shuffling them.
    """
    version = seen_table.version()
    if not version.paths:
        return df.distinct()
    existing_df = seen_table.read(
        version.only(get_distinct_partitions(df, version.partition_by))
    )
    candidates_df = Lookup(df.select(id_column), [id_column]).sift(existing_df)
    # Deduplicate first so that a heavily duplicated row doesn't skew the comparison.
    return df.distinct().subtract(candidates_df.select(*df.columns))


class DeduplicatedDeliveries:
    """A dataset's distinct valid deliveries, stored as plain Parquet partitioned by event date.

    Corrections and retries with a different sequence are kept. Spark's state store tracks every
    distinct delivery, so exact duplicates are dropped however late they arrive, without reading
    the sink. The sink is append-only.
    """

    def __init__(self, warehouse: Warehouse, contract: Contract) -> None:
        self.contract = contract
        self.path = warehouse.path(f"deliveries.{contract.table_name}")
        self._spark = warehouse.spark
        self._checkpoint = warehouse.path(f"streams.distinct.{contract.table_name}")
        self._may_repeat = True

    def start(
        self, raw_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start deduplicating `raw_df`, resuming from the checkpoint if one exists."""
        self._may_repeat = True
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
        valid_df = with_batch_time(get_valid_deliveries(raw_df, self.contract))
        deduplicated = valid_df.groupBy(*self.contract.published_names)
        deduplicated = deduplicated.agg(is_new_key().alias("_new"))
        return for_each_batch(
            deduplicated, self.apply, self._checkpoint, (), trigger, "update"
        )

    def apply(self, batch: MicroBatch) -> None:
        """Append a micro-batch's new rows.

        A run's first batch may already be partly written, so it is deduplicated against the sink.
        """
        new_df = (
            batch.rows.filter("_new")
            .drop("_new")
            .select("*", event_date(self.contract))
        )
        with cached(new_df):
            if self._may_repeat and Folder(self._spark, self.path).exists(""):
                days = [
                    lit(day).cast("date")
                    for (day,) in get_distinct_partitions(new_df, ["event_date"])
                ]
                new_df = new_df.subtract(
                    self._stored().filter(col("event_date").isin(days))
                )
            balanced(new_df, ["event_date"]).write.parquet(
                self.path, "append", "event_date"
            )
        self._may_repeat = False

    def read(self) -> DataFrame:
        """Read the deduplicated deliveries."""
        return self._stored().drop("event_date")

    def _stored(self) -> DataFrame:
        schema = self.contract.silver_schema[: len(self.contract.published_names) + 1]
        if not Folder(self._spark, self.path).exists(""):
            return literal_frame(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self.path)


class LatestDeliveries:
    """Each event's latest delivery by contract precedence, with its count of valid `deliveries`.

    Spark's state store tracks the latest delivery, and each micro-batch appends its updated events
    to a changelog table, so the cost of a micro-batch is independent of the history size.
    The state keeps one row per event because a retry of an old event may arrive at any time.
    """

    def __init__(self, warehouse: Warehouse, contract: Contract) -> None:
        self.contract = contract
        self.changes = warehouse.table(f"latest.{contract.table_name}")
        self._checkpoint = warehouse.path(f"streams.latest.{contract.table_name}")

    def start(
        self, raw_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start consuming `raw_df`, resuming from the checkpoint if one exists."""
        contract = self.contract
        latest_record = F.max(struct(*contract.precedence))
        fields = (
            name for name in contract.published_names if name != contract.event_id
        )
        latest_df = (
            get_valid_deliveries(raw_df, contract)
            .groupBy(contract.event_id)
            .agg(
                *(latest_record[name].alias(name) for name in fields),
                count("*").alias("deliveries"),
            )
            .select(*contract.published_names, "deliveries")
        )
        self.changes.create_if_absent(latest_df.schema)
        return for_each_batch(
            latest_df,
            self.apply,
            self._checkpoint,
            [self.changes],
            trigger,
            output_mode="update",
        )

    def apply(self, batch: MicroBatch) -> None:
        """Append a micro-batch's updated events to the changelog, unless already committed."""
        if batch.is_new_to(self.changes):
            self.changes.append(batch.rows, batch.mark)
        else:
            batch.skip()

    def read(self) -> DataFrame:
        """Return the latest record for each event."""
        return self._latest(self.changes.version())

    def squash(self) -> None:
        """Compact the changelog by dropping superseded rows. Run it while the stream is stopped."""
        base = self.changes.version()
        self.changes.write(base.without(base.partitions), self._latest(base), "squash")

    def _latest(self, version: TableVersion) -> DataFrame:
        return keep_latest(
            self.changes.read(version), [self.contract.event_id], ["deliveries"]
        )
