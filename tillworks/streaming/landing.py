"""Land every raw stream record in bronze before any parsing or validation can fail."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.contracts import Contract
from tillworks.files import Folder
from tillworks.functions.times import utc_date, utc_hour
from tillworks.operators.frames import literal_frame
from tillworks.operators.payloads import is_routed, parse_payloads
from tillworks.runtime import get_shuffle_partitions
from tillworks.sources.bronze import BronzeFolders
from tillworks.streaming.micro_batches import AVAILABLE_NOW_TRIGGER, Trigger

UNROUTED = "unrouted"
PARTITION_COLUMNS = ("dataset", "event_date", "hour")
LANDED_SCHEMA = (
    "record_id bigint, shard int, shard_key string, label string, arrived_at timestamp, "
    "payload string, dataset string, event_date date, hour int"
)


def land_records(
    records: DataFrame,
    contracts: Sequence[Contract],
    path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the records to `dataset=/event_date=/hour=` folders, by their time of arrival.

    The producer's own label is kept as `label`. Records without a known one go to `unrouted`.
    """
    routed_df = records.withColumns(
        {
            "label": col("dataset"),
            "dataset": when(is_routed(contracts), col("dataset")).otherwise(UNROUTED),
            "event_date": utc_date("arrived_at"),
            "hour": utc_hour("arrived_at"),
        }
    )
    # Range partitioning writes one file for each of a backlog's many small output partitions,
    # while a live stream's single large one is split across tasks by input partition ID.
    repartitioned_df = routed_df.repartitionByRange(
        get_shuffle_partitions(records.sparkSession),
        *PARTITION_COLUMNS,
        spark_partition_id(),
    )
    writer = repartitioned_df.writeStream.partitionBy(*PARTITION_COLUMNS).trigger(
        **trigger
    )
    return writer.start(path, "parquet", checkpointLocation=checkpoint)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records. The sink's metadata log excludes files of uncommitted micro-batches."""
    if not Folder(spark, path).glob("dataset=*"):
        return literal_frame(spark, [], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


class LandedBronzeSource(BronzeFolders):
    """Bronze source populated by the stream and read by daily runs, backfills and replays."""

    def start(
        self,
        records: DataFrame,
        contracts: Sequence[Contract],
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start landing `records`, resuming from the checkpoint if one exists."""
        path = self._root.child("bronze")
        checkpoint = self._root.child("streams/landing")
        return land_records(records, contracts, path, checkpoint, trigger)

    def batches(self, contract: Contract, days: Sequence[date]) -> DataFrame:
        """Return the parsed payloads that arrived on `days`, pruning all other partitions."""
        landed_df = read_landed(self.spark, self._root.child("bronze"))
        predicate = (col("dataset") == contract.dataset) & col("event_date").isin(
            list(days)
        )
        records = landed_df.filter(predicate).withColumnRenamed(
            "event_date", "batch_date"
        )
        return parse_payloads(records, contract, ["batch_date"])
