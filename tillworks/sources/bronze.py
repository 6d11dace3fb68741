"""Bronze layer: daily batches of raw deliveries, and the markers that declare a day complete."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.contracts import Contract
from tillworks.files import Folder
from tillworks.functions.times import as_utc
from tillworks.operators.frames import balanced, literal_frame
from tillworks.sources.raw import read_raw

READY_MARKER_SCHEMA = "batch_date date, ready_at timestamp"

# Preserves microseconds, which Spark's JSON writer truncates by default.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class BronzeSource(Protocol):
    """The bronze interface used by the daily run, backfills and replays."""

    @property
    def is_text(self) -> bool:
        """Whether batches require parsing, which callers should avoid repeating."""

    def batches(self, contract: Contract, days: Sequence[date]) -> DataFrame:
        """Read the declared fields and `batch_date`, only for rows that landed on `days`."""

    def ready_days(self, days: Sequence[date]) -> list[date]:
        """Return the subset of `days` marked as complete."""


class BronzeFolders:
    """Append-only bronze files under one root:

        <root>/bronze/dataset=<name>/event_date=<day>/[hour=<hh>/]...
        <root>/manifests/date=<day>/_READY

    The `event_date` partition value is the ingestion date, which is exposed as `batch_date`.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "json"
    ) -> None:
        self.spark = spark
        self.file_format = file_format
        self._root = Folder(spark, root)

    @property
    def is_text(self) -> bool:
        """Whether the files are JSON."""
        return self.file_format == "json"

    def land(self, contract: Contract, df: DataFrame) -> None:
        """Append `df` to the dataset, partitioned by batch date."""
        (
            balanced(df.withColumnRenamed("batch_date", "event_date"), ["event_date"])
            .write.mode("append")
            .partitionBy("event_date")
            .options(
                timestampFormat=f"{JSON_TIME_FORMAT}XXX",
                timestampNTZFormat=JSON_TIME_FORMAT,
            )
            .save(self._root.child(_dataset_folder(contract)), self.file_format)
        )

    def batches(self, contract: Contract, days: Sequence[date]) -> DataFrame:
        """Read the rows for the given days without listing other partitions."""
        dataset_folder = _dataset_folder(contract)
        folders = filter(
            self._root.exists, (f"{dataset_folder}/event_date={day}" for day in days)
        )
        paths = [self._root.child(folder) for folder in folders]
        if not paths:
            return literal_frame(
                self.spark, [], contract.read_schema.add("batch_date", "date")
            )
        raw_df = read_raw(
            self.spark,
            contract,
            paths,
            self.file_format,
            base_path=self._root.child(dataset_folder),
            folder_columns=["event_date"],
        )
        return raw_df.withColumn("batch_date", col("event_date").cast("date")).drop(
            "event_date"
        )

    def mark_ready(self, day: date, ready_at: datetime) -> None:
        """Mark a day as complete for all datasets."""
        self._root.create_text(_ready_marker_path(day), as_utc(ready_at).isoformat())

    def ready_days(self, days: Sequence[date]) -> list[date]:
        """Return the `days` that have a ready marker. Data files alone don't make a day ready."""
        return [day for day in days if self._root.exists(_ready_marker_path(day))]

    def ready_times(self) -> dict[date, datetime]:
        """Return the time at which each ready day was marked as complete."""
        markers = self._root.glob(_ready_marker_path("*"))
        return {
            _parse_marker_date(marker): self._marker_time(marker) for marker in markers
        }

    def _marker_time(self, marker: str) -> datetime:
        try:
            return as_utc(datetime.fromisoformat(self._root.read_text(marker).strip()))
        except ValueError:
            # Producers may write an empty marker.
            return self._root.modified_at(marker)


def _dataset_folder(contract: Contract) -> str:
    return f"bronze/dataset={contract.dataset}"


def _ready_marker_path(day: date | str) -> str:
    return f"manifests/date={day}/_READY"


def _parse_marker_date(marker: str) -> date:
    return date.fromisoformat(marker.split("/")[1].removeprefix("date="))
