"""Reader for a folder of Parquet extracts, with one `<table>.parquet` file or folder per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tillworks.contracts import Contract, Datasets
from tillworks.contracts.shop import ORDERS, SHOP_CONTRACTS
from tillworks.functions.times import timestamp_at_offset
from tillworks.operators.frames import union_by_name
from tillworks.operators.skew import HotKeys
from tillworks.operators.standardize import silver_rows
from tillworks.sources.bronze import READY_MARKER_SCHEMA

# The daily load runs at 01:15 UTC on the day after its batch.
LOAD_DELAY = timedelta(days=1, hours=1, minutes=15)

# Ingestion metadata for a bronze row: its batch date and source file.
LANDING_FIELDS = (
    StructField("batch_date", DateType()),
    StructField("file_id", LongType()),
)

STREAM_RECORD_SCHEMA = (
    "record_id bigint, shard int, shard_key string, dataset string, "
    "arrived_at timestamp, payload string"
)
MANIFEST_SCHEMA = "file_id bigint, dataset string, batch_date date, declared_rows bigint, size_bytes bigint"
STORE_SCHEMA = "store_id string, region string, store_format string"


@dataclass(frozen=True)
class ExtractSource:
    """The shop's bronze tables, stream records, manifests and store dimension in one folder."""

    spark: SparkSession
    folder: str
    is_text = False

    def path(self, table: str) -> str:
        """Return the path of a table's extract."""
        return f"{self.folder}/{table}.parquet"

    def bronze_path(self, contract: Contract) -> str:
        """Return the path of a dataset's bronze table."""
        return self.path(f"bronze_{contract.dataset}")

    def bronze(self, contract: Contract) -> DataFrame:
        """Read one row per delivery: the declared fields as sent, `batch_date` and `file_id`."""
        read_schema = contract.read_schema
        landing_fields = (
            field for field in LANDING_FIELDS if field.name not in read_schema.names
        )
        schema = StructType([*read_schema, *landing_fields])
        return self.spark.read.schema(schema).parquet(self.bronze_path(contract))

    def all_bronze(self, contracts: Sequence[Contract] = SHOP_CONTRACTS) -> Datasets:
        """Read the bronze table for each contract."""
        return {contract: self.bronze(contract) for contract in contracts}

    def silver(
        self,
        contract: Contract,
        batch_filter: Column | None = None,
        laid_out: bool = False,
    ) -> DataFrame:
        """Build silver rows from all batches, or from those matching a filter on `batch_date`.

        Rows keep their `batch_date` and use that batch's daily load time as their processing time.
        """
        bronze_df = self.bronze(contract)
        filtered_df = (
            bronze_df if batch_filter is None else bronze_df.filter(batch_filter)
        )
        processed_at = timestamp_at_offset("batch_date", LOAD_DELAY)
        return silver_rows(
            filtered_df, contract, processed_at, ["batch_date"], laid_out
        )

    def all_silver(
        self,
        contracts: Sequence[Contract] = SHOP_CONTRACTS,
        batch_filter: Column | None = None,
    ) -> Datasets:
        """Build the silver rows for each contract."""
        return {contract: self.silver(contract, batch_filter) for contract in contracts}

    def hot_keys(
        self, contracts: Sequence[Contract], columns: Sequence[str]
    ) -> HotKeys:
        """Find the datasets' hot keys, reading bronze to avoid the silver deduplication step."""
        events_df = union_by_name(
            self.bronze(contract).select(*columns, contract.event_id)
            for contract in contracts
        )
        return HotKeys.find(events_df, columns, distinct=True)

    def batches(self, contract: Contract, days: Sequence[date]) -> DataFrame:
        """Read the bronze rows for the given days. The filter is pushed down to the file scan."""
        return self.bronze(contract).filter(col("batch_date").isin(list(days)))

    def ready_days(self, days: Sequence[date]) -> list[date]:
        """Return the subset of `days` marked as complete."""
        markers_df = self.ready_markers().filter(col("batch_date").isin(list(days)))
        return sorted(marker.batch_date for marker in markers_df.collect())

    def ready_markers(self) -> DataFrame:
        """Read the ready markers, one row per complete day."""
        return self._read("ready_markers", READY_MARKER_SCHEMA)

    def manifest(self) -> DataFrame:
        """Read the deduplicated manifest of files that producers reported sending."""
        return self._read("manifest_files", MANIFEST_SCHEMA).distinct()

    def stream_records(self) -> DataFrame:
        """Read the stream records as consumed, including raw payloads and duplicates."""
        return self._read("stream_records", STREAM_RECORD_SCHEMA)

    def stored_orders(self) -> DataFrame:
        """Read the silver orders loaded before the first bronze batch."""
        return self._read("stored_orders", ORDERS.silver_schema)

    def stores(self) -> DataFrame:
        """Read the store dimension."""
        return self._read("stores", STORE_SCHEMA)

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
