"""Quarantine tables that store invalid rows and their errors for producers to fix."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StringType

from tillworks.contracts import Contract, require_compatible
from tillworks.operators.frames import balanced
from tillworks.operators.lookup import Lookup
from tillworks.sinks.table import Properties, TableVersion, VersionedTable, retried

PARTITION_COLUMNS = ("event_date", "load_id")

# Identifies the input file in file-based loads. Null for other loads.
SOURCE_FILE = "source_file"


class Quarantine:
    """A dataset's quarantine table, partitioned by event date and load ID.

    Invalid rows have no reliable key and may contain duplicates. Partitioning them by the load
    that rejected them makes reruns idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, contract: Contract) -> None:
        self.contract = contract
        self.table = VersionedTable(spark, path, PARTITION_COLUMNS)
        self._schema = (
            contract.silver_schema.add("dq_errors", ArrayType(StringType()))
            .add("dq_status", StringType())
            .add("load_id", StringType())
            .add(SOURCE_FILE, StringType())
        )

    @property
    def original_fields(self) -> list[str]:
        """The fields present in every row. Fields added later are null in older rows."""
        return self._base().properties["original_fields"]

    def read(self) -> DataFrame:
        """Return the quarantined rows, or an empty DataFrame if nothing has been rejected."""
        return self.table.read(
            self.table.current() or TableVersion(self._schema, PARTITION_COLUMNS)
        )

    def put(self, load_ids: Collection[str], rejected_df: DataFrame) -> None:
        """Overwrite the partitions of the given loads with `rejected_df`."""
        self.commit(load_ids, self.stage(rejected_df))

    def stage(self, rejected_df: DataFrame) -> list[str]:
        """Write rejected rows to staged folders, which readers cannot see until committed."""
        if SOURCE_FILE not in rejected_df.columns:
            rejected_df = rejected_df.withColumn(SOURCE_FILE, lit(None).cast("string"))
        TableVersion(self._schema, PARTITION_COLUMNS).require_columns_of(rejected_df)
        return self.table.stage(
            balanced(rejected_df, PARTITION_COLUMNS), PARTITION_COLUMNS
        )

    def commit(self, load_ids: Collection[str], folders: Sequence[str]) -> None:
        """Overwrite the partitions of the given loads with the staged `folders`."""
        self._swap(load_ids, folders)

    @retried
    def revise(
        self,
        lookup: Lookup,
        transform: Callable[[DataFrame], DataFrame],
        folders: Sequence[str] = (),
    ) -> None:
        """Rewrite the files containing a `lookup` key with `transform` and add staged `folders`."""
        base = self._base()
        matched_df = lookup.join(self.table.read_with_files(base), "left_semi")
        affected, unaffected = self.table.split_at(base, matched_df)
        if affected.paths:
            folders = [*folders, *self.stage(transform(self.table.read(affected)))]
        if affected.paths or folders:
            self.table.commit(unaffected.adding(folders), "revise")

    @retried
    def _swap(
        self,
        load_ids: Collection[str],
        folders: Sequence[str],
        properties: Properties | None = None,
    ) -> None:
        base = self._base()
        old_partitions = {
            (day, load_id) for day, load_id in base.partitions if load_id in load_ids
        }
        if old_partitions or folders:
            self.table.commit(
                base.without(old_partitions).adding(folders).noting(properties), "put"
            )

    def _base(self) -> TableVersion:
        """Return the latest table version, evolved to this contract."""
        base = self.table.current()
        stored_contract = self.contract
        if base:
            stored_contract = Contract.from_dict(base.properties["contract"])
            require_compatible(stored_contract, self.contract)
        version = (
            replace(base, schema=self._schema)
            if base
            else TableVersion(self._schema, PARTITION_COLUMNS)
        )
        original_fields = version.properties.get(
            "original_fields", stored_contract.published_names
        )
        return version.noting(
            {"contract": self.contract.to_dict(), "original_fields": original_fields}
        )
