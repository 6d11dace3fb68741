"""Table locations and catalog names for a deployment."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillworks.contracts import Contract, Datasets
from tillworks.names import table_name_parts
from tillworks.runtime import new_scratch_path, run_concurrently
from tillworks.sinks.catalog import sql_text
from tillworks.sinks.quarantine import Quarantine
from tillworks.sinks.silver import CatalogSilverTable, SilverTable, resolve_silver_table
from tillworks.sinks.table import VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root folder; the table `silver.orders` is in `<root>/silver/orders`.

    `catalog`, `staging` and `analytics` name the catalog schemas in which other sessions find the
    silver tables, the staging views and the marts. If `catalog` has a table format that merges,
    the silver tables are that format's, and so is their history.
    """

    spark: SparkSession
    root: str
    catalog: str | None = None
    staging: str | None = None
    analytics: str | None = None

    def __post_init__(self) -> None:
        for schema in filter(None, (self.catalog, self.staging, self.analytics)):
            table_name_parts(schema)
        if self.staging and not self.catalog:
            raise ValueError(
                "lasting staging views need silver tables with catalog names"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, label))

    def with_own_schemas(self) -> Warehouse:
        """Create three uniquely prefixed schemas and return a copy that publishes to them."""
        prefix = f"tillworks_{uuid.uuid4().hex}"
        schemas = [f"{prefix}_{name}" for name in ("silver", "staging", "analytics")]
        for schema in schemas:
            self.spark.sql(
                f"CREATE SCHEMA {schema} LOCATION {sql_text(self.path(schema))}"
            )
        return Warehouse(self.spark, self.root, *schemas)

    def path(self, name: str) -> str:
        """Resolve a dotted name to its folder, rejecting unsafe names."""
        return "/".join([str(self.root).rstrip("/"), *table_name_parts(name)])

    def table(
        self, name: str, partition_by: Sequence[str] | None = None
    ) -> VersionedTable:
        """Return the versioned table with the given dotted name."""
        return VersionedTable(self.spark, self.path(name), partition_by)

    def silver(self, contract: Contract) -> SilverTable:
        """Return the versioned silver table for a contract's dataset and version."""
        silver = self.silver_target(contract)
        if not isinstance(silver, SilverTable):
            raise ValueError(
                f"this job needs a versioned folder, which {silver.name} is not"
            )
        return silver

    def silver_target(self, contract: Contract) -> SilverTable | CatalogSilverTable:
        """Return a dataset's merge target, either a versioned or a catalog-managed table."""
        folder = self.path(f"silver.{contract.table_name}")
        if not self.catalog:
            return SilverTable(self.spark, folder, contract)
        return resolve_silver_table(
            self.spark, f"{self.catalog}.{contract.table_name}", contract, folder
        )

    def mart(self, name: str, partition_by: Sequence[str]) -> VersionedTable:
        """Return the table for a mart."""
        published_as = self.analytics and f"{self.analytics}.{name}"
        return VersionedTable(
            self.spark, self.path(f"marts.{name}"), partition_by, published_as
        )

    def read_silver(self, contracts: Sequence[Contract]) -> Datasets:
        """Read the current rows of each contract's silver table."""
        dfs = run_concurrently(
            self.spark, lambda contract: self.silver_target(contract).read(), contracts
        )
        return dict(zip(contracts, dfs, strict=True))

    def quarantine_path(self, contract: Contract) -> str:
        """Return the quarantine folder for a contract's dataset and version."""
        return f"{self.path('quarantine')}/dataset={contract.table_name}"

    def quarantine(self, contract: Contract) -> Quarantine:
        """Return the quarantine for a contract's dataset and version."""
        return Quarantine(self.spark, self.quarantine_path(contract), contract)
