"""Silver tables, which hold at most one row per event and store their data contract."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillworks.contracts import Contract, require_compatible
from tillworks.names import table_name_parts
from tillworks.operators.frames import literal_frame
from tillworks.sinks.catalog import FOLDER_PROPERTY, get_table_properties, sql_text
from tillworks.sinks.table import (
    PreCommitCheck,
    Properties,
    TableVersion,
    VersionedTable,
    retried,
)
from tillworks.sinks.writes import merge

CONTRACT_PROPERTY = "tillworks.contract"


class SilverTable:
    """A dataset's path-based silver table, optionally registered in the catalog as `name`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        contract: Contract,
        name: str | None = None,
    ) -> None:
        self.contract = contract
        self.table = VersionedTable(spark, path, contract.partition_by, name)
        self._governed = {"contract": contract.to_dict()}

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist yet."""
        return self.table.read(self.table.current() or self._empty())

    def replace(self, df: DataFrame, laid_out: bool = False) -> TableVersion:
        """Overwrite the table with `df`.

        Set `laid_out` to skip the shuffle when `df` already matches the table's file layout.
        """
        df = df.select(*self.contract.silver_schema.names)
        return self.table.replace(df, self._governed, laid_out)

    def merge(
        self,
        source_df: DataFrame,
        *,
        any_order: bool = False,
        properties: Properties | None = None,
        gate: PreCommitCheck | None = None,
    ) -> TableVersion:
        """Upsert one row per event, never replacing a newer delivery with an older one.

        Sequence ties go to the incoming row. With `any_order`, the contract's full precedence
        breaks ties instead, so the result is independent of the order in which batches are merged.
        """
        self.adopt_contract()
        order_by = self.contract.precedence if any_order else [self.contract.sequence]
        return merge(
            self.table, source_df, [self.contract.event_id], order_by, properties, gate
        )

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the events that changed between two versions, reading only the files that differ.

        `before` and `after` hold the published fields and `event_date`, and are null for inserts
        and deletes respectively. Rows that were only reprocessed are excluded.
        """
        new = self.table.version(until)
        old = replace(self.table.version(since), schema=new.schema)
        join_key = self.contract.event_id
        row_struct = struct(*self.contract.published_names, "event_date")
        before_df, after_df = (
            self.table.read(self.table.difference(version, other)).select(
                join_key, row_struct.alias(side)
            )
            for side, version, other in (("before", old, new), ("after", new, old))
        )
        return before_df.join(after_df, join_key, "full").filter("NOT before <=> after")

    @retried
    def adopt_contract(self) -> TableVersion:
        """Create the table, or atomically evolve its schema and stored contract to this contract.

        Breaking changes are rejected. Adding or widening a field needs no rewrite, since existing
        files are readable with the new schema. Changing the partitioning rewrites the table.
        """
        base = self.table.current()
        if base is None:
            return self.table.commit(self._empty(), "create")
        stored_contract = Contract.from_dict(base.properties["contract"])
        if stored_contract == self.contract and self.table.name in (
            None,
            base.published_as,
        ):
            if self.table.name and not self.table.spark.catalog.tableExists(
                self.table.name
            ):
                self.table.publish()
            return base
        require_compatible(stored_contract, self.contract)
        evolved = replace(base, schema=self.contract.silver_schema).noting(
            self._governed
        )
        if stored_contract.partition_by == self.contract.partition_by:
            return self.table.commit(evolved, "evolve")
        empty_version = replace(
            evolved, partition_by=self.contract.partition_by, paths=()
        )
        return self.table.write(empty_version, self.table.read(evolved), "evolve")

    def _empty(self) -> TableVersion:
        return TableVersion(
            self.contract.silver_schema, self.contract.partition_by, (), self._governed
        )


class CatalogSilverTable:
    """A silver table in a Spark catalog whose table format supports `MERGE INTO`."""

    def __init__(self, spark: SparkSession, name: str, contract: Contract) -> None:
        self.spark = spark
        self.name = name
        self.contract = contract
        self._alias = table_name_parts(name)[-1]

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist yet."""
        if not self.spark.catalog.tableExists(self.name):
            return literal_frame(self.spark, [], self.contract.silver_schema)
        return self.spark.table(self.name).select(*self.contract.silver_schema.names)

    def adopt_contract(self) -> None:
        """Create the table in the catalog's default format, or evolve it to this contract.

        Breaking changes are rejected before the table is altered. The contract property is set
        last, so the next load completes an interrupted migration.
        """
        if not self.spark.catalog.tableExists(self.name):
            self.read().writeTo(self.name).partitionedBy(
                *self.contract.partition_by
            ).create()
        contract_json = json.dumps(self.contract.to_dict())
        stored_json = get_table_properties(self.spark, self.name).get(CONTRACT_PROPERTY)
        if stored_json == contract_json:
            return
        if stored_json:
            require_compatible(
                Contract.from_dict(json.loads(stored_json)), self.contract
            )
        existing_types = dict(self.spark.table(self.name).dtypes)
        alter = f"ALTER TABLE {self.name}"
        for field in self.contract.silver_schema:
            data_type = field.dataType.simpleString()
            if field.name not in existing_types:
                self.spark.sql(f"{alter} ADD COLUMN {field.name} {data_type}")
            elif existing_types[field.name] != data_type:
                self.spark.sql(f"{alter} ALTER COLUMN {field.name} TYPE {data_type}")
        self.spark.sql(
            f"{alter} SET TBLPROPERTIES ('{CONTRACT_PROPERTY}' = {sql_text(contract_json)})"
        )

    def merge(
        self, source_df: DataFrame, *, gate: PreCommitCheck | None = None
    ) -> None:
        """Upsert one row per event with the same semantics as `SilverTable.merge`."""
        self.adopt_contract()
        if gate:
            gate()
        source_alias = f"{self._alias}_arrivals"
        target_id, target_sequence, source_id, source_sequence = (
            col(f"{alias}.{name}")
            for alias in (self._alias, source_alias)
            for name in (self.contract.event_id, self.contract.sequence)
        )
        (
            source_df.alias(source_alias)
            .mergeInto(self.name, target_id == source_id)
            .whenMatched(source_sequence >= target_sequence)
            .updateAll()
            .whenNotMatched()
            .insertAll()
            .merge()
        )


def resolve_silver_table(
    spark: SparkSession, name: str, contract: Contract, folder: str | None = None
) -> SilverTable | CatalogSilverTable:
    """Resolve a catalog `name` to a silver table. A new table is registered on its first load.

    Spark's built-in catalog cannot merge into plain Parquet, so in that case `name` is a view over
    a versioned table. A new one is stored in `folder`, or by default under the session's warehouse
    directory.
    """
    parts = table_name_parts(name)
    if spark.catalog.tableExists(name):
        folder = get_table_properties(spark, name).get(FOLDER_PROPERTY)
    else:
        catalog = parts[0] if len(parts) > 2 else spark.catalog.currentCatalog()
        is_parquet = spark.conf.get("spark.sql.sources.default") == "parquet"
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = folder or "/".join([warehouse_dir, "tillworks", *parts])
        folder = folder if is_parquet and catalog == "spark_catalog" else None
    if folder is None:
        return CatalogSilverTable(spark, name, contract)
    return SilverTable(spark, folder, contract, name)
