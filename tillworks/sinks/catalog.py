"""Persistent catalog views that expose a table's current version to any Spark session."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from tillworks.names import table_name_parts

if TYPE_CHECKING:
    from tillworks.sinks.table import TableVersion, VersionedTable

# View property that stores the path of the underlying table.
FOLDER_PROPERTY = "tillworks.folder"

_DDL_LOCK = threading.RLock()


def sql_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a table or view."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def create_or_alter_view(
    spark: SparkSession,
    name: str,
    query: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a view, or atomically alter an existing one so that it stays available to readers."""
    with _DDL_LOCK:
        _ensure_schema_exists(spark, name)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        pairs = [" = ".join(map(sql_text, pair)) for pair in (properties or {}).items()]
        properties_clause = f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""
        spark.sql(
            f"CREATE VIEW {name} WITH SCHEMA TYPE EVOLUTION {properties_clause} AS {query}"
        )


def publish_version_view(
    table: VersionedTable, version: TableVersion, name: str
) -> None:
    """Publish a single table version as the view `name`.

    Data folders are registered as partitions of an external table, and the view selects those in
    the version. Partition pruning still applies to filters on the table's partition columns.
    """
    spark = table.spark
    layout = " ".join([table.path, version.schema.json(), *version.partition_by])
    external_table = f"{name}__files_{_digest(layout)}"
    partition_clauses = " ".join(
        f"PARTITION ({_partition_spec(version, folder, values)}) "
        f"LOCATION {sql_text(table.data.child(folder))}"
        for folder, values in version.folders.items()
    )
    with _DDL_LOCK:
        _ensure_schema_exists(spark, name)
        if spark.catalog.tableExists(name):
            if get_table_properties(spark, name).get(FOLDER_PROPERTY) != table.path:
                raise ValueError(
                    f"the name {name} is taken by something other than {table.path}"
                )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({version.schema.toDDL()}, _folder string) "
            f"USING parquet PARTITIONED BY ({', '.join([*version.partition_by, '_folder'])}) "
            f"LOCATION {sql_text(table.data.path)}"
        )
        if partition_clauses:
            spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_clauses}"
            )
        query = f"SELECT {', '.join(version.schema.names)} FROM {external_table} WHERE {_version_predicate(version)}"
        create_or_alter_view(spark, name, query, {FOLDER_PROPERTY: table.path})


def _ensure_schema_exists(spark: SparkSession, name: str) -> None:
    if schema := ".".join(table_name_parts(name)[:-1]):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")


def _partition_spec(version: TableVersion, folder: str, values: tuple[str, ...]) -> str:
    pairs = zip(
        [*version.partition_by, "_folder"], [*values, _digest(folder)], strict=True
    )
    return ", ".join(
        f"{name} = {sql_text(value) if value else 'NULL'}" for name, value in pairs
    )


def _version_predicate(version: TableVersion) -> str:
    """Build a SQL predicate matching rows in the version's whole folders and individual files."""

    def build_in_clause(expr: str, values: list[str]) -> str:
        return f"{expr} IN ({', '.join(map(sql_text, values))})" if values else "false"

    folders = version.folders
    file_parts = [path.rpartition("/") for path in version.paths if path not in folders]
    in_folder = build_in_clause("_folder", list(map(_digest, folders)))
    if not file_parts:
        return in_folder
    in_partial_folder = build_in_clause(
        "_folder", sorted({_digest(folder) for folder, _, _ in file_parts})
    )
    file_keys = [_digest(folder) + file for folder, _, file in file_parts]
    return f"{in_folder} AND (NOT {in_partial_folder} OR {build_in_clause('_folder || _metadata.file_name', file_keys)})"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
