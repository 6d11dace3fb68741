"""A partitioned Parquet table with atomic, versioned commits.

Spark writes every change into a new folder. The change is committed by creating a small numbered
manifest that lists the paths which now make up the table:

    <table>/_data/write_id=<id>/event_date=2025-03-03/part-....parquet
    <table>/_versions/0000000007.json

Files are immutable, so readers always see a consistent snapshot, a failed job leaves the table
unchanged, and earlier versions stay readable until they are expired. A plain Parquet read of the
folder fails rather than mixing versions; other sessions read a table by its catalog name.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import wraps
from typing import Any, ParamSpec, TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tillworks.files import Folder, ManagedFolders
from tillworks.names import require_safe_columns, table_name_parts
from tillworks.operators.frames import balanced, literal_frame
from tillworks.sinks.catalog import publish_version_view

log = logging.getLogger(__name__)

# Spark's folder name for a null or empty partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Column added by `read_with_files`: each row's file path, relative to the data folder.
FILE_COLUMN = "_file"

# Maximum number of attempts for a write that conflicts with concurrent commits.
MAX_WRITE_ATTEMPTS = 8

# The only file in a table's folder that is visible to Spark, which makes plain Parquet reads fail.
FORMAT_NOTICE_FILE = "NOT_PLAIN_PARQUET.txt"
VERSIONED_TABLE_NOTICE = (
    "Several versions lie here. Read the table with tillworks or by its catalog name.\n"
)

# A partition's values as strings, with an empty string for null.
Partition = tuple[str, ...]
Properties = Mapping[str, Any]
# Called after data is staged and before it is committed. It may block, or raise to abort.
PreCommitCheck = Callable[[], object]

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


class UnknownVersionError(LookupError):
    """The requested table version does not exist or has expired."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This write was not committed and can be retried."""


class SchemaMismatchError(ValueError):
    """A DataFrame's columns do not match the target table's schema."""


def retried(change: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Retry `change` on a commit conflict. It must start from the table's latest version."""

    @wraps(change)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        for _ in range(MAX_WRITE_ATTEMPTS - 1):
            try:
                return change(*args, **kwargs)
            except ConcurrentWriteError as conflict:
                log.warning("%s; starting over from there", conflict)
        return change(*args, **kwargs)

    return wrapper


def partition_values_column(partition_by: Sequence[str]) -> Column:
    """Build an array column of each row's partition values, encoded like a `Partition`."""
    values = (coalesce(col(name).cast("string"), lit("")) for name in partition_by)
    return array(*values).cast("array<string>")


def get_distinct_partitions(
    df: DataFrame, partition_by: Sequence[str]
) -> set[Partition]:
    """Return the distinct partitions of `df`, collecting only one row per partition."""
    return {
        tuple(row[0])
        for row in df.select(partition_values_column(partition_by)).distinct().collect()
    }


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _parse_partition_path(path: str) -> Partition:
    values = (
        segment.partition("=")[2] for segment in path.split("/")[1:] if "=" in segment
    )
    return tuple(
        "" if value == NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def _is_file(path: str) -> bool:
    return "=" not in path.rpartition("/")[2]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. A modified copy keeps its base version's `number` until committed.

    `paths` lists whole partition folders, or individual files where only part of a folder is live.
    Versions numbered below `oldest_kept` have been expired.
    """

    schema: StructType
    partition_by: Sequence[str]
    paths: Sequence[str] = ()
    properties: Properties = field(default_factory=dict)
    number: int = -1
    oldest_kept: int = 0
    operation: str = ""
    committed_at: str = ""

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return set(map(_parse_partition_path, self.paths))

    @property
    def folders(self) -> dict[str, Partition]:
        """A mapping from each data folder to its partition."""
        folder_paths = (
            _parent_folder(path) if _is_file(path) else path for path in self.paths
        )
        return {folder: _parse_partition_path(folder) for folder in folder_paths}

    @property
    def writes(self) -> set[str]:
        """The top-level write folders that this version references."""
        return {path.partition("/")[0] for path in self.paths}

    @property
    def published_as(self) -> str | None:
        """The table's name in the catalog, if it has one."""
        return self.properties.get("published_as")

    @property
    def depth(self) -> int:
        """The number of segments in a file path: write folder, partition values and file name."""
        return len(self.partition_by) + 2

    def only(self, partitions: Collection[Partition]) -> TableVersion:
        """Return a copy restricted to `partitions`."""
        return replace(
            self,
            paths=[p for p in self.paths if _parse_partition_path(p) in partitions],
        )

    def without(self, partitions: Collection[Partition]) -> TableVersion:
        """Return a copy that excludes `partitions`."""
        return replace(
            self,
            paths=[p for p in self.paths if _parse_partition_path(p) not in partitions],
        )

    def adding(self, paths: Sequence[str]) -> TableVersion:
        """Return a copy with `paths` appended."""
        return replace(self, paths=[*self.paths, *paths])

    def noting(self, properties: Properties | None) -> TableVersion:
        """Return a copy with `properties` merged into the existing properties."""
        return replace(self, properties={**self.properties, **(properties or {})})

    def file_of_row(self) -> Column:
        """Build the `FILE_COLUMN` expression for a scan of this version."""
        if not self.paths:
            return lit("").alias(FILE_COLUMN)
        encoded = substring_index("_metadata.file_path", "/", -self.depth)
        decoded = url_decode(F.replace(encoded, lit("+"), lit("%2B")))
        return (
            when(encoded.contains("%"), decoded).otherwise(encoded).alias(FILE_COLUMN)
        )

    def require_columns_of(self, df: DataFrame) -> None:
        """Raise `SchemaMismatchError` unless `df` has this version's column names and types."""
        if dict(df.dtypes) != {f.name: f.dataType.simpleString() for f in self.schema}:
            raise SchemaMismatchError(
                f"the table holds {self.schema.simpleString()}, not {df.schema.simpleString()}"
            )


class VersionedTable:
    """A versioned table stored at `path`. `partition_by` applies on creation and full overwrites.

    Once written with a catalog `name`, the table updates that catalog entry on every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] | None = None,
        name: str | None = None,
    ) -> None:
        self.spark = spark
        self.name = name and ".".join(table_name_parts(name))
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.data = ManagedFolders(spark, f"{self.path}/_data")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._latest: TableVersion | None = None

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if the table doesn't exist yet."""
        cached_number = self._latest.number if self._latest else -1
        # Version numbers are contiguous, so an exponential search avoids listing a long history.
        latest_number, step = cached_number, 1
        while step:
            if self._versions.exists(_version_file_name(latest_number + step)):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        if latest_number != cached_number:
            self._latest = self._load(latest_number)
        return self._latest

    def version(self, number: int | None = None) -> TableVersion:
        """Return a retained version by number, defaulting to the latest."""
        latest = self.current()
        if latest is None:
            raise UnknownVersionError(f"there is no table at {self.path}")
        if number is None:
            return latest
        if not latest.oldest_kept <= number <= latest.number:
            raise UnknownVersionError(
                f"{self.path} has versions {latest.oldest_kept} to {latest.number}, not {number}"
            )
        return self._load(number)

    def history(self) -> list[TableVersion]:
        """Return all retained versions, oldest first."""
        latest = self.version()
        return [
            self._load(number)
            for number in range(latest.oldest_kept, latest.number + 1)
        ]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later commits don't affect the result."""
        version = version or self.version()
        if not version.paths:
            return literal_frame(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "basePath", self.data.path
        )
        return reader.parquet(*map(self.data.child, version.paths)).select(
            *version.schema.names
        )

    def read_with_files(self, version: TableVersion) -> DataFrame:
        """Read a version, adding each row's file path as `FILE_COLUMN`."""
        return self.read(version).select("*", version.file_of_row())

    def split_at(
        self, version: TableVersion, df: DataFrame
    ) -> tuple[TableVersion, TableVersion]:
        """Split `version` into the files listed in the `FILE_COLUMN` of `df` and the rest."""
        file_rows = df.select(FILE_COLUMN).distinct().collect() if version.paths else []
        files = {row[0] for row in file_rows}
        split_folders = set(map(_parent_folder, files)).intersection(version.paths)
        remaining = (
            {*version.paths, *self.files_in(split_folders)} - split_folders - files
        )
        return replace(version, paths=sorted(files)), replace(
            version, paths=sorted(remaining)
        )

    def difference(self, version: TableVersion, other: TableVersion) -> TableVersion:
        """Return `version` without the files in `other`. Shared folders need no file listing."""
        other_paths = set(other.paths)
        files = self.files_in(path for path in version.paths if path not in other_paths)
        return replace(
            version,
            paths=[f for f in files if other_paths.isdisjoint((f, _parent_folder(f)))],
        )

    def files_in(self, paths: Iterable[str]) -> list[str]:
        """Expand a version's file and folder paths into individual data files."""
        paths = list(paths)
        folders = [self.data.child(path) for path in paths if not _is_file(path)]
        # Use Spark for the listing because it lists many folders in parallel.
        reader = self.spark.read.option("recursiveFileLookup", True)
        file_uris = reader.load(folders, "binaryFile").inputFiles() if folders else []
        relative_paths = (unquote(uri).rpartition("/_data/")[2] for uri in file_uris)
        return [*filter(_is_file, paths), *sorted(relative_paths)]

    def create_if_absent(self, schema: StructType | str) -> TableVersion:
        """Return the latest version, creating an empty table if none exists."""
        if self.current() is None:
            with suppress(ConcurrentWriteError):
                return self.commit(self.blank(schema), "create")
        return self.version()

    def blank(self, schema: StructType | str) -> TableVersion:
        """Return an empty, uncommitted snapshot to use as the base of the first commit."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return TableVersion(schema.toNullable(), self.partition_by or ())

    def replace(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        laid_out: bool = False,
    ) -> TableVersion:
        """Overwrite the table with `df`, creating the table if needed."""
        base = self.current() or self.blank(df.schema)
        partition_by = (
            base.partition_by if self.partition_by is None else self.partition_by
        )
        truncated = replace(
            base, schema=df.schema.toNullable(), partition_by=partition_by, paths=()
        )
        return self.write(truncated.noting(properties), df, "replace", None, laid_out)

    @retried
    def append(
        self, df: DataFrame, properties: Properties | None = None
    ) -> TableVersion:
        """Append `df`, creating the table if needed."""
        base = self.current() or self.blank(df.schema)
        return self.write(base.noting(properties), df, "append")

    def write(
        self,
        retained: TableVersion,
        df: DataFrame,
        operation: str,
        gate: PreCommitCheck | None = None,
        laid_out: bool = False,
    ) -> TableVersion:
        """Atomically commit `df` together with the `retained` part of the latest version.

        `df` is rebalanced first, unless `laid_out` marks it as already partitioned for writing.
        """
        retained.require_columns_of(df)
        output_df = df if laid_out else balanced(df, retained.partition_by)
        folders = self.stage(output_df, retained.partition_by)
        if gate:
            gate()
        return self.commit(retained.adding(folders), operation)

    def stage(self, df: DataFrame, partition_by: Sequence[str]) -> list[str]:
        """Write `df` to new, uncommitted folders without repartitioning, and return their paths."""
        require_safe_columns(*df.columns)
        write_folder = self.data.new_name("write_id=w")
        df.write.partitionBy(*partition_by).parquet(self.data.child(write_folder))
        return self.data.glob(
            "/".join([write_folder, *(f"{name}=*" for name in partition_by)])
        )

    def commit(self, snapshot: TableVersion, operation: str) -> TableVersion:
        """Commit `snapshot` as the next version, failing if its base is no longer the latest."""
        now = datetime.now(UTC).isoformat()
        name = self.name or (self._latest and self._latest.published_as)
        snapshot = snapshot.noting({"published_as": name} if name else None)
        version = replace(
            snapshot, number=snapshot.number + 1, operation=operation, committed_at=now
        )
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        try:
            self._versions.create_text(
                _version_file_name(version.number), json.dumps(manifest)
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.path} has a version {version.number}"
            ) from None
        log.info("%s: %s made version %d", self.path, operation, version.number)
        self._latest = version
        if version.number == 0:
            Folder(self.spark, self.path).create_text(
                FORMAT_NOTICE_FILE, VERSIONED_TABLE_NOTICE
            )
        if version.published_as:
            self.publish()
        return version

    def publish(self) -> None:
        """Point the table's catalog view, if it has one, at the latest version."""
        published = None
        # Recheck after publishing: another job may have committed and published in the meantime.
        while (latest := self.version()) != published and latest.published_as:
            publish_version_view(self, published := latest, latest.published_as)

    def _load(self, number: int) -> TableVersion:
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        return TableVersion(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
