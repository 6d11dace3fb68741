"""Index mapping a table's keys to data files, stored as a Spark table bucketed by key.

An event may be in any date partition, so a merge must search the full history. Joining against
the bucketed index shuffles only the incoming batch and reads none of the table's data files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, substring_index
from pyspark.sql.types import StructType

from tillworks.files import Folder
from tillworks.operators.frames import literal_frame
from tillworks.runtime import get_int_setting, run_concurrently
from tillworks.sinks.catalog import sql_text
from tillworks.sinks.table import FILE_COLUMN, TableVersion, VersionedTable

# Session setting for the bucket count, which sets the parallelism of a merge's key lookup.
KEY_BUCKETS_SETTING = "spark.tillworks.keyBuckets"
KEYS_FOLDER = "_keys"


class KeyIndex:
    """Index of the `keys`, `sequence` and data file of each row in `table`.

    Each table write has its own index partition, built lazily when a merge first needs it. Data
    files are immutable, so the index cannot go stale even if another job modifies the table or
    fails mid-write.
    """

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], sequence: str
    ) -> None:
        self._table = table
        self._spark = table.spark
        self._keys = list(keys)
        self._columns = list(dict.fromkeys([*keys, sequence]))
        self._folder = Folder(table.spark, f"{table.path}/{KEYS_FOLDER}")
        self._buckets = (
            get_int_setting(table.spark, KEY_BUCKETS_SETTING, 0) or self._first_choice()
        )

    def aligned(self, batch_df: DataFrame) -> DataFrame:
        """Select the key and sequence columns, repartitioned to match the index buckets."""
        repartitioned_df = batch_df.select(*self._columns).repartition(
            self._buckets, *self._keys
        )
        return repartitioned_df.hint("shuffle_hash")

    @contextmanager
    def entries(self, version: TableVersion) -> Iterator[DataFrame]:
        """Yield a DataFrame with one entry per row of `version`, valid only within the context."""
        schema = StructType([version.schema[name] for name in self._columns])
        layout = f"{self._buckets}-{zlib.crc32(schema.json().encode()):08x}"
        writes = sorted(version.writes)
        folders = run_concurrently(
            self._spark, lambda write: self._filled(version, write, layout), writes
        )
        partition_clauses = " ".join(
            f"PARTITION (_write = {write_index}) LOCATION {sql_text(folder)}"
            for write_index, folder in enumerate(folders)
        )
        with _temporary_table_name(self._spark) as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}, {FILE_COLUMN} string, _write int) "
                f"USING parquet PARTITIONED BY (_write) LOCATION {sql_text(self._folder.path)} "
                f"CLUSTERED BY ({', '.join(self._keys)}) INTO {self._buckets} BUCKETS"
            )
            self._spark.sql(f"ALTER TABLE {name} ADD {partition_clauses}")
            yield self._still_in(version, self._spark.table(name).drop("_write"))

    def _filled(self, version: TableVersion, write: str, layout: str) -> str:
        """Return the path of the index partition for one write, building it if needed."""
        if success_markers := self._folder.glob(f"{write}/{layout}-*/_FILLED"):
            return self._folder.child(success_markers[0].rpartition("/")[0])
        folder = f"{write}/{layout}-{uuid.uuid4().hex}"
        df = self._table.read_with_files(replace(version, paths=[write]))
        df = df.select(*self._columns, FILE_COLUMN).repartition(
            self._buckets, *self._keys
        )
        with _temporary_table_name(self._spark) as name:
            writer = df.write.bucketBy(self._buckets, *self._keys)
            writer.saveAsTable(name, "parquet", path=self._folder.child(folder))
        self._folder.create_text(f"{folder}/_FILLED", "")
        return self._folder.child(folder)

    def _still_in(self, version: TableVersion, entries_df: DataFrame) -> DataFrame:
        """Drop entries for files replaced by later writes. Only `version.paths` is broadcast."""
        paths_df = literal_frame(
            self._spark, [(path,) for path in version.paths], "_path string"
        )
        candidate_paths = array(
            FILE_COLUMN, substring_index(FILE_COLUMN, "/", version.depth - 1)
        )
        exploded_df = entries_df.withColumn("_path", explode(candidate_paths))
        return exploded_df.join(broadcast(paths_df), "_path", "left_semi").drop("_path")

    def _first_choice(self) -> int:
        """Return the stored bucket count, initialized to the default parallelism on first use."""
        if not self._folder.exists("buckets"):
            with suppress(FileExistsError):
                cores = self._spark.sparkContext.defaultParallelism
                self._folder.create_text("buckets", str(cores))
        return int(self._folder.read_text("buckets"))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Dropping an external table keeps its files.
    """
    name = f"spark_catalog.default.tillworks_keys_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
