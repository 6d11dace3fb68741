"""Read a dataset's raw files using its contract's schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis

from tillworks.contracts import Contract
from tillworks.operators.parity import compute_fingerprint
from tillworks.operators.payloads import parse_payloads

RAW_FORMATS = ("json", "parquet")


def read_raw(
    spark: SparkSession,
    contract: Contract,
    paths: Sequence[str],
    file_format: str = "json",
    *,
    strict: bool = False,
    base_path: str | None = None,
    folder_columns: Sequence[str] = (),
    file_column: str | None = None,
) -> DataFrame:
    """Read the contract's declared fields from JSON Lines or Parquet files.

    Every JSON line yields exactly one row, even if malformed or blank, so all lines are accounted
    for; see `parse_payloads`, which also documents `strict`. `folder_columns` are the `name=value`
    partition columns below `base_path`. `file_column` adds a column identifying the source file.
    """
    if file_format not in RAW_FORMATS:
        raise ValueError(f"raw input is one of {RAW_FORMATS}, not {file_format!r}")
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    lineage_columns = {file_column: _file_identity()} if file_column else {}
    if file_format == "parquet":
        df = (
            reader.schema(contract.read_schema)
            .parquet(*paths)
            .withColumns(lineage_columns)
        )
        return df.select(*contract.read_schema.names, *folder_columns, *lineage_columns)
    lines_df = (
        reader.text(list(paths))
        .withColumns(lineage_columns)
        .withColumnRenamed("value", "payload")
    )
    return parse_payloads(
        lines_df, contract, [*folder_columns, *lineage_columns], strict
    )


def _file_identity() -> Column:
    """Identify a file by path, size and modification time, so an overwritten file counts as new."""
    modified_at = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_at)


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the file listing under `path` to detect changes without reading file contents."""
    listing_df = spark.read.load(path, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    return f"{int(compute_fingerprint(listing_df).first().checksum) % 2**64:016x}"
