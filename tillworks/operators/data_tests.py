"""Not-null and grain (uniqueness) tests for published models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillworks.functions.totals import total

RESULT_SCHEMA = (
    "model string, test_name string, model_rows bigint, failures bigint, passed boolean"
)


@dataclass(frozen=True)
class ModelTests:
    """Data tests for a model: `grain` is unique and the `not_null` columns contain no nulls."""

    model: str
    grain: tuple[str, ...]
    not_null: tuple[str, ...]

    def repeated_keys(self, df: DataFrame) -> DataFrame:
        """Return the duplicate keys that fail the grain test, with their `row_count`."""
        return (
            df.groupBy(*self.grain)
            .agg(count("*").alias("row_count"))
            .filter("row_count > 1")
        )

    def run(self, df: DataFrame) -> DataFrame:
        """Run all tests in one scan of `df` and return a row per test with its failure count."""
        null_tests = {
            f"not_null_{name}": count_if(isnull(name)) for name in self.not_null
        }
        per_key_df = df.groupBy(*self.grain).agg(
            count("*").alias("row_count"),
            *(failures.alias(test_name) for test_name, failures in null_tests.items()),
        )
        grain_test_name = f"unique_{self.grain[0]}" if len(self.grain) == 1 else "grain"
        totals_df = per_key_df.agg(
            total("row_count").alias("model_rows"),
            count_if(col("row_count") > 1).alias(grain_test_name),
            *(total(test_name).alias(test_name) for test_name in null_tests),
        )
        return totals_df.unpivot("model_rows", None, "test_name", "failures").select(
            lit(self.model).alias("model"),
            "test_name",
            "model_rows",
            "failures",
            (col("failures") == 0).alias("passed"),
        )
