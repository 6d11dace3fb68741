"""Shared CLI options and helpers that resolve parsed arguments to runtime objects."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillworks.contracts import Contract, Datasets, Registry, read_contract
from tillworks.contracts.shop import SHOP_CONTRACTS
from tillworks.functions.times import date_range
from tillworks.jobs.load import by_day
from tillworks.runtime import cached
from tillworks.session import build_session, local_settings
from tillworks.sinks.table import VersionedTable
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.bronze import BronzeFolders
from tillworks.sources.raw import RAW_FORMATS
from tillworks.streaming.landing import LandedBronzeSource

# Maximum number of result rows to print. Use --output for the full result.
MAX_PRINTED_ROWS = 200

# The --format value for bronze data written by the landing stream.
LANDED_FORMAT = "records"

Option = Callable[[argparse.ArgumentParser], object]


def option(name: str, **kwargs: Any) -> Option:
    """Define a command argument, passing `kwargs` to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, **kwargs)


def option_group(*options: Option) -> Option:
    """Group options that are always added to a command together."""
    return lambda parser: [add_option(parser) for add_option in options]


def mutually_exclusive(*options: Option) -> Option:
    """Group options so that exactly one of them must be provided."""
    return lambda parser: option_group(*options)(
        parser.add_mutually_exclusive_group(required=True)
    )


WAREHOUSE_OPTION = option(
    "--warehouse", dest="root", required=True, help="root folder of the tables"
)
CATALOG_OPTIONS = option_group(
    option("--catalog", help="the catalog schema of the silver tables"),
    option(
        "--staging", help="the catalog schema in which to publish the staging views"
    ),
    option("--analytics", help="the catalog schema in which to publish the marts"),
)
BRONZE_OPTION = option(
    "--bronze", dest="lake", required=True, help="folder of bronze/ and manifests/"
)
BRONZE_FORMAT_OPTION = option(
    "--format", choices=[*RAW_FORMATS, LANDED_FORMAT], default="json"
)
CONTRACT_OPTION = option(
    "--contract", dest="source", required=True, help="a file, or a dataset's name"
)
REGISTRY_OPTIONS = option_group(
    option(
        "--contracts",
        dest="registry",
        help="a folder that adds to or updates the core ones",
    ),
    option(
        "--dataset",
        dest="datasets",
        action="append",
        help="only this one; may be repeated",
    ),
)
TABLE_OPTION = option("table_path", help="the table's folder")
DAY, FIRST, LAST = (
    option(name, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD")
    for name in ("--day", "--first", "--last")
)


class Call(argparse.Namespace):
    """The parsed arguments of one command. Spark is started only if the command needs it."""

    catalog: str | None = None
    staging: str | None = None
    analytics: str | None = None

    @cached_property
    def spark(self) -> SparkSession:
        """The active SparkSession, or a new one if none is active."""
        app_name = f"tillworks {self.command}"
        settings = local_settings(self.local) if self.local else None
        return SparkSession.getActiveSession() or build_session(app_name, settings)

    @cached_property
    def now(self) -> datetime:
        """The run timestamp in UTC."""
        return datetime.now(UTC)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse configured by `--warehouse` and the catalog options."""
        return Warehouse(
            self.spark, self.root, self.catalog, self.staging, self.analytics
        )

    @cached_property
    def table(self) -> VersionedTable:
        """The versioned table at `table_path`."""
        return VersionedTable(self.spark, self.table_path)

    @cached_property
    def bronze(self) -> BronzeFolders:
        """The bronze source configured by `--bronze` and `--format`."""
        if self.format == LANDED_FORMAT:
            return LandedBronzeSource(self.spark, self.lake)
        return BronzeFolders(self.spark, self.lake, self.format)

    @cached_property
    def contract(self) -> Contract:
        """The contract specified by `--contract`, as a file path or dataset name."""
        if "." in self.source:
            return read_contract(self.spark, self.source)
        return Registry(SHOP_CONTRACTS).latest(self.source)

    @cached_property
    def contracts(self) -> Sequence[Contract]:
        """The latest contract for each selected dataset; `--contracts` overrides built-in ones."""
        custom_contracts = Registry.from_folder(self.registry) if self.registry else ()
        registry = Registry(
            {c.key: c for c in (*SHOP_CONTRACTS, *custom_contracts)}.values()
        )
        datasets = self.datasets or [c.dataset for c in registry]
        return [registry.latest(dataset) for dataset in dict.fromkeys(datasets)]

    @cached_property
    def silver(self) -> Datasets:
        """The silver DataFrames for `contracts`."""
        return self.warehouse.read_silver(self.contracts)

    def ready_batches(self, contract: Contract) -> DataFrame:
        """Read the days marked ready from `--first` through `--last`, as one load per day."""
        days = self.bronze.ready_days(date_range(self.first, self.last))
        return by_day(self.bronze.batches(contract, days))

    def deliver(self, result_df: DataFrame) -> None:
        """Write `result_df` to `--output`, or print its first rows and total row count."""
        if self.output:
            result_df.write.parquet(self.output)
            return
        with cached(result_df):
            result_df.show(MAX_PRINTED_ROWS, truncate=False)
            print(f"{result_df.count()} rows in all")

    def conclude(self, result_df: DataFrame, failure_condition: str) -> int:
        """Output check results, failures first. Return 1 if any row matches `failure_condition`."""
        with cached(result_df):
            failure_count = result_df.filter(failure_condition).count()
            self.deliver(result_df.orderBy(expr(failure_condition).desc()))
        print(f"{failure_count} failing rows")
        return int(failure_count > 0)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand, defined by a handler function and its options."""

    run: Callable[[Call], int | None]
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand name, derived from the handler's name."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The help text, taken from the handler's docstring."""
        return self.run.__doc__


def command(*options: Option) -> Callable[[Callable[[Call], int | None]], Command]:
    """Return a decorator that turns a function into a command with the given options."""
    return lambda handler: Command(handler, options)
