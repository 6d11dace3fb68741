"""Table maintenance commands."""

from __future__ import annotations

import json

from tillworks.cli.options import (
    CATALOG_OPTIONS,
    CONTRACT_OPTION,
    TABLE_OPTION,
    WAREHOUSE_OPTION,
    Call,
    command,
    option,
)
from tillworks.functions.times import HOUR
from tillworks.jobs import maintenance
from tillworks.jobs.privacy_repair import repair_pii_values


@command(TABLE_OPTION)
def history(call: Call) -> None:
    """List the versions of a table."""
    for version in call.table.history():
        print(version.number, version.committed_at, version.operation)


@command(
    TABLE_OPTION,
    option("--most-small-files", type=int, default=1, help="allowed per partition"),
)
def compact(call: Call) -> None:
    """Compact a table's small files."""
    print(
        f"now at version {maintenance.compact(call.table, call.most_small_files).number}"
    )


@command(TABLE_OPTION, option("--version", type=int, required=True))
def rollback(call: Call) -> None:
    """Roll back a table to an earlier version."""
    print(f"now at version {maintenance.roll_back(call.table, call.version).number}")


@command(TABLE_OPTION, option("--keep-last", type=int, required=True))
def expire(call: Call) -> None:
    """Expire old table versions and list the files referenced only by those versions."""
    expired_versions = maintenance.expire_versions(call.table, call.keep_last)
    files_df = maintenance.list_stored_files(
        call.table, [*expired_versions, *call.table.history()]
    )
    call.deliver(
        files_df.filter(files_df.last_version < call.table.version().oldest_kept)
    )


@command(
    TABLE_OPTION,
    option("--hours", type=float, default=72, help="the least age of a listed file"),
)
def unused(call: Call) -> None:
    """List files older than --hours that no table version references."""
    call.deliver(maintenance.unused_files(call.table, call.now - call.hours * HOUR))


@command(WAREHOUSE_OPTION, CATALOG_OPTIONS, CONTRACT_OPTION)
def repair_privacy(call: Call) -> int:
    """Hash any plaintext PII values in a silver table."""
    result = repair_pii_values(call.warehouse.silver(call.contract))
    print(json.dumps(vars(result)))
    return int(not result.passed)
