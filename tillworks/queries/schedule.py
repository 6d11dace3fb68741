"""Date range of the extracts and fixed run timestamps for the predefined queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

FIRST_BATCH = date(2025, 3, 3)
LAST_BATCH = date(2025, 4, 6)

# The night after the last batch: checks at midnight, loads at 01:15, marts at 02:00.
CHECK_TIME = datetime(2025, 4, 7, 0, 0, tzinfo=UTC)
LOAD_TIME = datetime(2025, 4, 7, 1, 15, tzinfo=UTC)
REFRESH_TIME = datetime(2025, 4, 7, 2, 0, tzinfo=UTC)

# Validation time for that night's backfill.
SIGN_OFF_TIME = datetime(2025, 4, 7, 1, 30, tzinfo=UTC)

# The full build two nights earlier, used as the baseline for incremental refreshes.
BUILT_THROUGH = date(2025, 4, 4)
BUILD_TIME = datetime(2025, 4, 5, 2, 0, tzinfo=UTC)
