"""Size-aware lookup joins: a broadcast join if the lookup fits, otherwise a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, count, octet_length

from tillworks.functions.totals import total
from tillworks.operators.skew import HotKeys, salted_join
from tillworks.runtime import checkpoint_frame, get_int_setting

# Session config key for the broadcast threshold.
BROADCAST_BYTES_SETTING = "spark.tillworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2

# Per-row and per-value overhead in a broadcast hash table, excluding the data itself.
BYTES_PER_ROW = 40
BYTES_PER_VALUE = 8


class Lookup:
    """A lookup table joined on `keys`. Its size is estimated once to choose the join strategy.

    The DataFrame is read several times, so it must be cached or stored; `computed` ensures this.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.rows = df
        self.keys = list(keys)
        spark = df.sparkSession
        max_bytes = get_int_setting(
            spark, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
        )
        ((self.count, size_bytes),) = df.agg(
            count("*"), total(_estimate_row_bytes(df))
        ).collect()
        self.is_small = size_bytes <= max_bytes

    @classmethod
    def computed(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint `df` to the shared directory and build a lookup from the result."""
        return cls(checkpoint_frame(df), keys)

    @property
    def side(self) -> DataFrame:
        """The lookup side of a join, with a broadcast hint if it is within the threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` with a broadcast semi join; return it as is if the lookup is too large."""
        if not self.is_small:
            return df
        return df.join(self.side, self.keys, "left_semi").select(*df.columns)

    def join(self, df: DataFrame, how: str, matches: str | None = None) -> DataFrame:
        """Join `df` to the lookup (inner, left, semi or anti). Lookup keys must be unique.

        `df` may contain duplicate keys. If a lookup column holds each key's row count in `df`,
        pass its name as `matches` to avoid scanning `df` for hot keys.
        """
        if self.is_small:
            return df.join(self.side, self.keys, how)
        hot = HotKeys.weigh(self.rows, self.keys, col(matches)) if matches else None
        return salted_join(df, self.rows, self.keys, how, hot)


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return octet_length(row_text) + BYTES_PER_ROW + BYTES_PER_VALUE * len(df.columns)
