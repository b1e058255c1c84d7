"""Joins against a key list whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest key list broadcast to every task; beyond it both sides are shuffled.
BROADCAST_KEY_ROWS = 2_000_000


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: list[Column] | list[str] | str, how: str = "left_semi",
                   max_broadcast_rows: int = BROADCAST_KEY_ROWS, key_rows: int | None = None) -> DataFrame:
    """Semi or anti join of ``rows`` with ``keys``, broadcasting ``keys`` only
    when a count (or the given ``key_rows``) shows at most ``max_broadcast_rows`` rows."""
    small = (keys.count() if key_rows is None else key_rows) <= max_broadcast_rows
    return rows.join(F.broadcast(keys) if small else keys, on, how)
