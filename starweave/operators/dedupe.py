"""Keeping one row per key from snapshot logs.

Snapshot logs hold several stamped copies of each record.  The operators here
reduce them with an aggregate rather than a window: ``max`` over a struct
whose first field is the load stamp is a total order (ties fall back to the
remaining columns), and as an aggregate it is computed partially before the
shuffle, so a key with millions of rows is reduced on the map side instead
of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__picked"


def _pick(df: DataFrame, keys: Sequence[str], stamp: str, agg, nulls_key: Column) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != stamp]
    payload = F.struct(nulls_key.alias("__nulls"), *[F.col(c) for c in (stamp, *rest)])
    picked = df.groupBy(*keys).agg(agg(payload).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in (stamp, *rest)]).select(
        *df.columns
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], stamp: str = "date_integration") -> DataFrame:
    """The row with the greatest stamp for every key; exact repeats count once.

    NULL stamps lose against any stamp; rows tied on the stamp are ordered
    by their remaining columns, so the result never depends on row order.
    """
    return _pick(df, keys, stamp, F.max, F.col(stamp).isNotNull())


def earliest_per_key(df: DataFrame, keys: Sequence[str], stamp: str = "date_integration") -> DataFrame:
    """The row with the smallest stamp for every key (NULL stamps lose)."""
    return _pick(df, keys, stamp, F.min, F.col(stamp).isNull())
