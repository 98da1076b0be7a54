"""Type-2 slowly changing dimension merge.

The next state of a type-2 dimension is computed from the current state and
an incoming snapshot in one plan and written once, so closing old versions
and opening new ones can never be seen half done.  Only the tracked columns
make a version: a snapshot row whose tracked values equal the active
version's (NULL equal to NULL) changes nothing, even when other attributes
differ.  Members absent from the snapshot stay active.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.settled import settled
from .keys import assign_dense_keys, max_key

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"
OLD_SUFFIX = "_dwh"


@dataclass
class Scd2Columns:
    natural_key: str
    surrogate_key: str
    tracked: Sequence[str]
    start: str = "start_date"
    end: str = "end_date"
    active: str = "is_active"


def differs(tracked: Sequence[str], suffix: str = OLD_SUFFIX) -> Column:
    """True when any tracked value differs from its old value, NULL-safely."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"{c}{suffix}"))
    return cond


def compare_to_active(snapshot: DataFrame, state: DataFrame, cols: Scd2Columns, extra_old: Sequence[str] = ()) -> DataFrame:
    """Each snapshot row beside its active version's values (suffixed), with a status."""
    old_cols = [cols.surrogate_key, *cols.tracked, *extra_old]
    active = state.where(F.col(cols.active) == 1).select(
        F.col(cols.natural_key), *[F.col(c).alias(f"{c}{OLD_SUFFIX}") for c in old_cols]
    )
    joined = snapshot.join(active, cols.natural_key, "left")
    status = (
        F.when(F.col(f"{cols.surrogate_key}{OLD_SUFFIX}").isNull(), F.lit(NEW))
        .when(differs(cols.tracked), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.withColumn("status", status)


def expire(state: DataFrame, closing_keys: DataFrame, cols: Scd2Columns, run_date: dt.date) -> DataFrame:
    """Close the versions whose surrogate key is in ``closing_keys``."""
    flag = "__closing"
    marks = closing_keys.select(F.col(cols.surrogate_key)).distinct().withColumn(flag, F.lit(True))
    marked = state.join(marks, cols.surrogate_key, "left")
    closing = F.coalesce(F.col(flag), F.lit(False))
    return marked.select(
        *[
            F.when(closing, F.lit(0)).otherwise(F.col(c)).alias(c)
            if c == cols.active
            else F.when(closing, F.lit(run_date)).otherwise(F.col(c)).alias(c)
            if c == cols.end
            else F.col(c)
            for c in state.columns
        ]
    )


def open_versions(
    rows: DataFrame,
    columns: Sequence[str],
    cols: Scd2Columns,
    run_date: dt.date,
    open_end: dt.date,
    start_key: int,
) -> DataFrame:
    """Open versions for ``rows`` (with a status), keyed new first, then changed, by natural key."""
    ranked = rows.withColumn("__changed", F.when(F.col("status") == NEW, 0).otherwise(1))
    keyed = assign_dense_keys(ranked, ["__changed", cols.natural_key], cols.surrogate_key, start_key)
    values = {
        cols.start: F.lit(run_date),
        cols.end: F.lit(open_end),
        cols.active: F.lit(1),
    }
    return keyed.select(*[values[c].alias(c) if c in values else F.col(c) for c in columns])


@dataclass
class Scd2Result:
    state: DataFrame
    inserted: DataFrame
    closed_keys: DataFrame
    compared: DataFrame


def merge(
    state: DataFrame,
    snapshot: DataFrame,
    cols: Scd2Columns,
    run_date: dt.date,
    open_end: dt.date = dt.date(2099, 12, 31),
    start_key: int | None = None,
) -> Scd2Result:
    """Next dimension state after applying ``snapshot`` on ``run_date``.

    ``snapshot`` holds one row per natural key with every dimension column
    except the surrogate key and the validity columns.  With an empty state
    every row opens a version, numbered from 1 by natural key.  ``start_key``
    is the state's current maximum key when the caller already knows it.
    """
    compared = settled(compare_to_active(snapshot, state, cols))
    changed = compared.where(F.col("status") == CHANGED).select(
        F.col(f"{cols.surrogate_key}{OLD_SUFFIX}").alias(cols.surrogate_key)
    )
    expired = expire(state, changed, cols, run_date)
    incoming = compared.where(F.col("status").isin(NEW, CHANGED))
    start = max_key(state, cols.surrogate_key) if start_key is None else start_key
    inserted = open_versions(incoming, state.columns, cols, run_date, open_end, start)
    return Scd2Result(
        state=expired.unionByName(inserted),
        inserted=inserted,
        closed_keys=changed,
        compared=compared,
    )
