"""Run-length encoding of logs that hold a full copy of a table per load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import timestamp_literal


def compact_copies(log: DataFrame, stamp: str = "date_integration") -> DataFrame:
    """One row per stretch of loads in a row that hold the same record, with ``first_load``, ``last_load`` and ``loads``.

    Records are the same if all columns but the stamp are, NULL being equal to
    NULL.  A record that misses a load, or comes back after a change, starts a
    new stretch; repeats within a load count once.
    """
    values = [c for c in log.columns if c != stamp]
    # One row per load.
    loads = log.select(stamp).distinct().withColumn("__number", F.row_number().over(Window.orderBy(stamp)))
    numbered = log.join(loads, stamp).groupBy(*values).agg(
        F.sort_array(F.collect_set(F.struct("__number", F.col(stamp).alias("load")))).alias("__loads")
    )
    # Within a stretch, numbers and places rise together.
    each = numbered.select(*values, F.posexplode("__loads").alias("__place", "__load"))
    return (
        each.groupBy(*values, (F.col("__load.__number") - F.col("__place")).alias("__stretch"))
        .agg(
            F.min("__load.load").alias("first_load"),
            F.max("__load.load").alias("last_load"),
            F.count(F.lit(1)).cast("int").alias("loads"),
        )
        .drop("__stretch")
    )


def restore_copy(stretches: DataFrame, load: dt.datetime, stamp: str = "date_integration") -> DataFrame:
    """The records of one load."""
    at = timestamp_literal(load)
    rows = stretches.where((F.col("first_load") <= at) & (at <= F.col("last_load")))
    return rows.drop("first_load", "last_load", "loads").withColumn(stamp, at)
