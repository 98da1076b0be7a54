"""Data-quality operators: volumes, repeats, changes between loads, late data.

Each report is built from grouped aggregates, so it is computed partially
on every partition before any shuffle; no table rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def load_row_counts(spark: SparkSession, name: str, rows: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Rows, distinct rows and distinct keys per load stamp of one table.

    A table with no rows gives one row with a NULL stamp and zeros.
    """
    distinct_rows = rows.distinct()
    per_stamp = distinct_rows.groupBy(stamp).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
    )
    totals = rows.groupBy(stamp).agg(F.count(F.lit(1)).alias("rows"))
    counted = totals.join(per_stamp, totals[stamp].eqNullSafe(per_stamp[stamp]), "inner").select(
        F.lit(name).alias("table_name"),
        totals[stamp].alias("date_integration"),
        "rows",
        "distinct_rows",
        "distinct_keys",
    )
    if rows.isEmpty():
        return spark.createDataFrame(
            [(name, None, 0, 0, 0)],
            "table_name string, date_integration timestamp_ntz, rows bigint, distinct_rows bigint, distinct_keys bigint",
        )
    return counted


def duplicate_summary(spark: SparkSession, name: str, rows: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Rows, exact repeats, keys loaded at several stamps and (key, stamp) pairs with conflicting rows.

    Each measure is a grouped count; the four partial results are stacked
    and summed per table, so no join is needed to put them side by side.
    """
    keys = [k for k in keys if k != stamp]
    measures = ("rows", "distinct_rows", "keys_repeated", "conflicting")

    def part(df: DataFrame, measure: str, value) -> DataFrame:
        return df.agg(value.alias(measure)).select(
            F.lit(name).alias("table_name"),
            *[(F.col(measure) if m == measure else F.lit(0)).cast("bigint").alias(m) for m in measures],
        )

    distinct_rows = rows.distinct()
    per_key_stamp = distinct_rows.groupBy(*keys, stamp).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_key_stamp.groupBy(*keys).agg(F.count(F.lit(1)).alias("stamps"))
    stacked = (
        part(rows, "rows", F.count(F.lit(1)))
        .unionByName(part(distinct_rows, "distinct_rows", F.count(F.lit(1))))
        .unionByName(part(per_key, "keys_repeated", F.count_if(F.col("stamps") >= 2)))
        .unionByName(part(per_key_stamp, "conflicting", F.count_if(F.col("n") >= 2)))
    )
    totals = stacked.groupBy("table_name").agg(*[F.sum(m).alias(m) for m in measures])
    return totals.select(
        "table_name",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.col("keys_repeated").cast("bigint").alias("keys_repeated"),
        F.col("conflicting").cast("bigint").alias("conflicting"),
    )


def change_summary(
    spark: SparkSession, name: str, rows: DataFrame, keys: Sequence[str], stamp: str, full_copies: bool
) -> DataFrame:
    """Per stamp: keys new, changed, the same as at their previous row, and gone.

    ``full_copies`` says every load holds every present record, so a key
    present at the table's previous stamp and missing now is gone.  Each
    key's rows are few (one per load), so the window per key stays small.
    """
    values = [c for c in rows.columns if c not in keys and c != stamp]
    rows = rows.distinct()
    by_key = Window.partitionBy(*keys).orderBy(stamp)
    payload = F.struct(*[F.col(c) for c in values])
    marked = rows.select(
        *keys,
        stamp,
        F.lag(payload).over(by_key).alias("__prev"),
        F.lag(stamp).over(by_key).alias("__prev_stamp"),
        F.lead(stamp).over(by_key).alias("__next_stamp"),
        payload.alias("__now"),
    )
    counts = marked.groupBy(stamp).agg(
        F.count_if(F.col("__prev_stamp").isNull()).alias("new"),
        F.count_if(F.col("__prev_stamp").isNotNull() & ~F.col("__prev").eqNullSafe(F.col("__now"))).alias("changed"),
        F.count_if(F.col("__prev_stamp").isNotNull() & F.col("__prev").eqNullSafe(F.col("__now"))).alias("same"),
    )
    stamps = rows.select(stamp).distinct()
    following = stamps.select(
        F.col(stamp).alias("__from"), F.lead(stamp).over(Window.orderBy(stamp)).alias("__to")
    )
    if full_copies:
        leaving = marked.join(following, marked[stamp] == following["__from"], "inner").where(
            F.col("__to").isNotNull() & (F.col("__next_stamp").isNull() | (F.col("__next_stamp") != F.col("__to")))
        )
        gone = leaving.groupBy(F.col("__to").alias(stamp)).agg(F.count(F.lit(1)).alias("gone"))
    else:
        gone = stamps.select(stamp, F.lit(0).cast("bigint").alias("gone"))
    out = stamps.join(counts, stamp, "left").join(gone, stamp, "left")
    return out.select(
        F.lit(name).alias("table_name"),
        F.col(stamp).alias("date_integration"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new", "changed", "same", "gone")],
    )


def _stamp_list(stamps: Sequence) -> Column:
    return F.array(*[F.lit(s.isoformat(sep=" ")).cast("timestamp_ntz") for s in stamps]).cast("array<timestamp_ntz>")


def stamp_number(stamps: Sequence, value: Column) -> Column:
    """Position (1..k) of a stamp among the ascending load stamps."""
    return F.nullif(F.array_position(_stamp_list(stamps), value), F.lit(0)).cast("int")


def first_stamp_after(stamps: Sequence, ts: Column) -> Column:
    """Position of the first load stamp strictly after ``ts`` (the last position if none)."""
    earlier = F.size(F.filter(_stamp_list(stamps), lambda s: s <= ts))
    return F.least(earlier + 1, F.lit(len(stamps)))
