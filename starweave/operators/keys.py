"""Surrogate keys: assignment, lookup and deltas.

Dense keys (1, 2, 3, ... in a given order) are what an identity column
gives.  A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id()`` alone depends on how the data happens to
be partitioned.  Instead the rows are range-partitioned on the order
columns (Spark samples the key distribution, so partitions stay balanced
however the ids cluster), sorted within each partition and written down
with each row's partition and position.  The small table of partition
counts then gives every partition its offset.  Because the order is total,
the keys depend only on it, never on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.settled import settled

# The position of a row inside its partition is the low 33 bits of
# monotonically_increasing_id (the partition index sits above them).
_POSITION_BITS = 33


def assign_dense_keys(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    start: int = 0,
    partitions: int | None = None,
    among: Column | None = None,
) -> DataFrame:
    """Add ``key`` = start + 1 .. start + n following ascending ``order``.

    ``order`` must identify rows uniquely (NULLs sort first).  Without
    ``partitions`` Spark sizes the ranges by their bytes.  With ``among`` only
    the rows for which it is true are numbered; the others are kept and get a
    NULL key, so a load can count them without computing its rows twice.
    """
    pid, pos, offset, left_out = "__part", "__pos", "__offset", "__left_out"
    ascending = [F.col(c).asc_nulls_first() for c in order]
    flagged = df.withColumn(left_out, F.lit(False) if among is None else ~F.coalesce(among, F.lit(False)))
    ranged = settled(
        flagged.repartitionByRange(*([partitions] if partitions else []), *ascending)
        .sortWithinPartitions(left_out, *ascending)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(pos, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    counts = ranged.groupBy(pid).agg(F.count_if(~F.col(left_out)).alias("__n"))
    running = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(offset))
    number = (F.lit(start) + F.col(offset) + F.col(pos) + F.lit(1)).cast("bigint")
    numbered = ranged.join(F.broadcast(offsets), pid, "inner").withColumn(key, F.when(~F.col(left_out), number))
    return numbered.drop(pid, pos, offset, left_out)


def max_key(df: DataFrame, key: str) -> int:
    """Current maximum of a key column, 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def highest_key_per_natural_key(dim: DataFrame, natural_key: str, key: str) -> DataFrame:
    """One (natural key, highest surrogate key) row per member of a dimension.

    The rows are computed first: Spark divides a frequent key's rows among
    tasks only where a join reads both sides as they were shuffled, not where
    it still has to aggregate one of them.
    """
    return settled(dim.groupBy(natural_key).agg(F.max(key).alias(key)))
