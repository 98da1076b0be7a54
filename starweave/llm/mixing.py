"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents, shuffled, as often as needed.  A copy of a
document finishes at the virtual time at which its source has sent that many
words, divided by the source's target: all sources advance at the pace of
their targets.  The copies are taken in the order of their finish until the
total budget is spent, so each source gets its share to within about a
document, and the choice depends on nothing but the rows.

No task orders a whole source: documents are spread over slots of a few
thousand by a hash, the slots' sums give each its offset, and only documents
within a slot are sorted.

A NULL text has no words, and neither it nor an empty one is ever counted
against a budget.  NULL is a source of its own, the last.  Repeated rows are
documents of their own that stand next to each other in the queue, so the
budget may end between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.text import word_count

_SLOT_ROWS = 4096  # documents that one task sorts together, on average


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """(number, source, source_size, target) from (source, source_size): shares of the total size by weight.

    Sources in ascending order, NULL last, take the weights in turn.  No
    target is above ``most_repeats`` times its source's size; what that
    leaves over goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_repeats
    ranked = numbered.withColumns({"__weight": weight, "__limit": limit})
    # By rising limit per weight, the sources before some point are at their
    # limit and the others share the rest at one level; the point is the first
    # whose own limit is above the level.
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    order = Window.orderBy(F.col("__limit") / F.col("__weight"), "number")
    earlier, later = order.rowsBetween(start, -1), order.rowsBetween(0, end)
    everything = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    left = everything - F.coalesce(F.sum("__limit").over(earlier), F.lit(0))
    ranked = ranked.withColumn("__level", left / F.sum("__weight").over(later))
    fits = F.when(F.col("__level") * F.col("__weight") <= F.col("__limit"), F.struct("__limit", "__level"))
    first = F.first(fits, ignorenulls=True).over(order.rowsBetween(start, end))
    target = F.least(F.col("__limit").cast("double"), F.col("__weight") * first["__level"])
    return ranked.withColumn("target", target).select("number", "source", "source_size", "target")


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """(doc_id, source, text_hash, size, source_size, target, copies, taken), one row per document.

    ``copies`` says how often the mix takes the document; ``taken`` is that times its size.
    """
    keys = ["doc_id", "source", "text_hash", "size"]
    # Rows that repeat each other are sorted as one.
    items = (
        documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count("text").alias("size"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumns({"words": F.col("size") * F.col("rows"), "shuffled": F.xxhash64("doc_id", "text_hash")})
        .checkpoint()
    )
    bits = max(0, math.ceil(math.log2(max(1, items.agg(F.sum("rows")).first()[0] or 0) / _SLOT_ROWS)))
    targets = source_targets(items.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    targets = targets.checkpoint()
    slot = F.shiftrightunsigned("shuffled", 64 - bits) if bits else F.lit(0).cast("bigint")
    queued = (
        items.withColumn("slot", slot)
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
    )
    earlier = Window.partitionBy("number").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = queued.groupBy("number", "slot").agg(F.sum("words").alias("n"))
    slots = slots.select("number", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "slot").orderBy("shuffled", *keys).rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        queued.join(slots, ["number", "slot"])
        .withColumn("sent", F.col("before") + F.sum("words").over(within))
        .checkpoint()
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .withColumn("sent", F.col("sent") - (F.col("rows") - F.col("row")) * F.col("size"))
    )

    def finish(copy: Column | int) -> Column:
        return ((copy - F.lit(1)) * F.col("source_size") + F.col("sent")) / F.nullif("target", F.lit(0.0))

    cut = _budget_end(queued, finish, most_repeats, 1 << bits)
    taken = F.lit(0)
    for copy in range(1, most_repeats + 1):
        on_time = F.lit(True) if cut is None else F.struct(finish(F.lit(copy)), "shuffled") <= F.struct(*map(F.lit, cut))
        taken += F.when((F.col("size") > 0) & on_time, 1).otherwise(0)
    taken = queued.select(*keys, "source_size", "target", taken.alias("copies"))
    return taken.withColumn("taken", F.col("copies") * F.col("size"))


def _budget_end(queued: DataFrame, finish, most_repeats: int, slots: int) -> tuple[float, int] | None:
    """Finish time and shuffled place of the last copy within the budget, None if all are within it."""
    copies = (
        queued.where("size > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(most_repeats))))
        .select(finish(F.col("copy")).alias("finish"), "shuffled", "size")
        .withColumn("slot", F.floor(F.col("finish") * slots))
    )
    budget = queued.select("number", "target").distinct().agg(F.sum("target")).first()[0] or 0.0
    # Copies finish at an even pace, so every slot of time holds a few thousand.
    so_far = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    sums = copies.groupBy("slot").agg(F.sum("size").alias("n")).withColumn("total", F.sum("n").over(so_far))
    # Rounding of the targets must not cost the last copy.
    over = sums.where(F.col("total") > budget + 0.5).orderBy("slot").first()
    if over is None:
        return None
    running = Window.orderBy("finish", "shuffled").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        copies.where(F.col("slot") == over["slot"])
        .withColumn("total", over["total"] - over["n"] + F.sum("size").over(running))
        .where(F.col("total") <= budget + 0.5)
        .orderBy(F.desc("finish"), F.desc("shuffled"))
        .first()
    )
    return (last["finish"], last["shuffled"]) if last else (over["slot"] / slots, -(2**63))


def take_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns."""
    keys = {"doc_id": "__id", "source": "__source", "text_hash": "__text"}
    taken = (
        mix(documents, weights, most_repeats)
        .groupBy(*[F.col(c).alias(name) for c, name in keys.items()])
        .agg(F.sum("copies").alias("__all"), F.count(F.lit(1)).alias("__rows"))
        .selectExpr(*keys.values(), "__all div __rows as __copies", "__all % __rows as __more")
        .checkpoint()
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("__id"))
        & F.col("source").eqNullSafe(F.col("__source"))
        & (F.col("__hash") == F.col("__text"))
    )
    hashed = documents.withColumn("__hash", F.xxhash64("text"))

    def repeated(rows: DataFrame, times: str) -> DataFrame:
        return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), times))).select(*documents.columns)

    mixed = repeated(hashed.join(taken.where("__copies > 0"), same), "__copies")
    # Where the budget ends between rows that repeat each other, one of them stands for those before its end.
    more = taken.where("__more > 0")
    if more.isEmpty():
        return mixed
    row = F.first(F.struct(*documents.columns)).alias("__row")
    ends = hashed.join(more, same).groupBy(*keys.values(), "__more").agg(row)
    return mixed.unionByName(repeated(ends.select("__row.*", "__more"), "__more"))
