"""Connected components of a graph given as links, without collecting it.

Alternating star contraction: every node's larger neighbours are linked to
its smallest neighbour, then its smaller ones are, until each component is a
star around its smallest node.  That takes about the logarithm of a
component's width in rounds; no group is gathered, only minimums.  Each round
is checkpointed, which cuts the plan and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link, from columns (a, b).

    Self-links, repeated links and links with a NULL end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    stars, before = stars.checkpoint(), None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = (
            small.where(F.col("node") != F.col("root"))
            .unionByName(least.select("node", F.col("least").alias("root")))
            .distinct()
            .checkpoint()
        )
    sizes = stars.select("root").distinct()
    return stars.unionByName(sizes.select(F.col("root").alias("node"), "root"))


def _signature(stars: DataFrame) -> tuple:
    """Equal for two rounds only if nothing changed."""
    pairs = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(pairs)).first())
