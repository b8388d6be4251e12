"""Connected components of links between ids, and the location codes that denote one place.

Components come from alternating star steps. The large step links each
neighbour above a node to the smallest id next to that node, the small step
links a node and its neighbours below it to the smallest of them. Every step
shortens chains, so the number of rounds grows with the logarithm of the
longest chain. Minima are aggregated before their shuffle, so an id with very
many links is reduced first. Each round is checkpointed to the shared folder:
the plan stays one round long and a lost executor only repeats that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import cut_and_measure, cut_lineage


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per id in ``links``: ``node`` and the smallest id of its component (``component``).

    ``a`` and ``b`` are the linked columns; direction and repeated links do
    not matter. A link of an id with itself makes it a component of its own;
    links with a null end are ignored.
    """
    linked = F.col("low") < F.col("high")
    state = [F.count_if(linked).alias("links"), F.bit_xor(F.when(linked, F.xxhash64("low", "high"))).alias("hash")]
    given, before = cut_and_measure(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                                    .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), *state)
    stars = given.where(linked)
    while True:
        ends = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
        heads = ends.groupBy("node").agg(F.least(F.min("other"), "node").alias("head"))
        large = stars.join(heads, F.col("low") == F.col("node")).select(F.col("head").alias("low"), "high")
        least = large.groupBy("high").agg(F.min("low").alias("head"))
        below = large.join(least, "high").where("low > head")
        stars, now = cut_and_measure(least.select(F.col("head").alias("low"), "high").unionByName(
            below.select(F.col("head").alias("low"), F.col("low").alias("high"))).distinct(), *state)
        if now == before:
            break
        before = now
    labels = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    heads = given.join(labels, F.col("low") == F.col("node"), "left_anti").select("low").distinct()
    return labels.unionByName(heads.select(F.col("low").alias("node"), F.col("low").alias("component")))


def connected_labels(pairs: DataFrame, node: str = "location_id", via: str = "place") -> DataFrame:
    """Per ``node``: the smallest ``node`` linked to it through shared values of ``via`` (``group_id``)."""
    firsts = pairs.groupBy(via).agg(F.min(node).alias("_first"))
    links = pairs.join(firsts, via).select(node, "_first")
    return component_labels(links, node, "_first").select(F.col("node").alias(node), F.col("component").alias("group_id"))


def location_identity_groups(places: DataFrame) -> DataFrame:
    """location_id, group_id, group_size and number of distinct places per code.

    The distinct (code, place) pairs are checkpointed once, so the feed is
    read a single time however many rounds the grouping takes.
    """
    pairs = cut_lineage(places.select("location_id", "place").distinct())
    groups = connected_labels(pairs)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    per_loc = pairs.groupBy("location_id").agg(F.count(F.lit(1)).alias("places"))
    return (groups.join(sizes, "group_id").join(per_loc, "location_id")
            .select("location_id", "group_id", F.col("group_size").cast("bigint"),
                    F.col("places").cast("bigint")))
