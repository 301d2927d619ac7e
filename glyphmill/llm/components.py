"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for each node of ``links`` (a, b); the label is the component's smallest node.

    Each pass ties every node's larger neighbours to its smallest one, then does the same
    with the smaller neighbours, until each node is tied to the smallest of its component.
    Long chains shrink geometrically, and a node with many links is a minimum, not a group.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = stored(edges, "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = stored(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-stars")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.unionByName(low.select("a", F.col("low").alias("b"))).distinct()
    tied = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return tied.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
