"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it reaches: ``node, component``.

    ``links`` has the columns ``a`` and ``b``. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest node nearby; the number of
    rounds grows with the logarithm of the longest chain. Rounds are written to
    the shared folder. Minima are taken before rows move, so a node with very
    many links is no heavy group.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Nodes that are the smallest of their neighbourhood keep no link of their own here.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = cut_lineage(small.filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
