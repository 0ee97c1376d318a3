"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.stored import store


def connected_components(edges: DataFrame, workspace: str) -> DataFrame:
    """Smallest node reachable from every node that has an edge: ``(node, root)``.

    ``edges`` has columns ``a`` and ``b`` of one type. Rounds of two star steps
    shorten all paths: each node links its larger neighbours to its smallest one,
    then its smaller neighbours and itself. The number of rounds grows with the
    logarithm of the longest path; the table never exceeds the number of edges,
    and a node with very many neighbours is only ever aggregated, not collected.
    Each round is written below ``workspace``, so lost executors cost one round.
    """

    def star(links: DataFrame) -> DataFrame:
        """Link every neighbour of a node to the smallest of them and the node itself."""
        smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return links.join(smallest, "a")

    def signature(links: DataFrame) -> tuple:
        """Equal for equal sets of links: their number and the exclusive or of their hashes."""
        return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    current = store(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{workspace}/links-0",
    )
    step = 0
    while True:
        step += 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        joined = star(large)
        small = (
            joined.select("b", "m").unionByName(joined.select(F.col("a").alias("b"), "m"))
            .filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        following = store(small, f"{workspace}/links-{step}")
        if signature(current) == signature(following):
            return following.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                following.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        current = following
