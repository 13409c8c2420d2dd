"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); a component is named by its smallest id.

    Links are rewired in turn to the smallest neighbour of each larger and each smaller
    end, which leaves one star per component after a few rounds, whatever its shape. Only
    links move; a hub's links are reduced in every task before they meet, and the written
    minima let Spark split the join of a large hub.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .filter("u > v").distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = written(both.groupBy("u").agg(F.min("v").alias("m"))
                        .select("u", F.least("u", "m").alias("m")), "links")
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = written(large, "links")
        least = written(large.groupBy("u").agg(F.min("v").alias("m")), "links")
        small = (large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = written(small, "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    roots = edges.select(F.col("v").alias("id")).distinct()
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(roots.select("id", F.col("id").alias("component"))))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
