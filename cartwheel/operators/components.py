"""Connected components of a link table, by alternating star contraction.

Every round points each node's larger neighbours at its smallest one, then its
smaller neighbours; long chains halve at least.  Each step is a partially
aggregated minimum and a join, both over stored tables, so Spark can split the
join on a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import stored_once


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with a link; the component is its smallest node.

    Links are undirected; repeated links, links of a node to itself and nulls
    are harmless.  An empty link table gives an empty result.
    """
    edges = stored_once(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = _summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored_once(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least-neighbours")
        larger = stored_once(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .distinct(), "larger-neighbours")
        least = stored_once(larger.groupBy("u").agg(F.min("v").alias("m")), "least-smaller-neighbours")
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored_once(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _summary(edges: DataFrame) -> tuple:
    """Count and checksum of the links."""
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
