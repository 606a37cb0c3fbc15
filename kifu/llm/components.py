"""Connected components of a link table, by alternating star contractions.

Each round points every node at its smallest neighbour, first for the larger
neighbours and then for the smaller ones, until all links lead to the smallest
node of their component. Nodes and links stay in Spark tables throughout; a
node with very many links costs one partial minimum per task and a join that
Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kifu.llm.common import saved


def _smallest(links: DataFrame) -> DataFrame:
    """(u, v) links with the smallest node m among u and all its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a link; component is its smallest node.

    ``links`` holds two columns of comparable ids. Links of a node with itself
    and repeated links are allowed; rows with a null end are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    loops = links.where("u = v").select("u").distinct()
    links = saved(links.where("u > v").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _smallest(large)
        small = near.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(small.unionByName(near.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    nodes = links.unionByName(links.select(F.col("v").alias("u"), "v"))
    nodes = nodes.unionByName(loops.select("u", F.col("u").alias("v")))
    return nodes.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
