"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for linked nodes.

    ``links`` has two columns of node ids; nulls and links of a node to itself
    are ignored.  Alternating star steps: every node's larger neighbours move
    to its smallest one, then its smaller neighbours do.  Each step keeps the
    components and at most as many links, and a chain halves each round.  A
    node's smallest neighbour is aggregated before it is joined back, so that
    a hub's links are never gathered in one group.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    seen = None
    while True:
        stars = written(stars, "stars")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == seen or not state[0]:
            return stars.select("node", F.col("to").alias("component"))
        seen = state
        both = stars.union(stars.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
        larger = both.filter("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        moved = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("x"))
        stars = moved.select("x.*").filter("node != to").distinct()
