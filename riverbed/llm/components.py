"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.staging import discard, staged


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours onto the smallest node each node sees.

    ``links`` holds ``(node, to)`` with ``to < node``. With ``both_ways`` every
    node passes its smallest neighbour on to its larger ones; without, to its
    smaller ones. Alternating the two keeps components whole and flattens them.
    """
    seen = links.select("node", "to")
    if both_ways:
        seen = seen.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = seen.groupBy("node").agg(F.min("to").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    if both_ways:
        moved = (links.select(F.col("to").alias("node"), F.col("node").alias("far")).join(least, "node")
                 .select(F.col("far").alias("node"), F.col("least").alias("to")))
        # a node that is larger than all of its neighbours keeps the smallest of them
        own = least.select("node", F.col("least").alias("to"))
        out = moved.unionByName(own)
    else:
        out = (links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
               .unionByName(least.select("node", F.col("least").alias("to"))))
    return out.where("to < node").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every linked node; the root is the component's smallest node.

    Nodes may be of any type with an order. Links may repeat, point either way
    or join a node to itself; nulls link nothing. Nodes without a link to
    another node are left out. Each round is two joins whose result is written
    to the shared folder, and their number grows with the logarithm of the
    longest path.
    """
    now = staged(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                 .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    mark = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return now.select("node", F.col("to").alias("root"))
        mark, before = found, now
        now = staged(_star(_star(now, True), False), "links")
        discard(before)
