"""Connected components of an undirected graph held as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds.  Each round is a grouped
minimum and a join, so no node's neighbours are ever gathered in one place,
and lineage is cut with a reliable checkpoint after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import ensure_checkpoint_dir

MAX_ROUNDS = 100


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour-or-self."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    to_min = both.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = low.select("u", F.col("m").alias("v"))
    return to_min.union(self_to_min).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node on an edge; ``component`` is the
    smallest node of its component in the column type's ordering."""
    ensure_checkpoint_dir(edges.sparkSession)
    cur = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(MAX_ROUNDS):
        nxt = _small_star(_large_star(cur)).checkpoint()
        # Both edge sets are distinct, so containment plus equal size is equality.
        if nxt.count() == cur.count() and nxt.exceptAll(cur).isEmpty():
            cur = nxt
            break
        cur = nxt
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge joins a node to the smallest node of its component.
    members = cur.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = cur.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.union(centres).distinct()
