"""Connected components of a graph that is too large for one machine.

Each round hangs every node's neighbours on the smallest of them, first the
larger neighbours and then the smaller ones, until each component is a star
around its smallest node (large-star and small-star). The rounds needed grow
with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.session import checkpoint_root


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node on its smallest neighbour."""
    if larger:
        pairs = pairs.union(pairs.select("b", "a"))
    least = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = pairs.join(least, pairs["a"] == least["node"])
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with an edge to another.

    ``edges`` has two columns of longs. Edges with a null, loops and repeated
    edges do no harm.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    state = None
    while True:
        pairs = _star(_star(pairs, larger=True), larger=False).checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b")).distinct()
        state = now
