"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import stored


def _pull_to_least(edges: DataFrame) -> DataFrame:
    """One contraction round over edges (node, least) with least < node.

    Every node first hands the least member of its neighbourhood to its larger neighbours,
    then to its smaller ones.  The minimum is an aggregate joined back to the edges, so a
    node with very many neighbours is a skewed join key, which adaptive execution splits,
    and not one window in one task.
    """
    both = edges.select(F.col("node").alias("u"), F.col("least").alias("v")).union(
        edges.select(F.col("least").alias("u"), F.col("node").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    large = (both.join(lowest, "u").where("v > u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(lowest, "u")
    return (small.select(F.col("v").alias("node"), F.col("m").alias("least"))
            .union(small.select(F.col("u").alias("node"), F.col("m").alias("least")))
            .where("node > least").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest reachable node, for every node that is not its own.

    `edges` has two columns of one orderable type.  Rounds go on until nothing changes;
    their number grows with the logarithm of the component size.
    """
    a, b = edges.columns
    current = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).distinct(),
        "components")
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            return current
        state = tuple(found)
        current = stored(_pull_to_least(current), "components")
