"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloglab.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has integer columns ``a`` and ``b``. Returns ``node`` and
    ``root`` for every node that can reach a smaller one.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node it knows, then its smaller ones. Both keep
    the components and never add edges, so the work of a round stays in
    proportion to the input; the number of rounds grows with the logarithm of
    the longest path. Only a count and a checksum reach the driver.
    """
    now = checkpointed(_oriented(edges))
    mark = _mark(now)
    while mark[0]:
        now = checkpointed(_tie_smaller(checkpointed(_tie_larger(now))))
        before, mark = mark, _mark(now)
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored, here and below, so that the join can split a node with many neighbours.
    least = checkpointed(both.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least")))
    return _oriented(both.filter("b > a").join(least, "a")
                     .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = checkpointed(edges.groupBy("a").agg(F.min("b").alias("least")))
    tied = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _oriented(tied.unionByName(least.select("a", F.col("least").alias("b"))))
