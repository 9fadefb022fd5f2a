"""Connected components of a link table, as repeated distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import rekeyed
from ledgerlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``. Every round joins each node's
    neighbours to the smallest of them, first the larger ones and then the
    smaller ones, until the links form stars around the smallest nodes. The
    number of rounds grows with the logarithm of the longest chain. Each
    round is checkpointed, so a lost executor never repeats earlier rounds.
    The smallest node itself is not listed; nor is a node without links. A
    node with very many links is reduced before each shuffle for its minimum,
    and Spark can split it in the joins.
    """
    checkpoint_root(links.sparkSession)
    current = (links.where("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        upward = (current.select("a", "b", rekeyed("b").alias("key"))
                  .join(low.select(rekeyed("a").alias("key"), "low"), "key")
                  .select("a", F.least("b", "low").alias("b")))
        low = upward.groupBy("a").agg(F.min("b").alias("low"))
        current = (upward.select("b", rekeyed("a").alias("key"))
                   .join(low.select(rekeyed("a").alias("key"), "low"), "key").where("b <> low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint())
