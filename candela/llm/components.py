"""Connected components of a link table, computed as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import checkpoint_root

LINKS_PER_TASK = 200_000


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that later steps reread them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, numbers: str | int = 4, most: int = 8_000_000) -> DataFrame:
    """A saved table marked for broadcast if it holds few enough numbers, else as it is, for a shuffled join.

    `numbers` is how many 8-byte numbers a row holds, or an SQL expression for it. The default limit is 64 MB.
    """
    held = df.agg(F.sum(F.expr(str(numbers))).alias("held")).first().held or 0
    return F.broadcast(df) if held <= most else df


def _both_ways(links: DataFrame) -> DataFrame:
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.select(F.inline(F.array(there, back)))


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, its smallest neighbour or itself."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has columns a and b, in any order and with repeats; loops and nulls are
    ignored. Returns node and component, one row for each node that has a link.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest
    of them. The table never outgrows the links, and the number of rounds
    grows with the logarithm of the longest chain. Links are few beside the data they come from,
    so the rounds use as many tasks as the links need, not as many as a shuffle of the data.
    """
    tree = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, tree.count() // LINKS_PER_TASK)
    tree, seen = tree.coalesce(tasks), None
    while True:
        both = _both_ways(tree)
        up = both.where("b > a").join(_nearest(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = up.join(_nearest(up), "a")
        hung = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        tree = saved(down.select(F.inline(hung)).where("a != b").distinct().coalesce(tasks))
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
