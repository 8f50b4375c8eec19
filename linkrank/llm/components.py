"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir


def _contract(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones if upward, else the smaller ones) to its minimum."""
    if upward:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    around = both.join(least, "a")
    if upward:
        moved = around.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = around.select("b", "m").union(least.select("a", "m")).toDF("a", "b")
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    `links` has two id columns; order, repeats, self links and null ids make no difference.
    Returns (id, component_id) for every id with a link to another one. Every step is a
    minimum per node and a join, so no group is gathered, and the table only shrinks.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.toDF("a", "b").filter("a != b").distinct().checkpoint()
    state = None
    while True:
        edges = _contract(_contract(edges, upward=True), upward=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = now
