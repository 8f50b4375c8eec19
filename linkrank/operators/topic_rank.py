"""Ranks by topic: readers follow links as always, but return only to the topic's own pages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import out_degrees
from linkrank.operators.rank import DAMPING, ITERATIONS
from linkrank.session import ensure_checkpoint_dir


def topic_rank_iterations(edges: DataFrame, members: DataFrame, topic: str,
                          iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """(topic, title, rank) of every title that some rank of the topic reaches.

    ``members`` is distinct (topic, title, size), ``size`` being the topic's number of members. All
    topics are ranked together over one copy of the links, which stays where it is; only ranks
    travel, and only those of titles that the topic has reached.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (edges.join(out_degrees(edges).withColumnRenamed("title", "src"), "src")
             .repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK))
    base = members.select(topic, "title", (F.lit(1.0 - damping) / F.col("size")).alias("part")).checkpoint()
    ranks = members.select(topic, "title", (F.lit(1.0) / F.col("size")).alias("rank"))
    for _ in range(iterations):
        passed = links.join(ranks.withColumnRenamed("title", "src"), "src").select(
            topic, F.col("dst").alias("title"), (F.lit(damping) * F.col("rank") / F.col("out_degree")).alias("part"))
        ranks = base.unionByName(passed).groupBy(topic, "title").agg(F.sum("part").alias("rank")).checkpoint()
    links.unpersist()
    return ranks.where("rank > 0")
