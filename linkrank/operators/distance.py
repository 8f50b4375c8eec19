"""Fewest links from one title to every other."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir


def link_distances(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(title, depth) of every title that a path from ``start`` (one title) reaches.

    Each round follows the links of the titles found last, so there are as many rounds as the
    longest of the shortest paths has links.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst").repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    reached = start.select("title", F.lit(0).alias("depth")).checkpoint()
    depth, found = 0, reached.count()
    while found:
        latest = reached.where(F.col("depth") == depth).select(F.col("title").alias("src"))
        depth += 1
        onward = links.join(latest, "src", "left_semi").select(F.col("dst").alias("title"), F.lit(depth).alias("depth"))
        reached = reached.unionByName(onward).groupBy("title").agg(F.min("depth").alias("depth")).checkpoint()
        found = reached.where(F.col("depth") == depth).count()
    links.unpersist()
    return reached
