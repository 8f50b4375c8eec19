"""The link graph by number: titles are numbered without gaps, and links are pairs of numbers.

Numbers follow the titles' byte order, so the smallest number of a group is its first title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import vertices
from linkrank.operators.positions import with_positions


def store_numbered(edges: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write a graph to a new folder and return it as stored: titles (id, title) and links (src, dst).

    Titles lie in id order, from 0. They are stored before links are joined with them, so Spark can
    split the rows of a target that a large part of all links share.
    """
    spark = edges.sparkSession
    numbered = with_positions(vertices(edges), [], [F.col("title").asc()])
    numbered.select((F.col("position") - 1).alias("id"), "title").orderBy("id").write.parquet(f"{path}/titles")
    titles = spark.read.schema("id bigint, title string").parquet(f"{path}/titles")
    links = edges.select("src", "dst")
    for end in ("dst", "src"):
        links = links.join(titles.select(F.col("title").alias(end), F.col("id").alias(f"{end}_id")), end)
    links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).write.parquet(f"{path}/links")
    return titles, spark.read.schema("src bigint, dst bigint").parquet(f"{path}/links")
