"""A link graph stored once, laid out by source, that counts, degrees and ranks read in place.

Every row holds a source with its out-degree and its links, in as many buckets by title as the
session shuffles into. A join on the title so finds the links where they lie: an iteration moves
the ranks and what they pass on, but never the links. One page's text bounds a row, so no source
is too large for a task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import DAMPING, damp


COLUMNS = "title STRING, out_degree INT, links ARRAY<STRING>"


def store_graph(adjacency: DataFrame, path: str) -> None:
    """Write (title, out_degree, links) to a new folder, bucketed by title."""
    spark = adjacency.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"graph_{uuid.uuid4().hex}"
    (adjacency.select("title", "out_degree", "links", F.lit(buckets).alias("buckets"))
     .repartition(buckets, "title")
     .write.bucketBy(buckets, "title").option("path", path).saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")  # only the name goes: a table with a path of its own keeps its files


def open_graph(spark: SparkSession, path: str) -> DataFrame:
    """(title, out_degree, links) of a stored graph, known to be bucketed, whatever session wrote it."""
    stored = spark.read.schema(f"{COLUMNS}, buckets INT").parquet(path)  # a graph without links has no files
    if not (row := stored.select("buckets").first()):
        return stored.drop("buckets")
    name = f"graph_{uuid.uuid4().hex}"
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({COLUMNS}) USING parquet "
              f"CLUSTERED BY (title) INTO {row['buckets']} BUCKETS LOCATION '{place}'")
    graph = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return graph


def seed_ranks(graph: DataFrame, n: int) -> DataFrame:
    """(title, rank): 1/N for every source."""
    return graph.select("title", (F.lit(1.0) / F.lit(n)).alias("rank"))


def next_ranks(graph: DataFrame, ranks: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """(title, rank) after one more iteration over a stored graph with N = ``n``.

    Every source also passes itself nothing, so that one without incoming links keeps its row.
    """
    def passed(title, share):
        return F.struct(title.alias("title"), share.alias("share"))

    share = F.col("rank") / F.col("out_degree")
    received = F.concat(F.array(passed(F.col("title"), F.lit(0.0))), F.transform("links", lambda link: passed(link, share)))
    return (graph.join(ranks.select("title", "rank").hint("shuffle_hash"), "title")
            .select(F.inline(received)).groupBy("title").agg(F.sum("share").alias("total"))
            .select("title", damp(F.col("total"), F.lit(n), damping).alias("rank")))
