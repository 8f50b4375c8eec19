"""Reports on titles that combine ranks with redirects, categories and paths."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.distance import link_distances
from linkrank.operators.rank import ITERATIONS, rank_iterations
from linkrank.operators.rank import converged_ranks as settle
from linkrank.operators.redirects import final_targets
from linkrank.operators.report import FACTOR, rank_order
from linkrank.plans.link_graph import LinkGraph
from linkrank.plans.record_queries import record_graph, redirect_pages

CATEGORY_PREFIX = "Category:"


def redirect_resolved_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(title, merged, rank, in_report) with every redirect merged into the page it leads to.

    ``merged`` counts the titles that redirect to this one, over any number of steps.
    """
    finals = final_targets(redirect_pages(spark, folder))
    edges = record_graph(spark, folder).edges
    for end in ("src", "dst"):
        onward = finals.select(F.col("title").alias(end), "final")
        edges = edges.join(onward, end, "left").withColumn(end, F.coalesce("final", end)).drop("final")
    merged_edges = G.distinct_edges(G.kept_links(edges)).persist(StorageLevel.MEMORY_AND_DISK)
    n = G.page_count(merged_edges).first()["n"]
    ranks = rank_iterations(merged_edges, n)[ITERATIONS]
    merged_edges.unpersist()
    merged = finals.groupBy(F.col("final").alias("title")).agg(F.count(F.lit(1)).alias("merged"))
    return (ranks.join(merged, "title", "left")
            .select("title", F.coalesce("merged", F.lit(0)).alias("merged"), "rank",
                    (F.col("rank") >= F.lit(FACTOR) / F.lit(n)).alias("in_report")))


def category_members(graph: LinkGraph) -> DataFrame:
    """(category, title): the pages that name a category, each once."""
    return (graph.normalized.where(F.col("dst").startswith(CATEGORY_PREFIX))
            .select(F.substr("dst", F.lit(len(CATEGORY_PREFIX) + 1)).alias("category"), F.col("src").alias("title"))
            .distinct())


def category_top_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """(category, position, title, rank): the k highest-ranked members of each category."""
    graph = record_graph(spark, folder)
    position = F.row_number().over(Window.partitionBy("category").orderBy(*rank_order()))
    return (category_members(graph).join(graph.ranks[ITERATIONS], "title").withColumn("position", position)
            .where(F.col("position") <= k).select("category", "position", "title", "rank"))


def converged_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank): ranks that have settled and sum to 1, comparable between dumps."""
    graph = record_graph(spark, folder)
    return settle(graph.edges, graph.n)


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """(title, depth): fewest links from the highest-ranked source; null where no path leads."""
    graph = record_graph(spark, folder)
    ranks = graph.ranks[ITERATIONS]
    sources = graph.edges.select(F.col("src").alias("title"))
    start = ranks.join(sources, "title", "left_semi").orderBy(*rank_order()).limit(1)
    return ranks.select("title").join(link_distances(graph.edges, start), "title", "left")
