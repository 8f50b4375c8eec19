"""Jobs on the shape of the link graph: its numbered form, its regions and its topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.numbering import store_numbered
from linkrank.operators.regions import mutual_groups, reached, turned
from linkrank.operators.topic_rank import topic_rank_iterations
from linkrank.plans.record_queries import record_graph
from linkrank.plans.title_reports import category_members
from linkrank.session import scratch_path

#: A topic has at least one member for so many sources of the graph.
SOURCES_PER_MEMBER = 100


def numbered_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(id, title, links): all titles numbered from 0 in byte order, with their targets' numbers.

    The output folder holds the two tables that other graph tools load: ``titles`` in id order and
    ``links`` as pairs of numbers.
    """
    titles, links = store_numbered(record_graph(spark, folder).edges, out_dir or scratch_path(spark, "numbered-graph"))
    targets = links.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("links"))
    none = F.array().cast("array<bigint>")
    return titles.join(targets, "id", "left").select("id", "title", F.coalesce("links", none).alias("links"))


def graph_regions(spark: SparkSession, folder: str) -> DataFrame:
    """(title, group_title, group_size, region): which titles reach each other, and how they lie to the core.

    A group is named after its first title in byte order. The core is the largest group (of equal
    ones the first); 'in' leads to it, 'out' can be reached from it, and 'other' does neither.
    """
    titles, links = store_numbered(record_graph(spark, folder).edges, scratch_path(spark, "numbered-graph"))
    groups = (titles.join(mutual_groups(links), "id", "left")
              .select("id", "title", F.coalesce("group_id", "id").alias("group_id")).checkpoint())
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    core = sizes.orderBy(F.desc("group_size"), "group_id").limit(1).select(F.col("group_id").alias("id")).checkpoint()
    ahead = reached(links, core).select("id", F.lit(True).alias("ahead"))
    behind = reached(turned(links), core).select("id", F.lit(True).alias("behind"))
    named = sizes.join(titles.select(F.col("id").alias("group_id"), F.col("title").alias("group_title")), "group_id").checkpoint()
    region = (F.when(F.col("ahead") & F.col("behind"), "core").when(F.col("behind"), "in")
              .when(F.col("ahead"), "out").otherwise("other"))
    return (groups.join(named, "group_id").join(ahead, "id", "left").join(behind, "id", "left")
            .select("title", "group_title", "group_size", region.alias("region")))


def topic_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(category, title, rank): all titles ranked once for each large category, as its readers see them.

    A category counts as a topic when it has at least N/100 members in the graph.
    """
    graph = record_graph(spark, folder)
    members = category_members(graph).join(G.vertices(graph.edges), "title", "left_semi").checkpoint()
    topics = (members.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
              .where(F.col("size") * SOURCES_PER_MEMBER >= graph.n).checkpoint())
    return topic_rank_iterations(graph.edges, members.join(topics, "category"), "category")
