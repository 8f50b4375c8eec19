"""Rank any exported edge table of (src, dst) with the same damped iterations.

An exported table is taken as it is: distinct pairs whose dst is neither null
nor '', self links kept, case kept.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import graph as G
from linkrank.operators.rank import rank_iterations
from linkrank.operators.report import report
from linkrank.plans.catalog import LINK_EDGES, read_table
from linkrank.plans.link_graph import keep_edges
from linkrank.plans.rank_sql import chained_rank_sql


class EdgeTableGraph:
    """E, N and ranks of an edge table."""

    def __init__(self, table: DataFrame):
        self.table = table

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct usable pairs, persisted: N, the degrees and the iteration all read it."""
        return keep_edges(G.edge_table_edges(self.table), self.table)

    @cached_property
    def n(self) -> int:
        return int(G.page_count(self.edges).first()["n"])

    @cached_property
    def ranks(self) -> dict[int, DataFrame]:
        return rank_iterations(self.edges, self.n)


def _graph(spark: SparkSession, folder: str) -> EdgeTableGraph:
    return EdgeTableGraph(read_table(spark, folder, LINK_EDGES))


def edge_table_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """(title, out_degree, links) per source of the edge table."""
    return G.adjacency(_graph(spark, folder).edges)


def edge_table_page_count(spark: SparkSession, folder: str) -> DataFrame:
    """(n): sources with at least one usable edge."""
    return G.page_count(_graph(spark, folder).edges)


def edge_table_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank) after eight iterations for every title of the edge table's V."""
    return _graph(spark, folder).ranks[8]


def edge_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """(iteration, position, title, rank) with rank >= 5/N after iterations 1 and 8."""
    g = _graph(spark, folder)
    return report(g.ranks, g.n).select("iteration", "position", "title", "rank")


# What the jobs above return, stated in SQL over the table ``link_edges``.
_EDGES_SQL = "SELECT DISTINCT src, dst FROM link_edges WHERE dst IS NOT NULL AND dst <> ''"

EDGE_TABLE_ADJACENCY_SQL = f"""
SELECT src AS title, CAST(count(*) AS INTEGER) AS out_degree, list_sort(list(dst)) AS links
FROM ({_EDGES_SQL}) e GROUP BY src
"""

EDGE_TABLE_PAGE_COUNT_SQL = f"SELECT count(DISTINCT src) AS n FROM ({_EDGES_SQL}) e"

EDGE_TABLE_RANKS_SQL = chained_rank_sql(
    _EDGES_SQL, "SELECT DISTINCT src AS title FROM e", "SELECT count(*) AS n FROM s",
    final="SELECT title, rank FROM r8")

EDGE_TABLE_REPORT_SQL = chained_rank_sql(
    _EDGES_SQL, "SELECT DISTINCT src AS title FROM e", "SELECT count(*) AS n FROM s",
    final="""
SELECT iteration, row_number() OVER (PARTITION BY iteration
         ORDER BY round(rank, 11 - CAST(floor(log10(rank)) AS INTEGER)) DESC, title) AS position,
       title, rank
FROM (SELECT 1 AS iteration, title, rank FROM r1 UNION ALL SELECT 8, title, rank FROM r8) x
WHERE rank >= 5.0 / (SELECT n FROM n)
""")
