"""The link graph of a set of page records, built lazily, one stage at a time.

``LinkGraph`` names every intermediate of the run - pages, link occurrences,
normalised links, kept links, the edge set E, N and the ranks - as DataFrames
over one shared lineage, so a job that needs several of them lets Catalyst
share scans and exchanges instead of rebuilding the graph.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.files import input_version
from linkrank.operators import graph as G
from linkrank.operators.rank import DAMPING, ITERATIONS, rank_iterations
from linkrank.sources import pages as P
from linkrank.functions.text import underscore


def keep_edges(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Persist an edge set for as long as its source has the same files.

    Spark's cache is keyed by plan, and a plan names folders rather than files. The
    constant condition tells the files' version, so graphs over the same files share one
    copy, and a graph over a folder or file that has changed since gets its own.
    """
    version = F.lit(input_version(source) or "")
    return edges.where(version.isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)


class LinkGraph:
    """Stages of the graph built from page records (a DataFrame with an ``xml`` column)."""

    def __init__(self, records: DataFrame, damping: float = DAMPING, iterations: int = ITERATIONS):
        self.records = records
        self.damping = damping
        self.iterations = iterations

    @cached_property
    def parsed(self) -> DataFrame:
        return P.parse_records(self.records)

    @cached_property
    def pages(self) -> DataFrame:
        """(title, text) of every page."""
        return self.parsed.where(F.col("reason").isNull()).select("title", "text")

    @cached_property
    def page_titles(self) -> DataFrame:
        """Distinct page titles in graph form, including pages without links."""
        return self.pages.select(underscore("title").alias("title")).distinct()

    @cached_property
    def occurrences(self) -> DataFrame:
        """(src, raw) per wikilink match."""
        return G.link_occurrences(self.pages)

    @cached_property
    def normalized(self) -> DataFrame:
        """(src, raw, dst) per wikilink match."""
        return G.normalized_links(self.occurrences)

    @cached_property
    def kept(self) -> DataFrame:
        """(src, dst) per link occurrence that survives the filters."""
        return G.kept_links(self.normalized)

    @cached_property
    def edges(self) -> DataFrame:
        """E: distinct (src, dst), persisted: N, the degrees and the iteration all read it.

        ``release`` drops it.
        """
        return keep_edges(G.distinct_edges(self.kept), self.records)

    def release(self) -> None:
        """Drop the cached edge set (results stay correct; they recompute on use)."""
        self.edges.unpersist()

    @cached_property
    def n(self) -> int:
        """N = |S|, the number of distinct sources in E (one small action)."""
        return int(G.page_count(self.edges).first()["n"])

    @cached_property
    def ranks(self) -> dict[int, DataFrame]:
        """{k: (title, rank)} for k = 1..iterations; empty tables when N = 0."""
        return rank_iterations(self.edges, self.n, iterations=self.iterations,
                               damping=self.damping)

    @cached_property
    def adjacency(self) -> DataFrame:
        """(title, out_degree, links) with links sorted in byte order."""
        return G.adjacency(self.edges)
