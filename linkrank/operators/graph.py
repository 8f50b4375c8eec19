"""Build the link graph: link occurrences, the edge set E, sources S and N.

Everything is keyed by optional ``keys`` columns (for example a run id), so
several independent graphs are built and ranked in one job.

Scale notes: link extraction is a per-row generator inside one stage. Only the
distinct edge set shuffles, on (keys, src, dst), with map-side deduplication,
so a page repeating a link or a hub receiving a tenth of all links costs one
combined row per map task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import filter_reason, is_edge, link_target, raw_links
from linkrank.functions.text import underscore


def link_occurrences(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, src, raw): one row per wikilink match in each page's text."""
    return pages.select(*keys, underscore("title").alias("src"),
                        F.explode(raw_links(F.col("text"))).alias("raw"))


def normalized_links(occurrences: DataFrame) -> DataFrame:
    """Add ``dst``, the target title each raw link names.

    ``dst`` comes out of a one-row generator so the filters that test it run on
    the computed value rather than re-deriving it once per condition.
    """
    target = F.inline(F.array(F.struct(link_target(F.col("raw")).alias("dst"))))
    return occurrences.select("*", target)


def link_reasons(normalized: DataFrame) -> DataFrame:
    """Add ``reason``: the first filter that drops the link, or 'kept'."""
    return normalized.withColumn("reason", filter_reason(F.col("src"), F.col("dst")))


def kept_links(normalized: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, src, dst) of the occurrences that become edges; repeats kept."""
    return normalized.where(is_edge(F.col("src"), F.col("dst"))).select(*keys, "src", "dst")


def pages_to_links(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pages straight to kept link occurrences (keys, src, dst)."""
    return kept_links(normalized_links(link_occurrences(pages, keys)), keys)


def distinct_edges(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The edge set E: each (keys, src, dst) once."""
    return links.select(*keys, "src", "dst").distinct()


def edge_table_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """E of an exported edge table: distinct pairs whose dst is neither null nor ''.

    Self links stay: an exported table is taken as it is.
    """
    return (edges.where(F.col("dst").isNotNull() & (F.col("dst") != F.lit("")))
            .select(*keys, "src", "dst").distinct())


def out_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, title, out_degree) for every source in E; E must be distinct."""
    return (edges.groupBy(*keys, F.col("src").alias("title"))
            .agg(F.count(F.lit(1)).alias("out_degree")))


def in_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, title, in_degree) for every title of V, 0 for an unlinked source."""
    incoming = edges.select(*keys, F.col("dst").alias("title"), F.lit(1).alias("one"))
    sources = edges.select(*keys, F.col("src").alias("title"), F.lit(0).alias("one"))
    return (incoming.unionByName(sources)
            .groupBy(*keys, "title").agg(F.sum("one").cast("bigint").alias("in_degree")))


def page_count(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, n): number of distinct sources in E. Without keys, always one row."""
    if keys:
        return edges.groupBy(*keys).agg(F.count_distinct("src").alias("n"))
    return edges.agg(F.count_distinct("src").alias("n"))


def adjacency(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, title, out_degree, links): targets of each source, sorted in byte order.

    One row holds one page's targets, which the page's own text bounds.
    """
    return (edges.groupBy(*keys, F.col("src").alias("title"))
            .agg(F.sort_array(F.collect_set("dst")).alias("links"))
            .select(*keys, "title", F.size("links").alias("out_degree"), "links"))


def adjacency_to_edges(adj: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct (keys, src, dst) pairs listed by an adjacency table."""
    return (adj.select(*keys, F.col("title").alias("src"), F.explode("links").alias("dst"))
            .distinct())


def vertices(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, title) of V: every source and every target, once."""
    return (edges.select(*keys, F.col("src").alias("title"))
            .unionByName(edges.select(*keys, F.col("dst").alias("title")))
            .distinct())
