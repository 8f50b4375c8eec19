"""Jobs over framed page records: extraction, graph statistics, ranks and reports.

Every function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected except the single number N where a
job needs it as a constant.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.links import REASON_KEPT
from linkrank.functions.text import namespace_prefix, underscore
from linkrank.operators import graph as G
from linkrank.operators import rank as R
from linkrank.operators import sinks
from linkrank.operators.rank import ranks_by_iteration
from linkrank.operators.report import report, top_k
from linkrank.plans.catalog import PAGE_RECORDS, read_table
from linkrank.plans.link_graph import LinkGraph
from linkrank.session import scratch_path
from linkrank.sources import pages as P


def record_graph(spark: SparkSession, folder: str, **params) -> LinkGraph:
    return LinkGraph(read_table(spark, folder, PAGE_RECORDS), **params)


# ---- extraction ---------------------------------------------------------------

def page_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """(title, text) of each record that is a well-formed, complete page."""
    return record_graph(spark, folder).pages


def page_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(reason, n): records that are not pages, set aside as parquet and counted by reason."""
    out = out_dir or scratch_path(spark, "rejects")
    P.rejects(read_table(spark, folder, PAGE_RECORDS)).write.parquet(out)
    return spark.read.parquet(out).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def redirect_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(title, redirect_to) of redirect pages, not resolved."""
    return P.redirects(read_table(spark, folder, PAGE_RECORDS))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """(title, records): titles held by two or more distinct records."""
    parsed = P.parse_records(read_table(spark, folder, PAGE_RECORDS))
    records = (parsed.where(F.col("reason").isNull())
               .select("dump_name", "byte_offset", underscore("title").alias("title")).distinct())
    return (records.groupBy("title").agg(F.count(F.lit(1)).alias("records"))
            .where(F.col("records") >= 2))


def multi_revision_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(dump_name, byte_offset, title, revisions) of pages with several revisions."""
    parsed = P.parse_records(read_table(spark, folder, PAGE_RECORDS))
    return (parsed.where(F.col("reason").isNull() & (F.col("revisions") >= 2))
            .select("dump_name", "byte_offset", underscore("title").alias("title"),
                    F.col("revisions").cast("int").alias("revisions"))
            .dropDuplicates(["dump_name", "byte_offset"]))


# ---- links --------------------------------------------------------------------

def wikilink_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """(src, raw) per wikilink match in the first revision's text."""
    return record_graph(spark, folder).occurrences


def link_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """(src, raw, dst): the target title each raw wikilink names."""
    return record_graph(spark, folder).normalized


def link_filters(spark: SparkSession, folder: str) -> DataFrame:
    """(src, dst) of link occurrences that become edges, repeats kept."""
    return record_graph(spark, folder).kept


def link_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """(reason, n): link occurrences per first failing filter, or 'kept'."""
    return (G.link_reasons(record_graph(spark, folder).normalized)
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))


def namespace_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """(prefix, links, sources) of targets dropped for holding ':'."""
    normalized = record_graph(spark, folder).normalized
    return (normalized.where(F.col("dst").contains(":"))
            .groupBy(F.substring_index("dst", ":", 1).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("sources")))


def page_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(title, found, kept, distinct_targets) per source with at least one link match."""
    g = record_graph(spark, folder)
    reasons = G.link_reasons(g.normalized)
    counted = (reasons.groupBy(F.col("src").alias("title"))
               .agg(F.count(F.lit(1)).alias("found"),
                    F.count(F.when(F.col("reason") == REASON_KEPT, F.lit(1))).alias("kept"),
                    F.count_distinct(F.when(F.col("reason") == REASON_KEPT, F.col("dst"))).alias("distinct_targets")))
    return counted


def repeated_links(spark: SparkSession, folder: str) -> DataFrame:
    """(src, dst, times) of edges that occur more than once."""
    return (record_graph(spark, folder).kept.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= 2))


# ---- graph --------------------------------------------------------------------

def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """E: each distinct (src, dst) once."""
    return record_graph(spark, folder).edges


def page_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(n): the number of sources with at least one surviving link, also written as the count file."""
    counts = G.page_count(record_graph(spark, folder).edges)
    sinks.write_count(counts, out_dir or scratch_path(spark, "count"))
    return counts


def dump_to_adjacency_frame(spark: SparkSession, folder: str) -> DataFrame:
    """(title, out_degree, links) per source, links sorted in byte order."""
    return record_graph(spark, folder).adjacency


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """(title, in_degree) for every title of V."""
    return G.in_degrees(record_graph(spark, folder).edges)


def out_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """(out_degree, titles): how many sources have each out-degree."""
    degrees = G.out_degrees(record_graph(spark, folder).edges)
    return degrees.groupBy("out_degree").agg(F.count(F.lit(1)).alias("titles"))


def red_links(spark: SparkSession, folder: str) -> DataFrame:
    """(title, in_degree) of targets that are the title of no page."""
    g = record_graph(spark, folder)
    targets = g.edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_degree"))
    return targets.join(g.page_titles, "title", "left_anti")


def unlinked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(title) of pages with no surviving link in or out."""
    g = record_graph(spark, folder)
    linked = G.vertices(g.edges)
    return g.page_titles.join(linked, "title", "left_anti")


def orphan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """(title, out_degree) of sources that no title links to."""
    g = record_graph(spark, folder)
    degrees = G.out_degrees(g.edges)
    targets = g.edges.select(F.col("dst").alias("title"))
    return degrees.join(targets, "title", "left_anti")


def namespace_sources(spark: SparkSession, folder: str) -> DataFrame:
    """(prefix, sources): sources in S per namespace prefix of their title."""
    sources = record_graph(spark, folder).edges.select(F.col("src").alias("title")).distinct()
    return sources.groupBy(namespace_prefix("title").alias("prefix")).agg(
        F.count(F.lit(1)).alias("sources"))


# ---- ranks --------------------------------------------------------------------

def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank): the seed rank 1/N of every source."""
    g = record_graph(spark, folder)
    return R.initial_ranks(R.prepare_graph(g.edges, g.n)).select("title", "rank")


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """(title, total): rank each title of V receives in the first iteration, before damping."""
    g = record_graph(spark, folder)
    graph = R.prepare_graph(g.edges, g.n)
    return R.contributions(graph, R.initial_ranks(graph)).select("title", "total")


def ranks_all_iterations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(iteration, title, rank) for iterations 1..8, with a rank file per iteration."""
    ranks = ranks_by_iteration(record_graph(spark, folder).ranks)
    (ranks.select("iteration", sinks.rank_line(F.col("title"), F.col("rank")).alias("value"))
     .write.partitionBy("iteration").text(out_dir or scratch_path(spark, "ranks")))
    return ranks


def rank_iter1(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank) after one iteration."""
    return LinkGraph(read_table(spark, folder, PAGE_RECORDS), iterations=1).ranks[1]


def rank_iter8(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank) after eight iterations."""
    return record_graph(spark, folder).ranks[8]


def ranked_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank, links): each source's latest rank with its sorted targets."""
    g = record_graph(spark, folder)
    return g.adjacency.join(g.ranks[8], "title", "inner").select("title", "rank", "links")


def rank_mass_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """(iteration, titles, rank_sum) per iteration: how much rank leaks at dead ends."""
    stacked = ranks_by_iteration(record_graph(spark, folder).ranks)
    return stacked.groupBy("iteration").agg(F.count(F.lit(1)).alias("titles"),
                                            F.sum("rank").alias("rank_sum"))


def rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank_1, rank_8, change, in_report_1, in_report_8) per title of V."""
    g = record_graph(spark, folder)
    cut = 5.0 / g.n if g.n else float("inf")
    first = g.ranks[1].withColumnRenamed("rank", "rank_1")
    last = g.ranks[8].withColumnRenamed("rank", "rank_8")
    return (first.join(last, "title", "inner")
            .select("title", "rank_1", "rank_8",
                    (F.col("rank_8") - F.col("rank_1")).alias("change"),
                    (F.col("rank_1") >= F.lit(cut)).alias("in_report_1"),
                    (F.col("rank_8") >= F.lit(cut)).alias("in_report_8")))


def dead_end_titles(spark: SparkSession, folder: str) -> DataFrame:
    """(title, has_page, rank) of ranked titles that are not sources."""
    g = record_graph(spark, folder)
    sources = g.edges.select(F.col("src").alias("title"))
    dead = g.ranks[8].join(sources, "title", "left_anti")
    pages = g.page_titles.withColumn("has_page", F.lit(True))
    return (dead.join(pages, "title", "left")
            .select("title", F.coalesce("has_page", F.lit(False)).alias("has_page"), "rank"))


def rank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket, titles, rank_sum) by order of magnitude of rank * N."""
    g = record_graph(spark, folder)
    bucket = F.floor(F.log10(F.col("rank") * F.lit(float(g.n)))).cast("int")
    return (g.ranks[8].groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("titles"), F.sum("rank").alias("rank_sum")))


def top_k_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """(position, title, rank) of the 100 highest ranks after eight iterations."""
    return top_k(record_graph(spark, folder).ranks[8], k)


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(iteration, position, title, rank) with rank >= 5/N after iterations 1 and 8."""
    g = record_graph(spark, folder)
    return report(g.ranks, g.n)


def rank_parameterized(spark: SparkSession, folder: str) -> DataFrame:
    """The report with damping 0.5, 20 iterations, reports at 5 and 20, factor 2."""
    g = record_graph(spark, folder, damping=0.5, iterations=20)
    return report(g.ranks, g.n, at=(5, 20), factor=2.0)


# ---- approximate --------------------------------------------------------------

def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """(targets): HyperLogLog++ estimate of distinct targets in E, 0.5% standard error."""
    kept = record_graph(spark, folder).kept
    return kept.agg(F.approx_count_distinct("dst", 0.005).cast("bigint").alias("targets"))


def approx_page_count(spark: SparkSession, folder: str) -> DataFrame:
    """(n): HyperLogLog++ estimate of N without an exact distinct count."""
    kept = record_graph(spark, folder).kept
    return kept.agg(F.approx_count_distinct("src", 0.005).cast("bigint").alias("n"))


QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """(q, rank): approximate quantiles of the final ranks, 1e-4 relative rank error."""
    ranks = record_graph(spark, folder).ranks[8]
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = ranks.agg(F.percentile_approx("rank", qs, 10000).alias("values"),
                        F.count(F.lit(1)).alias("titles"))
    return (summary.where(F.col("titles") > 0)
            .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("rank"))).alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.rank").alias("rank")))


TRACKED_TARGETS = 10_000  # keeps a count within about 0.02% of all links


def approx_top_targets(spark: SparkSession, folder: str, share: float = 0.0075) -> DataFrame:
    """(title, links) of targets holding about ``share`` or more of all kept link occurrences.

    One pass over the occurrences: every task keeps a frequent-items sketch of bounded size, and
    only the sketches travel. Counts are estimates, off by 0.02% of all links at most.
    """
    most = math.ceil(1 / share) + 1  # no more targets than this can hold such a share
    found = record_graph(spark, folder).kept.agg(
        F.expr(f"approx_top_k(dst, {most}, {TRACKED_TARGETS})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top").alias("title", "links"))
            .where(F.col("links") >= share * F.col("total")).select("title", "links"))
