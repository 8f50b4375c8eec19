"""Jobs over the revision feed: land it, track current revisions, update the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import rank_iterations
from linkrank.operators.report import report
from linkrank.plans.catalog import PAGE_EDITS, PAGE_RECORDS, read_table
from linkrank.plans.link_graph import LinkGraph
from linkrank.plans.pipeline import resolve_step
from linkrank.session import scratch_path
from linkrank.streaming import feed, rank_refresh


def _feed_path(folder: str) -> str:
    """The feed table as a stream source: a glob matching exactly its one file.

    A stream source reads a folder of delivered files; a glob lets it watch a
    single stored file the same way.
    """
    return f"{folder.rstrip('/')}/{{{PAGE_EDITS}.parquet}}"


def edit_feed_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every revision of the feed once, landed through an exactly-once stream."""
    base = (out_dir or scratch_path(spark, "feed-landing")).rstrip("/")
    feed.land_revisions(spark, _feed_path(folder), f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(feed.EDIT_SCHEMA).parquet(f"{base}/table")


def _current(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    base = (out_dir or scratch_path(spark, "current-revisions")).rstrip("/")
    feed.track_current_revisions(spark, _feed_path(folder), f"{base}/table", f"{base}/checkpoint")
    return feed.current_revisions(spark, f"{base}/table")


def edit_feed_latest_revision(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(title, page_id, rev_id, ts, op, text): the current revision of every title.

    With ``out_dir``, later calls take up the feed where the last one stopped.
    """
    return _current(spark, folder, out_dir)


def edit_feed_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """(title, out_degree, links) of the current revisions delivered by the feed."""
    return feed.feed_adjacency(_current(spark, folder))


def _merged(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The stored adjacency, at first the dump's, updated by the feed and stored as its next version."""
    base = (out_dir or scratch_path(spark, "merged-adjacency")).rstrip("/")
    version, last = 0, None
    target, path = resolve_step(spark, f"{base}/adjacency/version=0")
    while target is None:
        version, last = version + 1, path
        target, path = resolve_step(spark, f"{base}/adjacency/version={version}")
    before = spark.read.parquet(last) if last else LinkGraph(read_table(spark, folder, PAGE_RECORDS)).adjacency
    feed.merge_adjacency(before, _current(spark, folder, f"{base}/current")).write.parquet(target)
    return spark.read.parquet(path)


def merged_adjacency(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(title, out_degree, links) after merging the feed into the dump's adjacency.

    With ``out_dir``, later calls merge what the feed brought since into the version stored last.
    """
    return _merged(spark, folder, out_dir)


def edit_feed_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(position, title, rank) with r_8 >= 5/N over the graph updated by the feed."""
    merged = _merged(spark, folder)
    edges = merged.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    n = merged.count()
    ranks = rank_iterations(edges, n)
    return report(ranks, n, at=(8,)).select("position", "title", "rank")


def incremental_rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank): r_8 kept current while the revision feed streams in.

    The dump's graph is ranked once (version 0 of the rank state); each
    micro-batch of the feed then refreshes all eight iterations' ranks from the
    previous version, walking only the neighbourhood of the sources it changed.
    """
    base = scratch_path(spark, "rank-refresh").rstrip("/")
    dump = LinkGraph(read_table(spark, folder, PAGE_RECORDS)).adjacency
    rank_refresh.seed_state(spark, dump, f"{base}/state")
    rank_refresh.keep_ranks_current(spark, _feed_path(folder), f"{base}/state", f"{base}/checkpoint")
    return rank_refresh.latest_ranks(spark, f"{base}/state")
