"""Refreshing ranks from a change set equals ranking the changed graph from scratch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators.incremental import changed_sources, refresh_ranks
from linkrank.operators.rank import rank_iterations
from linkrank.plans import feed_jobs


def full(spark, edges):
    n = len({s for s, _ in edges})
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    return df, n, rank_iterations(df, n)


@pytest.mark.parametrize("change", ["edit", "new_source", "drop_source", "orphan_target"])
def test_refresh_equals_full_rerun(spark, change):
    old = {("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C"), ("E", "A"), ("E", "Red")}
    new = set(old)
    if change == "edit":
        new -= {("A", "B")}
        new |= {("A", "D"), ("A", "Red2")}
    elif change == "new_source":
        new |= {("F", "A"), ("F", "E")}
    elif change == "drop_source":
        new -= {("E", "A"), ("E", "Red")}
    else:
        new -= {("E", "Red")}
        new |= {("E", "B")}
    old_df, old_n, old_ranks = full(spark, old)
    new_df, new_n, new_ranks = full(spark, new)
    old_adj = old_df.groupBy(old_df.src.alias("title")).agg({"dst": "collect_set"}).withColumnRenamed(
        "collect_set(dst)", "links")
    new_adj = new_df.groupBy(new_df.src.alias("title")).agg({"dst": "collect_set"}).withColumnRenamed(
        "collect_set(dst)", "links")
    changed = changed_sources(old_adj.withColumn("links", F.sort_array("links")),
                              new_adj.withColumn("links", F.sort_array("links")))
    got = {r.title: r.rank for r in refresh_ranks(old_ranks, old_n, new_n, old_df, new_df, changed).collect()}
    expected = {r.title: r.rank for r in new_ranks[8].collect()}
    assert got.keys() == expected.keys()
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, rel=1e-12, abs=1e-15)


def test_feed_refresh_matches_full_rank(spark, small):
    got = {r.title: r.rank for r in feed_jobs.incremental_rank_refresh(spark, small).collect()}
    merged = feed_jobs.merged_adjacency(spark, small)
    edges = merged.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    n = merged.count()
    expected = {r.title: r.rank for r in rank_iterations(edges, n)[8].collect()}
    assert got.keys() == expected.keys()
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, rel=1e-9, abs=1e-15)



def test_streaming_refresh_across_batches_and_restarts(spark, small):
    import os
    import tempfile

    import pyarrow.parquet as pq

    from linkrank.plans.catalog import read_table, table_path
    from linkrank.plans.link_graph import LinkGraph
    from linkrank.streaming import feed, rank_refresh

    table = pq.read_table(table_path(small, "page_edits"))
    source, later = tempfile.mkdtemp(prefix="linkrank-feed-"), tempfile.mkdtemp(prefix="linkrank-later-")
    step = -(-table.num_rows // 4)
    for i in range(4):
        target = source if i < 2 else later
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"part-{i:04d}.parquet"))
    base = tempfile.mkdtemp(prefix="linkrank-refresh-")
    dump = LinkGraph(read_table(spark, small, "page_records")).adjacency
    rank_refresh.seed_state(spark, dump, f"{base}/state")
    rank_refresh.keep_ranks_current(spark, source, f"{base}/state", f"{base}/ckpt", files_per_batch=1)
    for name in sorted(os.listdir(later)):
        os.rename(os.path.join(later, name), os.path.join(source, name))
    rank_refresh.keep_ranks_current(spark, source, f"{base}/state", f"{base}/ckpt", files_per_batch=1)
    got = {r.title: r.rank for r in rank_refresh.latest_ranks(spark, f"{base}/state").collect()}

    current_dir = tempfile.mkdtemp(prefix="linkrank-current-")
    feed.track_current_revisions(spark, source, f"{current_dir}/t", f"{current_dir}/c")
    merged = feed.merge_adjacency(dump, feed.current_revisions(spark, f"{current_dir}/t"))
    edges = merged.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    expected = {r.title: r.rank for r in rank_iterations(edges, merged.count())[8].collect()}
    assert got.keys() == expected.keys()
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, rel=1e-9, abs=1e-15)
