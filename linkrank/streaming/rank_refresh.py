"""Keep ranks current while revisions stream in.

State lives in a folder of versions, one per micro-batch that changed anything::

    <state>/version=<v>/adjacency/        (title, out_degree, links) of the current graph
    <state>/version=<v>/n/                N of that graph
    <state>/version=<v>/ranks/iteration=k ranks of every iteration, k = 1..8
    <state>/current/                      current revision per title (upserts)

Each micro-batch of the current-revision stream (titles whose newest counted
revision arrived) finds the sources it touches, rebuilds only their adjacency
rows, and refreshes every iteration's ranks from the previous version with
``refresh_iterations``, which walks only the neighbourhood of the change. A
version is written completely before its ranks folder commits; a replayed batch
finds its version committed and does nothing. Nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.incremental import changed_sources, refresh_iterations
from linkrank.operators.rank import DAMPING, ITERATIONS, rank_iterations, ranks_by_iteration
from linkrank.session import ensure_checkpoint_dir
from linkrank.streaming import feed

VERSION_DIGITS = 12


def _version_path(state: str, version: int) -> str:
    return f"{state.rstrip('/')}/version={version:0{VERSION_DIGITS}d}"


def _committed_versions(spark: SparkSession, state: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{state.rstrip('/')}/version=*/ranks/_SUCCESS")
    fs = pattern.getFileSystem(conf)
    found = []
    for status in fs.globStatus(pattern) or []:
        name = status.getPath().getParent().getParent().getName()
        found.append(int(name.split("=", 1)[1].split(".", 1)[0]))
    return sorted(set(found))


def _write_version(spark: SparkSession, state: str, version: int, adjacency: DataFrame,
                   n: int, ranks: dict[int, DataFrame]) -> None:
    base = _version_path(state, version)
    if version in _committed_versions(spark, state):
        return
    # A half-written version from a stopped attempt is left alone; this attempt
    # writes beside it and only the ranks commit marker makes a version visible.
    attempt = base if not _exists(spark, base) else f"{base}.attempt-{uuid.uuid4().hex}"
    adjacency.select("title", "out_degree", "links").write.parquet(f"{attempt}/adjacency")
    spark.createDataFrame([(n,)], "n bigint").write.parquet(f"{attempt}/n")
    stacked = ranks_by_iteration({k: r.select("title", "rank") for k, r in ranks.items()})
    stacked.write.partitionBy("iteration").parquet(f"{attempt}/ranks")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _committed_folder(spark: SparkSession, state: str, version: int) -> str:
    """The folder holding a committed version: its own, or a later attempt's."""
    base = _version_path(state, version)
    if _exists(spark, f"{base}/ranks/_SUCCESS"):
        return base
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}.attempt-*/ranks/_SUCCESS")
    status = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)[0]
    return status.getPath().getParent().getParent().toString()


def _read_version(spark: SparkSession, state: str, version: int, iterations: int):
    base = _committed_folder(spark, state, version)
    adjacency = spark.read.parquet(f"{base}/adjacency")
    n = int(spark.read.parquet(f"{base}/n").first()["n"])
    stacked = spark.read.parquet(f"{base}/ranks")
    ranks = {k: stacked.where(F.col("iteration") == k).select("title", "rank") for k in range(1, iterations + 1)}
    return adjacency, n, ranks


def seed_state(spark: SparkSession, adjacency: DataFrame, state: str,
               iterations: int = ITERATIONS, damping: float = DAMPING) -> None:
    """Version 0: a full ranking of the starting adjacency (for example the dump's)."""
    if _committed_versions(spark, state):
        return
    edges = adjacency.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    n = adjacency.count()
    _write_version(spark, state, 0, adjacency, n, rank_iterations(edges, n, iterations=iterations,
                                                                  damping=damping))


def latest_ranks(spark: SparkSession, state: str, iterations: int = ITERATIONS) -> DataFrame:
    """(title, rank) of the last iteration in the newest committed version."""
    versions = _committed_versions(spark, state)
    _, _, ranks = _read_version(spark, state, versions[-1], iterations)
    return ranks[iterations]


def refresh_batch(spark: SparkSession, updates: DataFrame, batch_id: int, state: str,
                  iterations: int = ITERATIONS, damping: float = DAMPING) -> None:
    """Apply one micro-batch of current-revision updates to the rank state."""
    version = batch_id + 1
    if version in _committed_versions(spark, state) or updates.isEmpty():
        return
    current_table = f"{state.rstrip('/')}/current"
    updates.write.parquet(f"{current_table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    previous = [v for v in _committed_versions(spark, state) if v < version][-1]
    old_adjacency, old_n, old_ranks = _read_version(spark, state, previous, iterations)
    touched = feed.feed_source(updates).select(F.col("src").alias("title")).distinct()
    # Every current revision of a touched source (titles that normalise alike merge).
    current = feed.feed_source(feed.current_revisions(spark, current_table)).join(
        touched.withColumnRenamed("title", "src"), "src", "left_semi").drop("src")
    new_rows = feed.feed_adjacency(current)
    new_adjacency = (old_adjacency.join(touched, "title", "left_anti")
                     .select("title", "out_degree", "links").unionByName(new_rows))
    base = _version_path(state, version)
    staged = f"{base}.staged-{uuid.uuid4().hex}"
    new_adjacency.write.parquet(staged)
    new_adjacency = spark.read.parquet(staged)
    new_n = new_adjacency.count()

    def edges(adj: DataFrame) -> DataFrame:
        return adj.select(F.col("title").alias("src"), F.explode("links").alias("dst"), F.col("out_degree").alias("deg"))

    # Most edits leave a page's links as they were.
    ensure_checkpoint_dir(spark)
    changed = changed_sources(old_adjacency.join(touched, "title", "left_semi"),
                              new_adjacency.join(touched, "title", "left_semi")).checkpoint()
    ranks = refresh_iterations(old_ranks, old_n, new_n, edges(old_adjacency), edges(new_adjacency),
                               changed, iterations, damping)
    _write_version(spark, state, version, new_adjacency, new_n, ranks)


def keep_ranks_current(spark: SparkSession, source: str, state: str, checkpoint: str,
                       files_per_batch: int | None = None, trigger: dict | None = None,
                       iterations: int = ITERATIONS, damping: float = DAMPING):
    """Run the refresh as a stream over the revision feed; ``seed_state`` must have run."""
    latest = feed.latest_per_title(feed.read_feed(spark, source, files_per_batch))
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: refresh_batch(spark, batch, batch_id, state,
                                                                  iterations, damping))
              .option("checkpointLocation", checkpoint))
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
    return query
