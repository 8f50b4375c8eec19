"""The revision feed as Structured Streaming jobs.

* ``land_revisions``: every revision exactly once. Deduplication on ``rev_id`` is
  keyed streaming state (only the key is stored), so a redelivery is dropped
  however long after the first copy it arrives; no watermark is used, because
  delivery times are not strictly ordered and a watermark would discard genuine
  late rows. The file sink commits each micro-batch in its own log, so a stop
  and restart from the checkpoint neither loses nor repeats rows.
* ``track_current_revisions``: the current revision of every title, as an upsert
  keyed by title. A streaming aggregation keeps, per title, the counted revision
  with the greatest (ts, rev_id) - an order-independent maximum, so lateness,
  batch sizes and redeliveries do not matter. Each micro-batch writes only the
  titles it changed, into its own folder (a replayed batch writes a second
  attempt folder, which cannot change a maximum); ``current_revisions`` reads the
  newest row per title.
* ``feed_adjacency`` and ``merge_adjacency``: the graph of the current revisions
  and its merge into a dump's adjacency table.

Both streams use the ``availableNow`` trigger: they process everything delivered
so far in bounded micro-batches and stop, which is how a scheduled job consumes a
feed; a long-running job passes another trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import trim_blank, underscore
from linkrank.operators import graph as G

EDIT_SCHEMA = ("rev_id bigint, page_id bigint, title string, ns int, ts timestamp, received timestamp, "
               "user_name string, minor boolean, op string, comment string, text string")
DELETE = "delete"


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None,
              base_path: str | None = None) -> DataFrame:
    """The feed (a folder of parquet files in delivery order, or one file) as a stream.

    For a single file, ``base_path`` names the folder that holds it.
    """
    reader = spark.readStream.schema(EDIT_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def land_revisions(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_batch: int | None = None, trigger: dict | None = None,
                   base_path: str | None = None):
    """Append each distinct revision of the feed to the parquet table exactly once."""
    unique = read_feed(spark, source, files_per_batch, base_path).dropDuplicates(["rev_id"])
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _run(writer, trigger)


def counted_revisions(edits: DataFrame) -> DataFrame:
    """Revisions that decide a title's current state: deletes and edits with text."""
    return edits.where((F.col("op") == DELETE) | F.col("text").isNotNull())


def latest_per_title(edits: DataFrame) -> DataFrame:
    """(title, page_id, rev_id, ts, op, text): the newest counted revision per title."""
    best = F.max(F.struct("ts", "rev_id", "page_id", "op", "text")).alias("best")
    return (counted_revisions(edits).groupBy("title").agg(best)
            .select("title", "best.page_id", "best.rev_id", "best.ts", "best.op",
                    F.when(F.col("best.op") == DELETE, F.lit(None).cast("string"))
                    .otherwise(F.col("best.text")).alias("text")))


def track_current_revisions(spark: SparkSession, source: str, table: str, checkpoint: str,
                            files_per_batch: int | None = None, trigger: dict | None = None,
                            base_path: str | None = None):
    """Upsert the current revision of every title into ``table`` as the feed arrives."""
    latest = latest_per_title(read_feed(spark, source, files_per_batch, base_path))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch lands in its own attempt folder; readers take the
        # newest row per title, so a repeated attempt changes nothing.
        batch.write.parquet(f"{table.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger)


def current_revisions(spark: SparkSession, table: str) -> DataFrame:
    """The current-revision table: the newest upserted row per title."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(table)
    best = F.max(F.struct("ts", "rev_id", "page_id", "op", "text")).alias("best")
    return (rows.groupBy("title").agg(best)
            .select("title", "best.page_id", "best.rev_id", "best.ts", "best.op", "best.text"))


def feed_source(current: DataFrame) -> DataFrame:
    """Add ``src``: the title trimmed of U+0000..U+0020 with spaces as underscores."""
    return current.withColumn("src", underscore(trim_blank("title")))


def feed_adjacency(current: DataFrame) -> DataFrame:
    """(title, out_degree, links) of the current, not deleted revisions.

    Links come from the wikitext as delivered (no XML decoding); titles that map
    to the same source merge.
    """
    live = feed_source(current).where(F.col("op") != DELETE)
    pages = live.select(F.col("src").alias("title"), "text")
    occurrences = pages.select(F.col("title").alias("src"),
                               F.explode(G.raw_links(F.col("text"))).alias("raw"))
    edges = G.distinct_edges(G.kept_links(G.normalized_links(occurrences)))
    return G.adjacency(edges)


def merge_adjacency(dump_adjacency: DataFrame, current: DataFrame) -> DataFrame:
    """The dump's adjacency with every source the feed touched replaced.

    A source with a current revision takes its feed row, or no row after a
    delete or when none of its links survives; other sources keep their row.
    """
    touched = feed_source(current).select(F.col("src").alias("title")).distinct()
    kept = dump_adjacency.join(touched, "title", "left_anti")
    return kept.select("title", "out_degree", "links").unionByName(
        feed_adjacency(current).select("title", "out_degree", "links"))
