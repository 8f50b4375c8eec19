"""Jobs that write the run's text files and read them back.

Output goes to a folder given by the caller; the table-folder entry points pick
a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.files import OutputFolder, path_exists
from linkrank.operators import graph as G
from linkrank.operators import sinks
from linkrank.plans.catalog import DUMP_CHUNKS, PAGE_RECORDS, read_table
from linkrank.plans.link_graph import LinkGraph
from linkrank.plans.pipeline import replace_run, run_from_records
from linkrank.session import scratch_path
from linkrank.sources import stored
from linkrank.sources.records import frame_chunks


def dump_to_adjacency(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(title, out_degree, links); writes rejects and the first adjacency file.

    Malformed and incomplete records are quarantined as parquet with their
    dump_name, byte_offset and reason; the adjacency file has one line per
    title in byte order: title, 4 spaces, 1.0, 4 spaces, tab, each target + 4 spaces.
    """
    out = (out_dir or scratch_path(spark, "adjacency")).rstrip("/")
    graph = LinkGraph(read_table(spark, folder, PAGE_RECORDS))
    (graph.parsed.where(F.col("reason").isNotNull())
     .select("dump_name", "byte_offset", "reason", "xml")
     .write.parquet(f"{out}/rejects"))
    sinks.write_seed_adjacency(graph.adjacency, f"{out}/adjacency")
    return graph.adjacency


def records_to_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(iteration, position, title, rank): the whole run from the page records."""
    out = out_dir or scratch_path(spark, "run")
    return run_from_records(read_table(spark, folder, PAGE_RECORDS), out)


def adjacency_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(title, rank, links) of the ranked adjacency, written as text and read back."""
    graph = LinkGraph(read_table(spark, folder, PAGE_RECORDS))
    ranked = graph.adjacency.join(graph.ranks[8], "title", "inner").select("title", "rank", "links")
    out = out_dir or scratch_path(spark, "ranked-adjacency")
    sinks.write_ranked_adjacency(ranked, out)
    return stored.read_adjacency_files(spark, out)


def rank_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(title, rank) of the final ranks, written as title tab rank and read back.

    Ranks that the folder holds from an earlier run are replaced.
    """
    graph = LinkGraph(read_table(spark, folder, PAGE_RECORDS))
    output = OutputFolder(spark, out_dir or scratch_path(spark, "ranks"))
    run = output.begin()
    sinks.write_ranks(graph.ranks[8], run)
    output.publish(run)
    return stored.read_rank_files(spark, output.current())


def count_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(n): the page count written as its one-line count file and read back."""
    graph = LinkGraph(read_table(spark, folder, PAGE_RECORDS))
    out = out_dir or scratch_path(spark, "count")
    sinks.write_count(G.page_count(graph.edges), out)
    return stored.read_count_file(spark, out)


def rerun_over_old_output(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(iteration, title, rank, links): the ranked adjacency in a folder after a second run replaced the first.

    The first run ranks the dump files with damping 0.5 in ten iterations, the second one the page
    records with the usual settings. Only the second run's files remain.
    """
    output = OutputFolder(spark, out_dir or scratch_path(spark, "replaced-run"))
    replace_run(frame_chunks(read_table(spark, folder, DUMP_CHUNKS)).withColumnRenamed("start", "byte_offset"),
                output, damping=0.5, iterations=10)
    replace_run(read_table(spark, folder, PAGE_RECORDS), output)
    output.remove_replaced()
    ranked = f"{output.current()}/adjacency_ranked"
    if not path_exists(spark, ranked):  # a graph without links
        return spark.createDataFrame([], "iteration int, title string, rank double, links array<string>")
    return stored.read_ranked_adjacencies(spark, ranked)
