"""The whole run: page records to adjacency, count, per-iteration ranks and reports.

Output folder layout (each a directory of part files)::

    rejects/               quarantined records with dump_name, byte_offset, reason (parquet)
    graph/                 every source with its degree and links, bucketed by title (parquet)
    adjacency/             first adjacency file, title byte order
    count/                 'N=' tab n
    state/iteration=k/     each iteration's ranks as parquet: the restart points
    ranks/iteration=k/     title tab rank, one folder per iteration
    adjacency_ranked/iteration=k/  ranked adjacency after each iteration, title byte order (if asked for)
    reports/iteration=k/   title tab rank of the report, highest first, apart from the rank files

Each iteration's ranks are also written as parquet under ``state/iteration=k``;
the next iteration reads them back, which cuts lineage (a lost executor replays
at most one iteration), and a stopped run resumes from the last iteration whose
write committed (Spark's ``_SUCCESS`` marker) instead of starting over. Nothing
existing is ever removed: a step left half-written by a stopped run is redone in
a new attempt folder beside it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.files import OutputFolder, input_version, path_exists
from linkrank.operators import graph as G
from linkrank.operators import sinks
from linkrank.operators.rank import DAMPING, ITERATIONS, ranks_by_iteration
from linkrank.operators.report import FACTOR, REPORT_ITERATIONS, report
from linkrank.operators.stored_graph import next_ranks, open_graph, seed_ranks, store_graph
from linkrank.plans.link_graph import LinkGraph
from linkrank.sources import stored


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def resolve_step(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """(where a resumable step writes - None when done, where its result is read).

    A committed folder is reused and a fresh path is written directly. A folder
    left uncommitted by a stopped run is never removed: the step writes a new
    attempt folder beside it (``<path>.attempt-<id>``), and a committed attempt
    from an earlier restart is reused.
    """
    if committed(spark, path):
        return None, path
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.attempt-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().toString()
        if committed(spark, attempt):
            return None, attempt
    if not path_exists(spark, path):
        return path, path
    fresh = f"{path.rstrip('/')}.attempt-{uuid.uuid4().hex}"
    return fresh, fresh


def run_iterations(spark: SparkSession, graph: DataFrame, n: int, out_dir: str,
                   iterations: int = ITERATIONS, damping: float = DAMPING,
                   resume: bool = True, ranked_adjacency: bool = False) -> dict[int, DataFrame]:
    """Rank a stored graph; return {k: (title, rank)} for every iteration.

    Each iteration's ranks are committed as parquet under ``state/iteration=k``
    and the next iteration reads them back. With ``resume``, committed
    iterations are read instead of recomputed. Afterwards one write produces the
    text rank file of every iteration (``ranks/iteration=k``) and, if asked for,
    another one its ranked adjacency (``adjacency_ranked/iteration=k``).
    """
    base = out_dir.rstrip("/")
    ranks = seed_ranks(graph, n)
    out: dict[int, DataFrame] = {}
    for k in range(1, iterations + 1):
        target, state = _step(spark, f"{base}/state/iteration={k}", resume)
        if target:
            next_ranks(graph, ranks, n, damping).write.parquet(target)
        ranks = spark.read.parquet(state)
        out[k] = ranks
    if not out:
        return out
    target, _ = _step(spark, f"{base}/ranks", resume)
    if target:
        (ranks_by_iteration(out)
         .select("iteration", sinks.rank_line(F.col("title"), F.col("rank")).alias("value"))
         .write.partitionBy("iteration").text(target))
    if ranked_adjacency:
        target, _ = _step(spark, f"{base}/adjacency_ranked", resume)
        if target:
            sinks.write_ranked_adjacencies(graph.select("title", "links"), ranks_by_iteration(out), target)
    return out


def run_from_records(records: DataFrame, out_dir: str, damping: float = DAMPING,
                     iterations: int = ITERATIONS, at: Sequence[int] = REPORT_ITERATIONS,
                     factor: float = FACTOR, resume: bool = True, ranked_adjacency: bool = False) -> DataFrame:
    """Run everything from framed page records; return the report rows.

    With ``ranked_adjacency`` the run also keeps the adjacency with the ranks of every
    iteration, which takes as many times the graph's space.

    ``records`` needs an ``xml`` column; any other columns (such as dump_name and
    byte_offset) are kept on the quarantined rejects. Records are parsed once:
    the parse is persisted (without the XML of good pages) and feeds both the
    quarantine and the graph.
    """
    spark = records.sparkSession
    base = _run_folder(records, out_dir.rstrip("/"), [damping, iterations, list(at), factor])
    extra = [c for c in records.columns if c != "xml"]

    adjacency_target, _ = _step(spark, f"{base}/adjacency", resume)
    if adjacency_target:
        parsed = (LinkGraph(records).parsed
                  .withColumn("xml", F.when(F.col("reason").isNotNull(), F.col("xml")))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        target, _ = _step(spark, f"{base}/rejects", resume)
        if target:
            parsed.where(F.col("reason").isNotNull()).select(*extra, "reason", "xml").write.parquet(target)
        pages = parsed.where(F.col("reason").isNull()).select("title", "text")
        graph_target, graph_path = _step(spark, f"{base}/graph", resume)
        if graph_target:
            store_graph(G.adjacency(G.pages_to_links(pages)), graph_target)
        sinks.write_seed_adjacency(open_graph(spark, graph_path), adjacency_target)
        parsed.unpersist()
    else:
        _, graph_path = _step(spark, f"{base}/graph", resume)
    # All later steps read the stored graph: none parses XML or moves the links again, and titles
    # that lines of text can't hold (empty, or with a line feed) keep their links.
    graph = open_graph(spark, graph_path)

    count_target, count_path = _step(spark, f"{base}/count", resume)
    if count_target:
        sinks.write_count(graph.agg(F.count(F.lit(1)).alias("n")), count_target)
    n = int(stored.read_count_file(spark, count_path).first()["n"])

    if n == 0:
        return spark.createDataFrame([], "iteration int, position bigint, title string, rank double")
    ranks = run_iterations(spark, graph, n, base, iterations, damping, resume, ranked_adjacency)
    reported = report(ranks, n, at=at, factor=factor).persist(StorageLevel.MEMORY_AND_DISK)
    target, _ = _step(spark, f"{base}/reports", resume)
    if target:
        (reported.repartitionByRange("iteration", "position").sortWithinPartitions("iteration", "position")
         .select("iteration", sinks.rank_line(F.col("title"), F.col("rank")).alias("value"))
         .write.partitionBy("iteration").text(target))
    return reported


def replace_run(records: DataFrame, output: OutputFolder, **settings) -> DataFrame:
    """Run everything into an output folder and make this its valid run; return the report rows.

    Whatever the folder held before is neither resumed nor extended. Settings are those of
    ``run_from_records``; the ranked adjacency of every iteration is kept.
    """
    run = output.begin()
    reported = run_from_records(records, run, ranked_adjacency=True, **settings)
    output.publish(run)
    return reported


def _run_folder(records: DataFrame, out_dir: str, settings: list) -> str:
    """The folder of the run with these settings and input files: ``out_dir``, or one in it if another run has that.

    So a rerun resumes its own steps only. Records that come from no file are told by their content.
    """
    spark = records.sparkSession
    told = input_version(records) or str(records.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("xml").cast("decimal(38,0)"))).first())
    name = hashlib.md5(repr((settings, told)).encode()).hexdigest()
    target, path = _step(spark, f"{out_dir}/settings", resume=True)
    if target:
        spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(target)
        return out_dir
    return out_dir if spark.read.text(path).first()["value"] == name else f"{out_dir}/run-{name}"


def _step(spark: SparkSession, path: str, resume: bool) -> tuple[str | None, str]:
    """``resolve_step``, or always a fresh attempt when not resuming."""
    if resume:
        return resolve_step(spark, path)
    if not path_exists(spark, path):
        return path, path
    fresh = f"{path.rstrip('/')}.attempt-{uuid.uuid4().hex}"
    return fresh, fresh
