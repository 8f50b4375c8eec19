"""The whole run: reports, written files, and resuming after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest

from linkrank.operators.stored_graph import next_ranks, open_graph, seed_ranks, store_graph
from linkrank.plans import file_jobs
from linkrank.plans.catalog import read_table
from linkrank.plans.link_graph import LinkGraph
from linkrank.plans.pipeline import run_from_records, run_iterations
from linkrank.sources import stored
from tests.model import Model, report


def test_records_to_reports_and_files(spark, small):
    out = tempfile.mkdtemp(prefix="linkrank-run-")
    got = run_from_records(read_table(spark, small, "page_records"), out, ranked_adjacency=True)
    m = Model([r.xml for r in read_table(spark, small, "page_records").collect()])
    n, history = m.ranks()
    assert sorted((r.iteration, r.position, r.title) for r in got.collect()) == \
        sorted((k, p, t) for k, p, t, _ in report(history, n))
    assert stored.read_count_file(spark, f"{out}/count").first().n == n
    for k in range(1, 9):
        ranks = {r.title: r.rank for r in stored.read_rank_files(spark, f"{out}/ranks/iteration={k}").collect()}
        assert ranks == pytest.approx(history[k], rel=1e-12)
        ranked = [r.value.split("    ") for r in spark.read.text(f"{out}/adjacency_ranked/iteration={k}").collect()]
        assert {title: float(rank) for title, rank, *_ in ranked} == pytest.approx({t: history[k][t] for t, _ in m.edges}, rel=1e-12)
        assert {(title, link) for title, _, *links in ranked for link in links} == m.edges
        assert [row[0] for row in ranked] == sorted({t for t, _ in m.edges})
    lines = [r.value for r in spark.read.text(f"{out}/adjacency").collect()]
    titles = [line.split("    ")[0] for line in lines]
    assert titles == sorted(titles, key=lambda t: t.encode("utf-8"))
    assert all("    1.0    \t" in line for line in lines)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert set(rejects.columns) >= {"dump_name", "byte_offset", "reason", "xml"}
    assert rejects.count() == sum(1 for r in m.parsed if r[0] is not None)
    report_1 = [r.value.split("\t")[0] for r in spark.read.text(f"{out}/reports/iteration=1").collect()]
    assert report_1 == [t for k, p, t, _ in sorted(report(history, n)) if k == 1]


def test_resume_after_a_stop(spark, small):
    records = read_table(spark, small, "page_records")
    path = f"{tempfile.mkdtemp(prefix='linkrank-graph-')}/it's stored"
    store_graph(LinkGraph(records).adjacency, path)
    graph = open_graph(spark, path)
    n = graph.count()
    stopped = tempfile.mkdtemp(prefix="linkrank-stop-")
    run_iterations(spark, graph, n, stopped, iterations=3)
    before = {k: os.path.getmtime(f"{stopped}/state/iteration={k}/_SUCCESS") for k in (1, 2, 3)}
    resumed = run_iterations(spark, graph, n, stopped, iterations=8)
    assert before == {k: os.path.getmtime(f"{stopped}/state/iteration={k}/_SUCCESS") for k in (1, 2, 3)}
    fresh = run_iterations(spark, graph, n, tempfile.mkdtemp(prefix="linkrank-fresh-"), iterations=8)
    a = {r.title: r.rank for r in resumed[8].collect()}
    b = {r.title: r.rank for r in fresh[8].collect()}
    assert a == b


def test_empty_graph_gives_empty_typed_results(spark):
    # Made-up records whose links are all dropped by the filters.
    records = spark.createDataFrame(
        [("d", 0, "<page><title>A</title><revision><text>[[Help:x]] [[A]]</text></revision></page>")],
        "dump_name string, byte_offset bigint, xml string")
    got = run_from_records(records, tempfile.mkdtemp(prefix="linkrank-empty-"))
    assert got.count() == 0
    assert got.columns == ["iteration", "position", "title", "rank"]


def test_half_written_step_is_redone_beside_it(spark, small):
    records = read_table(spark, small, "page_records")
    out = tempfile.mkdtemp(prefix="linkrank-partial-")
    # A folder without a commit marker, as a stopped run leaves it.
    os.makedirs(f"{out}/state/iteration=1")
    open(f"{out}/state/iteration=1/part-00000-left-over.txt", "w").close()
    got = run_from_records(records, out)
    assert os.path.exists(f"{out}/state/iteration=1/part-00000-left-over.txt")
    fresh = run_from_records(records, tempfile.mkdtemp(prefix="linkrank-clean-"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, fresh.collect()))


def test_a_stored_graph_is_ranked_where_it_lies(spark, tmp_path):
    adjacency = spark.createDataFrame(
        [("A", 2, ["B", "C"]), ("", 1, ["A"]), ("D", 1, ["D"])], "title string, out_degree int, links array<string>")
    store_graph(adjacency, f"{tmp_path}/graph")
    graph = open_graph(spark, f"{tmp_path}/graph")
    assert sorted(map(tuple, graph.collect())) == sorted(map(tuple, adjacency.collect()))
    first = next_ranks(graph, seed_ranks(graph, 3), 3).checkpoint()
    assert {r.title: r.rank for r in first.collect()} == pytest.approx(
        {"A": 0.05 + 0.85 / 3, "B": 0.05 + 0.85 / 6, "C": 0.05 + 0.85 / 6, "": 0.05, "D": 0.05 + 0.85 / 3})
    plan = next_ranks(graph, first, 3)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanged) == 2, plan  # the ranks, and what they pass on; the links stay
    assert not spark.catalog.listTables()
