"""Jobs that run again over changed input or settings, and positions at a size that spans partitions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkrank.files import OutputFolder
from linkrank.operators.positions import with_positions
from linkrank.plans import edge_table, file_jobs, record_queries
from linkrank.plans.pipeline import replace_run, run_from_records
from linkrank.sources import stored


def page(title: str, text: str) -> str:
    return f"<page><title>{title}</title><revision><text>{text}</text></revision></page>"


def records(spark, pages):
    rows = [("made-up.xml", i, page(*p)) for i, p in enumerate(pages)]
    return spark.createDataFrame(rows, "dump_name string, byte_offset long, xml string")


@pytest.fixture
def folder() -> str:
    return tempfile.mkdtemp(prefix="linkrank-reruns-")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_gapless(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("extra"))
        got = with_positions(rows, [], [F.col("key").asc()]).agg(
            F.min("position"), F.max("position"), F.count_distinct("position")).first()
        assert tuple(got) == (1, 1_000_000, 1_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_files_that_arrive_later_are_seen(spark, folder):
    path = f"{folder}/page_records.parquet"
    records(spark, [("A", "[[B]]")]).write.parquet(path)
    assert record_queries.page_count(spark, folder).first().n == 1
    records(spark, [("C", "[[B]]")]).write.mode("append").parquet(path)
    assert record_queries.page_count(spark, folder).first().n == 2
    assert {r.title for r in record_queries.rank_iter1(spark, folder).collect()} == {"A", "B", "C"}


def test_edge_files_that_arrive_later_are_seen(spark, folder):
    for n, src in enumerate("AC", 1):
        edges = spark.createDataFrame([(src, "B")], "src string, dst string")
        edges.write.mode("append").parquet(f"{folder}/link_edges.parquet")
        assert edge_table.edge_table_page_count(spark, folder).first().n == n


def test_adjacency_keeps_titles_that_text_files_cannot_hold(spark, folder):
    records(spark, [("", "[[B]]"), ("X\nY", "[[B]]")]).write.parquet(f"{folder}/page_records.parquet")
    got = file_jobs.dump_to_adjacency(spark, folder).collect()
    assert {(r.title, r.out_degree, *r.links) for r in got} == {("", 1, "B"), ("X\nY", 1, "B")}


def test_written_files_hold_the_results(spark, small, folder):
    n = record_queries.page_count(spark, small, f"{folder}/count").first().n
    assert spark.read.text(f"{folder}/count").first().value == f"N=\t{n}"
    rejects = {r.reason: r.n for r in record_queries.page_rejects(spark, small, f"{folder}/rejects").collect()}
    assert spark.read.parquet(f"{folder}/rejects").filter("xml is not null").count() == sum(rejects.values()) > 0
    ranks = record_queries.ranks_all_iterations(spark, small, f"{folder}/ranks")
    assert spark.read.text(f"{folder}/ranks").groupBy("iteration").count().count() == 8
    assert spark.read.text(f"{folder}/ranks").count() == ranks.count()


def test_other_settings_and_input_give_a_fresh_run(spark, folder):
    first = records(spark, [("A", "[[B]]"), ("B", "[[A]] [[C]]"), ("C", "[[A]]")])
    more = first.union(records(spark, [("D", "[[A]]")]))

    def result(frame):
        return [tuple(r) for r in frame.orderBy("iteration", "position").collect()]

    runs = [(first, 0.85), (first, 0.5), (more, 0.85), (first, 0.85)]
    for rows, damping in runs:
        got = run_from_records(rows, f"{folder}/out", damping=damping, factor=0.1)
        fresh = run_from_records(rows, tempfile.mkdtemp(prefix="linkrank-fresh-"), damping=damping, factor=0.1)
        assert result(got) == result(fresh) != []


def test_empty_titles_keep_their_links(spark, folder):
    rows = records(spark, [("", "[[B]]"), ("X\nY", "[[B]]"), ("A", "[[B]]")])
    got = run_from_records(rows, folder, factor=0.0)
    assert {"", "X\nY", "A", "B"} == {r.title for r in got.filter("iteration = 8").collect()}


def test_a_replaced_file_is_seen(spark, folder):
    path, out = f"{folder}/page_records.parquet", f"{folder}/out"
    for pages in ([("A", "[[B]]")], [("A", "[[B]]"), ("C", "[[B]]"), ("E", "[[A]] [[B]]")]):
        records(spark, pages).coalesce(1).write.mode("append").parquet(f"{folder}/new")
        [part] = [name for name in os.listdir(f"{folder}/new") if name.endswith(".parquet")]
        os.replace(f"{folder}/new/{part}", path)  # the same name each time
        assert record_queries.page_count(spark, folder).first().n == len(pages)
        got = run_from_records(spark.read.parquet(path), out, factor=0.0)
        assert {r.title for r in got.collect()} == {"B", *[title for title, _ in pages]}


def test_ranks_replace_those_of_an_earlier_run(spark, folder):
    titles = ["A", "", "X\nY", "T\tU", "\x0bV"]
    for number, linked in enumerate("BC"):
        records(spark, [(title, f"[[{linked}]]") for title in titles]).write.parquet(f"{folder}/{number}/page_records.parquet")
        got = file_jobs.rank_roundtrip(spark, f"{folder}/{number}", f"{folder}/ranks").collect()
        want = record_queries.rank_iter8(spark, f"{folder}/{number}").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and linked in {r.title for r in got}


def files_in(folder):
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names}


def test_a_second_run_replaces_the_first(spark, small, folder):
    got = file_jobs.rerun_over_old_output(spark, small, f"{folder}/used")
    fresh = OutputFolder(spark, f"{folder}/empty")
    replace_run(spark.read.parquet(f"{small}/page_records.parquet"), fresh)
    want = stored.read_ranked_adjacencies(spark, f"{fresh.current()}/adjacency_ranked")
    rows = [sorted((r.iteration, r.title, pytest.approx(r.rank, rel=1e-12), r.links) for r in frame.collect()) for frame in (got, want)]
    assert len(rows[0]) == len(rows[1]) and all(a[:2] == b[:2] and a[3] == b[3] for a, b in zip(*rows, strict=True))
    assert {r[0] for r in rows[0]} == set(range(1, 9))
    runs = {path.removeprefix(f"{folder}/used/").split("/")[0] for path in files_in(f"{folder}/used")}
    assert len(runs) == 2 and "valid" in runs  # the pointer and one run


def test_replacing_keeps_odd_titles_and_files_of_others(spark, folder):
    earlier = OutputFolder(spark, folder)
    replace_run(records(spark, [("Old", "[[Page]]")]), earlier)
    kept = files_in(folder)
    output = OutputFolder(spark, folder)
    pages = [("", "[[B]]"), ("X\nY", "[[B]] [[A]]"), ("T\tU", "[[B]]"), ("A", "[[B]]")]
    replace_run(records(spark, [("Other", "[[B]]")]), output)
    replace_run(records(spark, pages), output)
    output.remove_replaced()
    got = stored.read_ranked_adjacencies(spark, f"{output.current()}/adjacency_ranked").collect()
    assert {(r.iteration, r.title, *r.links) for r in got} == {
        (k, *row) for k in range(1, 9) for row in [("", "B"), ("X\nY", "A", "B"), ("T\tU", "B"), ("A", "B")]}
    assert kept <= files_in(folder)  # written by another object, so not its to remove
