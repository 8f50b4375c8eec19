"""Stage jobs over stored run files, checked against a line-by-line model."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from linkrank.plans import file_jobs, record_queries
from linkrank.plans.catalog import read_table
from tests.model import trim

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse(line):
    pieces = [trim(p) for p in line.split("    ")]
    pieces = [p for p in pieces if p]
    if len(pieces) >= 2 and NUMBER.fullmatch(pieces[1]):
        return pieces[0], float(pieces[1]), pieces[2:]
    return None


def runs(spark, folder):
    """{run: {iteration: {title: (max rank, set of links)}}} of valid lines."""
    out = defaultdict(lambda: defaultdict(dict))
    for r in read_table(spark, folder, "adjacency_lines").collect():
        got = parse(r.line)
        if got is None:
            continue
        title, rank, links = got
        old = out[r.run_id][r.iteration].get(title, (rank, set()))
        out[r.run_id][r.iteration][title] = (max(old[0], rank), old[1] | set(links))
    return out


def graph(file):
    return ({(t, d) for t, (_, ls) in file.items() for d in ls}, set(file))


def test_round_trips(spark, small):
    ranked = {r.title: (r.rank, list(r.links)) for r in record_queries.ranked_adjacency(spark, small).collect()}
    back = {r.title: (r.rank, list(r.links)) for r in file_jobs.adjacency_roundtrip(spark, small).collect()}
    assert back == ranked
    ranks = {r.title: r.rank for r in record_queries.rank_iter8(spark, small).collect()}
    assert {r.title: r.rank for r in file_jobs.rank_roundtrip(spark, small).collect()} == ranks
    n = record_queries.page_count(spark, small).first().n
    assert file_jobs.count_roundtrip(spark, small).first().n == n


def test_round_trip_of_awkward_titles(spark):
    from linkrank.operators import sinks
    from linkrank.session import scratch_path
    from linkrank.sources import stored
    # Made-up titles with quotes, ampersands, non-ASCII text and a tiny rank.
    rows = [('Say_"hi"', 1.5e-4, ["B&C", "Ærø"]), ("Ærø", 0.455, []), ("B&C", 1 / 3, ['Say_"hi"'])]
    df = spark.createDataFrame(rows, "title string, rank double, links array<string>")
    path = scratch_path(spark, "awkward")
    sinks.write_ranked_adjacency(df, path)
    assert sorted((r.title, r.rank, list(r.links)) for r in stored.read_adjacency_files(spark, path).collect()) == \
        sorted(rows)
