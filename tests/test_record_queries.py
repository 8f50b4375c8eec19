"""Page-record jobs checked against the independent single-process model."""

from __future__ import annotations

from collections import Counter

import pytest

from linkrank.plans import record_queries as Q
from linkrank.plans.catalog import read_table
from tests.model import Model, report

FOLDERS = ["small", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    xmls = [r.xml for r in read_table(spark, folder, "page_records").select("xml").collect()]
    return folder, Model(xmls)


def rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_pages(spark, case):
    folder, m = case
    assert rows(Q.page_extraction(spark, folder), "title", "text") == Counter(m.pages)


def test_rejects(spark, case):
    folder, m = case
    expected = Counter(r for (r, *_rest) in m.parsed if r is not None)
    got = {r.reason: r.n for r in Q.page_rejects(spark, folder).collect()}
    assert got == dict(expected)


def test_links(spark, case):
    folder, m = case
    assert rows(Q.wikilink_extraction(spark, folder), "src", "raw") == Counter(m.occurrences)
    assert rows(Q.link_normalization(spark, folder), "src", "raw", "dst") == Counter(m.normalized)
    assert rows(Q.link_filters(spark, folder), "src", "dst") == Counter(m.kept)
    assert set(rows(Q.distinct_edges(spark, folder), "src", "dst")) == m.edges


def test_ranks_and_reports(spark, case):
    folder, m = case
    n, history = m.ranks()
    assert Q.page_count(spark, folder).first().n == n
    got = {(r.iteration, r.title): r.rank for r in Q.ranks_all_iterations(spark, folder).collect()}
    expected = {(k, t): v for k, ranks in history.items() for t, v in ranks.items()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-12, abs=1e-15)
    got_report = sorted((r.iteration, r.position, r.title) for r in Q.top_pages(spark, folder).collect())
    assert got_report == sorted((k, p, t) for k, p, t, _ in report(history, n))


def test_rank_laws(spark, case):
    folder, m = case
    n, _ = m.ranks()
    stacked = Q.ranks_all_iterations(spark, folder)
    floor = 0.15 / n
    assert stacked.where(stacked["rank"] < floor * (1 - 1e-12)).count() == 0
    mass = {r.iteration: (r.titles, r.rank_sum) for r in Q.rank_mass_by_iteration(spark, folder).collect()}
    sources = {s for s, _ in m.edges}
    ranks = {(r.iteration, r.title): r.rank for r in stacked.collect()}
    for k in range(2, 9):
        titles, total = mass[k]
        prev_sources = sum(ranks[(k - 1, s)] for s in sources)
        assert total == pytest.approx(0.15 * titles / n + 0.85 * prev_sources, rel=1e-9)


def test_seed_and_contributions(spark, case):
    folder, m = case
    n, history = m.ranks()
    seeds = {r.title: r.rank for r in Q.initial_ranks(spark, folder).collect()}
    assert seeds == {s: 1.0 / n for s, _ in m.edges}
    totals = {r.title: r.total for r in Q.rank_contributions(spark, folder).collect()}
    assert totals.keys() == history[1].keys()
    for t, total in totals.items():
        assert 0.15 / n + 0.85 * total == pytest.approx(history[1][t], rel=1e-12)
