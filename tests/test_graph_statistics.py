"""Graph statistics and approximate jobs checked against the single-process model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from linkrank.plans import record_queries as Q
from linkrank.plans.catalog import read_table
from tests.model import Model, reason, trim


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = read_table(spark, folder, "page_records").collect()
    return folder, Model([r.xml for r in rows]), rows


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_degrees_and_link_sets(spark, case):
    folder, m, _ = case
    sources = {s for s, _ in m.edges}
    targets = {d for _, d in m.edges}
    titles = {t.replace(" ", "_") for t, _ in m.pages}
    indeg = Counter(d for _, d in m.edges)
    outdeg = Counter(s for s, _ in m.edges)
    assert as_dict(Q.in_degree(spark, folder), "title", "in_degree") == \
        {v: indeg.get(v, 0) for v in sources | targets}
    assert as_dict(Q.out_degree_distribution(spark, folder), "out_degree", "titles") == \
        dict(Counter(outdeg.values()))
    assert as_dict(Q.red_links(spark, folder), "title", "in_degree") == \
        {d: indeg[d] for d in targets - titles}
    assert {r.title for r in Q.unlinked_pages(spark, folder).collect()} == titles - sources - targets
    assert as_dict(Q.orphan_sources(spark, folder), "title", "out_degree") == \
        {s: outdeg[s] for s in sources - targets}
    prefixes = Counter(s.split(":", 1)[0] if ":" in s else "" for s in sources)
    assert as_dict(Q.namespace_sources(spark, folder), "prefix", "sources") == dict(prefixes)


def test_link_accounting(spark, case):
    folder, m, _ = case
    audit = Counter(reason(s, d) for s, _, d in m.normalized)
    assert as_dict(Q.link_filter_audit(spark, folder), "reason", "n") == dict(audit)
    colon = [(s, d) for s, _, d in m.normalized if ":" in d]
    expected = defaultdict(lambda: [0, set()])
    for s, d in colon:
        expected[d.split(":", 1)[0]][0] += 1
        expected[d.split(":", 1)[0]][1].add(s)
    got = {r.prefix: (r.links, r.sources) for r in Q.namespace_link_targets(spark, folder).collect()}
    assert got == {p: (c, len(ss)) for p, (c, ss) in expected.items()}
    found = Counter(s for s, _ in m.occurrences)
    kept = Counter(s for s, _ in m.kept)
    distinct = Counter(s for s, _ in m.edges)
    got = {r.title: (r.found, r.kept, r.distinct_targets) for r in Q.page_link_counts(spark, folder).collect()}
    assert got == {s: (found[s], kept[s], distinct[s]) for s in found}
    times = Counter(m.kept)
    assert {(r.src, r.dst): r.times for r in Q.repeated_links(spark, folder).collect()} == \
        {e: c for e, c in times.items() if c > 1}


def test_record_level_jobs(spark, case):
    folder, m, rows = case
    records = {}
    for row, parsed in zip(rows, m.parsed):
        records[(row.dump_name, row.byte_offset)] = parsed
    by_title = Counter(p[1].replace(" ", "_") for p in records.values() if p[0] is None)
    assert as_dict(Q.duplicate_titles(spark, folder), "title", "records") == \
        {t: c for t, c in by_title.items() if c > 1}
    multi = {k: (p[1].replace(" ", "_"), p[4]) for k, p in records.items() if p[0] is None and p[4] >= 2}
    got = {(r.dump_name, r.byte_offset): (r.title, r.revisions) for r in Q.multi_revision_pages(spark, folder).collect()}
    assert got == multi
    redirects = {(p[1].replace(" ", "_"), trim(p[3]).replace(" ", "_"))
                 for p in m.parsed if p[0] is None and p[3] is not None}
    assert {(r.title, r.redirect_to) for r in Q.redirect_pages(spark, folder).collect()} == redirects


def test_rank_summaries(spark, case):
    folder, m, _ = case
    n, history = m.ranks()
    r1, r8 = history[1], history[8]
    sources = {s for s, _ in m.edges}
    titles = {t.replace(" ", "_") for t, _ in m.pages}
    changes = {r.title: r for r in Q.rank_changes(spark, folder).collect()}
    assert set(changes) == set(r8)
    for t, r in changes.items():
        assert r.change == pytest.approx(r8[t] - r1[t], abs=1e-15)
        assert r.in_report_8 == (r8[t] >= 5 / n) and r.in_report_1 == (r1[t] >= 5 / n)
    dead = {r.title: (r.has_page, r.rank) for r in Q.dead_end_titles(spark, folder).collect()}
    assert set(dead) == set(r8) - sources
    assert all(has == (t in titles) for t, (has, _) in dead.items())
    buckets = Counter(math.floor(math.log10(v * n)) for v in r8.values())
    assert as_dict(Q.rank_histogram(spark, folder), "bucket", "titles") == dict(buckets)
    top = Q.top_k_pages(spark, folder).collect()
    order = sorted(r8.items(), key=lambda tv: (-float(f"{tv[1]:.11e}"), tv[0].encode("utf-8")))[:100]
    assert [(r.position, r.title) for r in top] == [(i + 1, t) for i, (t, _) in enumerate(order)]
    ranked = {r.title: (r.rank, list(r.links)) for r in Q.ranked_adjacency(spark, folder).collect()}
    links = defaultdict(set)
    for s, d in m.edges:
        links[s].add(d)
    assert {t: v[1] for t, v in ranked.items()} == \
        {s: sorted(ls, key=lambda x: x.encode("utf-8")) for s, ls in links.items()}


def test_parameterized_run(spark, case):
    folder, m, _ = case
    n, history = m.ranks(iterations=20, damping=0.5)
    from tests.model import report
    expected = sorted((k, p, t) for k, p, t, _ in report(history, n, at=(5, 20), factor=2.0))
    assert sorted((r.iteration, r.position, r.title) for r in Q.rank_parameterized(spark, folder).collect()) == expected


def test_approximate_jobs(spark, case):
    folder, m, _ = case
    n, history = m.ranks()
    exact_targets = len({d for _, d in m.edges})
    assert abs(Q.approx_distinct_targets(spark, folder).first().targets - exact_targets) <= 0.02 * exact_targets
    assert abs(Q.approx_page_count(spark, folder).first().n - n) <= 0.02 * n
    values = sorted(history[8].values())
    for r in Q.approx_rank_quantiles(spark, folder).collect():
        positions = [i + 1 for i, v in enumerate(values) if abs(v - r.rank) <= 1e-12 * v]
        assert positions and min(abs(p - r.q * len(values)) for p in positions) <= 0.01 * len(values) + 1
    total = len(m.kept)
    counts = Counter(d for _, d in m.kept)
    got = as_dict(Q.approx_top_targets(spark, folder), "title", "links")
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.005 * total and abs(c - counts[t]) <= 0.001 * total for t, c in got.items())
