"""Redirects, categories, settled ranks and click depth against plain loops."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from linkrank.operators.redirects import final_targets
from linkrank.plans import title_reports as T
from linkrank.plans.catalog import read_table
from tests.model import Model, reason, trim


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, Model([r.xml for r in read_table(spark, folder, "page_records").collect()])


def follow(pointers: dict[str, str], title: str) -> str:
    seen, at = set(), title
    while at in pointers:
        if at in seen:
            return title
        seen.add(at)
        at = pointers[at]
    return at


def rounded(rank: float) -> float:
    return float(f"{rank:.11e}")


def test_redirect_chains_and_circles(spark):
    pointers = {f"c{i}": f"c{i + 1}" for i in range(11)} | {
        "a": "b", "b": "a", "into": "a", "self": "self", "x": "y"}
    rows = [*pointers.items(), ("two", "x"), ("two", "y"), ("to_two", "two")]
    pointers["to_two"] = "two"
    got = {r.title: r.final for r in final_targets(spark.createDataFrame(rows, "title string, redirect_to string")).collect()}
    assert got == {t: follow(pointers, t) for t in pointers if follow(pointers, t) != t}


def test_redirect_resolved_ranks(spark, case):
    folder, m = case
    targets = defaultdict(set)
    for r, title, _, redirect, _ in m.parsed:
        if r is None and redirect is not None:
            targets[title.replace(" ", "_")].add(trim(redirect).replace(" ", "_"))
    pointers = {t: next(iter(ds)) for t, ds in targets.items() if len(ds) == 1}
    edges = {(follow(pointers, s), follow(pointers, d)) for s, d in m.edges}
    n, history = m.ranks(edges={(s, d) for s, d in edges if reason(s, d) == "kept"})
    merged = Counter(follow(pointers, t) for t in pointers if follow(pointers, t) != t)
    got = {r.title: r for r in T.redirect_resolved_ranks(spark, folder).collect()}
    assert {t: r.merged for t, r in got.items()} == {t: merged[t] for t in history[8]}
    for title, rank in history[8].items():
        assert got[title].rank == pytest.approx(rank, rel=1e-9)
        assert got[title].in_report == (rank >= 5 / n)


def test_category_top_pages(spark, case):
    folder, m = case
    ranks = m.ranks()[1][8]
    members = defaultdict(set)
    for src, _, dst in m.normalized:
        if dst.startswith("Category:") and src in ranks:
            members[dst.removeprefix("Category:")].add(src)
    expected = {(c, i + 1, t) for c, ts in members.items()
                for i, t in enumerate(sorted(ts, key=lambda t: (-rounded(ranks[t]), t.encode()))[:10])}
    assert {(r.category, r.position, r.title) for r in T.category_top_pages(spark, folder).collect()} == expected


def test_converged_ranks(spark, case):
    folder, m = case
    out = defaultdict(set)
    for s, d in m.edges:
        out[s].add(d)
    titles = set(out) | {d for _, d in m.edges}
    p = dict.fromkeys(titles, 1 / len(titles))
    for _ in range(250):
        spread = 0.85 * sum(p[t] for t in titles if t not in out) / len(titles) + 0.15 / len(titles)
        new = dict.fromkeys(titles, spread)
        for s, ds in out.items():
            for d in ds:
                new[d] += 0.85 * p[s] / len(ds)
        p = new
    got = {r.title: r.rank for r in T.converged_ranks(spark, folder).collect()}
    assert got.keys() == titles
    assert math.fsum(got.values()) == pytest.approx(1, abs=1e-9)
    assert all(abs(got[t] - p[t]) <= 1e-6 * p[t] for t in titles)


def test_click_depth(spark, case):
    folder, m = case
    ranks = m.ranks()[1][8]
    out = defaultdict(set)
    for s, d in m.edges:
        out[s].add(d)
    start = min(out, key=lambda t: (-rounded(ranks[t]), t.encode()))
    depth, layer = {start: 0}, [start]
    while layer:
        layer = sorted({d for s in layer for d in out.get(s, ()) if d not in depth} )
        depth |= dict.fromkeys(layer, max(depth.values()) + 1)
    assert {r.title: r.depth for r in T.click_depth(spark, folder).collect()} == {t: depth.get(t) for t in ranks}
