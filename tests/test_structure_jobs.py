"""Numbered graphs, regions and topic ranks against plain loops."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from linkrank.operators.regions import mutual_groups
from linkrank.plans import structure_jobs as S
from linkrank.plans.catalog import read_table
from tests.model import Model


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, Model([r.xml for r in read_table(spark, folder, "page_records").collect()])


def both_ways(edges):
    out, back = defaultdict(set), defaultdict(set)
    for s, d in edges:
        out[s].add(d)
        back[d].add(s)
    return out, back


def walk(links, start) -> set:
    seen, todo = {start}, [start]
    while todo:
        new = links.get(todo.pop(), set()) - seen
        seen |= new
        todo += new
    return seen


def groups_of(edges) -> dict:
    """Each node's group, named by its smallest member."""
    out, back = both_ways(edges)
    group = {}
    for node in sorted(out.keys() | back.keys()):
        if node not in group:
            mutual = walk(out, node) & walk(back, node) if node in out and node in back else {node}
            group |= dict.fromkeys(mutual, node)
    return group


def test_mutual_groups_of_random_graphs(spark):
    rng = random.Random(5)
    edges = {(base + rng.randrange(30), base + rng.randrange(30)) for base in range(0, 300, 30) for _ in range(36)}
    edges |= {(i, i + 1) for i in range(400, 412)} | {(412, 406), (29, 30), (400, 400)}
    got = {r.id: r.group_id for r in mutual_groups(spark.createDataFrame(sorted(edges), "src long, dst long")).collect()}
    expected = groups_of(edges)
    assert len(set(Counter(expected.values()).values())) > 3
    assert {node: got.get(node, node) for node in expected} == expected


def test_graph_without_links_has_no_groups(spark):
    assert mutual_groups(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_numbered_graph(spark, case, tmp_path):
    folder, m = case
    titles = sorted({t for edge in m.edges for t in edge}, key=str.encode)
    number = {t: i for i, t in enumerate(titles)}
    out, _ = both_ways(m.edges)
    got = {r.id: (r.title, r.links) for r in S.numbered_graph(spark, folder, str(tmp_path / "graph")).collect()}
    assert got == {i: (t, sorted(number[d] for d in out.get(t, ()))) for t, i in number.items()}
    stored = spark.read.parquet(str(tmp_path / "graph" / "links")).collect()
    assert sorted(map(tuple, stored)) == sorted((number[s], number[d]) for s, d in m.edges)


def test_graph_regions(spark, case):
    folder, m = case
    group = groups_of(m.edges)
    sizes = Counter(group.values())
    core = min(sizes, key=lambda t: (-sizes[t], t.encode()))
    out, back = both_ways(m.edges)
    ahead, behind = walk(out, core), walk(back, core)

    def region(title):
        if group[title] == core:
            return "core"
        return "in" if title in behind else "out" if title in ahead else "other"

    got = {r.title: (r.group_title, r.group_size, r.region) for r in S.graph_regions(spark, folder).collect()}
    assert got == {t: (g, sizes[g], region(t)) for t, g in group.items()}


def test_topic_ranks(spark, case):
    folder, m = case
    out, back = both_ways(m.edges)
    members = defaultdict(set)
    for src, _, dst in m.normalized:
        if dst.startswith("Category:") and (src in out or src in back):
            members[dst.removeprefix("Category:")].add(src)
    expected = {}
    for topic, own in members.items():
        if 100 * len(own) < len(out):
            continue
        ranks = dict.fromkeys(own, 1 / len(own))
        for _ in range(8):
            new = defaultdict(float, dict.fromkeys(own, 0.15 / len(own)))
            for s, rank in ranks.items():
                for d in out.get(s, ()):
                    new[d] += 0.85 * rank / len(out[s])
            ranks = new
        expected |= {(topic, t): rank for t, rank in ranks.items()}
    got = {(r.category, r.title): r.rank for r in S.topic_ranks(spark, folder).collect()}
    assert expected and got == pytest.approx(expected, rel=1e-9)
