"""The rank operator on its own: hot-source split, keyed graphs, laws, plans."""

from __future__ import annotations

import random

import pytest

from linkrank.operators import rank as R
from tests.model import Model


def random_graph(seed: int, nodes: int = 60, edges: int = 400, hub_share: float = 0.3):
    rng = random.Random(seed)
    out = set()
    for _ in range(edges):
        src = "Hub" if rng.random() < hub_share else f"P{rng.randrange(nodes)}"
        out.add((src, f"P{rng.randrange(nodes + 20)}"))
    return out


@pytest.mark.parametrize("force_hot", [False, True])
def test_matches_model_with_and_without_hot_sources(spark, monkeypatch, force_hot):
    if force_hot:
        monkeypatch.setattr(R, "HOT_FLOOR", 1)
        monkeypatch.setattr(R, "HOT_SHARE", 10_000)
    edges = random_graph(7)
    n, history = Model([]).ranks(edges=edges)
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    graph = R.prepare_graph(df, n)
    assert (graph.hot.count() > 0) == force_hot
    ranks = R.rank_iterations(df, n)
    for k in (1, 8):
        got = {r.title: r.rank for r in ranks[k].collect()}
        assert got.keys() == history[k].keys()
        for t, v in history[k].items():
            assert got[t] == pytest.approx(v, rel=1e-12)


def test_keyed_graphs_rank_independently(spark):
    graphs = {1: random_graph(1), 2: random_graph(2, hub_share=0.0), 3: set()}
    rows = [(key, s, d) for key, es in graphs.items() for s, d in sorted(es)]
    df = spark.createDataFrame(rows, "run bigint, src string, dst string")
    counts = spark.createDataFrame([(1, len({s for s, _ in graphs[1]})), (2, len({s for s, _ in graphs[2]}))],
                                   "run bigint, n bigint")
    ranks = R.rank_iterations(df, counts, keys=["run"])
    got = {(r.run, r.title): r.rank for r in ranks[8].collect()}
    for key in (1, 2):
        _, history = Model([]).ranks(edges=graphs[key])
        for t, v in history[8].items():
            assert got[(key, t)] == pytest.approx(v, rel=1e-12)
    assert {k for k, _ in got} == {1, 2}


def test_repeats_and_partitioning_change_nothing(spark):
    edges = sorted(random_graph(3))
    n = len({s for s, _ in edges})
    once = spark.createDataFrame(edges, "src string, dst string")
    twice = spark.createDataFrame(edges * 2, "src string, dst string").repartition(7).distinct()
    a = {r.title: r.rank for r in R.rank_iterations(once, n)[8].collect()}
    b = {r.title: r.rank for r in R.rank_iterations(twice, n)[8].collect()}
    assert a.keys() == b.keys() and all(a[t] == pytest.approx(b[t], rel=1e-12) for t in a)


def test_plan_does_not_grow_and_has_no_python(spark):
    edges = spark.createDataFrame(sorted(random_graph(5)), "src string, dst string")
    n = edges.select("src").distinct().count()
    ranks = R.rank_iterations(edges, n, iterations=8)
    sizes = [len(ranks[k]._jdf.queryExecution().optimizedPlan().toString()) for k in (2, 8)]
    assert sizes[1] <= sizes[0] * 1.1
    plan = ranks[8]._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
