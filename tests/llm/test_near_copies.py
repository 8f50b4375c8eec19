"""Near copies, vectors and links against brute force over small made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from linkrank.llm.components import components
from linkrank.llm.groups import in_blocks
from linkrank.llm.near_copies import CHANCE, estimate, near_copy_groups, registers
from linkrank.llm.vector_copies import near_vectors


def reach(ids, links):
    """Smallest id reachable from each id."""
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def shingle_set(text, width):
    words = (text or "").lower().replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def made_up_docs():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "one", "One", "two words", "a b c"]
    for size in (8, 30, 90, 400):
        base = rng.choices(vocabulary, k=size)
        for edits in range(12):
            words = list(base)
            for _ in range(edits * size // 150 + (edits % 2)):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return [(i * 3 % 101, text) for i, text in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_docs()
    for width, percent in ((3, 85), (5, 80)):
        sets = {i: shingle_set(t, width) for i, t in rows}
        links = [(a, b) for a, b in combinations(sets, 2)
                 if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        least = reach(sets, links)
        docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_shingles", "2 as id")
        got = {r.doc_id: r for r in near_copy_groups(docs, width=width, percent=percent).collect()}
        assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
            i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_no_pair_of_short_texts_is_missed(spark, width, percent):
    rows, want = [], {}
    for i in range(1800):
        words = [f"w{i}x{j}" for j in range(4 + i % 9 + width)]
        texts = [" ".join(words[:-1]), " ".join(words)]
        a, b = (shingle_set(t, width) for t in texts)
        rows += [(2 * i, texts[0]), (2 * i + 1, texts[1])]
        want[2 * i + 1] = 2 * i + (100 * len(a & b) < percent * len(a | b))
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=width, percent=percent)
    assert {r.doc_id: r.component_id for r in got.filter("doc_id % 2 = 1").collect()} == want


def test_large_group_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(in_blocks, "__defaults__", (8,))
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[:i], f"x{i}", *base[i + 1 :]])) for i in range(60)]
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=95).collect()
    assert {r.component_id for r in got} == {0}


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted((r.component_id or 0, r.kept) for r in near_copy_groups(docs).collect()) == [(0, True), (0, True), (1, True)]
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_estimate_is_close_and_chance_is_small():
    rng = np.random.default_rng(5)
    pool = np.unique(rng.integers(0, 2**64, 6000, dtype=np.uint64))
    apart = estimate(registers(pool[:3000][np.argsort(pool[:3000])]), registers(np.sort(pool[3000:])))
    assert abs(apart) < 0.03 and CHANCE < 0.001
    picked = rng.permutation(pool)
    a, b = registers(np.sort(picked[:4000])), registers(np.sort(picked[500:4500]))
    assert abs(estimate(a, b) - 3500 / 4500) < 0.12


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: c for i, c in got.items() if i != c} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("block", [1024, 3])
def test_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("linkrank.llm.vector_copies.BLOCK", block)
    rng = np.random.default_rng(2)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        rows += [(centre + rng.standard_normal(16) * s).tolist() for s in (0, 0.05, 0.1, 0.2, 0.3)]
    rows += [rows[0], rows[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e300] * 16, [1.0, 2.0]]
    rows = list(enumerate(rows))
    whole = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / abs(v).max() for i, v in whole.items()}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = [(a, b) for a, b in combinations(unit, 2) if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    least = reach([i for i, _ in rows], links)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(i in link for link in links), least[i], least[i] == i) for i, _ in rows}
