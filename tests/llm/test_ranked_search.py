"""Ranked search against scoring every document, over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from linkrank.llm import ranked_search
from linkrank.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = set()
    for item, text in queries:
        scored = []
        for i, own in counts:
            score = 0
            for term in terms(text):
                if own[term]:
                    m = 100 - 25 + (25 * sum(own.values()) * n_docs) // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                    score += weight * ((1_000_000_000 * own[term]) // (1000 * own[term] + 12 * m))
            if score > 0:
                scored.append((-score, i is not None, i))
        found |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    vocabulary = ["The", "of", "É", "é", "naïve", "x1", "日本", *[f"word{int(rng.paretovariate(0.7)) % 400}" for _ in range(600)]]
    docs = [(i, " ,-"[i % 3].join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 300])))) for i in range(1500)]
    docs += [(i + 2000, docs[7][1]) for i in range(200)]  # copies tie
    docs += [(5000, None), (5001, ""), (5002, " .,\n"), (None, docs[3][1]), (5003, "the " * 50_000), (-4, docs[7][1])]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 40])))) for i in range(40)]
    return docs, [*queries, (50, docs[0][1]), (51, None), (52, ""), (53, "absent"), (54, "the the THE of"), (55, dict(docs)[7])]


@pytest.mark.parametrize(("block", "k"), [(8192, 20), (300, 5), (70, 3)])
def test_ranking_equals_scoring_every_document(spark, made, monkeypatch, block, k):
    docs, queries = made
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 8 << 20 if k == 20 else 5000)
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as id", "2 as n", "3 as terms").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string").selectExpr("*", "1 as number", "2 as score")
    assert {tuple(row) for row in rank_documents(rows, asked, k, block=block).collect()} == plain_ranking(docs, queries, k)


def test_nothing_to_rank(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(none, one).collect() == []
    assert rank_documents(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_several_texts_under_one_id_are_ranked_together(spark):
    docs = spark.createDataFrame([(1, "red green"), (2, "blue"), (3, "blue red"), (4, "other")], "doc_id long, text string")
    asked = spark.createDataFrame([(9, "blue"), (9, "green red")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in sorted(rank_documents(docs, asked).collect())] == [(1, 1), (2, 2), (3, 3)]
