"""Queries over whole tables against plain computations of the same results."""

from __future__ import annotations

import hashlib

import pytest
from test_phrases import plain_phrases
from test_ranked_search import plain_ranking
from test_repeated_spans import plain_removal

from linkrank.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def table(spark, folder, name, *columns):
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def test_repeated_passages(spark, folder):
    docs = table(spark, folder, "documents", "doc_id", "text")
    want = []
    for (i, text), (kept, runs) in zip(docs, plain_removal([text for _, text in docs], 400), strict=True):
        size = len((text or "").encode())
        want.append((i, size, size - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, queries.repeated_passages(spark, folder).collect())) == sorted(want)


def test_benchmark_matches(spark, folder):
    docs, items = table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "item_id", "text")
    assert {tuple(row) for row in queries.benchmark_matches(spark, folder).collect()} == plain_ranking(docs, items, 20)


def test_collocations(spark, folder):
    docs = table(spark, folder, "documents", "lang", "text")
    assert {tuple(row) for row in queries.collocations(spark, folder).collect()} == plain_phrases(docs, 2000, 30, 80)
