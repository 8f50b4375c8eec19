"""The corpus pipeline over small tables."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_stage_works_on_what_the_last_one_kept(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > sizes[0] / 2


def test_no_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.count() == 0


def test_a_shared_line_stays_in_its_first_document_only(spark, small):
    passage = "a long passage that all of these documents repeat"
    texts = [f"{passage}\nown {i}" for i in range(12)] + ["first of the copies\nits end"] * 12
    ids = [None, *range(1, len(texts))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_shared_lines(spark, docs, small).collect()}
    want = [texts[0], *[f"own {i}" for i in range(1, 12)], texts[12]]
    assert got == {i: (t, len(t)) for i, t in zip(ids[:13], want, strict=True)}  # the other copies have nothing left


def test_a_document_delivered_twice_stays_once(spark, small):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, "d e f"), (None, "g"), (None, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_copies(spark, docs, small).collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], *rows[3:]], key=str)
