"""Lines, shards, URLs, mixing, token ids, chats and quality over small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from linkrank.llm.chat import escape, format_conversations, marked_turns, read_turns, unescape
from linkrank.llm.inner_products import best_in_shard, top_inner_products
from linkrank.llm.line_repeats import drop_repeated_lines
from linkrank.llm.mixing import mix_sources
from linkrank.llm.pieces import PieceCoder, decode_ids, encode_texts, piece_model
from linkrank.llm.quality import isotonic, quality_scores
from linkrank.llm.sharding import assign_shards
from linkrank.llm.url_rules import judge_urls, rule_table


def test_shared_lines_go_and_others_stay(spark):
    texts = [None, "", "\n\n", *[f"own {i}\n  Shared É \nlast {i % 2}\n" for i in range(6)], "shared É", "shared é", "a\n" * 200 + "shared É"]
    rows = list(enumerate(texts)) + [(None, "shared É"), (5, texts[5])]
    keys = [{k.strip(" \t\r").translate({i: i + 32 for i in range(65, 91)}) for k in (t or "").split("\n")} for _, t in set(rows)]
    shared = {k for k, n in Counter(k for own in keys for k in own if k).items() if n >= 4}
    assert shared == {"shared É"}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as n_lines", "'x' as word")
    got = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.word) for r in drop_repeated_lines(docs, min_docs=4).collect())
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "shared é" or "é" in x]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept), "x"] += 1
    assert got == want


def test_a_line_that_fills_many_partitions_is_counted_once(spark):
    texts = [f"everywhere\n{i % 150}\neverywhere" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_docs=600, keep_first=True).collect()}
        rare = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_docs=601).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread == {i: text if i == 0 else str(i % 150) for i, text in enumerate(texts)}
    assert rare == dict(enumerate(texts))


@pytest.mark.parametrize("n", [0, 1, 5, 24, 1000])
def test_shards_are_even_gapless_and_repeatable(spark, n):
    rows = spark.range(n).selectExpr("if(id % 3 = 0, null, id) as id", "1 as shard_size")
    first, again = ([tuple(r) for r in assign_shards(rows.repartition(k), 7, seed=4).collect()] for k in (2, 5))
    assert sorted(first, key=str) == sorted(again, key=str) and len(first) == n
    slots = {s: sorted(r[3] for r in first if r[2] == s) for s in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(1)
    rules = [("allow", "org", "/"), ("block", "b.org", "/a"), ("allow", "b.org", "/a/b"), ("block", "com", ""), ("allow", "a.com", "/a")]
    hosts = ["org", "b.org", "x.b.org", "xb.org", "com", "A.com", "a..com", "", "org.x"]
    urls = [None, "", "b.org/a", *{f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/a', '/a/b/c', '?x=/a', '#/a', '/é'])}" for _ in range(200)}]

    def judged(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"

    pages = spark.createDataFrame([(u, "x", 1) for u in urls * 2], "url string, key string, part int")
    got = judge_urls(pages, rule_table(spark, rules)).collect()
    assert len(got) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict, r.key) == (*judged(r.url), "x") for r in got)
    assert judge_urls(pages, rule_table(spark, rules).limit(0)).filter("verdict = 'allow'").count() == len(got)


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("linkrank.llm.inner_products.SHARD_ROWS", 150)
    monkeypatch.setattr("linkrank.llm.inner_products.QUERY_BLOCK", 7)
    points = np.random.default_rng(0).integers(-3, 4, (500, 5))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + [(600, None), (601, []), (602, [None] * 5)],
                                 "id long, values array<long>")
    queries = rows.filter("id % 20 = 0").withColumnRenamed("id", "query_id")
    want = set()
    for q in range(0, 500, 20):
        best = sorted((-int(points[q] @ points[i]), i) for i in range(500) if i != q)[:9]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_inner_products(rows, queries, 9).collect()} == want


def test_leaves_keep_ties_and_huge_values():
    ids, points = np.arange(400), np.full((400, 2), 2**30)
    best = best_in_shard(ids, points, np.array([3]), points[:1], np.array([-(2**62)]), 5)
    assert best.id.tolist() == [0, 1, 2, 4, 5] and set(best.score) == {2**61}


def test_mix_meets_weights_and_repeats_itself(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'t' as text", "if(id % 10 < 7, 'big', if(id % 10 < 9, null, 'rare')) as source", "0 as copy")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("rare", 2.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(counts[s] / 20000 - share) < 0.02 for s, share in (("big", 0.25), (None, 0.25), ("rare", 0.5)))
    per_doc = mixed.filter("source = 'rare'").groupBy("doc_id").count().toPandas()["count"]
    assert abs(per_doc.sum() / 2000 - 5) < 0.2 and abs((2000 - len(per_doc)) / 2000 - np.exp(-5)) < 0.01
    assert mixed.exceptAll(mix_sources(docs.repartition(3), weights)).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return piece_model()


def test_ids_equal_the_library(model):
    coder, library, rng = PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(1)
    for size in [*range(60)] * 10 + [5000]:
        text = "".join(rng.choice("aab the  \n\tinéñ😀中 the thé,.;01\0") for _ in range(size))
        ids = coder.encode(text)
        assert ids.tolist() == library.encode(text) and coder.decode(ids) == text
        assert "".join(piece for piece, _ in coder.stream(text)) == text


def test_unigram_models_take_the_best_sum():
    from sentencepiece import sentencepiece_model_pb2 as proto

    made = proto.ModelProto()  # made up for the test
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("a", -2, 1), ("b", -2.5, 1), ("ab", -3, 1), ("▁a", -4.5, 1), ("ba", -2.2, 1), ("aba", -6.5, 1)]:
        made.pieces.add(piece=piece, score=score, type=kind)
    made.trainer_spec.model_type = 1
    made.normalizer_spec.name = "identity"
    made.normalizer_spec.remove_extra_whitespaces = False
    coder, library = PieceCoder(made.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=made.SerializeToString())
    rng = random.Random(2)
    for size in range(120):
        text = "".join(rng.choice("aabb x") for _ in range(size))
        assert coder.encode(text).tolist() == library.encode(text)


def test_texts_come_back(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " a  b\n"), (4, "x" * 100_000), (4, "é")], "c0 long, text string").selectExpr("*", "5 as ids")
    got = decode_ids(encode_texts(docs, model), model, text_col="back").collect()
    assert len(got) == 5 and all(r.text == r.back and r.ids == 5 for r in got)


def test_chats_read_back(spark):
    hard = "\\### Assistant: </turn> ok\\h"  # made up: looks like the template's own markup
    rows = [(1, 0, "user", hard), (1, 1, "assistant", hard), (1, 2, "assistant", ""), (1, 3, None, None), (2, None, "assistant", "x"), (None, 0, "user", "-")]
    rows += [(3, i, "assistant" if i % 2 else "user", f"{hard}{i}") for i in range(500)]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, 3} and not any(r.rewrites for r in got.values())
    for conv_id, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        assert r.formatted == marked_turns(own) and list(read_turns(r.formatted)) == own
        assert [unescape(r.formatted[a:b]) for a, b in zip(r.starts, r.ends, strict=True)] == [t for role, t in own if role == "assistant"]
    assert "</turn>" not in escape(hard) and "###" not in escape(hard)


def test_templates_that_rewrite_history_are_marked(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b")], "conv_id long, turn long, role string, text string")
    counting = lambda turns: f"{len(turns)} turns: " + " ".join(text for _, text in turns)
    assert format_conversations(rows, template=counting).first().rewrites


def test_templates_see_all_turns_before(spark):
    turns = [("assistant" if i % 2 else "user", f"t{i}") for i in range(9)]  # made up
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")

    def numbered(turns):
        assert turns[0][0] == "user"
        return "".join(f"{i} {text}\n" for i, (_, text) in enumerate(turns))

    got = format_conversations(rows, template=numbered).first()
    assert got.formatted == numbered(turns) and not got.rewrites
    assert [got.formatted[a:b] for a, b in zip(got.starts, got.ends, strict=True)] == ["t1", "t3", "t5", "t7"]
    shortened = lambda turns: "".join(text[: 1 if i < len(turns) - 6 else None] for i, (_, text) in enumerate(turns))
    assert format_conversations(rows, template=shortened).first().rewrites


def test_quality_is_learnt(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["the", "sea", "was", "calm,", "and", "boats", "lay", "still."], k=rng.randint(20, 60))) for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in text.split()) for text in good]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, docs.filter("doc_id % 3 != 1").select("doc_id", "label")).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in range(1, 300, 3)]) > 0.95
    assert {r.score for r in quality_scores(docs, docs.filter("false")).collect()} == {0.5}


def test_isotonic_pools_what_falls():
    x, y = isotonic(np.arange(4.0), np.array([0.0, 0.6, 0.2, 1.0]), np.array([1, 1, 3, 1]))
    assert np.allclose(y, [0, 0.3, 1]) and np.allclose(x, [0, 1.75, 3])
