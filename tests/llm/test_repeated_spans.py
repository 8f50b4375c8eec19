"""Repeated strings against comparing all of them, over small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm.repeated_spans import remove_repeated_spans, suffix_order


def plain_removal(texts, width):
    """Remaining bytes and number of removed runs of every text."""
    data = [(text or "").encode() for text in texts]
    count = Counter(text[i : i + width] for text in data for i in range(len(text) - width + 1))
    found = []
    for text in data:
        gone = [False] * len(text)
        for i in range(len(text) - width + 1):
            if count[text[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        runs = sum(a and not b for a, b in zip(gone, [False, *gone], strict=False))
        found.append((bytes(b for b, out in zip(text, gone, strict=True) if not out), runs))
    return found


@pytest.mark.parametrize("seed", range(6))
def test_suffix_order(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(["ab", "a" * 20, "abcabcabc", rng.choice("abcd")]) for _ in range(rng.choice([1, 2, 3, 40, 300])))
    symbols = np.frombuffer(text.encode(), np.uint8).astype(np.int64) + 1
    assert suffix_order(symbols, len(text) + 1).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    some = [text[i : i + 25] for i in suffix_order(symbols, 25)]
    assert some == sorted(some)


@pytest.mark.parametrize(("width", "most"), [(40, 1500), (40, 2), (13, 0)])
def test_removal_equals_comparing_all_strings(spark, width, most):
    rng = random.Random(width + most)
    letters = "abcdefgh é日"
    made = lambda n: "".join(rng.choices(letters, k=n))
    passages = [made(rng.randrange(width // 2, 4 * width)) for _ in range(12)]
    texts = [made(rng.randrange(60)) + "".join(rng.choice(passages) + made(rng.randrange(30)) for _ in range(rng.randrange(4))) for _ in range(250)]
    texts += [None, "", "a" * width, "a" * (width + 1), "ab" * width, made(width - 1), texts[0], texts[1][:-1] + "x", *[passages[0]] * 3]
    rows = [*enumerate(texts), (None, passages[1] + "end"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as kept", "1 as key", "2 as id").repartition(3)
    got = Counter((r.doc_id, r.text, bytes(r.kept), len(r.spans), r.n_bytes, r.n_removed, r.id)
                  for r in remove_repeated_spans(docs, width, most=most).collect())
    want = Counter()
    for (i, text), (kept, runs) in zip(rows, plain_removal([text for _, text in rows], width), strict=True):
        size = len((text or "").encode())
        want[i, text, kept, runs, size, size - len(kept), 2] += 1
    assert got == want


def test_no_documents(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
