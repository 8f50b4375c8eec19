"""Phrase mining against a plain count of all phrases, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from linkrank.llm.phrases import top_phrases


def plain_phrases(rows, top, min_count, percent):
    """All phrases counted one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        parts = defaultdict(int)
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    parts[p[i : i + size]] = max(parts[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if 100 * parts[p] < percent * a:
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def made_rows(seed, n=400):
    rng = random.Random(seed)
    words = ["The", "the", "of", "é", "É", "x", "New", "york", "city", "a\x00b", "ß", *[f"w{i}" for i in range(30)]]
    rows = []
    for _ in range(n):
        text = []
        while rng.random() < 0.93:
            text.append(rng.choice(["New york city", "as well as", rng.choice(words), rng.choice(words), rng.choice(words[:6])]))
            text.append(rng.choice([" ", " ", " ", "  \t", ", ", ".\n", "\r\n", "; "]))
        rows.append((rng.choice(["en", "en", "de", None, ""]), "".join(text)))
    return [*rows, ("en", None), ("en", ""), (None, " . "), ("fr", "once upon a time"), ("long", "to be or not " * 3000), rows[0], rows[0]]


@pytest.mark.parametrize(("top", "min_count"), [(5, 3), (40, 5), (100_000, 4)])
def test_phrases_equal_a_plain_count(spark, top, min_count):
    rows = made_rows(top)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'k' as key", "0 as w1").repartition(3)
    got = {tuple(row) for row in top_phrases(docs, top, min_count).collect()}
    assert got == plain_phrases(rows, top, min_count, 80)


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert top_phrases(docs).collect() == []
    assert top_phrases(docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
