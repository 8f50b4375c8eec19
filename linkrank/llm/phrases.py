"""Phrases whose words belong together, grown best first from their beginnings.

A phrase scores high if it makes up most of what its two parts occur in, wherever it is cut. The
score of everything that begins with a phrase is bounded by the counts of that beginning: no longer
phrase occurs more often, and the part before the cut is already known. So only beginnings whose
bound reaches the worst score that can still matter are continued. That bar starts high; it is
lowered until enough phrases of every language stand above it.

Words travel as 64-bit hashes. A phrase can only be frequent if its parts are, so the texts are read
once for each length, counting what is left of the length before; longer phrases are first counted
in 32-bit buckets, which take little space and never count too few. What remains are the windows of
frequent triples. The growth works on these alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.key_filter import KeyFilter
from linkrank.llm.text_runs import Tally, TermHasher, short_slices
from linkrank.llm.word_hashes import mix
from linkrank.session import ensure_checkpoint_dir

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
SCALE = 2_000_000
WORDS = ["w1", "w2", "w3", "w4"]


def _keys(lang: str, *words: np.ndarray) -> np.ndarray:
    """Hashes of phrases of a language."""
    total = np.full(len(words[0]), int.from_bytes(lang.encode()[:7].ljust(7, b"_"), "big") + len(lang), dtype=np.uint64)
    for word in words:
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + word)
    return total


def _runs(batch: pa.RecordBatch, hasher: TermHasher) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By language: a run of bytes, its words' starts and hashes, and whether each belongs to one piece with the next."""
    is_break = np.zeros(256, dtype=bool)
    is_break[list(BREAKS)] = True
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = pc.filter(batch["text"], pc.equal(batch["lang"], lang))
        for start, stop in short_slices(texts):
            data = np.frombuffer("\n".join(texts[start:stop].to_pylist()).encode(), dtype=np.uint8)
            starts, words = hasher.words(data)
            if len(words):
                piece = np.searchsorted(np.flatnonzero(is_break[data]), starts)
                yield lang, data, starts, words, np.append(piece[1:] == piece[:-1], False)


def _spelled(data: np.ndarray, starts: np.ndarray) -> list[str]:
    """The words that start at these bytes."""
    ends = np.flatnonzero(np.isin(data, list(BLANKS + BREAKS)))
    ends = np.append(ends, len(data))[np.searchsorted(ends, starts)]
    return [data[a:b].tobytes().lower().decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _count(batches: Iterator[pa.RecordBatch], step: str, frequent: KeyFilter | None) -> Iterator[pa.RecordBatch]:
    """Count words, pairs or windows, added up within the task; rows without a language count buckets."""
    hasher, tallies, told = TermHasher(BLANKS + BREAKS), {}, set()

    def out(lang: str | None, rows: np.ndarray, sums: np.ndarray, texts: list[str] | None = None) -> pa.RecordBatch:
        words = [rows[:, i].view(np.int64) if i < rows.shape[1] else np.zeros(len(rows), np.int64) for i in range(4)]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rows), pa.string()), *map(pa.array, words), pa.array(texts or [None] * len(rows), pa.string()), pa.array(sums)],
            ["lang", *WORDS, "text", "n"])

    def add(lang: str | None, *words: np.ndarray) -> Iterator[pa.RecordBatch]:
        tally = tallies.setdefault(lang, Tally())
        if len(words[0]) and tally.add(np.stack(words, axis=1), _keys(lang, *words) if lang is not None else words[0]):
            yield out(lang, *tally.take())

    for batch in batches:
        for lang, data, starts, words, joined in _runs(batch, hasher):
            second, third, fourth = (np.append(words[i:], np.zeros(i, np.uint64))[: len(words)] for i in (1, 2, 3))
            if step == "words":
                yield from add(lang, words)
            elif step == "pair buckets":
                known = frequent.has(_keys(lang, words))
                at = np.flatnonzero(joined & known & np.append(known[1:], False))
                yield from add(None, _keys(lang, words[at], second[at]) >> np.uint64(32))
            elif step == "pairs":
                linked = joined & frequent.has(_keys(lang, words, second))
                yield from add(lang, words[linked], second[linked])
                at = np.flatnonzero(linked & np.append(linked[1:], False))
                yield from add(None, _keys(lang, words[at], second[at], third[at]) >> np.uint64(32))
                used = np.flatnonzero(linked | np.append(False, linked[:-1]))
                new, first = np.unique(words[used], return_index=True)
                fresh = [i for i, word in enumerate(new.tolist()) if (lang, word) not in told]
                if fresh:  # a word's spelling, usually once from each task
                    if len(told) > 1_000_000:
                        told.clear()
                    told.update((lang, word) for word in new[fresh].tolist())
                    yield out(lang, new[fresh][:, None], np.zeros(len(fresh), np.int64), _spelled(data, starts[used[first[fresh]]]))
            else:
                triple = joined & np.append(joined[1:], False) & frequent.has(_keys(lang, words, second, third))
                last = np.where(np.append(triple[1:], False), fourth, np.uint64(0))
                yield from add(lang, words[triple], second[triple], third[triple], last[triple])
    for lang, tally in tallies.items():
        if found := tally.take():
            yield out(lang, *found)


def _counted(docs: DataFrame, step: str, frequent: KeyFilter | None = None) -> DataFrame:
    counts = docs.mapInArrow(partial(_count, step=step, frequent=frequent),
                             "lang string, w1 long, w2 long, w3 long, w4 long, text string, n long")
    return counts.groupBy("lang", *WORDS, "text").agg(F.sum("n").alias("a"))


def _buckets(counts: DataFrame, min_count: int) -> KeyFilter:
    """The filter of all phrases in buckets with enough occurrences."""
    return KeyFilter(counts.filter((F.col("a") >= min_count) & F.col("lang").isNull()).select(F.shiftleft("w1", 32).alias("key")), "key")


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter keys of single words."""
    for batch in batches:
        langs, words = np.array(batch["lang"].to_pylist(), dtype=object), batch["w1"].to_numpy().view(np.uint64)
        for lang in set(langs.tolist()):
            yield pa.RecordBatch.from_arrays([pa.array(_keys(lang, words[langs == lang]).view(np.int64))], ["key"])


def _score(a: Column, both: Column) -> Column:
    """floor(2,000,000 * a / both), exact for all 64-bit counts."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(7,0)"), both)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the score and parts of their worst cut, and the bound for all that begins with them.

    Both tables hold `lang`, the array `words` and the count `a`.
    """
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.slice("words", 1, k).alias("left"), F.slice("words", k + 1, F.size("words") - k).alias("right")))
    parts = (phrases.select("lang", "words", "a", F.explode(cuts).alias("cut"))
             .select("lang", "words", "a", "cut.k", F.explode(F.array(
                 F.struct(F.lit(True).alias("left"), F.col("cut.left").alias("part")),
                 F.struct(F.lit(False).alias("left"), F.col("cut.right").alias("part")))).alias("of"))
             .select("lang", "words", "a", "k", "of.left", "of.part"))
    wide = "decimal(20,0)"
    scored = (parts.join(counts.select("lang", F.col("words").alias("part"), F.col("a").alias("times")), ["lang", "part"])
              .groupBy("lang", "words", "a", "k")
              .agg(F.max(F.when(F.col("left"), F.col("times"))).alias("l"), F.max(F.when(~F.col("left"), F.col("times"))).alias("r"))
              .withColumns({"score": _score(F.col("a"), F.col("l").cast(wide) + F.col("r").cast(wide)),
                            "bound": _score(F.col("a"), F.col("l").cast(wide) + F.col("a").cast(wide))}))
    return (scored.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.min("bound").alias("bound"))
            .select("lang", "words", "a", "bound", "cut.score", "cut.l", "cut.r"))


def _above_bar(windows: DataFrame, counts: DataFrame, shorter: DataFrame, bars: DataFrame, min_count: int, percent: int) -> DataFrame:
    """All phrases that score at least their language's bar and aren't part of longer ones.

    `shorter` holds the scored phrases of two and three words; those of four are grown from here.
    """
    known = shorter.join(bars, "lang")
    triples = known.filter("size(words) = 3 and bound >= bar")
    opened = triples.select("lang", F.col("words").alias("start"), F.lit(True).alias("opened"))
    good = triples.filter("score >= bar").select("lang", F.col("words").alias("end"), F.lit(True).alias("covers"))
    fours = (windows.filter("w4 <> 0").withColumns({"start": F.array(*WORDS[:3]), "end": F.array(*WORDS[1:])})
             .join(opened, ["lang", "start"], "left").join(good, ["lang", "end"], "left").filter("opened or covers")
             .select("lang", F.array(*WORDS).alias("words"), "a", "opened").filter(F.col("a") >= min_count).checkpoint())
    whole = _scored(fours.filter("opened"), counts).join(bars, "lang")
    longer = (known.filter("size(words) = 3").select("lang", "words", "a").unionByName(fours.select("lang", "words", "a"))
              .select("lang", "a", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"))
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    return (known.unionByName(whole).filter("score >= bar").join(longer, ["lang", "words"], "left")
            .filter(F.expr(f"longer is null or 100 * cast(longer as decimal(20,0)) < {percent} * cast(a as decimal(20,0))"))
            .select("lang", "words", "a", "l", "r", "score"))


def top_phrases(docs: DataFrame, top: int = 2000, min_count: int = 30, percent: int = 80,
                text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` phrases of 2 to 4 words of every language whose words belong together most.

    Words stand between blanks and tabs, pieces between ``.,;:!?`` and line ends; A-Z count as a-z,
    and phrases stay within a piece. A phrase that occurs `a` times, cut into parts that occur `l`
    and `r` times, scores ``floor(2000000 * a / (l + r))``; its lowest-scoring cut counts, of equal
    ones the first. Phrases seen fewer than `min_count` times don't count, nor do those that are
    part of a longer one with at least `percent` of their occurrences. Equal scores are ordered by
    `a`, then by the phrase's bytes.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`.
    Null texts are empty, a null language is ``und``; repeated rows count as often as they are
    there. A language without such phrases has no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text")).filter("text <> ''")
    words = _counted(texts, "words").select("lang", F.array("w1").alias("words"), "w1", "a").checkpoint()
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    ones = words.filter(F.col("a") >= min_count)
    keys = ones.mapInArrow(_word_keys, "key long")
    pairs = _buckets(_counted(texts, "pair buckets", KeyFilter(keys, "key")), min_count)
    counted = _counted(texts, "pairs", pairs).filter(F.col("text").isNotNull() | (F.col("a") >= min_count)).checkpoint()
    spelling = counted.filter("text is not null").select("lang", F.col("w1").alias("word"), "text")
    twos = counted.filter("lang is not null and text is null").select("lang", F.array("w1", "w2").alias("words"), "a")
    windows = _counted(texts, "windows", _buckets(counted, min_count)).drop("text").checkpoint()
    threes = (windows.groupBy("lang", F.array("w1", "w2", "w3").alias("words")).agg(F.sum("a").alias("a"))
              .filter(F.col("a") >= min_count))
    counts = ones.select("lang", "words", "a").unionByName(twos).unionByName(threes).checkpoint()
    shorter = _scored(counts.filter("size(words) > 1"), counts).checkpoint()

    langs, reach, settled = shorter.select("lang").distinct(), 4 * top, []
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    while not langs.isEmpty():
        lowest = (shorter.join(langs, "lang", "left_semi").withColumn("at", F.row_number().over(best)).filter(F.col("at") <= reach)
                  .groupBy("lang").agg(F.min("score").alias("lowest"), F.count("*").alias("n")))
        bars = lowest.select("lang", F.when(F.col("n") < reach, 0).otherwise(F.col("lowest")).alias("bar")).checkpoint()
        found = _above_bar(windows, counts, shorter, bars, min_count, percent).checkpoint()
        enough = (bars.join(found.groupBy("lang").count(), "lang", "left")
                  .filter((F.col("count") >= top) | (F.col("bar") == 0)).select("lang").checkpoint())
        settled.append(found.join(enough, "lang", "left_semi"))
        langs = langs.join(enough, "lang", "left_anti").checkpoint()
        reach *= 8
    found = reduce(DataFrame.unionByName, settled, shorter.limit(0).select("lang", "words", "a", "l", "r", "score"))

    order = [F.desc("score"), F.desc("a")]
    found = found.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    spelled = (found.select("*", F.posexplode("words").alias("at", "word")).join(spelling, ["lang", "word"])
               .groupBy("lang", "words", "a", "l", "r", "score")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), " ").alias("phrase")))
    position = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (spelled.withColumn("rank", position).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
