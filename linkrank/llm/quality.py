"""A quality classifier over statistics of whole texts.

Each text becomes a short vector of statistics (lengths, kinds of characters, repetition). Random
Fourier features of the standardised statistics approximate a Gaussian kernel, so a ridge
regression on them is a smooth classifier with a closed solution: its normal equations are sums
over labelled rows, which partitions add up on their own. Sums are kept per fold, so every
labelled row also gets a score from a model that has not seen it, and isotonic regression on
those turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import WordHasher, shingles, text_bytes
from linkrank.session import ensure_checkpoint_dir

FEATURES = 256
WIDTH = 3.0
RIDGE = 1.0
FOLDS = 4
BINS = 512


def _kinds() -> np.ndarray:
    """Which of the 256 byte values count for: upper case, letters, digits, blanks, full stops and commas, other signs."""
    byte = np.arange(256)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    digit, blank = (byte >= 48) & (byte <= 57), (byte == 32) | ((byte >= 9) & (byte <= 13))
    stops = (byte == 44) | (byte == 46)
    signs = (byte > 32) & (byte < 127) & ~(upper | lower | digit | stops)
    return np.stack([upper, upper | lower | (byte >= 128), digit, blank, stops, signs]).astype(np.float64)


def statistics(data: np.ndarray, hasher: WordHasher, kinds: np.ndarray) -> list[float]:
    """Statistics of one text, given as UTF-8 bytes."""
    counts = np.bincount(data, minlength=256)
    _, words = hasher.words(data)
    n, size = max(len(words), 1), max(len(data), 1)
    _, repeats = np.unique(words, return_counts=True)
    triples = shingles(words, 3)
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / n, np.log1p(counts[10]), counts[10] / n,
            *(kinds @ counts / size), counts[33] / n, counts[124] / n, len(repeats) / n, repeats.max(initial=0) / n,
            len(np.unique(triples)) / max(len(triples), 1)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, kinds = WordHasher(), _kinds()
    for batch in batches:
        found = [statistics(data, hasher, kinds) for data in text_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.float64()))], ["id", "statistics"])


@dataclass
class Fourier:
    """Random Fourier features of standardised statistics, with a constant last."""

    mean: np.ndarray
    spread: np.ndarray
    seed: int = 0

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.directions = rng.standard_normal((len(self.mean), FEATURES)) / WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: pd.Series) -> np.ndarray:
        if not len(statistics):
            return np.zeros((0, FEATURES + 1))
        standard = np.clip((np.stack(statistics) - self.mean) / self.spread, -8, 8)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])


def _sums(frames: Iterator[pd.DataFrame], fourier: Fourier) -> Iterator[pd.DataFrame]:
    """A partition's part of the normal equations of every fold, a row for each of their rows."""
    totals: dict[int, np.ndarray] = {}
    for frame in frames:
        for fold, own in frame.groupby("fold"):
            x = fourier(own.statistics)
            part = x.T @ np.hstack([x, own.label.to_numpy(np.float64)[:, None]])
            totals[fold] = totals[fold] + part if fold in totals else part
    for fold, total in totals.items():
        yield pd.DataFrame({"fold": fold, "line": np.arange(len(total)), "sums": [row.tobytes() for row in total]})


def _added(frame: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(x) for x in frame.sums], axis=0)
    return pd.DataFrame({"fold": [frame.fold.iloc[0]], "line": [frame.line.iloc[0]], "sums": [total.tobytes()]})


def _weights(total: np.ndarray) -> np.ndarray:
    penalty = RIDGE * np.eye(len(total))
    penalty[-1, -1] = 1e-6  # the constant is free
    return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])


def isotonic(x: np.ndarray, mean: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit to means at ascending x, as the centres and values of its level runs."""
    runs: list[list[float]] = []
    for at, value, weight in zip(x, mean, count, strict=True):
        runs.append([at, value, weight])
        while len(runs) > 1 and runs[-2][1] >= runs[-1][1]:
            at2, value2, weight2 = runs.pop()
            at1, value1, weight1 = runs.pop()
            weight = weight1 + weight2
            runs.append([(at1 * weight1 + at2 * weight2) / weight, (value1 * weight1 + value2 * weight2) / weight, weight])
    return np.array([r[0] for r in runs]), np.array([r[1] for r in runs])


def _raw(frames: Iterator[pd.DataFrame], fourier: Fourier, weights: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        x = fourier(frame.statistics)
        score = np.array([row @ weights[fold] for row, fold in zip(x, frame.fold, strict=True)])
        yield pd.DataFrame({"bin": np.clip(np.floor((score + 0.5) / 2 * BINS), 0, BINS - 1).astype(np.int64), "label": frame.label})


def _scored(frames: Iterator[pd.DataFrame], fourier: Fourier, weights: np.ndarray,
            centres: np.ndarray, values: np.ndarray) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"id": frame.id, "score": np.interp(fourier(frame.statistics) @ weights, centres, values)})


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1 by how likely its label is 1.

    `labels` has `id_col` and label (0 or 1; rows with a null in either are ignored). Only the text
    is an input of the score. Returns `id_col` and score for every row of `docs`; null and empty texts
    are scored by their statistics like others. Without labels every score is 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    measured = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                .mapInArrow(_measured, f"id {kind}, statistics array<double>")
                .checkpoint())
    n = len(statistics(np.zeros(0, np.uint8), WordHasher(), _kinds()))
    moments = measured.agg(*[f(F.col("statistics")[i]).alias(f"{name}{i}") for i in range(n)
                             for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    known = labels.select(F.col(id_col).alias("id"), F.col("label").cast("double")).filter("id is not null and label is not null")
    taught = (measured.join(known, "id").withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))
              .select("statistics", "label", "fold"))
    fourier = Fourier(np.array([moments[f"mean{i}"] or 0.0 for i in range(n)]),
                      np.array([moments[f"spread{i}"] or 1.0 for i in range(n)]))
    parts = (taught.mapInPandas(partial(_sums, fourier=fourier), "fold int, line int, sums binary")
             .groupBy("fold", "line").applyInPandas(_added, "fold int, line int, sums binary")).collect()  # FOLDS * FEATURES rows
    if not parts:
        return measured.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    folds = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for row in parts:
        folds[row.fold, row.line] = np.frombuffer(row.sums)
    total = folds.sum(axis=0)
    unseen = {i: _weights(total - folds[i]) for i in range(FOLDS)}
    bins = (taught.mapInPandas(partial(_raw, fourier=fourier, weights=unseen), "bin long, label double")
            .groupBy("bin").agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("bin").collect())  # BINS rows
    centres, values = isotonic(np.array([(b.bin + 0.5) / BINS * 2 - 0.5 for b in bins]),
                               np.array([b["mean"] for b in bins]), np.array([b.n for b in bins]))
    return measured.mapInPandas(
        partial(_scored, fourier=fourier, weights=_weights(total), centres=centres, values=values),
        f"id {kind}, score double").withColumnRenamed("id", id_col)
