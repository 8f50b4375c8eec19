"""Near-identical vectors, found with spherical-cap filters.

A filter is a direction; a vector passes it when their inner product exceeds a threshold, so
vectors that pass a common filter lie in one cap of the sphere. Directions are a structured
random product code: after a random rotation the dimensions are cut into halves, each half has a
small random codebook, and every pair of codewords is a direction. A vector is decoded to all
directions that it exceeds by combining only the codewords that can still reach the threshold.
Vectors are joined on filters and confirmed by their exact cosine. Links are counted where they
are found, and only each vector's count and cluster are written, so large groups stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.components import components
from linkrank.llm.groups import in_blocks, whole_groups
from linkrank.session import ensure_checkpoint_dir

CODES = 16
CODEWORDS = 64
#: A vector passes filters whose inner product with it is this many standard deviations or more,
#: and in every code the best one. That makes about 25 filters a vector; of random pairs with a
#: cosine of 0.95 fewer than one in a thousand share none, of pairs with 0.98 none in a million.
THRESHOLD = 3.4
#: Vectors of one filter that are compared at once, with as many others.
BLOCK = 1024


class CapFilters:
    """The directions for vectors of one length, and the decoding of vectors to them.

    Several codes with rotations of their own make the number of filters that a vector passes even.
    """

    def __init__(self, dims: int, seed: int = 0):
        rng = np.random.default_rng([seed, dims])
        self.codes = []
        for _ in range(CODES):
            rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
            parts = []
            for columns in np.array_split(rotation, 2, axis=1):
                words = rng.standard_normal((columns.shape[1], CODEWORDS))
                words /= np.maximum(np.linalg.norm(words, axis=0), 1e-300)
                parts.append(columns @ words * np.sqrt(columns.shape[1]))
            self.codes.append(parts)

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of a unit vector and number of a filter that it exceeds, for all of them."""
        rows, filters = [], []
        for code, (left, right) in enumerate(self.codes):
            first, second = unit @ left, unit @ right
            best = second.max(axis=1)
            least = np.minimum(THRESHOLD, first.max(axis=1) + best) - 1e-9
            row, word = np.nonzero(first + best[:, None] >= least[:, None])  # codewords that can still reach it
            at, other = np.nonzero(first[row, word][:, None] + second[row] >= least[row][:, None])
            rows.append(row[at])
            filters.append((code * CODEWORDS + word[at]) * CODEWORDS + other)
        return np.concatenate(rows), np.concatenate(filters)


def _unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1, or None if it has no direction."""
    if vector is None or not len(vector):
        return None
    values = np.array([np.nan if x is None else x for x in vector], dtype=np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest  # keeps squares of very large or small components in range
    return values / np.sqrt(values @ values)


def _filtered(frames: Iterator[pd.DataFrame], seed: int, kind: str) -> Iterator[pd.DataFrame]:
    codes: dict[int, CapFilters] = {}
    for frame in frames:
        units = [_unit(v) for v in frame.vector]
        dims = np.array([0 if u is None else len(u) for u in units], dtype=np.int64)
        caps: list = [None] * len(units)
        for n in np.unique(dims[dims > 0]).tolist():
            at = np.flatnonzero(dims == n)
            row, cap = codes.setdefault(n, CapFilters(n, seed)).decode(np.stack([units[i] for i in at]))
            order = np.argsort(row, kind="stable")
            for i, own in zip(at, np.split(cap[order], np.searchsorted(row[order], np.arange(1, len(at)))), strict=True):
                caps[i] = own
        vectors = [None if u is None else np.asarray(v, dtype=kind).tobytes() for u, v in zip(units, frame.vector, strict=True)]
        yield pd.DataFrame({"id": frame.id, "vector": vectors, "dims": dims, "caps": caps})


_BLOCK_KEYS = ["dims", "cap", "low", "high"]


def _meet_before(caps: list[np.ndarray], cap: int) -> np.ndarray:
    """Which two of some vectors share a filter with a lower number than `cap`."""
    row = np.repeat(np.arange(len(caps)), [len(own) for own in caps])
    numbers = np.concatenate(caps)
    row, numbers = row[numbers < cap], numbers[numbers < cap]
    _, column = np.unique(numbers, return_inverse=True)
    met = np.zeros((len(caps), len(caps)), dtype=bool)
    for first in range(0, column.max(initial=-1) + 1, 1024):
        part = (column >= first) & (column < first + 1024)
        passes = np.zeros((len(caps), 1024), dtype=np.float32)
        passes[row[part], column[part] - first] = 1
        met |= passes @ passes.T > 0
    return met


def _clusters(linked: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of each set of vectors that hang together in a symmetric link matrix."""
    waiting = linked.any(axis=1)
    while waiting.any():
        edge = np.zeros(len(linked), dtype=bool)
        edge[np.argmax(waiting)] = True
        members = edge
        while edge.any():
            edge = linked[edge].any(axis=0) & ~members
            members = members | edge
        waiting &= ~members
        yield np.flatnonzero(members)


def _linked(frames: Iterator[pd.DataFrame], cosine: float, kind: str) -> Iterator[pd.DataFrame]:
    """How many rows each vector is linked with, and the smallest id of its cluster, block by block.

    Two vectors often share several filters; their link counts under the lowest one only.
    """
    for frame, bounds in whole_groups(frames, _BLOCK_KEYS):
        found = [pd.DataFrame({"id": [], "mark": [], "least": [], "others": []}, dtype="int64")]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low < 2:
                continue
            group = frame.iloc[low:high]
            units = np.frombuffer(b"".join(group.vector), dtype=kind).reshape(high - low, -1).astype(np.float64)
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            linked = units @ units.T >= cosine
            np.fill_diagonal(linked, False)
            if group.low.iloc[0] != group.high.iloc[0]:
                block = group.block.to_numpy()
                linked &= block[:, None] != block
            for at in _clusters(linked):
                own = group.iloc[at]
                new = linked[np.ix_(at, at)] & ~_meet_before(list(own.caps), own.cap.iloc[0])
                if new.any():
                    found.append(pd.DataFrame({"id": own.id, "mark": own.mark, "least": own.id.min(),
                                               "others": new @ own.copies.to_numpy()}))
        yield pd.concat(found)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95, seed: int = 0) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`.

    Returns a row for every row of `vectors`: `id_col`, `n_links` (other rows linked directly),
    `component_id` (smallest id reachable by links, its own included) and `kept` (whether that is
    its own id). Vectors that are null, empty or zero, or hold a null or non-finite component, link
    with nothing, nor do vectors of different lengths. Every row counts as a vector of its own, also
    one that repeats an id; null ids link with nothing and are kept.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    element = vectors.schema[vector_col].dataType.elementType.typeName()
    kind = "float32" if element == "float" else "float64"
    # equal vectors are one node that counts its rows
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .mapInPandas(partial(_filtered, seed=seed, kind=kind), "id long, vector binary, dims int, caps array<int>")
            .checkpoint())
    nodes = (rows.filter("vector is not null and id is not null").groupBy("vector")
             .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("dims").alias("dims"),
                  F.first("caps").alias("caps"))
             .withColumn("mark", F.xxhash64("vector")).checkpoint())
    caps = nodes.select(F.col("node").alias("id"), "mark", "dims", F.explode("caps").alias("cap"))
    sized = caps.withColumn("size", F.count("*").over(Window.partitionBy("dims", "cap"))).filter("size > 1")
    blocks = (in_blocks(sized, "mark", "size", BLOCK).drop("size")
              .join(nodes.select(F.col("node").alias("id"), "mark", "vector", "copies", "caps"), ["id", "mark"])
              .repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS))
    links = blocks.mapInPandas(partial(_linked, cosine=cosine, kind=kind),
                               "id long, mark long, least long, others long").checkpoint()

    counted = links.groupBy(F.col("id").alias("node"), "mark").agg(F.sum("others").alias("others"))
    groups = (nodes.join(counted, ["node", "mark"], "left")
              .join(components(links.select("id", "least")).toDF("node", "component_id"), "node", "left")
              .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "node").alias("component_id")))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (rows.select("id", F.when(F.col("id").isNotNull(), F.col("vector")).alias("vector")).join(groups, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept")))
