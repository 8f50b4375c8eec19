"""Groups of near-identical documents, found with HyperMinHash sketches.

A document is the set of its word shingles. Its sketch has 256 registers: the set's hashes are
dealt over 256 buckets, and each register keeps the smallest hash of its bucket as a count of
leading zeros and ten bits of mantissa. Registers are banded to find candidates, the share of
equal registers (less the share that agrees by chance) estimates their similarity, and what
may be similar enough is confirmed on the full sets.

Groups can be huge, so pairs within them are not listed. Equal sets are one node. In every band
bucket, members are first compared with one leader only, the document met most often in all
buckets; that joins up nearly every group. Members of a bucket that are still apart are then
compared block by block, which leaves no candidate out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.disk import shuffle_files_removed_early
from linkrank.llm.groups import in_blocks, whole_groups
from linkrank.llm.word_hashes import WordHasher, mix, shingle_sets
from linkrank.session import ensure_checkpoint_dir

REGISTERS = 256
MANTISSA_BITS = 10
BANDS = 32
#: With more bands than this, similar sets practically never agree in empty bands only.
SMALL_BANDS = 8
#: Share of registers that agree though their minima differ.
CHANCE = 0.17 / 2**MANTISSA_BITS
#: How far an estimate over 256 registers may fall below the truth: about four standard errors.
MARGIN = 0.09


def registers(found: np.ndarray) -> np.ndarray:
    """Sketch of an ascending array of 64-bit hashes; an empty bucket is 0."""
    sketch = np.zeros(REGISTERS, dtype=np.uint16)
    bucket = (found >> np.uint64(56)).astype(np.int64)
    first = np.diff(bucket, prepend=-1) != 0  # the hashes ascend, so a bucket's first is its smallest
    rest = (found[first] & np.uint64((1 << 56) - 1)) >> np.uint64(3)
    fraction, exponent = np.frexp(rest.astype(np.float64) + 0.5)
    zeros = np.clip(53 - exponent, 0, 62)
    sketch[bucket[first]] = (zeros + 1) * 2**MANTISSA_BITS + ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    return sketch


def _bands_for(size: float, unlike: float) -> int:
    """Fewest bands (a power of two) that outnumber the shingles in which two similar sets can differ."""
    bands = 1
    while bands < BANDS and bands <= unlike * size:
        bands *= 2
    return bands


def band_keys(found: np.ndarray, sketch: np.ndarray, similarity: float) -> np.ndarray:
    """Keys under which a set, given as ascending hashes and as their sketch, meets similar ones.

    These are the bands that hold a shingle. Two similar sets of up to BANDS / (1 - similarity)
    shingles differ in fewer shingles than they have bands, so some band of theirs agrees. Sets
    near a step in the number of bands take both numbers.

    In small sets the band that agrees may be an empty one. Those with an empty band also take
    their smallest hashes as keys, so many that two similar sets share one for certain.
    """
    size, unlike = len(found), (1 - similarity) / similarity
    keys, empty = [], False
    for bands in sorted({_bands_for(size * f, unlike) for f in (similarity, 1.0, 1 / similarity)}):
        rows = np.ascontiguousarray(sketch).reshape(bands, -1)
        words = rows.view(np.uint64)
        key = mix(np.arange(bands, dtype=np.uint64) * np.uint64(64) + np.uint64(bands))
        for i in range(words.shape[1]):
            key = mix(key ^ words[:, i])
        held = rows.any(axis=1)
        keys.append(key[held])
        empty |= bands <= SMALL_BANDS and not held.all()
    if empty:
        keys.append(mix(found[: size - math.ceil(similarity * size - 1e-9) + 1]))
    return np.concatenate(keys).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, corrected for registers that agree by chance."""
    equal = ((a == b) & (a > 0)).sum(axis=-1)
    either = ((a > 0) | (b > 0)).sum(axis=-1)
    return (equal / np.maximum(either, 1) - CHANCE) / (1 - CHANCE)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b|, for ascending arrays of distinct hashes."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sketches(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sizes, keys, sketches, bands = [], [], [], []
        for found in shingle_sets(batch.column("text"), width, hasher):
            sketch = registers(found)
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            sketches.append(sketch.tobytes())
            bands.append(band_keys(found, sketch, similarity))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_key", "sketch", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        found = [x.tobytes() for x in shingle_sets(batch.column("text"), width, hasher)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])


def _matrix(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.uint16).reshape(len(values), REGISTERS)


def _likely(frames: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Keep pairs whose sketches look similar enough."""
    for frame in frames:
        if len(frame):
            yield frame.loc[estimate(_matrix(frame.sketch_a), _matrix(frame.sketch_b)) >= least, ["a", "b"]]


def _confirmed(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yes = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
               for a, b in zip(frame.shingles_a, frame.shingles_b, strict=True)]
        yield frame.loc[np.array(yes, dtype=bool), ["a", "b"]]


def _pairs_apart(group: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a block pair's members that lie in different components but look similar."""
    sketches, component = _matrix(group.sketch), group.component_id.to_numpy()
    left = group.block.to_numpy() == group.low.iloc[0]
    right = group.block.to_numpy() == group.high.iloc[0]
    same = group.low.iloc[0] == group.high.iloc[0]
    found_a, found_b = [], []
    for i in np.flatnonzero(left):
        others = np.flatnonzero(right & (component != component[i]))
        if same:
            others = others[others > i]
        if len(others):
            near = others[estimate(sketches[others], sketches[i]) >= least]
            found_a.append(np.full(len(near), i))
            found_b.append(near)
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


_BLOCK_KEYS = ["key", "low", "high"]


def _members_apart(frames: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Members of each block pair that have a likely partner in another component there."""
    for frame, bounds in whole_groups(frames, _BLOCK_KEYS):
        keep = np.zeros(len(frame), dtype=bool)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            a, b = _pairs_apart(frame.iloc[low:high], least)
            keep[low + a] = keep[low + b] = True
        yield frame[keep]


def _links_apart(frames: Iterator[pd.DataFrame], least: float, percent: int) -> Iterator[pd.DataFrame]:
    """Confirmed links between components; one link for each two components of a block pair will do."""
    for frame, bounds in whole_groups(frames, _BLOCK_KEYS):
        links = set()
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            group, joined = frame.iloc[low:high], set()
            ids, component = group.id.to_numpy(), group.component_id.to_numpy()
            found = [np.frombuffer(x, np.uint64) for x in group.shingles]
            for i, j in zip(*_pairs_apart(group, least), strict=True):
                ends = frozenset((component[i], component[j]))
                if ends not in joined and _similar(found[i], found[j], percent):
                    joined.add(ends)
                    links.add((ids[i], ids[j]))
        yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` of their union or more.

    Returns a row for every row of `docs`: `id_col`, `n_shingles` (distinct shingles of `width`
    words; a shorter text is one shingle), `component_id` (smallest id reachable over such
    links, its own included) and `kept` (whether that is its own id). Other columns are ignored.

    Null and empty texts, and texts of white space, have no shingles and link with nothing. Rows
    with a null id get their size, no component, and are kept. Rows that repeat an id count as
    one document.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with shuffle_files_removed_early(spark):
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        sketched = texts.mapInArrow(
            partial(_sketches, width=width, similarity=percent / 100),
            "id long, n_shingles long, set_key binary, sketch binary, bands array<long>").checkpoint()
        nodes = (sketched.filter("n_shingles > 0 and id is not null").groupBy("set_key")
                 .agg(F.min_by(F.struct("id", "sketch", "bands"), "id").alias("node")).select("set_key", "node.*").checkpoint())

        # what is known of each key is stored before it is joined: Spark splits a common key's rows only
        # in joins that read both sides straight from a shuffle
        keys = nodes.select("id", F.explode("bands").alias("key"))
        shared = keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1").checkpoint()
        met = keys.join(shared, "key").checkpoint()
        central = met.groupBy("id").agg(F.sum("size").alias("weight"))
        leaders = (met.join(central, "id").groupBy("key")
                   .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
                   .select("key", (-F.col("top.minus")).alias("leader")).checkpoint())
        pairs = (met.join(leaders, "key").filter("id != leader")
                 .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())

        least = percent / 100 - MARGIN
        sketch = nodes.select("id", "sketch")
        likely = (pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
                  .mapInPandas(partial(_likely, least=least), "a long, b long").checkpoint())

        def sets_of(ids: DataFrame) -> DataFrame:
            return texts.join(ids.distinct(), "id", "left_semi").mapInArrow(
                partial(_sets, width=width), "id long, shingles binary")

        found = sets_of(likely.select("a").union(likely.select("b")).toDF("id")).checkpoint()
        links = (likely.join(found.toDF("a", "shingles_a"), "a").join(found.toDF("b", "shingles_b"), "b")
                 .mapInPandas(partial(_confirmed, percent=percent), "a long, b long").checkpoint())
        joined = components(links)

        labelled = (met.join(joined, "id", "left")
                    .select("key", "size", "id", F.coalesce("component_id", "id").alias("component_id")))
        split = (labelled.groupBy("key").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y"))
                 .filter("x != y").select("key").checkpoint())
        apart = in_blocks(labelled.join(split, "key", "left_semi"), "id", "size")

        def by_block(members: DataFrame) -> DataFrame:
            return members.repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS)

        member = "key long, size long, id long, component_id long, block int, low int, high int, sketch binary"
        still = by_block(apart.join(sketch, "id").select(*[x.split()[0] for x in member.split(", ")])).mapInPandas(
            partial(_members_apart, least=least), member).checkpoint()
        more = by_block(still.join(sets_of(still.select("id")), "id")).mapInPandas(
            partial(_links_apart, least=least, percent=percent), "a long, b long")
        joined = components(links.union(more))

    groups = nodes.select("set_key", "id").join(joined, "id", "left").select(
        "set_key", F.coalesce("component_id", "id").alias("component_id"))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (sketched.select("id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"),
                    F.coalesce(F.col("id") == own, F.lit(True)).alias("kept")))
