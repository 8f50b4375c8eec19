"""Bytes covered by strings that occur more than once, found with suffix arrays.

Any two equal strings of `width` bytes have the same smallest key, a hash of `key_width` bytes
inside them. So every document is cut into stretches of windows (the strings starting at successive
bytes) with the same key, and windows are only compared where their keys agree. Most keys occur
once and are done. Stretches that are equal as a whole are repeated as a whole, and one of them
stands for all. What is left goes to tasks by its key, with its text. There suffixes are put in
order by the difference-cover method: sampled triples are sorted and named, the string of names is
treated the same way until the names tell enough apart, and the remaining suffixes are merged in.
Neighbours in that order with the same first `width` bytes are repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.text_runs import short_slices
from linkrank.llm.word_hashes import mix
from linkrank.session import scratch_path

#: Bytes hashed at once, and bytes of stretches sorted at once; positions and names must fit in 21 bits.
PIECE, SORTED = 2 << 20, 1 << 20
#: Different stretches of one key that are sorted in one task; windows of more common keys are counted by hash.
MOST = 1500

_BASE = 0x9E3779B97F4A7C15


class ByteHasher:
    """Hashes of strings of any length within a run of bytes, from running sums."""

    def __init__(self):
        self._power = self._inverse = np.ones(0, np.uint64)
        self._letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

    def load(self, data: np.ndarray) -> None:
        if len(self._power) <= len(data):
            for name, base in (("_power", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(max(len(data), PIECE) + 1, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._letters[data] * self._power[: len(data)], out=self.sums[1:])

    def all(self, width: int) -> np.ndarray:
        """Hashes of the strings of that width from every byte on."""
        return (self.sums[width:] - self.sums[:-width]) * self._inverse[: len(self.sums) - width]

    def some(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` successive values."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, values.max(), values.dtype)).reshape(-1, width)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + n])


def _stretches(data: np.ndarray, ends: np.ndarray, width: int, key_width: int, hasher: ByteHasher) -> tuple[np.ndarray, ...]:
    """First window, number of windows, key and hash of each stretch; none crosses the end of a text."""
    hasher.load(data)
    keys = hasher.all(key_width)
    place = np.uint64((1 << 22) - 1)
    smallest = _sliding_min(keys & ~place | np.arange(len(keys), dtype=np.uint64), width - key_width + 1)
    inside = np.ones(len(smallest), dtype=bool)
    for end in ends[:-1].tolist():
        inside[max(end - width + 1, 0) : end] = False
    cuts = np.flatnonzero((smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(smallest))
    first, last = first[inside[first]], last[inside[first]]
    return first, last - first, keys[(smallest[first] & place).astype(np.int64)], hasher.some(first, last - 1 + width)


def _cut(batches: Iterator[pa.RecordBatch], width: int, key_width: int) -> Iterator[pa.RecordBatch]:
    """All stretches of every document."""
    hasher = ByteHasher()
    for batch in batches:
        batch = batch.filter(pa.compute.greater_equal(pa.compute.binary_length(batch["text"]), width))
        for start, stop in short_slices(batch["text"], PIECE // 2):
            texts = [np.frombuffer(text, dtype=np.uint8) for text in batch["text"][start:stop].cast(pa.binary()).to_pylist()]
            joined, ends = np.concatenate(texts), np.cumsum([len(text) for text in texts])
            for at in range(0, len(joined) - width + 1, PIECE - width):  # a longer text comes alone, in overlapping pieces
                piece = joined[at : at + PIECE - 1]
                if len(piece) < width:
                    break
                first, windows, keys, whole = _stretches(piece, ends if len(texts) > 1 else ends[:1], width, key_width, hasher)
                doc = np.searchsorted(ends, first + at, side="right")
                begin = first + at - np.append(0, ends)[doc]
                rows = batch.select(["id", "text_hash"]).take(pa.array(doc + start))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(begin), pa.array(windows), pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["id", "text_hash", "first", "windows", "key", "whole"])


def _with_text(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The text of stretches to be sorted; of stretches with a very common key, the hash of each window."""
    hasher = ByteHasher()
    for batch in batches:
        for row in range(len(batch)):
            text, parts = np.frombuffer(batch["text"][row].as_py().encode(), np.uint8), batch["parts"][row].as_py()
            one, out = batch.select(["id", "text_hash"]).slice(row, 1), []
            for part in parts:
                own = text[part["first"] : part["first"] + part["windows"] + width - 1]
                if part["common"]:
                    hasher.load(own)
                    hashes = mix(hasher.all(width)).view(np.int64).tolist()
                    out += [(key, part["first"] + i, part["once"], None) for i, key in enumerate(hashes)]
                else:
                    out.append((part["key"], part["first"], part["once"], own.tobytes()))
            key, first, once, stretch = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*one.take(pa.array(np.zeros(len(out), np.int64))).columns, pa.array(key, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(once, pa.bool_()), pa.array(stretch, pa.binary())], ["id", "text_hash", "key", "first", "once", "stretch"])


def suffix_order(text: np.ndarray, depth: int, step: int = 1, told: int = 0) -> np.ndarray:
    """Positions of a string of positive integers in order of their suffixes, by at least `depth` symbols.

    A difference cover modulo 3: of any two positions, both or their successors by one or two are in
    the sample. `step` and `told` say how many original symbols a symbol moves on by and stands for.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.int64))
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    bits, span = (21, 3) if told else (9, 7)  # single bytes: more of them fit in a sort key
    keys = np.zeros(len(sample), np.int64)
    for i in range(span):
        keys = keys << bits | padded[sample + i]
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=-1) != 0
    told = told + 2 * step if told else span
    if told < depth and not new.all():
        names = np.empty(len(sample), np.int64)
        names[order] = np.cumsum(new)
        order = suffix_order(names, depth, 3 * step, told)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)  # each is its first symbol before a sampled suffix
    rest = rest[np.argsort(padded[rest] << 21 | rank[rest + 1], kind="stable")]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = (np.searchsorted(padded[ones] << 21 | rank[ones + 1], padded[rest] << 21 | rank[rest + 1])
              + np.searchsorted(padded[twos] << 42 | padded[twos + 1] << 21 | rank[twos + 2],
                                padded[rest] << 42 | padded[rest + 1] << 21 | rank[rest + 2]))
    merged, free = np.empty(n, np.int64), np.ones(n, dtype=bool)
    at = np.arange(len(rest)) + np.maximum.accumulate(before)
    merged[at], free[at] = rest, False
    merged[free] = sampled
    return merged


def _repeated_windows(stretches: list[bytes], width: int, hasher: ByteHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur more than once: stretch, first window and end."""
    data = np.frombuffer(b"".join(stretches), dtype=np.uint8)
    ends = np.cumsum([len(stretch) for stretch in stretches])
    windows = np.ones(len(data), dtype=bool)
    for end in ends.tolist():
        windows[end - width + 1 : end] = False
    order = suffix_order(data.astype(np.int64) + 1, width)
    order = order[windows[order]]
    hasher.load(data)
    prefixes = hasher.some(order, order + width)
    same = prefixes[1:] == prefixes[:-1]
    repeated = np.zeros(len(data) + 1, dtype=np.int8)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = 1
    changes = np.flatnonzero(np.diff(repeated, prepend=0))
    first, last = changes[::2], changes[1::2]
    owner = np.searchsorted(ends, first, side="right")
    begin = np.append(0, ends)[owner]
    return owner, first - begin, last - begin


def _sort_stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings in stretches that come in order of their keys."""
    hasher, held, size, last = ByteHasher(), [], 0, None

    def spans() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        owner, first, end = _repeated_windows(rows["stretch"].to_pylist(), width, hasher)
        once = rows["once"].to_numpy()[owner]
        owner, first, end = owner[once], first[once], end[once]
        start = rows["first"].to_numpy()[owner] + first
        taken = rows.select(["id", "text_hash"]).take(pa.array(owner)).combine_chunks()
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in taken.columns),
                                           pa.array(start), pa.array(start + end - first + width - 1)], ["id", "text_hash", "start", "end"])

    for batch in batches:
        keys, lengths = batch["key"].to_numpy(), pa.compute.binary_length(batch["stretch"]).to_numpy()
        cuts = np.flatnonzero(np.diff(keys, prepend=keys[0] if last is None else last)).tolist()
        for low, high in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if low in cuts and size >= SORTED:
                yield spans()
                held, size = [], 0
            if high > low:
                held.append(batch.slice(low, high - low))
                size += int(lengths[low:high].sum())
        last = keys[-1]
    if held:
        yield spans()


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Rows written to the shared folder and read again; column files take a third of a checkpoint's space."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated_spans(docs: DataFrame, width: int = 400, key_width: int | None = None, most: int = MOST) -> DataFrame:
    """Spans (`start`, `end`) of all bytes covered by a string of `width` bytes that also starts elsewhere.

    Takes `id`, `text_hash` and `text`, returns the first two with a row for each maximal span.
    """
    key_width = key_width or max(width // 4, 1)
    texts = docs.filter(F.octet_length("text") >= width)
    id_type = docs.schema["id"].dataType.simpleString()
    stretches = _stored(texts.mapInArrow(partial(_cut, width=width, key_width=key_width),
                                         f"id {id_type}, text_hash long, first long, windows long, key long, whole long"), "stretches")
    # aggregates are stored before they are joined, so that Spark can split the rows of a common key
    shared = _stored(stretches.groupBy("key").count().filter("count > 1").select("key"), "shared-keys")
    stretches = _stored(stretches.join(shared, "key", "left_semi"), "shared-stretches")
    kinds = _stored(stretches.groupBy("key", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "text_hash", "first", "windows")).alias("one")), "kinds")
    whole = (stretches.join(kinds.filter("n > 1").select("key", "whole"), ["key", "whole"], "left_semi")
             .select("id", "text_hash", F.col("first").alias("start"), (F.col("first") + F.col("windows") + width - 1).alias("end")))

    mixed = _stored(kinds.groupBy("key").count().filter("count > 1").select("key", (F.col("count") > most).alias("common")), "mixed-keys")
    parts = (kinds.join(mixed, "key").select("one.id", "one.text_hash", F.struct(
        "key", "one.first", "one.windows", (F.col("n") == 1).alias("once"), "common").alias("part"))
        .groupBy("id", "text_hash").agg(F.collect_list("part").alias("parts")))
    same = texts["id"].eqNullSafe(parts["id"]) & (texts["text_hash"] == parts["text_hash"])
    pieces = (texts.join(parts, same).select(texts["id"], texts["text_hash"], "text", "parts")
              .mapInArrow(partial(_with_text, width=width),
                          f"id {id_type}, text_hash long, key long, first long, once boolean, stretch binary"))
    common = not mixed.filter("common").isEmpty()
    if common:
        pieces = pieces.checkpoint()
    in_order = pieces.filter("stretch is not null").repartition("key").sortWithinPartitions("key")
    found = whole.unionByName(in_order.mapInArrow(partial(_sort_stretches, width=width), f"id {id_type}, text_hash long, start long, end long"))
    if common:
        windows = pieces.filter("stretch is null").distinct()
        found = found.unionByName(
            windows.join(windows.groupBy("key").count().filter("count > 1"), "key", "left_semi").filter("once")
            .select("id", "text_hash", F.col("first").alias("start"), (F.col("first") + width).alias("end")))

    order = Window.partitionBy("id", "text_hash").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") <= reached, 0).otherwise(1)
    return (found.distinct()
            .withColumn("new", new).withColumn("span", F.sum("new").over(order))
            .groupBy("id", "text_hash", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span"))


def remove_repeated_spans(docs: DataFrame, width: int = 400, id_col: str = "doc_id", text_col: str = "text",
                          most: int = MOST) -> DataFrame:
    """Take all bytes out of the texts that a repeated string of `width` bytes covers.

    A string is repeated if it also starts at any other byte of any document, the same one included;
    strings may overlap and are judged on the texts as given. Returns the rows of `docs` with the
    columns `kept` (the remaining bytes, joined), `n_bytes` (before), `n_removed` and `spans` (the
    removed runs, from `start` to before `end`); columns of those names are replaced. Null texts are
    empty. Rows that repeat a document repeat its strings. Windows of a key with more than `most`
    different surroundings are compared by hash, spread over all tasks.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spans = repeated_spans(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text")), width, most=most)
    found = spans.groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    joined = docs.withColumns({"__text": text, "__text_hash": F.xxhash64(text)}).join(
        found, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left")
    # between the spans; single-byte letters join in one go where bytes can't
    kept = F.expr("""encode(array_join(zip_with(
        concat(array(0L), __spans.end), concat(__spans.start, array(bigint(octet_length(__text)))),
        (low, high) -> decode(substring(cast(__text as binary), int(low) + 1, int(high - low)), 'ISO-8859-1')), ''), 'ISO-8859-1')""")
    n_bytes = F.octet_length("__text").cast("long")
    return joined.withColumn("__kept", F.when(F.col("__spans").isNull(), F.col("__text").cast("binary")).otherwise(kept)).withColumns({
        "n_bytes": n_bytes, "n_removed": n_bytes - F.octet_length("__kept"), "kept": F.col("__kept"),
        "spans": F.coalesce("__spans", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")),
    }).drop("__id", "__hash", "__text", "__text_hash", "__spans", "__kept")
