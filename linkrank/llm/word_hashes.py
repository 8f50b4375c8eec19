"""Hashes of words and word shingles, computed on whole batches of UTF-8 bytes.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``; A-Z count as a-z. The hash
of a word is a polynomial over its bytes modulo 2^64, read off running sums, so a batch takes
a fixed number of vector operations however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer texts are cut between words, so memory stays near the text's size.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACES = (0x20, *range(0x09, 0x0E))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes words; holds the tables that every batch shares."""

    def __init__(self, piece: int = PIECE):
        self.piece = piece
        self._power, self._inverse = np.ones(1, np.uint64), np.ones(1, np.uint64)
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        letters[ord("A") : ord("Z") + 1] = letters[ord("a") : ord("z") + 1]
        self._letters = letters
        self._in_word = np.ones(256, dtype=bool)
        self._in_word[list(_SPACES)] = False

    def _tables(self, n: int) -> None:
        if len(self._power) < n:
            n = max(n, min(2 * n, self.piece))
            self._power, self._inverse = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(np.diff(self._in_word[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        self._tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._letters[data] * self._power[: len(data)], out=sums[1:])
        return starts, mix((sums[ends] - sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offset and hash of every word in a run of bytes."""
        starts, hashes, at = [], [], 0
        while at < len(data):
            end = min(at + self.piece, len(data))
            if end < len(data):  # cut behind the last space, or behind the word that fills the piece
                spaces = np.flatnonzero(~self._in_word[data[at:end]])
                if len(spaces):
                    end = at + int(spaces[-1]) + 1
                else:
                    while end < len(data) and self._in_word[data[end]]:
                        end += 1
            s, h = self._piece(data[at:end])
            starts.append(s + at)
            hashes.append(h)
            at = end
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return np.concatenate(starts), np.concatenate(hashes)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words; a shorter text is one shingle, no words are none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(total)]
    return mix(total + np.uint64(width))


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """UTF-8 bytes of every text, without copying them; a null text has none."""
    if pa.types.is_large_string(texts.type):
        offset_type = np.int64
    else:
        texts, offset_type = texts.cast(pa.string()), np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=offset_type)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, in ascending order.

    Short texts are hashed together: a separator between them keeps their words apart.
    """
    group, size = [], 0
    for data in text_bytes(texts):
        if size + len(data) > hasher.piece and group:
            yield from _grouped_sets(group, width, hasher)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield from _grouped_sets(group, width, hasher)


def _grouped_sets(group: list[np.ndarray], width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    gap = np.array([0x20], dtype=np.uint8)
    joined = np.concatenate([part for data in group for part in (data, gap)])
    starts, hashes = hasher.words(joined)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(data) + 1 for data in group]))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        found = np.sort(shingles(hashes[low:high], width))
        yield found[np.diff(found, prepend=~found[:1]) != 0]
