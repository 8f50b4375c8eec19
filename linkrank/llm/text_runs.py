"""Texts of Arrow batches as runs of bytes, and counts that are added up before they leave a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.word_hashes import WordHasher

#: Bytes of text taken at once; one longer text comes alone.
RUN = 4 << 20


class TermHasher(WordHasher):
    """Hashes of words that stand between any of the given bytes."""

    def __init__(self, separators: bytes):
        super().__init__()
        self._in_word = np.ones(256, dtype=bool)
        self._in_word[list(separators)] = False


def short_slices(texts: pa.Array, size: int = RUN) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of slices that hold about `size` bytes each."""
    before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(before, (before[start - 1] if start else 0) + size, side="right"))
        yield start, (stop := max(stop, start + 1))
        start = stop


class Tally:
    """Sums by rows of 64-bit integers; handed out and forgotten whenever there are `most` of them."""

    def __init__(self, most: int = 1 << 20):
        self.most, self.parts, self.size = most, [], 0

    def add(self, rows: np.ndarray, keys: np.ndarray, sums: np.ndarray | None = None) -> bool:
        """Add rows (one column per integer) under their hashes; True if it's time to hand out."""
        found, first, where = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(where, weights=sums, minlength=len(found)).astype(np.int64)
        self.parts.append((rows[first], found, total))
        self.size += len(found)
        if self.size <= self.most or len(self.parts) == 1:
            return self.size > self.most
        self._merge()
        return self.size > self.most // 2

    def _merge(self) -> None:
        rows, keys, sums = (np.concatenate(part) for part in zip(*self.parts, strict=True))
        self.parts, self.size = [], 0
        if len(keys):
            self.add(rows, keys, sums)

    def take(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Rows and sums so far; the tally is empty afterwards."""
        if not self.parts:
            return None
        self._merge()
        found, self.parts, self.size = self.parts[0] if self.parts else None, [], 0
        return found and (found[0], found[2])
