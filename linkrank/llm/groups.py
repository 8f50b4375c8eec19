"""Walking through the groups of sorted partitions, several at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group that are compared at once; larger groups are compared block by block.
BLOCK = 2048


def in_blocks(members: DataFrame, member: str, size: str, block: int = BLOCK) -> DataFrame:
    """Split large groups so that every two members meet in exactly one pair of blocks.

    Adds `block` (the member's own), `low` and `high` (the pair of blocks); a group of up to
    `block` rows has the single pair (0, 0). `size` is the column holding the group's row count.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    return (members.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other"))


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that hold only whole groups, each with the groups' bounds; rows must arrive sorted by key."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        new = np.flatnonzero(_starts(frame, keys))
        if kept and (kept[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            new = new[1:]
            if not len(new):
                kept.append(frame)
                continue
            kept.append(frame.iloc[: new[0]])
        if kept:
            yield _bounded(pd.concat(kept, ignore_index=True), keys)
        if len(new) > 1:
            yield _bounded(frame.iloc[new[0] : new[-1]].reset_index(drop=True), keys)
        kept = [frame.iloc[new[-1] :]]
    if kept:
        yield _bounded(pd.concat(kept, ignore_index=True), keys)


def _starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    start = np.zeros(len(frame), dtype=bool)
    start[0] = True
    for key in keys:
        values = frame[key].to_numpy()
        start[1:] |= values[1:] != values[:-1]
    return start


def _bounded(frame: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    return frame, np.append(np.flatnonzero(_starts(frame, keys)), len(frame))
