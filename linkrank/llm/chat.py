"""Chat formatting with any template, and the place of every turn in its output.

A template is a black box: a function from turns to text. To learn which characters belong to a
turn, the turns before it are rendered with and without it, and the two outputs are compared. If
the longer output does not begin with the shorter one, the template rewrites history, and spans
would be wrong; such conversations are marked. Inside a turn, the place of the text is found by
rendering the turn with two other texts: what all outputs share in front and behind is markup.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
_PLAIN = {code[1]: sign for sign, code in _ESCAPES.items()}
_TURN = re.compile(r"### ([^:]*): ([^<]*)</turn>\n")


def escape(text: str) -> str:
    """Keep the template's control strings out of a text, reversibly."""
    return re.sub(r"[\\#<:]", lambda found: _ESCAPES[found[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: _PLAIN[found[1]], text)


def marked_turns(turns: list[Turn]) -> str:
    """The template used here: ``### role: text</turn>``, one turn after another."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> Iterator[Turn]:
    """The turns that `marked_turns` wrote."""
    for found in _TURN.finditer(formatted):
        yield unescape(found[1]), unescape(found[2])


class Piece(NamedTuple):
    """What a turn adds to the output, and where its text lies in that."""

    added: str
    start: int
    end: int
    rewrites: bool


def render_turns(turns: Iterable[Turn], template: Template, context: int | None) -> Iterator[tuple[str, Piece]]:
    """Render one more turn at a time, behind all turns before it or the last `context`; with its role."""
    before: list[Turn] = []
    for role, text in turns:
        old = template(before) if before else ""
        new, x, y = (template([*before, (role, t)]) for t in (text, "x", "y"))
        rewrites = not new.startswith(old)
        start = max(len(commonprefix([x, y])), len(old))
        behind = len(x) - start - 1
        yield role, Piece(new[len(old) :], start - len(old), len(new) - behind - len(old), rewrites)
        before.append((role, text))
        if context is not None:
            before = before[max(0, len(before) - context) :]


def _formatted(frames: Iterator[pd.DataFrame], template: Template, context: int | None, learn: str) -> Iterator[pd.DataFrame]:
    """Format sorted rows; each conversation becomes a row when the next one begins."""
    def turns() -> Iterator[tuple]:
        for frame in frames:
            yield from zip(frame.conv_id, frame.role, frame.text, strict=True)

    rows, size = [], 0
    for conv_id, own in groupby(turns(), key=lambda row: row[0]):
        parts, starts, ends, length, rewrites = [], [], [], 0, False
        for role, piece in render_turns(((role, text) for _, role, text in own), template, context):
            if role == learn:
                starts.append(length + piece.start)
                ends.append(length + piece.end)
            parts.append(piece.added)
            length += len(piece.added)
            rewrites |= piece.rewrites
        rows.append((conv_id, "".join(parts), starts, ends, rewrites))
        size += length
        if size > 1 << 22:
            yield pd.DataFrame(rows, columns=_COLUMNS)
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=_COLUMNS)


_COLUMNS = ["conv_id", "formatted", "starts", "ends", "rewrites"]


def format_conversations(conversations: DataFrame, template: Template = marked_turns, context: int | None = None,
                         learn: str = "assistant") -> DataFrame:
    """Format conversations given as rows of conv_id, turn, role and text.

    Returns conv_id, formatted, starts and ends (code point offsets of the texts of the role `learn`,
    the loss mask) and rewrites (whether the template changed earlier output, so that spans can't be
    trusted). Every turn is rendered behind all turns before it, which takes quadratic time. For a
    template known to look back at most `context` turns, older ones are not rendered again.

    Null roles and texts are empty, turns with equal or null numbers go by role and text, rows with
    a null conv_id are left out, other columns are ignored.
    """
    rows = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(partial(_formatted, template=template, context=context, learn=learn),
                         "conv_id long, formatted string, starts array<long>, ends array<long>, rewrites boolean"))


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for conv_id, formatted, starts, ends in zip(frame.conv_id, frame.formatted, frame.starts, frame.ends, strict=True):
            turns, loss, n_turns, loss_chars = hashlib.sha256(), hashlib.sha256(), 0, 0
            for role, text in read_turns(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for start, end in zip(starts, ends, strict=True):
                text = unescape(formatted[start:end])
                loss.update(text.encode())
                loss_chars += len(text)
            rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), len(formatted)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: counts and digests of all turns and of the loss mask."""
    formatted = format_conversations(conversations)
    return formatted.mapInPandas(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
