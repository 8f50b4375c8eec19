"""SentencePiece encoding and decoding as a streaming Viterbi search.

The search moves through a text once. At every position it keeps one backpointer: the last piece
of the best encoding of the text up to there. No piece is longer than the longest in the
vocabulary, so only that many positions can still be continued; once the paths back from all of
them meet in one boundary, everything before it is settled, its ids are handed out and its
positions forgotten. Memory is therefore bounded however long a text is.

What the best encoding is depends on the model. In a unigram model it has the highest sum of
scores. In a byte-pair model it is the one that merging leads to, and it has a local test: two
neighbouring pieces can stand side by side exactly if merging their joint text gives them back.
So the last piece at a position is the one that can follow the best encoding before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text_runs import short_slices

SPACE = "▁"
NEVER = float("-inf")
#: Words, and pairs of pieces, that a task remembers; then it starts afresh, keeping the last ones at hand.
REMEMBERED = 60_000
LONG_WORD = 64
#: Bytes of text whose new words are searched together; a task's memory grows with it.
SLICE = 1 << 18
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a serialised message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        size = {1: 8, 5: 4}.get(kind) or number()
        if kind:
            yield field, message[at : at + size]
            at += size
        else:
            yield field, size


def is_merging(model: bytes) -> bool:
    """Whether a model file holds a byte-pair model: field 3 of the training settings in field 2 is 2."""
    settings = next((value for field, value in _fields(model) if field == 2), b"")
    return dict(_fields(settings)).get(3, 1) == 2


class PieceCoder:
    """Encodes and decodes with the vocabulary and scores of a SentencePiece model file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.unknown = self.model.unk_id()
        self.scores, self.bytes = {}, {}
        self.pieces, self.text = [""] * size, [b""] * size
        for i in range(size):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.text[i] = bytes([int(piece[3:-1], 16)])
            elif self.model.is_unknown(i):
                self.text[i] = " ⁇ ".encode()
            elif not self.model.is_control(i) and not self.model.is_unused(i):
                self.pieces[i], self.scores[piece] = piece, self.model.get_score(i)
                self.text[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.pieces), default=1)
        real = [score for score in self.scores.values() if score > -1e6]
        self.merges = is_merging(model)
        self.lowest = min(real, default=0.0) - 10.0
        self.weights = np.array([self.scores.get(piece, 0.0) for piece in self.pieces])
        self.word_cuts = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.beside: dict[int, bool] = {}
        self.histories: dict[int, list[tuple[float, str, str]] | None] = {}
        self.pairs, self.paired = np.zeros(1 << 20, np.int64), np.zeros(1 << 20, bool)

    @cached_property
    def tree(self) -> dict:
        """All pieces by their characters: each leads to a piece's id (or -1) and to longer pieces."""
        root: dict = {}
        for i, piece in enumerate(self.pieces):
            level = root
            for at, char in enumerate(piece, 1):
                node = level.setdefault(char, [-1, {}])
                level = node[1]
                if at == len(piece):
                    node[0] = i
        return root

    @cached_property
    def steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same tree as arrays: sorted (node, character) keys, where they lead, and the piece of each node."""
        nodes, edges = {"": 0}, {}
        for piece in self.pieces:
            for at in range(len(piece)):
                if piece[: at + 1] not in nodes:
                    nodes[piece[: at + 1]] = edges[nodes[piece[:at]] << 21 | ord(piece[at])] = len(nodes)
        pieces = np.full(len(nodes), -1)
        for i, piece in enumerate(self.pieces):
            if piece:
                pieces[nodes[piece]] = i
        keys = np.array(sorted(edges), np.int64)
        return keys, np.array([edges[key] for key in keys.tolist()], np.int64), pieces

    def _history(self, i: int) -> list[tuple[float, str, str]] | None:
        """How merging builds a piece: before each merge its score and the first and last part; None if it doesn't."""
        if i in self.histories:
            return self.histories[i]
        parts, score, steps = list(self.pieces[i]), self.scores.get, []
        while True:
            gains = [score(a + b, NEVER) for a, b in pairwise(parts)]
            best = max(gains, default=NEVER)
            steps.append((best, parts[0], parts[-1]))
            if best == NEVER:
                break
            at = gains.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        self.histories[i] = found = steps if len(parts) == 1 else None
        return found

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives them back: no merge across their border comes first."""
        a, b = self._history(left) if left >= 0 else [(NEVER, "", "")], self._history(right)
        fits = a is not None and b is not None
        i = j = 0
        while fits:
            (gain_a, _, end), (gain_b, start, _) = a[i], b[j]
            across = self.scores.get(end + start, NEVER) if end else NEVER
            if across > gain_a and across >= gain_b:
                fits = False
            elif gain_a == gain_b == NEVER:
                break
            elif gain_a >= gain_b:
                i += 1
            else:
                j += 1
        if len(self.beside) >= REMEMBERED:
            self.beside.clear()
        self.beside[left << 32 | right] = fits
        return fits

    def stream(self, text: str) -> Iterator[tuple[str, int]]:
        """The pieces of the best encoding with their ids (-1: not in the vocabulary), as soon as they are settled."""
        tree, beside, merges, size = self.tree, self.beside.get, self.merges, len(text)
        back, last, score, settled = {0: 0}, {0: -1}, {0: 0.0}, 0
        for start in range(size):
            before, level, end = last[start], tree, start
            while end < size and (node := level.get(text[end])):
                piece, level = node
                end += 1
                if piece >= 0:
                    if merges:
                        fits = beside(before << 32 | piece)
                        if self._fits(before, piece) if fits is None else fits:
                            back[end], last[end] = start, piece
                    else:
                        total = score[start] + self.scores[self.pieces[piece]]
                        if total > score.get(end, NEVER):
                            back[end], last[end], score[end] = start, piece, total
            now = start + 1
            if text[start] not in tree or tree[text[start]][0] < 0:  # a character that is no piece stands alone
                total = score.get(start, 0.0) + self.lowest
                if now not in back or not merges and total > score.get(now, NEVER):
                    back[now], last[now], score[now] = start, -1, total
            if now == size or now % (4 * self.longest) == 0:
                # every later path runs through `now` or through a piece that spans it
                paths = {now} | {back[end] for end in range(now + 1, min(start + self.longest, size) + 1) if end in back}
                while len(paths) > 1:  # follow the paths back until they meet
                    latest = max(paths)
                    paths.remove(latest)
                    paths.add(back[latest])
                meet = at = paths.pop()
                path = []
                while at > settled:
                    path.append((text[back[at] : at], last[at]))
                    at = back[at]
                yield from reversed(path)
                for old in range(settled, meet if now < size else settled):
                    for state in (back, last, score):
                        state.pop(old, None)
                settled = meet

    def _searched(self, text: str) -> bytes:
        """Ids of a stretch of text as 32-bit integers, by the search."""
        found = []
        for piece, i in self.stream(text):
            found += [i] if i >= 0 else self._spell(piece)
        return array("i", found).tobytes()

    def _spell(self, char: str) -> list[int]:
        """Ids of a character that is no piece: those of its bytes, or the unknown one."""
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_fits`` for many pairs, each looked up or worked out once."""
        keys = left.astype(np.int64) + 1 << 32 | right
        slots = (keys * 0x9E3779B97F4A7C1 >> 40) & (len(self.pairs) - 1)
        fits, new = self.paired[slots], np.flatnonzero(self.pairs[slots] != keys)
        if len(new):
            found, where = np.unique(keys[new], return_inverse=True)
            told = np.array([self._fits((key >> 32) - 1, key & 0xFFFFFFFF) for key in found.tolist()])[where]
            fits[new], self.pairs[slots[new]], self.paired[slots[new]] = told, keys[new], told
            clash = self.pairs[slots] != keys  # two pairs of one slot: the last one written stays
            self.pairs[slots[clash]] = 0
        return fits

    def _search_all(self, words: list[str]) -> dict[str, bytes]:
        """Ids of short words, searched side by side: one position of all words at a time."""
        words = sorted(words, key=len, reverse=True)
        sizes = np.array([len(word) for word in words])
        keys, targets, pieces = self.steps
        most = int(sizes[0])
        chars = np.full((len(words), most), 0x1FFFFF, np.int32)  # behind a word stands no character
        chars[np.arange(most) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        chars = np.ascontiguousarray(chars.T)
        back, last = np.full((2, most + 1, len(words)), -1, np.int32)
        score = np.full((0 if self.merges else most + 1, len(words)), NEVER)
        score[:1] = 0.0
        for start in range(most):
            n = int(np.searchsorted(-sizes, -start))  # longer words come first
            alone, open_, node, end = np.ones(n, bool), np.arange(n), np.zeros(n, np.int64), start
            while end < most and len(open_):
                step = node << 21 | chars[end][open_]
                at = np.minimum(np.searchsorted(keys, step), len(keys) - 1)
                known = keys[at] == step
                open_, node, end = open_[known], targets[at[known]], end + 1
                piece = pieces[node]
                own, piece = open_[piece >= 0], piece[piece >= 0]
                if end == start + 1:
                    alone[own] = False
                if self.merges:
                    good = self._all_fit(last[start][own], piece)
                else:
                    total = score[start][own] + self.weights[piece]
                    good = total > score[end][own]
                    score[end][own[good]] = total[good]
                back[end][own[good]], last[end][own[good]] = start, piece[good]
            own = np.flatnonzero(alone)  # a character that is no piece stands alone
            if self.merges:
                own = own[back[start + 1][own] < 0]
            else:
                total = score[start][own] + self.lowest
                better = total > score[start + 1][own]
                own = own[better]
                score[start + 1][own] = total[better]
            back[start + 1][own], last[start + 1][own] = start, -1

        path, rows, at = np.full((len(words), most), -2, np.int32), np.arange(len(words)), sizes
        column = most
        while len(rows):  # from the ends back to the beginnings
            column -= 1
            path[rows, column] = last[at, rows]
            at = back[at, rows]
            rows, at = rows[at > 0], at[at > 0]
        ends = np.cumsum((path > -2).sum(axis=1)) * 4
        ids, begin, found = path[path > -2].tobytes(), 0, {}
        for word, end in zip(words, ends.tolist(), strict=True):
            found[word], begin = ids[begin:end], end
        for row in np.flatnonzero((path == -1).any(axis=1)).tolist():
            ids, at = array("i"), 0
            for i in path[row][path[row] > -2].tolist():
                ids.extend([i] if i >= 0 else self._spell(words[row][at]))
                at += len(self.pieces[i]) if i >= 0 else 1
            found[words[row]] = ids.tobytes()
        return found

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text. Words that aren't remembered are searched for together."""
        split = [WORD.findall(text) if self.word_cuts else [text] for text in map(self.model.normalize, texts)]
        known = self.known
        new = {word for words in split for word in words if word not in known}
        moved = {word: self.older[word] for word in new if word in self.older}  # words that come again stay
        long = {word: self._searched(word) for word in new if len(word) > LONG_WORD or not word}
        known.update(moved)
        if short := [word for word in new if word not in moved and word not in long]:
            known.update(self._search_all(short))
        found = []
        for words in split:
            ids = np.frombuffer(b"".join([known[word] if word in known else long[word] for word in words]), dtype=np.int32)
            if not self.bytes and len(ids):  # neighbouring unknown characters are one piece
                ids = ids[(ids != self.unknown) | (np.append(-1, ids[:-1]) != self.unknown)]
            found.append(ids)
        if len(known) > REMEMBERED:
            self.known, self.older = {}, known
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts before it."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a model file in the folder, or in the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


_coders: dict[bytes, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    """One coder per Python worker and model, so that tasks share what it remembers."""
    if model not in _coders:
        _coders.clear()
        _coders[model] = PieceCoder(model)
    return _coders[model]


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    coder = _coder(model)
    for batch in batches:
        for start, stop in short_slices(batch.column("text"), SLICE):
            some = batch.slice(start, stop - start)
            texts = some.column("text").to_pylist()
            coded = iter(coder.encode_all([text for text in texts if text is not None]))
            ids = [None if text is None else next(coded) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*some.columns[:-1], pa.array(ids, pa.list_(pa.int32()))], [*some.schema.names[:-1], "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    coder = _coder(model)
    for batch in batches:
        texts = [None if not ids.is_valid else coder.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the piece ids of every text as an array, replacing a column of that name.

    `model` is the content of a SentencePiece model file. A null text has null ids, an empty one
    none. Ids equal those of the SentencePiece library.
    """
    columns = [c for c in docs.columns if c != ids_col]
    rows = docs.select(*columns, F.col(text_col).cast("string").alias("__text"))
    return _through(rows, _encoded, model, "text", "ids array<int>", ids_col)


def decode_ids(docs: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Add the text of every array of piece ids, replacing a column of that name.

    Texts come back as they were encoded where the model has a piece or bytes for every character;
    the sign that stands for a space inside pieces (U+2581) comes back as a space.
    """
    columns = [c for c in docs.columns if c != text_col]
    return _through(docs.select(*columns, F.col(ids_col).alias("__ids")), _decoded, model, "ids", "text string", text_col)


def _through(rows: DataFrame, step, model: bytes, taken: str, given: str, name: str) -> DataFrame:
    """Send rows through a coding step with numbered column names, so that none can clash."""
    *columns, _ = rows.columns
    numbered = rows.toDF(*[f"c{i}" for i in range(len(columns))], taken)
    schema = numbered.drop(taken).schema.simpleString()[len("struct<") : -1]
    made = given.split(maxsplit=1)
    coded = numbered.mapInArrow(partial(step, model=model), ",".join(filter(None, [schema, f"{made[0]}:{made[1]}"])))
    return coded.toDF(*columns, name)
