"""Byte-level BPE with a finite-state transducer that is built while it runs.

The merges of a vocabulary are compiled into a machine that reads a piece of text byte by byte and
writes token ids.  While a token is still open, several ways to go on are possible: each is a branch
that holds the tokens so far and the bytes of its open token.  A state of the transducer is the set of
all branches.  Once every branch has the same first token, that token is written and dropped from the
state, so a state looks back only as far as the tokens are undecided.  States and their steps are worked
out when a text first needs them, then remembered; the memory for them is bounded.

Two neighbouring tokens can stand in an encoding exactly if encoding their joined bytes gives the two
again, and a sequence is the encoding of its bytes exactly if all its neighbours are such pairs.  So one
branch at most survives at the end of each token, and every piece takes time in proportion to its length,
however long it is.

Decoding goes through a UTF-8 decoder that keeps the bytes of an unfinished character between chunks.
A null text counts as empty and gives no ids.
"""

from __future__ import annotations

import base64
import codecs
import functools
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How the vocabulary's authors split texts; merges never cross the pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space after white space of any kind: such a text is not cut at its spaces.
_SPACE_RUN = re.compile(r"\s ").search
#: A branch of a state: the tokens not written yet, and the place of the open token's bytes in the tree of all tokens.
Branch = tuple[tuple[int, ...], int]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The ids of a rank file by their bytes.  Each line has a token in base64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class BpeTransducer:
    """Encodes with BPE ranks.

    max_states: states that are remembered; beyond that all are forgotten and built again as needed.
    remembered: stretches between spaces whose ids are kept.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_states: int = 400_000, remembered: int = 400_000):
        import regex

        self.ranks, self.max_states = ranks, max_states
        self.token_of = {i: token for token, i in ranks.items()}
        # a tree of the tokens' bytes: places by the place above and a byte, those with others below, and where tokens end
        self.tree: dict[int, int] = {}
        self.inner, self.token_at = set(), {}
        for token, i in ranks.items():
            place = 0
            for byte in token:
                self.inner.add(place)
                place = self.tree.setdefault(place << 8 | byte, len(self.tree) + 1)
            self.token_at[place] = i
        self.split = regex.compile(pattern).findall
        self.edges = functools.cache(self._edges)
        self.fits = functools.lru_cache(500_000)(self._fits)
        self.stretch_ids = functools.lru_cache(remembered)(lambda stretch: self._pieces(" " + stretch))
        self.steps: dict[int, int] = {}
        self.written: dict[int, tuple[int, ...]] = {}
        self._forget()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.

        The split pattern always cuts before a space that follows a visible character, so a text is cut
        there first; the stretches repeat a lot.
        """
        if _SPACE_RUN(text):
            packed = self._pieces(text)
        else:
            head, *others = text.split(" ")
            packed = self._pieces(head) + b"".join(map(self.stretch_ids, others))
        return np.frombuffer(packed, np.int32)

    def _pieces(self, text: str) -> bytes:
        ids = array("i")
        for piece in self.split(text):
            ids.extend(self.transduce(piece.encode()))
        return ids.tobytes()

    def transduce(self, piece: bytes) -> list[int]:
        """Token ids of a piece that merges do not leave."""
        state, ids, steps = 0, [], self.steps
        for byte in piece:
            step = state << 8 | byte
            state = steps.get(step)
            if state is None:
                state, step = self._step(step)
            if state < 0:
                ids += self.written[step]
                state = -state
        ids += self.branches[state][-1][0]
        return ids

    def _forget(self) -> None:
        self.branches: list[tuple[Branch, ...]] = []
        self.states: dict[tuple[Branch, ...], int] = {}
        self.steps.clear()
        self.written.clear()
        self._state((((), 0),))

    def _state(self, branches: tuple[Branch, ...]) -> int:
        """The number of the state with these branches."""
        if branches not in self.states:
            self.states[branches] = len(self.branches)
            self.branches.append(branches)
        return self.states[branches]

    def _step(self, step: int) -> tuple[int, int]:
        """Work out a step, the number of a state and a byte.

        Returns the next state, negative if tokens are certain now and stand in ``written``, and the step's number.
        """
        before, byte = self.branches[step >> 8], step & 255
        if len(self.branches) >= self.max_states:
            self._forget()
            step = self._state(before) << 8 | byte
        branches, closed = [], None
        for tokens, place in before:
            place = self.tree.get(place << 8 | byte)
            if place is None:
                continue
            if place in self.inner:
                branches.append((tokens, place))
            token = self.token_at.get(place)
            if token is not None and self.fits(tokens[-1] if tokens else None, token):
                closed = (*tokens, token)
        branches.append((closed, 0))
        # the last token of a branch stays, as the next one must fit it
        same, shortest = 0, min([len(tokens) for tokens, _ in branches]) - 1
        while same < shortest and all([tokens[same] == closed[same] for tokens, _ in branches]):
            same += 1
        if same:
            self.written[step] = closed[:same]
            branches = [(tokens[same:], place) for tokens, place in branches]
        state = self._state(tuple(branches))
        self.steps[step] = -state if same else state
        return self.steps[step], step

    def _fits(self, left: int | None, right: int) -> bool:
        """Whether merges keep the two tokens apart; without a left one, whether they make the right one at all.

        Both tokens grow by merges of rising rank, and the tokens beside the border with them.  The border
        holds if every merge over it would come later than one that changes a token beside it.
        """
        firsts, _ = self.edges(right)
        if left is None or not firsts:
            return bool(firsts)
        _, lasts = self.edges(left)
        if not lasts:
            return False
        never, i, j = len(self.ranks), 0, 0
        while True:
            over = self.ranks.get(lasts[i] + firsts[j], never)
            grown_left = self.ranks[lasts[i + 1]] if i + 1 < len(lasts) else never
            grown_right = self.ranks[firsts[j + 1]] if j + 1 < len(firsts) else never
            # of equal pairs, the leftmost merges first
            if over < grown_left and over <= grown_right and over < never:
                return False
            if grown_left == grown_right == never:
                return True
            if grown_left <= grown_right:
                i += 1
            else:
                j += 1

    def _edges(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """The first and the last part of a token after each merge that changes them; empty if merges never make it."""
        text = self.token_of[token]
        parts, firsts, lasts = [text[i:i + 1] for i in range(len(text))], [text[:1]], [text[-1:]]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                return [], []
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if parts[0] != firsts[-1]:
                firsts.append(parts[0])
            if parts[-1] != lasts[-1]:
                lasts.append(parts[-1])
        return firsts, lasts


def stream_text(chunks: Iterable[Iterable[int]], token_of: dict[int, bytes]) -> Iterator[str]:
    """Text of token ids that arrive in chunks.  A character may be spread over chunks; broken ones become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(b"".join(map(token_of.__getitem__, chunk)))
    yield machine.decode(b"", final=True)


@functools.lru_cache(maxsize=1)
def _transducer(rank_lines: bytes, pattern: str) -> BpeTransducer:
    """One transducer for each worker process, so that later tasks find its states."""
    return BpeTransducer(read_ranks(rank_lines), pattern)


def encode(docs: DataFrame, ranks_file: str, text: str = "text", pattern: str = SPLIT_PATTERN, decoded_as: str | None = None) -> DataFrame:
    """Add each row's ``token_ids`` (array of int).

    decoded_as: also decode the ids again into a column of this name, in the same pass.  A column that has
    the name of an added one is replaced; all rows stay, repeated ones too, and an empty table stays empty.
    """
    added = {"token_ids": T.ArrayType(T.IntegerType())} | ({decoded_as: T.StringType()} if decoded_as else {})
    kept = [c for c in docs.columns if c not in added]
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _transducer(ranks.value, pattern)
        for batch in batches:
            for start, end in _slices(batch.column(text)):
                part = batch.slice(start, end - start)
                ids = [bpe.encode(value or "") for value in part.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [part.column(c) for c in kept] + [pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if decoded_as:
                    columns.append(pa.array(["".join(stream_text(_chunks(x), bpe.token_of)) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *added])

    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(*x) for x in added.items())])
    return docs.mapInArrow(run, schema)


def _chunks(ids: np.ndarray, size: int = 65_536) -> Iterator[list[int]]:
    return (ids[i:i + size].tolist() for i in range(0, len(ids), size))


def _slices(texts: pa.Array, step: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``step`` bytes together, or one row each."""
    start, size = 0, 0
    for at, value in enumerate(texts):
        size += value.as_buffer().size if value.is_valid else 0
        if size >= step:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)
