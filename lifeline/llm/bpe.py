"""Byte-level BPE encoding and decoding of whole texts.

Token ids travel as one binary value per text: unsigned 32-bit little-endian numbers,
one after another.  That form moves between the JVM and Python without conversion.

How a text is encoded:

* A text is cut before each space that follows a visible character.  The tokenizer's own
  splitting rule always breaks there, so the pieces can be encoded alone.  Pieces repeat a
  lot, so each worker remembers the ids of those it has met (bounded memory).
* A long stretch that the tokenizer does not split (base64, DNA, text without spaces) is
  encoded as a tree: halves down to short leaves, then joined pair by pair.  Around each
  join a window of tokens is encoded again and grows until its first and last tokens agree
  with those of the two sides.  A token sequence is the BPE encoding of its text exactly if
  each pair of neighbours is, so one agreeing token on each side makes the join exact.

A null text counts as empty and gives no ids.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A space after white space of any kind: such a text is encoded without being cut.
_SPACE_RUN = re.compile(r"\s ")
#: Texts are turned into ids in steps of about this many characters.
_STEP_CHARS = 2_000_000


class BpeEncoder:
    """Encodes with a byte-level BPE tokenizer file, exactly as the tokenizers library does.

    remembered: pieces whose ids are kept; long_piece: characters from which a piece is
    checked for long unsplit stretches; leaf: bytes of the tree's leaves.
    """

    def __init__(self, definition: str, remembered: int = 150_000, long_piece: int = 2_000, leaf: int = 512):
        from tokenizers import Tokenizer

        self.definition = definition
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.specials = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.lengths = np.array([len(b) for b in token_bytes(definition)], np.int64)
        self.remembered, self.long_piece, self.leaf = remembered, long_piece, leaf
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @functools.cached_property
    def unsplit(self):
        """The same tokenizer without its splitting rule; needed for long stretches only."""
        from tokenizers import Tokenizer

        changes = {"pre_tokenizer": None, "added_tokens": [], "post_processor": None}
        return Tokenizer.from_str(json.dumps(json.loads(self.definition) | changes))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        heads, tails = [], []
        for text in texts:
            head, space, tail = (text, "", "") if _SPACE_RUN.search(text) else text.partition(" ")
            heads.append(self._uncut(head) if head else b"")
            tails.append(tail if space else None)
        pieces = pc.split_pattern(pa.array(tails, pa.large_string()), " ")
        coded = pieces.flatten().dictionary_encode()
        packed = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        starts, codes = np.cumsum(sizes) - sizes, coded.indices.to_numpy(zero_copy_only=False)
        taken = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = np.frombuffer(b"".join(packed), "<u4")
        body = ids[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], taken)]
        counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        cuts = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [head + body[x:y].tobytes() for head, x, y in zip(heads, cuts[:-1], cuts[1:], strict=True)]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of distinct pieces that each follow a space, from memory where known."""
        if len(self.known) > self.remembered:  # pieces met again in the meantime move on to the new memory
            self.older, self.known = self.known, {}
        got = list(map(self.known.get, pieces))
        missing = [p for p, ids in zip(pieces, got, strict=True) if ids is None]
        fresh = {p: self.older[p] for p in missing if p in self.older}
        fresh |= self._encode_pieces([p for p in missing if p not in fresh])
        self.known.update(fresh)
        return [fresh[p] if ids is None else ids for p, ids in zip(pieces, got, strict=True)]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that each follow a space, by piece."""
        fresh = {p: self._uncut(" " + p) for p in pieces if len(p) > self.long_piece}
        short = [p for p in pieces if len(p) <= self.long_piece]
        groups = [short[i:i + 64] for i in range(0, len(short), 64)]
        encoded = self.whole.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encoded, strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = np.cumsum([len(p.encode()) + 1 for p in group])
            cuts = (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1).tolist()
            packed, start = ids.tobytes(), 0
            for piece, end in zip(group, cuts, strict=True):
                fresh[piece] = packed[4 * start:4 * end]
                start = end
        return fresh

    def _uncut(self, text: str) -> bytes:
        """Ids of a text that is not cut at spaces; long unsplit stretches go through the tree."""
        if len(text) <= self.long_piece:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = re.split("(" + "|".join(map(re.escape, self.specials)) + ")", text) if self.specials else [text]
        ids: list[int] = []
        for part in parts:
            if part in self.specials:
                ids.append(self.whole.token_to_id(part))
            elif part:
                words = [word for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(part)]
                short = iter(self.unsplit.encode_batch_fast([w for w in words if len(w) <= self.leaf],
                                                            add_special_tokens=False))
                for word in words:
                    ids.extend(next(short).ids if len(word) <= self.leaf else self.encode_unsplit(word))
        return np.array(ids, "<u4").tobytes()

    def encode_unsplit(self, word: str) -> list[int]:
        """Ids of one stretch without splits, written in the byte alphabet, by tree concatenation."""
        leaves = [word[i:i + self.leaf] for i in range(0, len(word), self.leaf)]
        level = [e.ids for e in self.unsplit.encode_batch_fast(leaves, add_special_tokens=False)]
        while len(level) > 1:
            joined = [self._join(a, b) for a, b in zip(level[::2], level[1::2], strict=False)]
            level = joined + level[len(joined) * 2:]
        return level[0] if level else []

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            window = "".join(map(self.unsplit.id_to_token, a + b))
            ids = self.unsplit.encode(window, add_special_tokens=False).ids
            left_agrees = len(a) == len(left) or ids[0] == a[0]
            right_agrees = len(b) == len(right) or ids[-1] == b[-1]
            if left_agrees and right_agrees:
                return left[:len(left) - len(a)] + ids + right[len(b):]
            width *= 2


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each id stands for, by id."""
    spec = json.loads(definition)
    byte_of = {char: value for value, char in enumerate(_byte_alphabet())}
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()
              if all(c in byte_of for c in token)}
    tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def decoded(packed: bytes, tokens: list[bytes]) -> str:
    """The text of packed ids, special tokens included."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> BpeEncoder:
    """One encoder for each worker process, so that remembered pieces serve later tasks too.

    Spark runs a task on every core, so the library's own threads would only compete with them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BpeEncoder(definition)


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer file's text; a few MB that go to the executors with the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def steps(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[str]]]:
    """Texts of a column, nulls as empty, in steps of bounded size; with each step's first row."""
    start, size, texts = 0, 0, []
    for value in column:
        text = value.as_py() or ""
        texts.append(text)
        size += len(text)
        if size >= _STEP_CHARS:
            yield start, texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield start, texts


def _with_columns(batch: pa.RecordBatch, start: int, added: dict[str, pa.Array]) -> pa.RecordBatch:
    part = batch.slice(start, len(next(iter(added.values()))))
    kept = [c for c in part.schema.names if c not in added]
    return pa.RecordBatch.from_arrays([part.column(c) for c in kept] + list(added.values()), [*kept, *added])


def _schema_with(df: DataFrame, added: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name not in added] + [T.StructField(*x) for x in added.items()])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids",
           decoded_as: str | None = None) -> DataFrame:
    """Add each row's packed token ids as a binary column; a column of that name is replaced.

    decoded_as: also decode the ids again into a column of this name, in the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, tokens = encoder(shared.value), token_bytes(shared.value)
        for batch in batches:
            for start, texts in steps(batch.column(text)):
                packed = bpe.encode(texts)
                added = {ids: pa.array(packed, pa.binary())}
                if decoded_as:
                    added[decoded_as] = pa.array([decoded(x, tokens) for x in packed], pa.string())
                yield _with_columns(batch, start, added)

    return docs.mapInArrow(run, _schema_with(docs, {ids: T.BinaryType()} | ({decoded_as: T.StringType()} if decoded_as else {})))


def decode(rows: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's packed token ids; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared.value)
        for batch in batches:
            packed = batch.column(ids)
            for start in range(0, len(packed), 256):
                texts = [decoded(x.as_py() or b"", tokens) for x in packed.slice(start, 256)]
                yield _with_columns(batch, start, {text: pa.array(texts, pa.string())})

    return rows.mapInArrow(run, _schema_with(rows, {text: T.StringType()}))
