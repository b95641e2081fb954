"""Finds test-set passages in training texts with a distributed positional inverted index.

The index is a table of segments.  A segment holds some thousand documents and, for every term
that the test items use, the sorted positions where it occurs.  All documents share one run of
positions, so a list needs no document ids.  To look up a phrase, a segment starts from the
list of its rarest term, shifts it to the phrase's start and intersects it with the shifted
lists of the other terms, rarest first; most phrases end at a term that the segment lacks.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeline.session import stored

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))
#: Characters of text in one segment, about.
_SEGMENT_CHARS = 8_000_000
_MATCHES = "array<struct<start:int,end:int,item_id:string>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def windows(items: list[tuple[str, str]], width: int) -> tuple[dict[bytes, int], dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Terms numbered; by window length, the distinct windows as rows of terms, and pairs (window, item).

    An item with fewer words than ``width``, but not none, is one window of its own length.
    """
    terms: dict[bytes, int] = {}
    found: dict[int, dict[tuple[int, ...], set[int]]] = {}
    for at, (_, text) in enumerate(items):
        codes = [terms.setdefault(w, len(terms)) for w in words(text)]
        size = min(width, len(codes))
        for i in range(len(codes) - size + 1 if size else 0):
            found.setdefault(size, {}).setdefault(tuple(codes[i:i + size]), set()).add(at)
    rows = {n: np.array(list(w), np.int64).reshape(-1, n) for n, w in found.items()}
    pairs = {n: np.array([(i, a) for i, own in enumerate(w.values()) for a in sorted(own)]) for n, w in found.items()}
    return terms, rows, pairs


def index(docs: DataFrame, terms: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """Segments of the documents: ids, first position of each, and the positions of each given term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    kind = docs.schema[id_column].dataType

    def segment(ids: list[pa.Array], texts: list[str | None]) -> pa.RecordBatch:
        number, starts, codes = shared.value.get, [0], []
        for text in texts:
            own = words(text)
            codes.append(np.fromiter(map(number, own, repeat(-1)), np.int32, len(own)))
            starts.append(starts[-1] + len(own))
        every = np.concatenate(codes)
        at = np.flatnonzero(every >= 0)
        at = at[np.argsort(every[at], kind="stable")].astype("<i4")
        counts = np.bincount(every[at], minlength=len(shared.value)).astype("<i4")
        as_list = lambda x, t: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x.cast(t) if t else x)
        return pa.RecordBatch.from_arrays(
            [as_list(pa.concat_arrays(ids), None), as_list(pa.array(starts), pa.int32()),
             pa.array([counts.tobytes()], pa.binary()), pa.array([at.tobytes()], pa.binary())],
            ["ids", "starts", "counts", "positions"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                ids.append(batch.column(id_column).slice(i, 1))
                size += len(texts[-1] or "")
                if size >= _SEGMENT_CHARS:
                    yield segment(ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield segment(ids, texts)

    return docs.select(id_column, "text").mapInArrow(
        run, f"ids array<{kind.simpleString()}>, starts array<int>, counts binary, positions binary")


def phrase_starts(lists: list[np.ndarray], slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of a phrase, given the sorted positions of each of its terms.

    slop: how many other words may stand between the terms in all; for each start the shortest
    match in the terms' order is meant.
    """
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    if slop == 0:
        starts = lists[order[0]] - order[0]
        for i in order[1:]:
            if not len(starts):
                break
            wanted = starts + i
            at = np.minimum(np.searchsorted(lists[i], wanted), len(lists[i]) - 1)
            starts = starts[lists[i][at] == wanted]
        return starts, starts + len(lists)
    rare, starts = order[0], lists[0]
    near = np.searchsorted(lists[rare], starts + rare)
    near_enough = lists[rare][np.minimum(near, len(lists[rare]) - 1)] - starts - rare
    starts = starts[(near < len(lists[rare])) & (near_enough <= slop)]
    last = starts
    for positions in lists[1:]:
        at = np.searchsorted(positions, last, side="right")
        there = at < len(positions)
        starts, last = starts[there], positions[at[there]]
    close = last - starts <= len(lists) - 1 + slop
    return starts[close], last[close] + 1


def search(segments: DataFrame, items: list[tuple[str, str]], width: int = 10, slop: int = 0,
           id_column: str = "doc_id") -> DataFrame:
    """For every indexed document its id, ``n_words`` and ``matches``: word ranges with the item found there.

    Overlapping ranges of one item are merged.  The index must hold the items' terms, numbered as
    ``windows`` numbers them.
    """
    shared = segments.sparkSession.sparkContext.broadcast((items, width))
    kind = segments.schema["ids"].dataType.elementType
    prepared: dict[int, tuple] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if 0 not in prepared:
            prepared[0] = windows(*shared.value)
        _, rows, pairs = prepared[0]
        names = [name for name, _ in shared.value[0]]
        for batch in batches:
            for k in range(len(batch)):
                ids, starts = batch.column("ids")[k].values, batch.column("starts")[k].values.to_numpy()
                counts = np.frombuffer(batch.column("counts")[k].as_py(), "<i4")
                positions = np.frombuffer(batch.column("positions")[k].as_py(), "<i4").astype(np.int64)
                lists = np.split(positions, np.cumsum(counts)[:-1]) if len(counts) else []
                hits = [np.zeros((0, 3), np.int64)]
                for size, phrases in rows.items():
                    there = np.flatnonzero((counts[phrases] > 0).all(axis=1))
                    bounds = np.searchsorted(pairs[size][:, 0], np.arange(len(phrases) + 1))
                    for w in there:
                        begin, end = phrase_starts([lists[t] for t in phrases[w]], slop)
                        if len(begin):
                            for item in pairs[size][bounds[w]:bounds[w + 1], 1]:
                                hits.append(np.column_stack([begin, end, np.full(len(begin), item)]))
                yield found(ids, starts, np.concatenate(hits), names)

    def found(ids: pa.Array, starts: np.ndarray, hits: np.ndarray, names: list[str]) -> pa.RecordBatch:
        doc = np.searchsorted(starts, hits[:, 0], side="right") - 1
        inside = hits[:, 1] <= starts[np.minimum(doc + 1, len(starts) - 1)]  # not across two documents
        hits, doc = hits[inside], doc[inside]
        order = np.lexsort((hits[:, 0], hits[:, 2], doc))
        matches: list[list[dict]] = [[] for _ in range(len(ids))]
        for d, (a, b, item) in zip(doc[order].tolist(), hits[order].tolist(), strict=True):
            own, a, b = matches[d], a - int(starts[d]), b - int(starts[d])
            if own and own[-1]["item_id"] == names[item] and a <= own[-1]["end"]:
                own[-1]["end"] = max(b, own[-1]["end"])
            else:
                own.append({"start": a, "end": b, "item_id": names[item]})
        fields = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item_id", pa.string())])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(np.diff(starts), pa.int32()), pa.array(matches, pa.list_(fields))],
            [id_column, "n_words", "matches"])

    return segments.mapInArrow(run, f"{id_column} {kind.simpleString()}, n_words int, matches {_MATCHES}")


def covered(matches: Column) -> Column:
    """How many words lie in any of the ranges."""
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(matches), zero, lambda s, m: F.struct(
        F.greatest(s["upto"], m["end"]).alias("upto"),
        (s["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(s["upto"], m["start"]))).alias("n")), lambda s: s["n"])


def match_items(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, block_bytes: int = 32 << 20,
                id_column: str = "doc_id") -> DataFrame:
    """Index the documents and return ``search`` for all items (``item_id``, ``text``).

    Items go to the executors in blocks of about ``block_bytes``, so a test set of any size can be
    searched.  Null texts have no words; a null item id counts as an empty one.  No row of docs is
    lost or merged; several blocks need one more pass and a grouping by row.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text") \
        .where(F.col("text").isNotNull())
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    results = []
    if blocks > 1:
        docs = stored(docs.select(id_column, "text").withColumn("_row", F.monotonically_increasing_id()), "documents")
    key = "_row" if blocks > 1 else id_column
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = sorted(tuple(r) for r in part.collect())
        results.append(search(stored(index(docs, windows(rows, width)[0], key), "postings"), rows, width, slop, key))
    if blocks == 1:
        return results[0]
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    merged = every.groupBy("_row").agg(F.first("n_words").alias("n_words"),
                                       F.flatten(F.collect_list("matches")).alias("matches"))
    return docs.select("_row", id_column).join(merged, "_row").drop("_row")


