"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all words and word beginnings of the labelled examples, rare ones
included, so a copy of an example always finds it.  Terms that toxic examples use more than chance
explains weigh more.  An inverted index of the examples gives the exact cosine with each of them;
terms that many examples share are rows of a matrix instead of lists.  Similarity-weighted votes
are mapped to probabilities by isotonic regression on the examples' own leave-one-out votes.  The
nearest examples are returned as evidence.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeline.session import stored

_TO_WORDS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Texts compared with the examples at a time, and the share of examples from which a term is a matrix row.
_BATCH, _COMMON = 128, 1 / 8
_EVIDENCE = "array<struct<doc_id:string,similarity:double,toxic:double>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def terms(word: bytes) -> list[bytes]:
    """The word itself, marked by a space, and its first 4 to 6 bytes."""
    return [word + b" ", *(word[:n] for n in (4, 5, 6) if len(word) >= n)]


class _Numbers(dict):
    """Word -> numbers of its terms in the vocabulary; words met are remembered up to a bound."""

    def __init__(self, vocabulary: pa.Array):
        self.vocabulary = {t: i for i, t in enumerate(vocabulary.to_pylist())}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple(self.vocabulary[t] for t in terms(word) if t in self.vocabulary)
        if len(self) < 300_000:
            self[word] = found
        return found

    def key(self, text: str | None) -> np.ndarray:
        """Numbers of the text's terms in order, and below them how often each occurs."""
        found = np.fromiter(chain.from_iterable(map(self.__getitem__, words(text))), np.int32)
        return np.array(np.unique(found, return_counts=True), np.int32)


class NearestExamples:
    """Inverted index over the distinct vectors of labelled examples.

    vocabulary: the terms in the order of their numbers.  rows: (id, toxic, {term number: count}).  Examples
    with equal vectors are one entry whose vote has their number as weight.
    """

    def __init__(self, vocabulary: Iterable[bytes] | pa.Array, rows: Iterable[tuple[str, int, dict[int, int]]], k: int = 15):
        self.vocabulary = vocabulary if isinstance(vocabulary, pa.Array) else pa.array([*vocabulary], pa.binary())
        self.k = k
        entries: dict[bytes, list] = {}
        for name, toxic, counts in rows:
            key = np.array([*zip(*sorted(counts.items()), strict=True)], np.int32)
            entry = entries.setdefault(key.tobytes(), [name, 0, 0])
            entry[0] = min(entry[0], name)
            entry[1] += 1
            entry[2] += toxic
        blank = entries.pop(b"", [None, 0, 0])
        self.blank = (blank[2] + 0.02) / (blank[1] + 1)
        order = sorted(entries, key=lambda key: (entries[key][0], key))
        self.names = [entries[key][0] for key in order]
        self.votes = np.array([entries[key][1:] for key in order], float).reshape(-1, 2)
        self.keys = [np.frombuffer(key, np.int32).reshape(2, -1) for key in order]
        self.weigh()
        self.steps = (np.array([0.0]), np.array([0.0]))
        self.calibrate()

    @functools.cached_property
    def numbers(self) -> _Numbers:
        """Made where texts are scored: fitting needs no term as a Python object."""
        return _Numbers(self.vocabulary)

    def __getstate__(self) -> dict:
        """What scoring needs, in few bytes, as every task gets a copy."""
        state = {name: value for name, value in self.__dict__.items() if name != "numbers"}
        return state | {"keys": [], "matrix": self.matrix.astype(np.float32)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"matrix": state["matrix"].astype(np.float64)}

    def weigh(self) -> None:
        """Term weights, then the lists and matrix rows of the examples' weights."""
        size, n = len(self.vocabulary), len(self.keys)
        term = np.concatenate([np.zeros(0, np.int32), *(key[0] for key in self.keys)])
        entry = np.repeat(np.arange(n, dtype=np.int32), [key.shape[1] for key in self.keys])
        used = np.bincount(term, minlength=size)
        share = self.votes[:, 1] / self.votes[:, 0]
        rate = share.mean() if n else 0.0
        surprise = (np.bincount(term, share[entry], size) - rate * used) / np.sqrt(rate * (1 - rate) * used + 1e-9)
        self.term_weights = np.log1p(n / (1 + used)) * (1 + np.maximum(0, surprise))
        weight = np.concatenate([np.zeros(0, np.float32), *(self.vector(key)[1].astype(np.float32) for key in self.keys)])
        common = np.flatnonzero(used > _COMMON * n)
        self.row = np.full(size, -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), n))
        often = self.row[term] >= 0
        self.matrix[self.row[term[often]], entry[often]] = weight[often]
        term, entry, weight = term[~often], entry[~often], weight[~often]
        order = np.argsort(term, kind="stable")
        self.at, self.weights = entry[order].astype(np.min_scalar_type(n)), weight[order]
        self.sizes = np.bincount(term, minlength=size)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def vector(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit-length weights."""
        w = (1 + np.log(key[1])) * self.term_weights[key[0]]
        return key[0], w / np.sqrt((w * w).sum())

    def cosines(self, keys: list[np.ndarray]) -> np.ndarray:
        """Cosine of each key's vector with each entry."""
        vectors = [self.vector(key) for key in keys]
        often = np.zeros((len(keys), len(self.matrix)))
        for own, (t, w) in zip(often, vectors, strict=True):
            row = self.row[t]
            own[row[row >= 0]] = w[row >= 0]
        found = often @ self.matrix
        for own, (t, w) in zip(found, vectors, strict=True):
            t, w = t[self.sizes[t] > 0], w[self.sizes[t] > 0]
            if not len(t):
                continue
            starts, sizes = self.starts[t], self.sizes[t]
            lists = [slice(*x) for x in zip(starts.tolist(), (starts + sizes).tolist(), strict=True)]
            parts = np.concatenate([self.weights[x] for x in lists]) * np.repeat(w, sizes)
            own += np.bincount(np.concatenate([self.at[x] for x in lists]), parts, len(own))
        return found

    def all_nearest(self, keys: list[np.ndarray], without: int | None = None) -> Iterator[list[tuple[float, int]]]:
        """(cosine, entry) of the k nearest entries that share a term, for each key, nearest first; ties by entry.

        without: the keys are those of the entries from this one on, and none finds itself.
        """
        for start in range(0, len(keys), _BATCH):
            for i, own in enumerate(self.cosines(keys[start:start + _BATCH]).round(12), start):
                if without is not None:
                    own[without + i] = 0
                least = np.partition(own, -self.k)[-self.k] if len(own) > self.k else 0
                at = np.flatnonzero((own >= least) & (own > 0))
                at = at[np.argsort(-own[at], kind="stable")][:self.k]
                yield list(zip(own[at].tolist(), at.tolist(), strict=True))

    def nearest(self, key: np.ndarray) -> list[tuple[float, int]]:
        return next(self.all_nearest([key]))

    def vote(self, near: list[tuple[float, int]], own: tuple[float, float] = (0, 0)) -> float:
        """Toxic share of the neighbours, each weighted by its squared cosine; pulled a little towards the blank rate.

        own: an entry's other examples, when it votes on one of its own.
        """
        all_votes, toxic = 0.2 + own[0], 0.2 * self.blank + own[1]
        for score, at in near:
            weight = score * score * np.log1p(self.votes[at, 0]) / self.votes[at, 0]
            all_votes += weight * self.votes[at, 0]
            toxic += weight * self.votes[at, 1]
        return toxic / all_votes

    def calibrate(self) -> None:
        """Isotonic regression (pool adjacent violators) of labels on leave-one-out votes."""
        points = []
        for (n, toxic), near in zip(self.votes, self.all_nearest(self.keys, without=0), strict=True):
            for label, count in ((1, toxic), (0, n - toxic)):
                if count:
                    points.append((self.vote(near, (n - 1, toxic - label)), label * count, count))
        pools: list[list[float]] = []
        for vote, toxic, count in sorted(points):
            pools.append([vote, toxic, count])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [pools[-1][0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
        if pools:
            self.steps = (np.array([p[0] for p in pools]), np.array([(p[1] + 0.01) / (p[2] + 0.02) for p in pools]))

    def score(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """Probability that each text is toxic, and its three nearest examples.

        A text that shares no term with any example, null and empty ones too, gets the toxic rate of empty examples.
        """
        keys = [self.numbers.key(text) for text in texts]
        full = [i for i, key in enumerate(keys) if key.size and self.names]
        found: list[tuple[float, list[dict]]] = [(self.blank, [])] * len(texts)
        for i, near in zip(full, self.all_nearest([keys[i] for i in full]), strict=True):
            step = max(0, np.searchsorted(self.steps[0], self.vote(near) + 1e-12) - 1)
            found[i] = float(self.steps[1][step]) if near else self.blank, [
                {"doc_id": self.names[a], "similarity": s, "toxic": self.votes[a, 1] / self.votes[a, 0]} for s, a in near[:3]]
        return found


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8_000, k: int = 15) -> NearestExamples:
    """Learn from up to ``sample`` labelled documents, chosen by a hash of the id.

    docs: ``doc_id``, ``text``; labels: ``doc_id``, ``toxic`` (1 or 0).  Equal texts
    keep all their votes, contradicting ones too.  Without labels every text gets the same score.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = stored(labelled.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.count("*").cast("int").alias("votes"),
                                                   F.sum("toxic").cast("int").alias("toxic")), "examples")

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = {w for text in batch.column("text") for w in words(text.as_py())}
            yield pa.RecordBatch.from_arrays([pa.array(list({t for w in every for t in terms(w)}), pa.binary())], ["term"])

    every = examples.select("text").mapInArrow(used, "term binary").distinct().orderBy("term").toArrow()
    vocabulary = pa.concat_arrays([pa.array([], pa.binary()), *every.column("term").chunks])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers(shared.value)
        for batch in batches:
            keys = [numbers.key(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("votes"), batch.column("toxic"),
                 *(pa.array([key[i] for key in keys], pa.list_(pa.int32())) for i in (0, 1))],
                ["doc_id", "votes", "toxic", "terms", "counts"])

    found = examples.mapInArrow(vectors, "doc_id string, votes int, toxic int, terms array<int>, counts array<int>").toArrow()
    shared.destroy()
    # equal texts are read once, and each of them votes; the terms of one text at a time become Python objects
    rows = ((name, int(i < toxic), counts)
            for row in zip(*found.columns, strict=True) for name, votes, toxic, t, n in [[value.as_py() for value in row]]
            for counts in [dict(zip(t, n, strict=True))] for i in range(votes))
    return NearestExamples(vocabulary, rows, k)


def with_toxicity(docs: DataFrame, model: NearestExamples, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence`` to every row; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType.fromDDL(f"toxicity double, evidence {_EVIDENCE}")
    stay = [c for c in docs.columns if c not in added.names]
    near = pa.list_(pa.struct([("doc_id", pa.string()), ("similarity", pa.float64()), ("toxic", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                scores, evidence = zip(*shared.value.score(part.column(text).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in stay), pa.array(scores, pa.float64()), pa.array(evidence, near)],
                                                 [*stay, *added.names])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in stay), *added.fields]))
