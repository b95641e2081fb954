"""Language-model scores from a probabilistic suffix tree over bytes.

A text is its words (A-Z in lower case) joined by single spaces, then one end mark.  The tree
holds contexts of different lengths.  A context stays if it is frequent enough and its next bytes
differ from those of its own suffix by more than chance explains.  Each context's distribution is
smoothed with that of its suffix, the more so the more different bytes follow it.  To score a text, an automaton moves from byte
to byte and always stands on the longest context that fits.

Counts are taken over all training texts.  The tree's size is bounded by ``least``: a context needs
this share of all positions, so no length has more than 1 / least contexts.

Next to it stands a plain unigram model of words, as a baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeline.session import stored

#: Longest context in bytes.
DEPTH = 6
END = b"\n"
_WINDOW = 512
#: Texts are counted in steps of about this many bytes.  A task holds so many distinct words and grams before it
#: hands their counts to Spark, in batches of so many rows.
_STEP_BYTES, _WORDS_HELD, _GRAMS_HELD, _ROWS_OUT = 1_000_000, 200_000, 2_000_000, 100_000
_MASKS = [np.uint64((1 << 8 * n) - 1) for n in range(8)]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def byte_grams(sequences: list[bytes]) -> np.ndarray:
    """Each byte of the sequences with the DEPTH bytes before it, packed; end marks stand before a start."""
    joined = np.frombuffer(b"".join(END * DEPTH + s for s in sequences), np.uint8).astype(np.uint64)
    grams = np.zeros(len(joined) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        grams <<= np.uint64(8)
        grams |= joined[i:i + len(grams)]
    starts = np.cumsum([0, *(len(s) + DEPTH for s in sequences[:-1])])
    real = np.ones(len(joined), bool)
    for i in range(DEPTH):
        real[starts + i] = False
    return grams[real[DEPTH:]]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, n = every[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[first], np.add.reduceat(n, first)


def counts(docs: DataFrame) -> DataFrame:
    """``gram``, ``word``, ``n``: how often each packed byte gram and each word occurs; one of the two is null."""

    def word_rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.int64()), pa.array(list(seen), pa.binary()),
                                           pa.array(list(seen.values()), pa.int64())], ["gram", "word", "n"])

    def gram_rows(grams: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(grams), _ROWS_OUT):
            own, times = grams[start:start + _ROWS_OUT].astype(np.int64), n[start:start + _ROWS_OUT]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.nulls(len(own), pa.binary()), pa.array(times)], ["gram", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys, sums, waiting, size = Counter(), [], [], [], 0
        for text in (text for batch in batches for text in batch.column("text")):
            own = words(text.as_py())
            seen.update(own)
            waiting.append(b" ".join(own) + END)
            size += len(waiting[-1])
            if len(seen) > _WORDS_HELD:
                yield word_rows(seen)
                seen.clear()
            if size >= _STEP_BYTES:
                found, n = np.unique(byte_grams(waiting), return_counts=True)
                keys.append(found)
                sums.append(n)
                waiting, size = [], 0
                if sum(map(len, keys)) > _GRAMS_HELD:
                    found, n = _merged(keys, sums)
                    keys, sums = [found], [n]
                    if len(found) > 0.75 * _GRAMS_HELD:
                        keys, sums = [], []
                        yield from gram_rows(found, n)
        yield word_rows(seen)
        if waiting:
            found, n = np.unique(byte_grams(waiting), return_counts=True)
            keys.append(found)
            sums.append(n)
        if keys:
            yield from gram_rows(*_merged(keys, sums))

    return docs.select("text").mapInArrow(run, "gram long, word binary, n long") \
        .groupBy("gram", "word").agg(F.sum("n").alias("n"))


@dataclass
class Automaton:
    """next[state * width + code] and its log10 probability; codes: a code for each byte value, width - 1 for padding."""

    next: np.ndarray
    log10: np.ndarray
    codes: np.ndarray
    width: int
    contexts: int

    def score(self, sequences: list[bytes]) -> np.ndarray:
        """log10 probability of each whole sequence.

        A state depends on DEPTH bytes at most, so windows that first read the DEPTH bytes before them
        give the same sum as one walk.
        """
        owner, parts = [], []
        for i, s in enumerate(sequences):
            s = END * DEPTH + s
            for start in range(0, len(s) - DEPTH, _WINDOW):
                owner.append(i)
                parts.append(s[start:start + _WINDOW + DEPTH])
        total = np.zeros(len(sequences))
        order = np.argsort([-len(p) for p in parts], kind="stable")
        for start in range(0, len(order), 2048):
            batch = order[start:start + 2048]
            sizes = np.array([len(parts[i]) for i in batch])
            codes = self.codes[np.frombuffer(b"".join(parts[i].ljust(sizes[0], b"\0") for i in batch), np.uint8)]
            codes = np.ascontiguousarray(codes.reshape(len(batch), -1).T)
            if sizes[-1] < sizes[0]:
                codes[np.arange(sizes[0])[:, None] >= sizes] = self.width - 1
            state, sums = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for t, code in enumerate(codes):
                at = state + code
                if t >= DEPTH:
                    sums += self.log10[at]
                state = self.next[at]
            np.add.at(total, np.array(owner)[batch], sums)
        return total


def _smoothed(table: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Next-byte chances from counts; the suffix's distribution weighs one count for each different next byte."""
    pull = (table > 0).sum(axis=1, keepdims=True, dtype=np.float32)
    return (table + pull * parent) / (table.sum(axis=1, keepdims=True) + pull)


def build(length: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Automaton:
    """The tree and its automaton from counts of (context length, context and next byte packed, times seen).

    Wide tables exist for one context length at a time, and links are made some rows at a time, so the
    memory in use stays near that of the automaton.
    """
    root = length == 0
    alphabet = np.unique(gram[root].astype(np.int64))
    codes = np.full(256, len(alphabet), np.int64)  # one code for all bytes never seen
    codes[alphabet] = np.arange(len(alphabet))
    width = len(alphabet) + 2
    contexts = [np.unique(gram[length == k] >> np.uint64(8)) for k in range(DEPTH + 1)]

    def table(k: int, chosen: np.ndarray) -> np.ndarray:
        """How often each byte follows the chosen contexts of one length."""
        own = length == k
        row = np.searchsorted(contexts[k], gram[own] >> np.uint64(8))
        found = np.zeros((int(chosen.sum()), width), np.float32)
        use = chosen[row]
        np.add.at(found, ((np.cumsum(chosen) - 1)[row[use]], codes[(gram[own][use] & _MASKS[1]).astype(np.int64)]), n[own][use])
        return found

    kept = [np.ones(len(own), bool) for own in contexts]
    start = (table(0, kept[0]) + np.float32(0.5)) / np.float32(n.sum(where=root) + 128.0)
    start[:, -1] = 0
    above = start
    for k in range(1, DEPTH + 1):
        followed = table(k, kept[k])
        parent = above[np.searchsorted(contexts[k - 1], contexts[k] & _MASKS[k - 1])]
        row, code = np.nonzero(followed)
        seen, sums = followed[row, code].astype(float), followed.sum(axis=1, dtype=float)
        gain = np.bincount(row, seen * np.log(seen / sums[row] / parent[row, code]), len(contexts[k]))
        kept[k] = gain > np.bincount(row, minlength=len(contexts[k]))
        above = _smoothed(followed, parent)
    del above, followed, parent
    for k in range(DEPTH, 1, -1):  # a context's suffixes stay with it
        kept[k - 1][np.searchsorted(contexts[k - 1], contexts[k][kept[k]] & _MASKS[k - 1])] = True
    # every beginning of a context is a state, so the suffix of a state is one too
    states = [np.unique(np.concatenate([contexts[k + i][kept[k + i]] >> np.uint64(8 * i) for i in range(DEPTH + 1 - k)]))
              for k in range(DEPTH + 1)]
    base = np.cumsum([0, *map(len, states)])
    chance, follow = np.zeros((base[-1], width), np.float32), np.zeros((base[-1], width), np.int32)
    chance[0] = start[0]
    for k in range(1, DEPTH + 1):  # a state that is no context has the distribution of its suffix
        own = chance[base[k]:base[k + 1]]
        own[:] = chance[base[k - 1] + np.searchsorted(states[k - 1], states[k] & _MASKS[k - 1])]
        at = np.searchsorted(states[k], contexts[k][kept[k]])
        own[at] = _smoothed(table(k, kept[k]), own[at])
    for k, own in enumerate(states):
        for first in range(0, len(own), 4096):
            after = own[first:first + 4096, None] << np.uint64(8) | alphabet.astype(np.uint64)
            links = follow[base[k] + first:base[k] + first + len(after), :len(alphabet)]
            missing = np.ones(after.shape, bool)
            for j in range(min(k + 1, DEPTH), 0, -1):  # the longest state that fits
                if len(states[j]):
                    at = np.minimum(np.searchsorted(states[j], after & _MASKS[j]), len(states[j]) - 1)
                    fits = missing & (states[j][at] == after & _MASKS[j])
                    links[fits] = (base[j] + at[fits]) * width
                    missing &= ~fits
    with np.errstate(divide="ignore"):
        np.log10(chance, out=chance)
    chance[:, -1] = 0
    return Automaton(follow.ravel(), chance.ravel(), codes, width, int(sum(map(np.sum, kept))))


@dataclass
class Model:
    """The automaton; the words' total, number of distinct ones and the frequent ones' counts; the others as a table."""

    tree: Automaton
    tokens: int
    distinct: int
    frequent: dict[bytes, int]
    rare: DataFrame


def fit(docs: DataFrame, least: float = 2e-6, frequent: float = 2e-6) -> Model:
    """Learn from the column ``text`` of docs (null: an empty text).

    least: share of all positions that a context needs; frequent: share of all tokens from which a word's
    count is sent to every task, so at most 1 / frequent words are.
    """
    table = stored(counts(docs), "counts")
    spread = table.where("gram is not null").select(F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("length"), "gram", "n") \
        .select("length", F.expr("gram & (shiftleft(1L, 8 * (length + 1)) - 1)").alias("gram"), "n")
    levels = stored(spread.groupBy("length", "gram").agg(F.sum("n").alias("n")), "contexts")
    positions = table.where("gram is not null").agg(F.sum("n")).first()[0] or 0
    context = F.shiftright("gram", 8).alias("context")
    often = levels.groupBy("length", context).agg(F.sum("n").alias("all")).where(F.col("all") >= max(1, least * positions)).drop("all")
    chosen = levels.withColumn("context", context).join(often, ["length", "context"], "left_semi").select("length", "gram", "n").toArrow()
    tree = build(*(chosen.column(c).to_numpy().astype(t) for c, t in (("length", np.int64), ("gram", np.uint64), ("n", np.int64)))) \
        if positions else None
    seen = table.where("word is not null").select("word", "n")
    ends = docs.count()
    known = seen.agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("tokens")).first()
    tokens = (known["tokens"] or 0) + ends
    top = {bytes(r["word"]): r["n"] for r in seen.where(F.col("n") >= max(1, frequent * tokens)).collect()}
    top[END] = ends
    return Model(tree, tokens, known["distinct"] + bool(ends), top, seen.where(F.col("n") < max(1, frequent * tokens)))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, ``n_known``, ``base_score`` and ``score``; the other columns stay.

    n_known: tokens that occur in the training texts.  Scores are log10 probabilities of the whole text.
    Without any training text the score is that of equally likely bytes.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    stay = [c for c in docs.columns if c not in (*added, text)]
    shared = docs.sparkSession.sparkContext.broadcast((model.tree, model.frequent, model.tokens + 0.1 * (model.distinct + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, frequent, whole = shared.value
        logs = {w: float(np.log10((n + 0.1) / whole)) for w, n in frequent.items()}
        unseen = float(np.log10(0.1 / whole))
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                texts = [words(x.as_py()) for x in part.column(text)]
                sequences = [b" ".join(t) + END for t in texts]
                scores = tree.score(sequences) if tree else np.array([-len(s) * np.log10(256) for s in sequences])
                sums, known, others = [], [], []
                for own in texts:
                    found = list(map(logs.get, own))
                    gaps = found.count(None)
                    others.append([w for w, f in zip(own, found, strict=True) if f is None] if gaps else [])
                    sums.append(sum(filter(None, found)) + logs.get(END, unseen))
                    known.append(len(own) - gaps + (frequent.get(END, 0) > 0))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in stay), pa.array([len(t) + 1 for t in texts], pa.int64()), pa.array(known, pa.int64()),
                     pa.array(sums, pa.float64()), pa.array(scores, pa.float64()), pa.array(others, pa.list_(pa.binary()))],
                    [*stay, *added, "_others"])

    schema = T.StructType([*(docs.schema[c] for c in stay), *T.StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double, _others array<binary>").fields])
    rows = stored(docs.select(*stay, text).mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "scores")
    whole = model.tokens + 0.1 * (model.distinct + 1)
    rest = rows.select("_row", F.explode("_others").alias("word")).join(model.rare, "word", "left").groupBy("_row").agg(
        F.count("n").alias("_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / whole)).alias("_sum"))
    return rows.join(rest, "_row", "left").select(
        *stay, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("_sum", F.lit(0.0))).alias("base_score"), "score")
