"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes from both sides, gives every byte position a
probability for each language, and a text's probabilities are the mean over all its positions.
Training is backpropagation through time in numpy, on short windows of a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 256


def _half(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class ByteTagger:
    """Weights of both directions: input by byte (3h, 256), recurrent (3h, h), and the output layer."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {f"{name}{side}": value for side in "fb" for name, value in (
            ("x", normal(3 * hidden, 256, scale=0.3)), ("u", normal(3 * hidden, hidden, scale=hidden ** -0.5)),
            ("o", normal(len(languages), hidden, scale=0.3)))} | {"c": np.zeros((len(languages), 1), np.float32)}

    def states(self, codes: np.ndarray, sizes: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States (time, hidden, window) of one direction; codes: (time, window), windows longer first or last alike."""
        h, (steps, n) = self.hidden, codes.shape
        given, u = self.weights["x" + side], self.weights["u" + side]
        out, state, shortest = np.empty((steps, h, n), np.float32), np.zeros((h, n), np.float32), sizes.min()
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            x, r = given.take(codes[t], axis=1), u @ state
            gates = _half(x[:2 * h] + r[:2 * h])
            update, reset = gates[:h], gates[h:]
            new = np.tanh(x[2 * h:] + reset * r[2 * h:])
            last = state
            state = new + update * (last - new)
            if t >= shortest:
                state *= t < sizes
            out[t] = state
            if keep is not None:
                keep.append((t, last, update, reset, new, r[2 * h:]))
        return out

    def probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """(time, language, window) for every position."""
        x = self.weights["of"] @ forward + self.weights["ob"] @ backward + self.weights["c"]
        x -= x.max(axis=1, keepdims=True)
        np.exp(x, out=x)
        x /= x.sum(axis=1, keepdims=True)
        return x

    def label(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes; zeros for an empty text."""
        owner, parts = [], []
        for i, text in enumerate(texts):
            for start in range(0, len(text), WINDOW):
                owner.append(i)
                parts.append(text[start:start + WINDOW])
        total = np.zeros((len(texts), len(self.languages)))
        order = np.argsort([-len(p) for p in parts], kind="stable")
        for start in range(0, len(order), 1024):
            batch = order[start:start + 1024]
            sizes = np.array([len(parts[i]) for i in batch])
            steps = int(sizes[0])
            joined = b"".join(parts[i].ljust(steps, b"\0") for i in batch)
            codes = np.ascontiguousarray(np.frombuffer(joined, np.uint8).reshape(-1, steps).T)
            found = self.probabilities(self.states(codes, sizes, "f"), self.states(codes, sizes, "b"))
            if sizes[-1] < steps:
                found *= (np.arange(steps)[:, None] < sizes)[:, None, :]
            np.add.at(total, np.array(owner)[batch], found.sum(axis=0).T)
        return total / np.maximum(1, [len(t) for t in texts])[:, None]

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions; codes: (time, window) without padding."""
        steps, n = codes.shape
        sizes, h, w = np.full(n, steps), self.hidden, self.weights
        kept: dict[str, list] = {"f": [], "b": []}
        states = {side: self.states(codes, sizes, side, kept[side]) for side in "fb"}
        error = self.probabilities(states["f"], states["b"])
        error[:, target, np.arange(n)] -= 1
        error /= steps * n
        grads = {"c": error.sum(axis=(0, 2))[:, None]}
        for side in "fb":
            grads["o" + side] = np.einsum("tln,thn->lh", error, states[side], optimize=True)
            from_output = w["o" + side].T @ error
            du, dx, carried = np.zeros_like(w["u" + side]), np.zeros((256, 3 * h), np.float32), np.zeros((h, n), np.float32)
            for t, last, update, reset, new, inner in reversed(kept[side]):
                d = from_output[t] + carried
                d_new = d * (1 - update) * (1 - new * new)
                d_gates = np.concatenate([d * (last - new) * update * (1 - update), d_new * inner * reset * (1 - reset)])
                d_recurrent = np.concatenate([d_gates, d_new * reset])
                du += d_recurrent @ last.T
                np.add.at(dx, codes[t], np.concatenate([d_gates, d_new]).T)
                carried = d * update + w["u" + side].T @ d_recurrent
            grads |= {"u" + side: du, "x" + side: dx.T}
        return grads

    def train(self, windows: np.ndarray, target: np.ndarray, rounds: int = 260, batch: int = 192, rate: float = 0.03) -> None:
        """Adam over random batches; windows: (window, time)."""
        rng = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            at = rng.integers(0, len(windows), batch)
            speed = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            for k, g in self.gradients(np.ascontiguousarray(windows[at].T), target[at]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= speed * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


def as_bytes(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def fit(docs: DataFrame, sample: int = 2_000, width: int = 48, each: int = 4) -> ByteTagger:
    """Train on ``each`` windows of ``width`` bytes from up to ``sample`` different texts of every language.

    docs: ``text`` and ``lang``; rows without a language or text are left out, and repeated texts count once.
    The windows lie anywhere in the text, at places given by a hash.  Without any row nothing is learned, and
    every text gets ``und``.
    """
    labelled = docs.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("_hash"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text, key in zip(batch.column("lang").to_pylist(), batch.column("text"), batch.column("_hash").to_pylist(), strict=True):
                data = as_bytes(text.as_py()) + b" "
                data *= max(1, -(-width // len(data)))  # a short text is repeated until it fills a window
                for i in range(each):
                    start = (key >> (8 * i)) % (len(data) - width + 1)
                    langs.append(lang)
                    found.append(data[start:start + width])
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "bytes"])

    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").agg(F.count_distinct("_hash").alias("count")).collect()}  # one row for each language
    chosen = F.lit(False)
    for lang, count in counts.items():
        # a share of all hashes, taken finely enough that no table is too large for it
        share = (1.2 * sample + 100) / count
        chosen |= (F.col("lang") == lang) & (F.col("_hash") <= (int(share * 2 ** 64) - 2 ** 63 if share < 1 else 2 ** 63 - 1))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_hash"))
    texts = labelled.where(chosen).dropDuplicates(["lang", "_hash"]).withColumn("_rank", rank).where(F.col("_rank") <= sample)
    rows = texts.mapInArrow(cut, "lang string, bytes binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["bytes"]))
    model = ByteTagger(sorted(counts))
    if rows and len(counts) > 1:
        number = {lang: i for i, lang in enumerate(model.languages)}
        target = np.array([number[r["lang"]] for r in rows])
        even = np.random.default_rng(3)
        by_language = [np.flatnonzero(target == i) for i in range(len(counts))]
        at = np.concatenate([even.choice(own, sample * each) for own in by_language if len(own)])
        windows = np.frombuffer(b"".join(bytes(r["bytes"]) for r in rows), np.uint8).reshape(-1, width)
        model.train(windows[at], target[at])
    return model


def with_language(docs: DataFrame, model: ByteTagger, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row; ``und`` and 0 if the text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    stay = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = part.column(text).to_pylist()
                scores = tagger.label([as_bytes(t) for t in texts]) if tagger.languages else np.zeros((len(texts), 1))
                best, told = scores.argmax(axis=1), [bool(t and tagger.languages and any(map(str.isalpha, t))) for t in texts]
                names = [tagger.languages[b] if ok else "und" for b, ok in zip(best, told, strict=True)]
                values = np.clip(np.where(told, scores.max(axis=1), 0.0), 0, 1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in stay), pa.array(names, pa.string()), pa.array(values)],
                                                 [*stay, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in stay), T.StructField("lang_pred", T.StringType()),
                                              T.StructField("lang_score", T.DoubleType())]))
