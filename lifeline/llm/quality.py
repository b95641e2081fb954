"""Quality rules: does a text look more like trusted documents than like the raw corpus?

All byte 4-grams of a text are hashed into a fixed number of bins.  The bin counts of trusted
documents and of the whole corpus give two multinomials; a text's score is the mean of
log(trusted / raw) over its 4-grams, so its length does not matter.  The threshold lies between the
scores of labelled good and bad documents.  Texts that are too short or repeat themselves fail
before that by fixed rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 1 << 16
#: Scores are told apart to this when the threshold is chosen.
STEP = 1e-4
SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\r\x0b\x0c"


def bins(data: bytes) -> np.ndarray:
    """The bin of each byte 4-gram; a shorter text has none."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.uint32)
    grams = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return grams * np.uint32(2654435761) >> np.uint32(16)


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """Words in windows of ``width`` words that occur twice or more, the first occurrence included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(width):  # a polynomial modulo 2 ** 64
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n] + np.uint64(1)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[width:] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all zero for null."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    white = len(data) - len(data.translate(None, _WHITE))
    return (len(words), len(text) - white, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


@dataclass
class Model:
    """log(trusted / raw) by bin, and the lowest mean that passes."""

    ratios: np.ndarray
    threshold: float

    def score(self, text: str | None) -> float:
        """Mean log ratio; 0 for a text of under 4 bytes."""
        own = bins((text or "").encode("utf-8", "surrogatepass"))
        return float(self.ratios[own].mean(dtype=np.float64)) if len(own) else 0.0


def _gram_counts(docs: DataFrame) -> np.ndarray:
    """How many 4-grams of all texts fall into each bin, plus one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BINS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(found, bins((text.as_py() or "").encode("utf-8", "surrogatepass")), 1)
        full = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(found[full])], ["bin", "n"])

    counts = np.ones(BINS)
    for row in docs.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():  # at most BINS rows
        counts[row["bin"]] += row["n"]
    return counts


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Count 4-grams over all documents and over all good ones, and learn the threshold from every labelled document.

    labels: ``doc_id`` and ``quality`` (1 good, 0 bad).  Without good labelled documents everything passes.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    raw, good = _gram_counts(docs), _gram_counts(_trusted(docs, known))
    model = Model(np.log(good / good.sum()) - np.log(raw / raw.sum()), -np.inf)
    if good.sum() > BINS:
        model.threshold = best_threshold(*_score_counts(docs, known, model))
    return model


def _trusted(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The good documents.  Both sides are dealt out by id, whatever their size, so disk use stays in proportion to the texts."""
    return docs.join(known.where("quality = 1").hint("shuffle_hash"), "doc_id", "left_semi")


def _score_counts(docs: DataFrame, known: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The labelled documents' scores in ascending order, rounded to STEP, and how many bad and good documents have each.

    Mean log ratios have a narrow range, so the number of rounded scores does not grow with the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shared.value.score(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())], ["doc_id", "score"])

    # scores are joined with the labels, not texts, as they are much smaller
    scored = docs.select("doc_id", "text").mapInArrow(score, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))
    rows = scored.join(known, "doc_id").groupBy(F.round(F.col("score") / STEP).alias("step")).agg(
        F.count_if(F.col("quality") == 0), F.count_if(F.col("quality") == 1)).orderBy("step").collect()
    steps, bad, good = np.array(rows, float).reshape(-1, 3).T
    return steps * STEP, bad, good


def best_threshold(scores: np.ndarray, bad: np.ndarray, good: np.ndarray, cost: float = 10.0) -> float:
    """The score that loses least, if a good document rejected costs ``cost`` times a bad one kept.

    scores: ascending; bad, good: documents with each score.
    """
    if not bad.sum() or not good.sum():
        return -np.inf
    cuts = np.concatenate([scores[:1] - 1, (scores[1:] + scores[:-1]) / 2])
    lost = cost * (np.cumsum(good) - good) / good.sum() + 1 - (np.cumsum(bad) - bad) / bad.sum()
    return float(cuts[np.argmin(lost)])


def judge(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add the measures, ``quality_score``, ``base_failed`` and ``kept`` to every row; columns of these names are replaced.

    base_failed: fewer than 20 words, or over 30 % of the words in repeated windows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
             "quality_score": "double", "base_failed": "boolean", "kept": "boolean"}
    stay = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part, rows = batch.slice(start, 1024), []
                for value in part.column(text):
                    found, score = measures(value.as_py()), shared.value.score(value.as_py())
                    failed = found[0] < 20 or 100 * found[4] > 30 * found[0]
                    rows.append((*found, score, failed, not failed and score >= shared.value.threshold))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in stay), *map(pa.array, columns)], [*stay, *added])

    kinds = {"long": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}
    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in stay), *(T.StructField(n, kinds[k]) for n, k in added.items())]))
