"""Groups the spelling variants of a corpus: words one letter apart, led by the most frequent one.

If two words differ by one inserted, deleted or replaced letter, one half of each word stands unchanged in
the other.  So every word is looked up twice: its first half exactly and on to the right with one error,
then its second half exactly and on to the left with one error.  The words to search are written one after
another with a delimiter between them, in both reading directions, and sorted by suffix.  All places of a
string are then one interval of suffix ranks, and a letter more in front of it narrows the interval by two
binary searches.

Spark brings words with a half in common together, so each task indexes and searches only those.  A half
that very many words share is dealt to several tasks, each of which answers all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeline.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class WordIndex:
    """Suffix ranks of delimited words; finds those that differ from a given word by one letter."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), "<u4")
        self.alphabet, text = np.unique(points, return_inverse=True)  # the delimiter gets code 0
        self.size, self.starts = len(text), np.flatnonzero(text == 0)
        ranks, width, longest = text, 1, max(np.diff(self.starts), default=1)
        while width <= longest:  # ranks by the first ``width`` letters; those after a word's end do no harm
            following = np.concatenate([ranks[width:] + 1, np.zeros(min(width, self.size), ranks.dtype)])[:self.size]
            ranks = np.unique(ranks * (self.size + 1) + following, return_inverse=True)[1]
            width *= 2
        self.places = np.argsort(ranks, kind="stable")
        self.before = text[self.places - 1]
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with a letter put in front."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(row, letter, low, high) for every letter that stands before an interval's places, without delimiters."""
        keys, of_row = np.unique(low * (self.size + 1) + high, return_inverse=True)
        low, high = np.divmod(keys, self.size + 1)
        symbols, wide = len(self.alphabet), np.flatnonzero(high - low > len(self.alphabet))
        narrow = np.flatnonzero(high - low <= symbols)
        at = np.repeat(narrow, (high - low)[narrow])
        rows = _ranges(low[narrow], (high - low)[narrow])
        found = np.unique(np.concatenate([at * symbols + self.before[rows], np.add.outer(wide * symbols, np.arange(symbols)).ravel()]))
        at, letter = np.divmod(found, symbols)
        new_low, new_high = self.extend(letter, low[at], high[at])
        kept = (letter > 0) & (new_high > new_low)
        at, letter, new_low, new_high = at[kept], letter[kept], new_low[kept], new_high[kept]
        sizes = np.bincount(at, minlength=len(keys))
        row = np.repeat(np.arange(len(of_row)), sizes[of_row])
        pick = _ranges((np.cumsum(sizes) - sizes)[of_row], sizes[of_row])
        return row, letter[pick], new_low[pick], new_high[pick]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, indexed word) one letter apart whose last ``exact`` letters are equal, without repeats."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        text = np.searchsorted(self.alphabet, points)
        # letters that no indexed word has get a code that is never found
        text = np.where(self.alphabet[np.minimum(text, len(self.alphabet) - 1)] == points, text, len(self.alphabet))
        left = np.fromiter(map(len, words), np.int64, len(words))
        start, stop, word = np.cumsum(left) - left, left - exact, np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.starts))

        def matched(word, left, low, high):
            low, high = self.extend(text[start[word] + left - 1], low, high)
            kept = high > low
            return word[kept], left[kept] - 1, low[kept], high[kept]

        def until(word, left, low, high, goal):
            done = []
            while len(word):
                ready = left <= goal[word]
                done.append((word[ready], left[ready], low[ready], high[ready]))
                word, left, low, high = matched(word[~ready], left[~ready], low[~ready], high[~ready])
            return [np.concatenate(x) for x in zip(*done, strict=True)] if done else [np.zeros(0, np.int64)] * 4

        word, left, low, high = until(word, left, low, high, stop)
        changed = []
        while len(word):
            row, letter, new_low, new_high = self.letters_before(low, high)
            changed.append((word[row], left[row], new_low, new_high))  # a letter more
            other = (left[row] > 0) & (letter != text[np.maximum(start[word[row]] + left[row] - 1, 0)])
            changed.append((word[row][other], left[row][other] - 1, new_low[other], new_high[other]))
            more = left > 0
            word, left, low, high = word[more], left[more], low[more], high[more]
            changed.append((word, left - 1, low, high))  # a letter less
            word, left, low, high = matched(word, left, low, high)
        if not changed:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, _, low, high = until(*(np.concatenate(x) for x in zip(*changed, strict=True)), np.zeros(len(words), np.int64))
        low, high = self.extend(0, low, high)  # the indexed word must begin here
        pairs = np.unique(np.stack([word[high > low], low[high > low]]), axis=1)
        return pairs[0], np.searchsorted(self.starts, self.places[pairs[1]])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): the words of all texts with ``shortest`` letters or more that occur ``least`` times or more.

    A word is a run of letters, with A-Z in lower case.  A null text has none.
    """
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(letters), 0)
    return docs.select(F.explode(found).alias("word")).where(F.length("word") >= shortest) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _halves(length: Column, from_left: bool) -> Column:
    """The half that a word of this length looks up, and those that words one letter shorter or longer do."""
    half = lambda n: F.floor(n / 2) if from_left else F.ceil(n / 2)
    return F.array_distinct(F.array(half(length), half(length - 1), half(length + 1)))


def near_words(words: DataFrame, crowded: int = 100_000, chunk: int = 200_000) -> DataFrame:
    """(word, n_near, best): how many words are one letter apart from each, and the most frequent of them.

    words: distinct (word, n) of two letters or more.  ``best`` has ``n`` and ``word``; of equally frequent
    words it is the first in code-point order.  Words without a near one give no row.  crowded: words from
    which a half is dealt to several tasks; chunk: words that are indexed at once.
    """
    size = F.length("word")
    sides = []
    for from_left in (True, False):
        own = F.floor(size / 2) if from_left else F.ceil(size / 2)
        entry = words.select("word", "n", size.alias("size"), own.alias("own"), F.explode(_halves(size, from_left)).alias("half")) \
            .where("half <= size")
        piece = F.substr("word", F.lit(1) if from_left else F.col("size") - F.col("half") + 1, F.col("half"))
        sides.append(entry.select("word", "n", F.lit(from_left).alias("from_left"), (F.col("half") == F.col("own")).alias("asks"),
                                  F.xxhash64(F.lit(from_left), piece).alias("key")))
    entries = sides[0].unionByName(sides[1])
    full = entries.groupBy("key").count().where(F.col("count") > crowded) \
        .select("key", F.ceil(F.col("count") / crowded).cast("int").alias("parts"))
    dealt = entries.join(full, "key", "left").withColumn("own_part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    part = F.when(F.col("parts").isNull(), F.array(F.lit(-1))).when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)) \
        .otherwise(F.array("own_part"))
    tasks = dealt.withColumn("part", F.explode(part)).select(
        "key", "part", "from_left", "word", "n", "asks", (F.col("parts").isNull() | (F.col("part") == F.col("own_part"))).alias("listed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = ([], []), None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] != last:  # a group is complete; parts of a crowded half are searched alone
                    for side in waiting:
                        if len(side) >= chunk or side and (row[1] >= 0 or last[1] >= 0):
                            yield _answers(side)
                            side.clear()
                    last = row[:2]
                waiting[row[2]].append(row[2:])
        for side in waiting:
            if side:
                yield _answers(side)

    found = tasks.repartition("key", "part").sortWithinPartitions("key", "part") \
        .mapInArrow(run, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.struct((-F.col("b.n")).alias("n"), "b.word").alias("best"))


def _answers(rows: list[tuple[bool, str, int, bool, bool]]) -> pa.RecordBatch:
    """For every asking word of one reading direction, its near words that share the half it looks up."""
    from_left = rows[0][0]
    counts = {word: n for _, word, n, _, listed in rows if listed}
    listed = sorted(counts)
    turned = (lambda w: w[::-1]) if from_left else (lambda w: w)
    index, n = WordIndex([turned(w) for w in listed]), np.array([counts[w] for w in listed], np.int64)
    asking = sorted({word for _, word, _, asks, _ in rows if asks})
    out = []
    for start in range(0, len(asking), 20_000):
        words = asking[start:start + 20_000]
        halves = np.array([len(w) // 2 if from_left else len(w) - len(w) // 2 for w in words])
        word, near = index.near([turned(w) for w in words], halves)
        if not from_left:  # words with the first half in common were found from the left
            new = [not listed[v].startswith(words[w][:len(words[w]) // 2]) for w, v in zip(word.tolist(), near.tolist(), strict=True)]
            word, near = word[new], near[new]
        order = np.lexsort([near, -n[near], word])
        at, first, sizes = np.unique(word[order], return_index=True, return_counts=True)
        best = near[order][first]
        out += zip([words[i] for i in at], sizes.tolist(), n[best].tolist(), [listed[i] for i in best], strict=True)
    columns = list(zip(*out, strict=True)) or [[]] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n_near", "n", "near"])


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct (word, n).

    A word's form is the most frequent word one letter apart, if it is ``times`` as frequent or more; the root
    is the last word on the way from form to form.  Without a form, the word is its own root.
    """
    words = stored(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    formed = F.col("best.n") >= times * F.col("n")
    rows = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(formed, F.col("best.word")).alias("form"), F.when(formed, F.col("best.n")).alias("form_n")), "forms")
    ways = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts at least double with each step, so few are needed
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(ways.join(further, "root", "left"), "roots")
        ways = jumped.select("word", F.coalesce("next", "root").alias("root"))
        if jumped.where("next is not null").isEmpty():
            break
    return rows.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
