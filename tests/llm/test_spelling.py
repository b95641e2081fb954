"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random

import pytest

from lifeline.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.randint(2, 8))): rng.choice([3, 4, 6, 8, 16, 70]) for _ in range(900)}
    counts |= {"ab" * 300: 3, "ab" * 299 + "a": 9, "zz": 1}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == expected(counts)


@pytest.mark.parametrize("crowded, chunk", [(5, 10), (40, 1), (100_000, 50)])
def test_crowded_halves_and_small_chunks_change_nothing(spark, crowded, chunk):
    rng = random.Random(4)
    counts = {"".join(rng.choices("ab", k=rng.randint(5, 7))): rng.randint(3, 9) for _ in range(400)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: (r["n_near"], r["best"]["word"]) for r in spelling.near_words(table, crowded, chunk).collect()}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    assert found == {w: (len(x), min(x, key=lambda v: (-counts[v], v))) for w, x in near.items() if x}


def test_words_of_null_empty_long_and_repeated_texts(spark):
    rows = [(None, 1), ("", 2), ("Hello HELLO, ÀHello x hello", 3), ("long " * 3 + "words7words " * 50_000, 4), ("hi", 5), ("hi", 5)]
    docs = spark.createDataFrame(rows, "text string, word int")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("hello", 3), ("words", 100_000)}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
