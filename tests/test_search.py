"""BM25 ranking and clause kinds on four hand-made persons."""

from __future__ import annotations

import math

import pytest

from lifeline.operators import search as S

from helpers import CLAUSE_SCHEMA, clause, memory_index, persons_df


@pytest.fixture(scope="module")
def index(spark):
    # Sample persons made up for the test (names borrowed, other values invented).
    rows = [
        (1, "Albert Einstein", ["Albert Einstein"], "1879-03-14", "1955-04-18", "Ulm", None),
        (2, "Hans Albert Einstein", ["Hans Albert Einstein"], "1904-05-14", None, None, None),
        (3, "Neil Armstrong", ["Neil Armstrong"], "1930-08-05", None, None, None),
        (4, "Joan of Arc", ["Joan of Arc"], None, None, None, None),
    ]
    return memory_index(spark, persons_df(spark, rows))


def run(spark, index, clauses):
    df = spark.createDataFrame(clauses, CLAUSE_SCHEMA)
    return {(r["query_id"], r["id"]): r["score"] for r in S.search(df, index).collect()}


def bm25(tf, df, n, flen, avg):
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * flen / avg))


def test_term_scores(spark, index):
    got = run(spark, index, [clause(1, 0, "term", "Einstein"), clause(2, 0, "term", "arc"), clause(3, 0, "term", "of")])
    assert got[(1, 1)] == pytest.approx(round(bm25(1, 2, 4, 2, 2.25), 6))
    assert got[(1, 1)] == pytest.approx(0.726154, abs=1e-6)
    assert got[(1, 2)] == pytest.approx(0.609970, abs=1e-6)
    assert got[(2, 4)] == pytest.approx(1.261305, abs=1e-6)
    assert not any(q == 3 for q, _ in got)


def test_boolean(spark, index):
    got = run(spark, index, [
        clause(1, 0, "term", "einstein"), clause(1, 1, "term", "hans", occur="must_not"),
        clause(2, 0, "term", "hans", occur="must_not"),
        clause(3, 0, "group"), clause(3, 1, "term", "neil", occur="should", parent=0),
        clause(3, 2, "term", "joan", occur="should", parent=0), clause(3, 3, "all", None, boost=2.0),
    ])
    assert set(k for k in got if k[0] == 1) == {(1, 1)}
    assert not any(q == 2 for q, _ in got)
    assert set(k for k in got if k[0] == 3) == {(3, 3), (3, 4)}
    assert got[(3, 3)] == pytest.approx(round(bm25(1, 1, 4, 2, 2.25) + 2.0, 6), abs=1e-6)


def test_phrases(spark, index):
    got = run(spark, index, [
        clause(1, 0, "phrase", "albert einstein", distance=0),
        clause(2, 0, "phrase", "hans einstein", distance=0),
        clause(3, 0, "phrase", "hans einstein", distance=1),
        clause(4, 0, "phrase", "joan of arc", distance=0),
        clause(5, 0, "phrase", "joan arc", distance=0),
    ])
    assert {k for k in got if k[0] == 1} == {(1, 1), (1, 2)}
    assert not any(q == 2 for q, _ in got)
    assert {k for k in got if k[0] == 3} == {(3, 2)}
    # slop match of spread 1 counts 1/2 towards the phrase frequency
    idf_sum = math.log(1 + (4 - 1 + 0.5) / 1.5) + math.log(1 + (4 - 2 + 0.5) / 2.5)
    assert got[(3, 2)] == pytest.approx(round(idf_sum * bm25_tf(0.5, 3, 2.25), 6), abs=1e-6)
    assert {k for k in got if k[0] == 4} == {(4, 4)}
    assert not any(q == 5 for q, _ in got)


def bm25_tf(f, flen, avg):
    return f * 2.2 / (f + 1.2 * (0.25 + 0.75 * flen / avg))


def test_patterns(spark, index):
    got = run(spark, index, [
        clause(1, 0, "prefix", "AR"),
        clause(2, 0, "fuzzy", "einstain", distance=1),
        clause(3, 0, "range", "h", upper="k"),
        clause(4, 0, "wildcard", "*str?ng"),
        clause(5, 0, "regex", "ein.*"),
        clause(6, 0, "regex", "ein(("),
        clause(7, 0, "id", " 3 ", field="id"),
    ])
    assert {k: v for k, v in got.items() if k[0] == 1} == {(1, 3): 1.0, (1, 4): 1.0}
    assert {k for k in got if k[0] == 2} == {(2, 1), (2, 2)}
    assert {k: v for k, v in got.items() if k[0] == 3} == {(3, 2): 1.0, (3, 4): 1.0}
    assert {k for k in got if k[0] == 4} == {(4, 3)}
    assert {k for k in got if k[0] == 5} == {(5, 1), (5, 2)}
    assert not any(q == 6 for q, _ in got)
    assert got[(7, 3)] == pytest.approx(round(math.log(1 + 3.5 / 1.5), 6), abs=1e-6)


def test_fuzzy_weight(spark, index):
    got = run(spark, index, [clause(1, 0, "fuzzy", "einstain", distance=1)])
    w = 1 - 1 / 8
    assert got[(1, 1)] == pytest.approx(round(w * bm25(1, 2, 4, 2, 2.25), 6), abs=1e-6)


def test_top_hits_and_counts(spark, index):
    df = spark.createDataFrame([clause(1, 0, "term", "einstein"), clause(2, 0, "term", "nobody")], CLAUSE_SCHEMA)
    m = S.search(df, index)
    batch = S.search_batch(m, df, index.persons).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["total_hits"], r["rank"], r["id"]) for r in batch] == [
        (1, 2, 1, 1), (1, 2, 2, 2), (2, 0, None, None)]


def test_common_words_list_only_the_best(spark):
    people = persons_df(spark, [(i, f"ada w{i % 7}", [f"ada w{i % 7}"], None, None, None, None) for i in range(60)])
    index = memory_index(spark, people)
    rows = [c for q in range(40) for c in (clause(q, 0, "term", "ada"), clause(q, 1, "term", f"w{q % 7}", occur="should", boost=1.0 + q))]
    table = spark.createDataFrame(rows, CLAUSE_SCHEMA)
    found = S.find(table, index, best=2)
    assert found.count() == 80  # not one row for each of the 60 persons of every query
    assert {r["total_hits"] for r in S.count_hits(found, table, index.persons).collect()} == {60}
    top = {(r["query_id"], r["rank"]): r["id"] for r in S.top_hits(found, index.persons, 2).collect()}
    assert top == {(q, n + 1): q % 7 + 7 * n for q in range(40) for n in range(2)}


def test_written_rows_do_not_grow_with_the_queries_of_a_word(spark, monkeypatch):
    people = persons_df(spark, [(i, f"ada w{i:02}", [f"ada w{i:02}"], None, None, None, None) for i in range(60)])
    index = memory_index(spark, people)
    written, stored = {}, S.stored
    monkeypatch.setattr(S, "stored", lambda df, name="stage": written.setdefault(name, stored(df, name)))
    # 50 different ranges, each of which nearly everyone is in
    table = spark.createDataFrame([clause(q, 0, "range", "a", upper=f"w{q:02}") for q in range(9, 59)], CLAUSE_SCHEMA)
    found = S.find(table, index, best=1)
    assert {r["query_id"]: r["total_hits"] for r in S.count_hits(found, table, people).collect()} == {q: 60 for q in range(9, 59)}
    assert written["entries"].count() <= 120  # two terms a person, not 50 ranges a person


def test_batch_that_nobody_matches(spark, index):
    assert run(spark, index, [clause(1, 0, "term", "nobody"), clause(2, 0, "prefix", "zz")]) == {}


def test_ranges_and_prefixes_are_kept_as_two_numbers(spark):
    words = [f"w{i:03}" for i in range(120)] + ["v", "x"]
    index = memory_index(spark, persons_df(spark, [(i, w, [w], None, None, None, None) for i, w in enumerate(words)]))
    asked = [clause(1, 0, "prefix", "w"), clause(2, 0, "range", "w010", upper="w109", inc_lo=False), clause(3, 0, "range"),
             clause(4, 0, "prefix", "w01"), clause(5, 0, "range", "y"), clause(6, 0, "prefix", "w", field="names")]
    table = spark.createDataFrame(asked, CLAUSE_SCHEMA)
    accepted, numbers, _ = S.look_up(S.prepare_clauses(table), index, S.numbered_terms(index.term_stats), len(words))
    assert accepted.count() == 5
    assert numbers.count() == 122 + 120
    found = {r["query_id"]: r["count"] for r in S.search(table, index).groupBy("query_id").count().collect()}
    assert found == {1: 120, 2: 99, 3: 122, 4: 10, 6: 120}
