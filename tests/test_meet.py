"""Verdict and likelihood rules, the interval join, and counts without pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lifeline.operators import meet as M

from helpers import day, persons_df

# (A birth, A death, B birth, B death, verdict); a bare year means 1 January, None is unknown.
DATE_CASES = [
    ("1879-03-14", "1955-04-18", "1930-08-05", "2012-08-25", "could_meet"),
    ("1700-01-01", "1750-01-01", "1800-01-01", "1850-01-01", "could_not_meet"),
    ("1700-01-01", "1750-06-01", "1750-06-01", "1800-01-01", "could_meet"),
    ("1700-01-01", "1750-05-31", "1750-06-01", "1800-01-01", "could_not_meet"),
    ("1200-01-01", None, "1990-01-01", None, "could_meet_open"),
    ("1700-01-01", "1750-01-01", "1720-01-01", None, "could_meet"),
    ("1700-01-01", None, "1700-01-01", "1650-01-01", "could_meet"),
    ("-0100-01-01", "-0044-01-01", "-0069-01-01", "-0030-01-01", "could_meet"),
    (None, "1750-01-01", "1720-01-01", "1790-01-01", "unknown_dates"),
]


@pytest.mark.parametrize("ab,ad,bb,bd,expected", DATE_CASES)
def test_date_verdict_symmetric(spark, ab, ad, bb, bd, expected):
    df = spark.createDataFrame([(ab, ad, bb, bd)], "ab string, ad string, bb string, bd string")
    d = {c: F.col(c).try_cast("date") for c in ["ab", "ad", "bb", "bd"]}
    got = df.select(M.date_verdict(d["ab"], d["ad"], d["bb"], d["bd"]),
                    M.date_verdict(d["bb"], d["bd"], d["ab"], d["ad"])).first()
    assert got[0] == expected and got[1] == expected


def test_pairs_status_and_likelihood(spark):
    # Sample persons made up for the test (names borrowed, places shortened).
    resolved = persons_df(spark, [
        (1, "Albert Einstein", ["Albert Einstein"], "1879-03-14", "1955-04-18", "Ulm, German Empire",
         "Princeton, New Jersey, USA"),
        (2, "Neil Armstrong", ["Neil Armstrong"], "1930-08-05", "2012-08-25", "Wapakoneta, USA", "Cincinnati, USA"),
        (3, "Neil Armstrong", ["Neil Armstrong"], "1930-08-05", "2012-08-25", "Wapakoneta", "Cincinnati"),
        (4, "Ada", ["Ada"], "1815-12-10", "1852-11-27", None, None),
        (5, "Ada", ["Ada"], "1815-12-10", "1852-11-27", None, None),
        (6, "P", ["P"], "1800-01-01", None, "Paris, France", None),
        (7, "Q", ["Q"], "1801-01-01", None, None, "Paris"),
        (8, "R", ["R"], "1801-01-01", None, "France", None),
        (9, "S", ["S"], "1801-01-01", None, "Paris,", None),
        (10, "T", ["T"], "1801-01-01", None, "Rome,", None),
    ]).withColumnRenamed("id", "query_id").withColumn("id", F.col("query_id"))
    pairs = spark.createDataFrame(
        [(1, 1, 2), (2, 1, 3), (3, 4, 5), (4, 6, 7), (5, 6, 8), (6, 9, 10), (7, 4, 99), (7, 4, 99), (8, 2, 1)],
        "pair_id bigint, query_a bigint, query_b bigint").withColumn("asked_at", F.current_timestamp())
    got = {r["pair_id"]: (r["verdict"], r["likelihood"]) for r in M.could_meet(pairs, resolved).collect()}
    assert got == {
        1: ("could_meet", "HIGH"), 2: ("could_meet", "LOW"), 3: ("same_person", None),
        4: ("could_meet_open", "HIGH"), 5: ("could_meet_open", "LOW"), 6: ("could_meet", "LOW"),
        7: ("unknown_person", None), 8: ("could_meet", "HIGH"),
    }


def _random_persons(spark, n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        b = None if rnd.random() < 0.1 else rnd.randint(-300, 2000)
        birth = None if b is None else f"{'-' if b < 0 else ''}{abs(b):04d}-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)}"
        death = None
        if b is not None and rnd.random() < 0.8:
            e = b + rnd.randint(-5, 90)
            death = f"{'-' if e < 0 else ''}{abs(e):04d}-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)}"
        title = f"T{rnd.randint(0, n // 3)}"
        place = rnd.choice([None, "Ulm", "Ulm, Reich", "Rome,", ",", "Paris, France"])
        rows.append((i, title, [title], birth, death, place, rnd.choice([None, "Rome", "Paris"])))
    return persons_df(spark, rows)


def _brute_pairs(persons):
    # Python dates cannot hold BC years, so compare day numbers.
    rows = persons.select("id", "title", F.unix_date("birth_date").alias("birth_date"),
                          F.unix_date("death_date").alias("death_date")).collect()
    out = {}
    for a in rows:
        for b in rows:
            if a["id"] >= b["id"] or a["birth_date"] is None or b["birth_date"] is None:
                continue
            if a["title"] == b["title"]:
                continue
            e, l_ = (a, b) if a["birth_date"] <= b["birth_date"] else (b, a)
            if a["birth_date"] == b["birth_date"]:
                v = "could_meet"
            elif e["death_date"] is None:
                v = "could_meet_open"
            elif e["death_date"] < l_["birth_date"]:
                continue
            else:
                v = "could_meet"
            out[(a["id"], b["id"])] = v
    return out


def test_contemporaries_equal_brute_force(spark):
    persons = _random_persons(spark, 160).cache()
    got = {(r["id_a"], r["id_b"]): r["verdict"] for r in M.contemporaries(persons).collect()}
    assert got == _brute_pairs(persons)


def test_counts_equal_pair_counts(spark):
    persons = _random_persons(spark, 160, seed=11).cache()
    pairs = _brute_pairs(persons)
    expected = {}
    for (a, b), v in pairs.items():
        for x in (a, b):
            c, o = expected.get(x, (0, 0))
            expected[x] = (c + 1, o + (v == "could_meet_open"))
    got = {r["id"]: (r["contemporaries"], r["open"]) for r in M.contemporary_counts(persons).collect()}
    dated = {r["id"] for r in persons.where("birth_date is not null").select("id").collect()}
    assert set(got) == dated
    assert {k: v for k, v in got.items() if v != (0, 0)} == expected


def test_same_place_pairs_equal_the_filtered_pairs(spark):
    rng = random.Random(12)
    places = ["Ulm, Bavaria", "Ulm", "Paris, Ulm", " Bavaria", None, "Rome,", ""]  # made-up persons with few places
    rows = [(i, f"P{i % 650}", ["x"], rng.choice([None, f"{rng.choice([1700, 1850, 1850, 1851])}-0{rng.randint(1, 9)}-01"]),
             rng.choice([None, f"{rng.randint(1690, 1930)}-01-01"]), rng.choice(places), rng.choice(places)) for i in range(700)]
    persons = persons_df(spark, rows).cache()
    pairs = M.contemporaries(persons, buckets=7)
    want = {(r["id_a"], r["id_b"]): (r["verdict"], sorted(set(r["places_a"]) & set(r["places_b"])))
            for r in pairs.where("likelihood = 'HIGH'").collect()}
    found = M.contemporaries_same_place(persons, buckets=7).collect()
    assert len(found) == len(want) > 100
    assert {(r["id_a"], r["id_b"]): (r["verdict"], r["shared"]) for r in found} == want
    dated = M._dated(persons)
    sizes = dated.groupBy(M._birth_buckets(dated, 7)[1](F.col("b")).alias("bucket")).count().collect()
    assert len(sizes) > 1 and pairs.count() == M.contemporaries(persons, buckets=1).count()
