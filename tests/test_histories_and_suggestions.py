"""Fact histories, redirect names, appended index runs, boosts, spelling and meeting reports."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lifeline.functions import wiki
from lifeline.operators import meet as M
from lifeline.operators import search as S
from lifeline.plans import jobs

from helpers import CLAUSE_SCHEMA, clause, memory_index, persons_df


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_fact_history_equals_runs_in_revision_order(spark, tables):
    stamps = jobs.flat_pages(spark, tables).select("rev_id", "rev_timestamp").distinct()
    rows = jobs.build_persons(spark, tables).join(stamps, "rev_id").select(
        "id", "rev_id", "rev_timestamp", F.date_format("birth_date", "yyyy-MM-dd").alias("birth_date"),
        F.date_format("death_date", "yyyy-MM-dd").alias("death_date"), "birth_place", "death_place").collect()
    want = []
    for person, revisions in groupby(sorted(rows, key=lambda r: (r["id"], r["rev_timestamp"], r["rev_id"])), lambda r: r["id"]):
        revisions = list(revisions)
        for field in ("birth_date", "death_date", "birth_place", "death_place"):
            runs = [list(run) for _, run in groupby(revisions, lambda r: r[field])]
            ends = [run[0]["rev_timestamp"] for run in runs[1:]] + [None]
            want += [(person, field, run[0]["rev_id"], run[0][field], run[0]["rev_timestamp"], end, len(run))
                     for run, end in zip(runs, ends, strict=True)]
    got = jobs.person_fact_history(spark, tables).select("id", "field", "from_rev", "value", "valid_from", "valid_to", "revisions")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def test_redirect_names_follow_stored_titles(spark, tables):
    pages = jobs.latest_page_revisions(spark, tables).select("page_id", "title", "redirect_title") \
        .withColumn("clean", wiki.clean_title(F.col("title"))).collect()
    title = {p["page_id"]: p["title"] for p in pages}
    leading: dict[str, set[str]] = {}
    for p in pages:
        if p["redirect_title"] is not None:
            leading.setdefault(p["redirect_title"], set()).add(p["clean"])
    want = {}
    for p in jobs.extract_persons(spark, tables).select("id", "names").collect():
        more = sorted(leading.get(title[p["id"]], set()) - set(p["names"]))
        want[p["id"]] = (p["names"] + more, len(more))
    assert {r["id"]: (r["names"], r["added"]) for r in jobs.redirect_names(spark, tables).collect()} == want
    assert any(added for _, added in want.values())


def test_appended_runs_end_as_one_run(spark, tables):
    runs = jobs.append_index_runs(spark, tables).orderBy("batch").collect()
    assert runs[-1]["persons"] == sum(r["added"] for r in runs) == jobs.upsert_persons(spark, tables).count()
    assert runs[-1]["postings"] == jobs.build_index(spark, tables).count()


# Made-up persons for the rules below.
PEOPLE = [(1, "Ana Berg", ["Ana Berg", "Anne"], "1900-02-28", "1950-01-01", "Ulm, Reich", None),
          (2, "Carl Dorn", ["Carl Dorn", "Berg"], "1904-02-29", None, "Ulm", " Reich"),
          (3, "Eva Frost", ["Eva Frost"], "1960-01-01", "1990-01-01", "Ulm", None)]


def test_unfielded_clauses_score_titles_twice(spark):
    index = memory_index(spark, persons_df(spark, PEOPLE))

    def scores(rows, fields=None):
        return {(r["query_id"], r["id"]): r["score"] for r in S.search(spark.createDataFrame(rows, CLAUSE_SCHEMA), index, fields).collect()}

    both = scores([clause(1, 0, "term", "berg", field=None), clause(2, 0, "prefix", "an", field=None),
                   clause(3, 0, "term", "dorn", field="title"), clause(3, 1, "term", "BERG", field=None, occur="must_not"),
                   clause(4, 0, "fuzzy", "berk", field=None, distance=1)], {"title": 2.0, "names": 1.0})
    titles = scores([clause(1, 0, "term", "berg"), clause(4, 0, "fuzzy", "berk", distance=1)])
    names = scores([clause(1, 0, "term", "berg", field="names"), clause(4, 0, "fuzzy", "berk", field="names", distance=1)])
    want = {k: 2 * titles.get(k, 0) + names.get(k, 0) for k in titles.keys() | names.keys()} | {(2, 1): 3.0}
    assert both == pytest.approx(want, abs=3e-6)


def test_spelling_prefers_few_edits_then_common_terms(spark, tables):
    index = jobs.indexed(spark, tables)
    terms: dict[str, dict[str, int]] = {}
    for r in index.term_stats.collect():
        terms.setdefault(r["field"], {})[r["term"]] = r["df"]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    got = jobs.query_spelling(spark, tables).collect()
    assert got and len({(r["query_id"], r["clause_id"], r["term"]) for r in got}) == len(got)
    for r in got:
        known = terms.get(r["field"], {})
        assert r["term"] not in known
        best = min(((edits(r["term"], t), -df, t) for t, df in known.items() if abs(len(t) - len(r["term"])) <= 2), default=(3, 0, None))
        assert (r["edits"], r["df"], r["suggestion"]) == ((best[0], -best[1], best[2]) if best[0] <= 2 else (None, None, None))


def test_meeting_periods_and_places(spark):
    persons = persons_df(spark, PEOPLE)
    resolved = persons.withColumn("query_id", F.col("id") * 10)
    pairs = spark.createDataFrame([(1, 10, 20), (1, 10, 20), (2, 20, 10), (3, 10, 30), (4, 20, 30), (5, 10, 10)],
                                  "pair_id bigint, query_a bigint, query_b bigint").withColumn("asked_at", F.current_timestamp())
    periods = {r["pair_id"]: tuple(r)[1:] for r in M.meeting_periods(pairs, resolved).collect()}
    first = (dt.date(1904, 2, 29), dt.date(1950, 1, 1), 16743, 4)
    assert periods == {1: first, 2: first, 4: (dt.date(1960, 1, 1), dt.date(1990, 1, 1), 10958, 55)}
    places = {r["place"]: (r["pairs"], r["people"]) for r in M.pairs_by_place(pairs, resolved).collect()}
    assert places == {"Ulm": (3, 3), " Reich": (2, 2)}
