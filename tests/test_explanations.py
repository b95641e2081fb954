"""Why a search ranks its best people so, and which missing birth dates leave requests undecided."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lifeline.operators import search as S
from lifeline.plans import jobs
from lifeline.session import stored

from helpers import CLAUSE_SCHEMA, clause, memory_index, persons_df


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_parts_of_a_few_known_hits(spark):
    titles = {1: "ada", 2: "bea", 3: "ada bea", 4: "cyd"}
    index = memory_index(spark, persons_df(spark, [(i, t, [t], None, None, None, None) for i, t in titles.items()]))
    rows = [clause(1, 0, "all", boost=2.0), clause(1, 1, "prefix", "ad", occur="should", boost=3.0),
            clause(1, 2, "prefix", "cy", occur="must_not"), clause(1, 3, "group", occur="should", boost=5.0),
            clause(1, 4, "prefix", "be", parent=3, occur="should"), clause(1, 5, "all", parent=3, occur="must"),
            clause(1, 6, "term", "the", occur="should"), clause(2, 0, "prefix", "zz")]
    found = S.explain_hits(spark.createDataFrame(rows, CLAUSE_SCHEMA), index)
    got = {(r["rank"], r["id"]): {} for r in found.collect()}
    for r in found.collect():
        assert r["query_id"] == 1
        got[r["rank"], r["id"]][r["clause_id"], r["kind"]] = r["part"]
    every, prefix, group = (0, "all"), (1, "prefix"), (3, "group")
    assert got == {(1, 3): {every: 2, prefix: 3, group: 10}, (2, 2): {every: 2, group: 10}, (3, 1): {every: 2, prefix: 3, group: 5}}


def test_parts_add_up_to_the_scores(spark, tables):
    sums = {(r["query_id"], r["rank"], r["id"]): r["part"] for r in jobs.explain_hits(spark, tables)
            .groupBy("query_id", "rank", "id").agg(F.sum("part").alias("part")).collect()}
    hits = {(r["query_id"], r["rank"], r["id"]): r["score"] for r in jobs.top_hits(spark, tables).collect()}
    assert sums.keys() == hits.keys() and all(sums[k] == pytest.approx(hits[k], abs=1e-6) for k in hits)


def test_repairs_of_missing_birth_dates(spark, tables, monkeypatch):
    table = jobs.verdict_table(spark, tables)
    for side in "ab":  # a third of the people lose their birth date for the test
        table = table.withColumn(f"{side}_birth_date", F.when(F.col(f"{side}_id") % 3 != 0, F.col(f"{side}_birth_date")))
    undated = F.col("a_birth_date").isNull() | F.col("b_birth_date").isNull()
    table = table.withColumn("verdict", F.when(~F.col("verdict").endswith("_person") & undated, "unknown_dates").otherwise(F.col("verdict")))
    table = stored(table, "undated")
    monkeypatch.setattr(jobs, "verdict_table", lambda *_: table)
    asked = Counter()
    for r in table.where("verdict = 'unknown_dates'").select(
            "a_id", "a_title", F.unix_date("a_birth_date"), "b_id", "b_title", F.unix_date("b_birth_date")).collect():
        asked.update({(i, title) for i, title, birth in (r[:3], r[3:]) if birth is None})
    current = {r["page_id"]: r["rev_id"] for r in jobs.latest_page_revisions(spark, tables).select("page_id", "rev_id").collect()}
    raw = {(r["page_id"], r["rev_id"]): r["birth_date_raw"] for r in jobs.extract_fields(spark, tables).collect()}
    dumped = {r["id"]: r["day"] for r in jobs.extract_persons(spark, tables).select("id", F.unix_date("birth_date").alias("day")).collect()}
    want = {(i, title, n, raw.get((i, current.get(i))), dumped.get(i)) for (i, title), n in asked.items()}
    got = jobs.birth_date_repairs(spark, tables).withColumn("page_date", F.unix_date("page_date")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(w[4] is not None for w in want) and any(w[3] is None for w in want)
