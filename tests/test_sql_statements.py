"""Jobs compared with SQL statements of what they return, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lifeline.plans import jobs, sql_statements
from lifeline.streaming import streams

TABLES = ["dump_pages", "infobox_types", "person_files", "query_clauses", "meet_pairs"]
JOBS = {
    "page_text": jobs.page_text,
    "read_pages": jobs.read_pages,
    "latest_page_revisions": jobs.latest_page_revisions,
    "clean_titles": jobs.clean_titles,
    "person_line_rejects": jobs.person_line_rejects,
    "title_collisions": jobs.title_collisions,
    "name_ambiguity": jobs.name_ambiguity,
    "request_windows": streams.request_windows,
    "load_person_files": jobs.load_person_files,
    "upsert_persons": jobs.upsert_persons,
    "place_tokens": jobs.place_tokens_job,
    "contemporaries": jobs.contemporaries,
    "contemporary_counts": jobs.contemporary_counts,
    "births_by_century": jobs.births_by_century,
    "alive_per_decade": jobs.alive_per_decade,
    "place_gazetteer": jobs.place_gazetteer,
    "field_values": jobs.field_values,
    "search_terms": jobs.search_terms,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    folder = os.path.join(data_dir, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con, folder


@pytest.mark.parametrize("name", sorted(sql_statements.ALL))
def test_job_matches_its_sql(spark, duck, name):
    con, folder = duck
    got_df = JOBS[name](spark, folder)
    # Python dates cannot hold BC years, so dates are compared as day numbers.
    dates = [c for c, t in got_df.dtypes if t == "date"]
    got_df = got_df.select(*[F.unix_date(c).alias(c) if c in dates else F.col(c) for c in got_df.columns])
    sql = sql_statements.ALL[name]
    if dates:
        days = ", ".join(f"datediff('day', DATE '1970-01-01', {c}) AS {c}" for c in dates)
        sql = f"SELECT * REPLACE ({days}) FROM ({sql})"
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert len(got) == len(expected)
    if "score" in got_df.columns:
        # Sums taken in a different order may differ in the last place.
        pos = got_df.columns.index("score")
        def strip(rows):
            return [r[:pos] + r[pos + 1:] for r in rows]

        assert sorted(strip(got), key=_key) == sorted(strip(expected), key=_key)
        exp = {r[:pos] + r[pos + 1:]: r[pos] for r in expected}
        assert all(abs(r[pos] - exp[r[:pos] + r[pos + 1:]]) <= 2e-6 for r in got)
    else:
        assert got == expected
