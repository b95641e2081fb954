"""Whole jobs on the smallest tables: equivalences the jobs promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lifeline.operators import index as I
from lifeline.operators import meet as M
from lifeline.plans import jobs
from lifeline.sources import dump as D
from lifeline.sources import index_store
from lifeline.sources import person_files as PF
from lifeline.streaming import streams


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols=None):
    cols = cols or df.columns
    safe = [F.unix_date(c).alias(c) if dict(df.dtypes)[c] == "date" else F.col(c) for c in cols]
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*safe).collect())


def test_extraction_paths_agree(spark, tables, scratch_dir):
    batch = jobs.extract_persons(spark, tables)
    resumed = streams.resume_extraction(spark, tables)
    streamed = streams.stream_extract_persons(spark, tables)
    assert _rows(batch) == _rows(resumed) == _rows(streamed)
    assert batch.count() == batch.select("id").distinct().count()


def test_resume_after_stops(spark, tables, scratch_dir):
    flat = D.flatten_pages(jobs.pages(spark, tables), extra=("shard",))
    entries = jobs.allow_list(spark, tables)
    state = os.path.join(scratch_dir, "resume")
    assert streams.resumable_extraction(spark, flat, entries, state, stop_after=2) is None
    assert streams.resumable_extraction(spark, flat, entries, state, stop_after=3) is None
    done = streams.resumable_extraction(spark, flat, entries, state)
    assert _rows(done) == _rows(jobs.extract_persons(spark, tables))


def test_json_round_trip(spark, tables, scratch_dir):
    persons = jobs.extract_persons(spark, tables)
    out = os.path.join(scratch_dir, "json")
    PF.write_person_json(persons, out)
    with pytest.raises(Exception):
        PF.write_person_json(persons, out)
    lines = PF.read_person_folder(spark, out, batch=0)
    back = PF.person_rows(PF.classify_person_lines(lines))
    assert PF.line_rejects(PF.classify_person_lines(lines)).count() == 0
    assert _rows(back, jobs.PERSON_COLUMNS) == _rows(persons, jobs.PERSON_COLUMNS)


def test_refresh_equals_rebuild(spark, tables, scratch_dir):
    lines = jobs.person_lines(spark, tables)
    root = os.path.join(scratch_dir, "idx")
    jobs.build_index_from_lines(spark, lines.where("batch <= 1"), root)
    jobs.refresh_index_root(spark, root, lines.where("batch > 1"))
    refreshed = index_store.open_index(spark, root)
    full_root = os.path.join(scratch_dir, "full")
    jobs.build_index_from_lines(spark, lines, full_root)
    full = index_store.open_index(spark, full_root)
    cols = ["field", "term", "id", "tf", "positions", "field_len"]
    assert _rows(refreshed.postings, cols) == _rows(full.postings, cols)
    assert _rows(refreshed.term_stats) == _rows(full.term_stats)
    assert _rows(refreshed.field_stats) == _rows(full.field_stats)


def test_stream_upserts_equal_batch(spark, tables):
    streamed = streams.stream_person_upserts(spark, tables)
    batch = jobs.upsert_persons(spark, tables)
    assert _rows(streamed) == _rows(batch)


def test_postings_match_analysis(spark, tables):
    persons = jobs.indexed(spark, tables).persons
    analysed = I.analyze_text(persons)
    regrouped = analysed.groupBy("field", "term", "id").agg(
        F.count("*").cast("int").alias("tf"), F.sort_array(F.collect_list("position")).alias("positions"))
    posts = I.postings(persons).select("field", "term", "id", "tf", "positions")
    assert _rows(regrouped) == _rows(posts)


def test_counts_equal_pairs_on_tables(spark, tables):
    persons = jobs.indexed(spark, tables).persons
    pairs = M.contemporaries(persons)
    per = pairs.select(F.col("id_a").alias("id"), "verdict").unionByName(
        pairs.select(F.col("id_b").alias("id"), "verdict")).groupBy("id").agg(
        F.count("*").alias("contemporaries"), F.count_if(F.col("verdict") == "could_meet_open").alias("open"))
    counts = M.contemporary_counts(persons).where("contemporaries > 0")
    assert _rows(per) == _rows(counts.select("id", "contemporaries", "open"))


def test_flagship_covers_every_request(spark, tables):
    out = jobs.could_meet(spark, tables)
    distinct_pairs = jobs.pairs_table(spark, tables).select("pair_id").distinct().count()
    assert out.count() == distinct_pairs
    assert out.where(F.col("verdict").isNull()).count() == 0
    summary = jobs.verdict_summary(spark, tables)
    assert summary.agg(F.sum("pairs")).first()[0] == distinct_pairs


def test_stream_index_equals_rebuild(spark, tables):
    streamed = streams.stream_index_refresh(spark, tables)
    cols = ["field", "term", "id", "tf", "positions", "field_len"]
    assert _rows(streamed, cols) == _rows(jobs.build_index(spark, tables), cols)


def test_streamed_extraction_in_any_arrival_order(spark, tables, scratch_dir):
    src = os.path.join(scratch_dir, "arrivals")
    # Rows are spread over several files with no regard to time, so newer revisions
    # of a page can arrive before older ones.
    jobs.pages(spark, tables).repartition(5, F.rand(3)).write.parquet(src)
    state = os.path.join(scratch_dir, "state")
    got = streams.stream_extract(spark, src, jobs.allow_list(spark, tables), state, max_files=1)
    assert _rows(got) == _rows(jobs.extract_persons(spark, tables))
    again = streams.stream_extract(spark, src, jobs.allow_list(spark, tables), state, max_files=1)
    assert _rows(again) == _rows(got)


def test_dump_index_drift_partitions_ids(spark, tables):
    drift = jobs.dump_index_drift(spark, tables)
    dump_ids = {r["id"] for r in jobs.extract_persons(spark, tables).select("id").collect()}
    file_ids = {r["id"] for r in jobs.indexed(spark, tables).persons.select("id").collect()}
    got = {r["id"]: (r["status"], r["changed"]) for r in drift.collect()}
    assert set(got) == dump_ids | file_ids
    for i, (status, changed) in got.items():
        if status == "only_dump":
            assert i in dump_ids and i not in file_ids
        elif status == "only_files":
            assert i in file_ids and i not in dump_ids
        else:
            assert i in dump_ids and i in file_ids
            assert (status == "same") == (changed == [])


def test_alias_clusters_equal_union_find(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    persons = jobs.indexed(spark, tables).persons.select("id", "names").collect()
    parent = {p["id"]: p["id"] for p in persons}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for p in persons:
        for n in set(p["names"] or []):
            if n is None:
                continue
            if n in owner:
                a, b = find(owner[n]), find(p["id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[n] = p["id"]
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in jobs.alias_clusters(spark, tables).collect()}
    assert got == expected


def test_chain_lengths_equal_breadth_first_search(spark, tables):
    persons = jobs.indexed(spark, tables).persons
    pairs = M.contemporaries(persons).select("id_a", "id_b").collect()
    adj = {}
    for r in pairs:
        adj.setdefault(r["id_a"], set()).add(r["id_b"])
        adj.setdefault(r["id_b"], set()).add(r["id_a"])
    got = {r["pair_id"]: (r["a_id"], r["b_id"], r["hops"]) for r in jobs.meet_chain_length(spark, tables).collect()}
    assert got
    for a, b, hops in got.values():
        seen, frontier, dist = {a}, {a}, 0
        found = 0 if a == b else None
        while found is None and frontier and dist < 6:
            dist += 1
            frontier = {n for f in frontier for n in adj.get(f, ())} - seen
            seen |= frontier
            if b in frontier:
                found = dist
        assert hops == found


def test_audits_agree_with_extraction(spark, tables):
    census = jobs.infobox_type_census(spark, tables)
    persons = jobs.extract_persons(spark, tables)
    assert census.agg(F.sum("admitted_pages")).first()[0] == persons.count()
    failures = jobs.date_parse_failures(spark, tables)
    # A value reads the same whatever precedes its '=' as long as that holds no digit.
    dates = jobs.extract_dates(spark, tables).where(
        F.col("date").isNotNull() & ~F.regexp_extract("raw", r"^([^=]*)=", 1).rlike("[0-9]")).select(
        F.regexp_replace(F.regexp_replace("raw", r"^[^=]*=", ""), r"^\s+|\s+$", "").alias("value"))
    assert failures.join(dates, "value", "left_semi").count() == 0
    assert failures.where(F.col("pages") < 1).count() == 0
