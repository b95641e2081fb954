"""Indexes that outlive a session: found again, added to in small folders, and built from plain files."""

import os

import pytest
from pyspark.sql import functions as F

from lifeline.operators import index as I
from lifeline.plans import jobs
from lifeline.sources import index_store
from lifeline.sources import person_files as PF


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).withColumns(
        {c: F.col(c).cast("string") for c, t in df.dtypes if t == "date"}).collect()))


def _same(index, other):
    for name in ("persons", "postings", "term_stats", "field_stats"):
        assert _rows(getattr(index, name)) == _rows(getattr(other, name)), name


def _folder(path, files):
    """Person files made up for the tests."""
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{path}/{name}"), exist_ok=True)
        with open(f"{path}/{name}", "w", encoding="utf-8") as file:
            file.write("".join(x + "\n" for x in lines))


def test_changes_equal_a_rebuild_and_write_only_changed_ids(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(index_store, "MAX_FOLDERS", 3)
    lines = jobs.person_lines(spark, f"{data_dir}/sf0.01")
    root, seen = f"{scratch_dir}/index", None
    parts = [lines.where("batch = 0"), lines.where("batch = 1"), lines.where("batch = 2 and line_no % 2 = 0"), lines.where("batch = 2")]
    for i, part in enumerate(parts):
        newest = jobs.build_index_from_lines(spark, part, root)
        seen = part if seen is None else seen.union(part)
        index = index_store.open_index(spark, root)
        assert index.path == newest and len(index_store.current_folders(spark, root)) == (i + 1 if i < 3 else 1)
        if i == 1:
            changed = spark.read.parquet(f"{newest}/persons")
            assert changed.count() <= PF.person_rows(PF.classify_person_lines(part)).select("id").distinct().count()
    index_store.write_version(spark, f"{scratch_dir}/whole", I.upsert_persons(PF.person_rows(PF.classify_person_lines(lines))))
    _same(index, index_store.open_index(spark, f"{scratch_dir}/whole"))
    before = index_store.current_folders(spark, root)
    jobs.build_index_from_lines(spark, parts[1], root)  # older and repeated lines change nothing
    assert index_store.current_folders(spark, root) == before


def test_later_sessions_find_the_index(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    first = jobs.indexed(spark, tables).path
    assert jobs.indexed(spark.newSession(), tables).path == first
    answers = jobs.ask_index_folder(spark, tables)
    met = {r["pair_id"]: r for r in jobs.could_meet(spark, tables).collect()}
    hits = {r["query_id"]: r["total_hits"] for r in jobs.count_hits(spark, tables).collect()}
    asked = {r["pair_id"]: r for r in jobs.pairs_table(spark, tables).collect()}
    top = {r["query_id"]: r for r in jobs.top_hits(spark, tables).where("rank = 1").collect()}
    rows = answers.collect()
    assert {r["pair_id"] for r in rows} == set(asked) and len(rows) == len(asked)
    for r in rows:
        assert (r["verdict"], r["likelihood"]) == (met[r["pair_id"]]["verdict"], met[r["pair_id"]]["likelihood"])
        for side in "ab":
            query = asked[r["pair_id"]][f"query_{side}"]
            best = top.get(query)
            assert r[f"{side}_hits"] == hits.get(query, 0)
            assert (r[f"{side}_id"], r[f"{side}_title"], r[f"{side}_score"]) == ((best["id"], best["title"], best["score"]) if best else (None,) * 3)
    with pytest.raises(FileNotFoundError):
        index_store.open_index(spark, f"{scratch_dir}/nothing")


def test_a_folder_of_files_is_indexed_in_one_call(spark, scratch_dir):
    data, root = f"{scratch_dir}/in put+1", f"{scratch_dir}/index"
    _folder(data, {
        "a/one.json": ['{"id": 1, "title": "Ada"}', '{"id": 2, "title": "Bo"', '{"id": 3, "title": "Cy"}', '{"id": 1, "title": "Ada L"}'],
        "a/deep/two.json": ["", '{"id": "4", "title": "Di"}'], "a/blank.json": [" "], "a/notes.txt": ['{"id": 9, "title": "No"}']})
    os.utime(f"{data}/a/one.json", (1e9, 1e9))
    report = {tuple(r) for r in jobs.index_folder(spark, data, root).collect()}
    assert report == {("a/one.json", 3, 1, 2), ("a/deep/two.json", 0, 1, 0), ("a/blank.json", 0, 0, 0)}
    folders = index_store.current_folders(spark, root)
    assert {tuple(r) for r in jobs.index_folder(spark, data, root).collect()} == report
    assert index_store.current_folders(spark, root) == folders
    assert {r["title"] for r in index_store.open_index(spark, root).persons.collect()} == {"Ada L", "Cy"}
    with pytest.raises(FileNotFoundError):
        jobs.index_folder(spark, f"{scratch_dir}/missing", f"{scratch_dir}/other")
    assert not os.path.exists(f"{scratch_dir}/other")


def test_lines_of_split_files_keep_their_numbers(spark, scratch_dir):
    lines = ['{"id": %d, "title": "%s"}' % (i, "x" * (i % 50)) for i in range(500)]
    _folder(scratch_dir, {"big.json": lines, "small.json": lines[:3]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {(r["file_name"], r["line_no"]): r["line"] for r in PF.read_person_folder(spark, scratch_dir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(name, i): x for name, n in (("big.json", 500), ("small.json", 3)) for i, x in enumerate(lines[:n])}


def test_an_object_may_repeat_a_key(spark):
    rows = ['{"id": 1, "title": "A", "id": 2, "names": ["A", "B"]}', '{"id": 1, "id": "2", "title": "A"}',
            '{"id": 1, "id": 2, "title": "A"} x', '{"id": 1, "id": 2, "title": "A"}, {}', '{"id": 1, "id": 2, "title": "A"',
            '{"id": 1, "x": {"b": [1]}, "x": 2, "title": "A", "birth_date": "1900-01-02"}']  # made-up lines
    lines = spark.createDataFrame([(0, "a.json", None, i, x) for i, x in enumerate(rows)], PF.LINE_SCHEMA)
    found = {r["line_no"]: (r["reason"], r["id"], r["names"], str(r["birth_date"])) for r in PF.classify_person_lines(lines).collect()}
    none = (None, None, "None")
    assert found == {0: (None, 2, ["A", "B"], "None"), 1: ("bad_id", *none), 2: ("malformed", *none), 3: ("malformed", *none),
                     4: ("malformed", *none), 5: (None, 1, None, "1900-01-02")}
