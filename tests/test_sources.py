"""Readers and writers: XML dumps, person folders, and restartable streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lifeline.operators import extract as X
from lifeline.plans import jobs
from lifeline.sources import dump_xml as DX
from lifeline.sources import person_files as PF
from lifeline.streaming import streams

PAGE = """  <page>
    <title>{title}</title>
    <ns>0</ns>
    <id>{id}</id>
    <revision>
      <id>{rev}</id>
      <timestamp>2020-01-0{day}T10:00:00Z</timestamp>
      <text bytes="10" xml:space="preserve">{text}</text>
    </revision>
  </page>
"""


def _infobox(name, birth):
    # Made-up person page for the test.
    return ("{{{{Infobox scientist\n| name = {n}\n| birth_date = {b}\n| birth_place = [[Ulm]], "
            "[[Reich]]\n}}}}\n'''{n}''' was a scientist &amp; writer.").format(n=name, b=birth)


def test_xml_dump_is_split_and_parsed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<mediawiki>\n  <siteinfo><sitename>Test</sitename></siteinfo>\n")
        for i in range(400):
            fh.write(PAGE.format(title=f"Person {i}", id=i + 1, rev=1000 + i, day=1 + i % 9,
                                 text=_infobox(f"Person {i}", f"{1800 + i} (aged 3)" if i % 2 else f"March 4, {1800 + i}")))
        fh.write("</mediawiki>\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        elements = DX.page_elements(spark, path)
        assert elements.rdd.getNumPartitions() > 1
        flat = DX.page_revisions(DX.parse_pages(elements))
        rows = flat.select("page_id", "rev_id", "title", "text").orderBy("page_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 400
    assert rows[0]["page_id"] == 1 and rows[0]["rev_id"] == 1000 and rows[0]["title"] == "Person 0"
    assert "scientist & writer" in rows[0]["text"]
    persons = X.extract_persons(flat, ["scientist"])
    first = persons.where("id = 1").select("names", F.date_format("birth_date", "yyyy-MM-dd"), "birth_place").first()
    assert first[0] == ["Person 0", "Person"] and first[1] == "1800-03-04" and first[2] == "Ulm, Reich"


def test_person_folder_reader_skips_other_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "run-00", "w000")
    os.makedirs(folder)
    # Made-up person lines, one malformed and one with a quoted id.
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "title": "Ada", "names": ["Ada"], "birth_date": "-0044-03-15", "death_date": "null"}\n')
        fh.write('{"id": "2", "title": "Bo"}\n')
        fh.write('\n')
        fh.write('{"id": 3, "title": "Cy", "birth_date": "1900-02-30", "birth_place": "R\\u00edo"\n')
        fh.write('{"id": 4, "title": "Dé", "birth_place": "null", "death_place": null}\n')
    for name, body in [("_SUCCESS", ""), ("notes.txt", '{"id": 9, "title": "x"}\n'), (".part-0.json.crc", "crc")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    lines = PF.read_person_folder(spark, os.path.join(scratch_dir, "run-00"), batch=0)
    classified = PF.classify_person_lines(lines)
    persons = PF.person_rows(classified).select(
        "id", "title", F.unix_date("birth_date").alias("b"), "death_date", "birth_place").orderBy("id").collect()
    assert [(r["id"], r["title"]) for r in persons] == [(1, "Ada"), (4, "Dé")]
    assert persons[0]["b"] == -735525 and persons[0]["death_date"] is None
    assert persons[1]["birth_place"] is None
    rejects = {r["line_no"]: r["reason"] for r in PF.line_rejects(classified).collect()}
    assert rejects == {1: "bad_id", 3: "malformed"}


def test_stream_restart_adds_nothing_twice(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    src = os.path.join(scratch_dir, "lines")
    # Split the lines table into several files so the stream sees several arrivals.
    jobs.person_lines(spark, tables).repartition(4, "file_name").write.parquet(src)
    state = os.path.join(scratch_dir, "state")
    streams.stream_upserts(spark, src, state, max_files=1)
    first = streams.current_persons(spark, state).count()
    streams.stream_upserts(spark, src, state, max_files=1)
    assert streams.current_persons(spark, state).count() == first
    batch = jobs.upsert_persons(spark, tables)
    assert first == batch.count()
    rejects = streams.quarantined(spark, state)
    assert rejects.count() == jobs.person_line_rejects(spark, tables).count()


def test_request_answers_exactly_once_across_restart(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    src = os.path.join(scratch_dir, "requests")
    # Requests split over several files, resubmitted copies included.
    jobs.pairs_table(spark, tables).repartition(3, "pair_id").write.parquet(src)
    resolved = jobs.resolve_person(spark, tables)
    out = os.path.join(scratch_dir, "answers")
    first = streams.answer_requests(spark, src, resolved, out, max_files=1).count()
    again = streams.answer_requests(spark, src, resolved, out, max_files=1)
    assert again.count() == first
    assert first == jobs.pairs_table(spark, tables).select("pair_id").distinct().count()
    expected = {r["pair_id"]: (r["verdict"], r["likelihood"]) for r in jobs.could_meet(spark, tables).collect()}
    assert {r["pair_id"]: (r["verdict"], r["likelihood"]) for r in again.collect()} == expected


def test_late_requests_go_to_side_table(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch_dir, "windows")
    counted = streams.hourly_windows(spark, f"{tables}::meet_pairs.parquet", out)
    late = spark.read.parquet(os.path.join(out, "late"))
    distinct = jobs.pairs_table(spark, tables).dropDuplicates(["pair_id"])
    start = F.date_trunc("hour", "asked_at")
    is_late = F.col("received_at") > start + F.expr("INTERVAL 7 HOURS")
    assert late.select("pair_id").distinct().count() == distinct.where(is_late).count()
    assert counted.agg(F.sum("requests")).first()[0] == distinct.where(~is_late).count()
