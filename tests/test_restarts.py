"""Whole jobs that were stopped go on where they were when they are called again."""

from __future__ import annotations

import pytest

from lifeline.operators import extract as X
from lifeline.plans import jobs
from lifeline.streaming import streams


@pytest.fixture()
def own_tables(spark, data_dir, scratch_dir):
    """A copy of the tables, so that no other test has run jobs over them."""
    for name in ("dump_pages", "infobox_types", "person_files", "query_clauses", "meet_pairs"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_extraction_skips_finished_shards_and_follows_changed_input(spark, own_tables, monkeypatch):
    done, extract = [], X.candidate_records

    def stopping(flat, entries):
        done.append(flat)
        if len(done) == 3:
            raise KeyboardInterrupt
        return extract(flat, entries)

    monkeypatch.setattr(X, "candidate_records", stopping)
    with pytest.raises(KeyboardInterrupt):
        streams.resume_extraction(spark, own_tables)
    shards = jobs.pages(spark, own_tables).select("shard").distinct().count()
    found = streams.resume_extraction(spark, own_tables)
    assert len(done) == shards + 1  # the stopped shard twice, the others once
    assert streams.resume_extraction(spark, own_tables).count() == found.count() and len(done) == shards + 1
    assert found.exceptAll(jobs.extract_persons(spark, own_tables)).isEmpty()
    done += [None] * 3
    jobs.pages(spark, own_tables).limit(1).write.mode("append").parquet(f"{own_tables}/dump_pages.parquet")
    before = len(done)
    streams.resume_extraction(spark, own_tables)
    assert len(done) == before + shards


@pytest.mark.parametrize("job", ["stream_extract_persons", "stream_person_upserts", "stream_index_refresh",
                                 "stream_meet_requests", "request_windows"])
def test_streams_continue_their_state(spark, data_dir, job, monkeypatch):
    run = getattr(streams, job)
    first = run(spark, f"{data_dir}/sf0.001")
    rows = first.count()
    recorded = []
    monkeypatch.setattr(streams, "record_unit", lambda *unit: recorded.append(unit))
    again = run(spark, f"{data_dir}/sf0.001")
    assert rows == again.count() > 0 and again.exceptAll(first).isEmpty() and not recorded


@pytest.mark.parametrize("job", ["stream_extract_persons", "stream_person_upserts", "stream_index_refresh",
                                 "stream_meet_requests", "request_windows"])
def test_streams_read_tables_of_several_files(spark, data_dir, own_tables, job):
    run = getattr(streams, job)
    for name in ("dump_pages", "person_files", "meet_pairs"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.mode("overwrite").parquet(f"{own_tables}/{name}.parquet")
    found, want = run(spark, own_tables), run(spark, f"{data_dir}/sf0.001")
    assert found.count() == want.count() > 0 and found.exceptAll(want).isEmpty()
