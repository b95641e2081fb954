"""Stored results follow their input; date and line rules that need whole values."""

from pyspark.sql import functions as F

from lifeline.functions import wiki
from lifeline.plans import jobs
from lifeline.sources import person_files as PF


def test_index_sees_person_files_that_arrive_later(spark, data_dir, scratch_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/person_files.parquet")
    target = f"{scratch_dir}/person_files.parquet"
    lines.where("batch = 0").write.parquet(target)
    first = jobs.indexed(spark, scratch_dir)
    assert jobs.indexed(spark, scratch_dir).path == first.path
    before = first.persons.count()
    lines.where("batch > 0").write.mode("append").parquet(target)
    assert jobs.indexed(spark, scratch_dir).persons.count() > before


def test_era_marker_after_a_century_counts(spark):
    values = {"5th century BC": "-0400-01-01", "44 BC": "-0044-01-01", "5th century": None, "BC 44": None}
    raws = spark.createDataFrame([(v,) for v in values], "raw string")
    marked = raws.where(wiki.has_era_marker(wiki.date_text(F.col("raw"))))
    dates = wiki.with_parsed_date(marked, "raw", "date").select("raw", F.col("date").cast("string"))
    assert dict(map(tuple, dates.collect())) == {k: v for k, v in values.items() if v}


def test_text_after_a_person_object_makes_the_line_malformed(spark):
    good = '{"id": 1, "title": "A"}'  # made-up lines, partly broken on purpose
    rows = [good, good + good, good + " junk}", good + "],[" + good, good + '},{"v":' + good, good + "  "]
    lines = spark.createDataFrame([(0, "a.json", None, i, x) for i, x in enumerate(rows)], PF.LINE_SCHEMA)
    found = {r["line_no"]: r["reason"] for r in PF.classify_person_lines(lines).collect()}
    assert found == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: None}
