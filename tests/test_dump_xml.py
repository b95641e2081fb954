"""XML dump files: every revision read, broken pages set aside, whole runs from files."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET

import pytest

from lifeline.plans import jobs
from lifeline.sources import dump_xml as DX
from lifeline.sources import person_files as PF

# A made-up dump with deliberately broken pages.
FILE = """<mediawiki>
  <page>
    <title>Ada &amp; Co</title><ns>0</ns><id>1</id><redirect title="B &lt;b&gt;" />
    <revision><id>10</id><timestamp>2020-01-01T10:00:00Z</timestamp>
      <contributor><username>u</username><id>77</id></contributor><text xml:space="preserve"> a

 &lt;ref&gt; </text></revision>
    <revision><id>11</id><parentid>10</parentid><contributor><ip>::1</ip></contributor><text deleted="deleted" /></revision>
  </page>
  <page><title>cut off</title><id>2</id>
  <page><title>no id</title><revision><id>3</id></revision></page>
  <page><title></title><id>4</id></page><page><title>null</title><id>5</id><revision><id>50</id><text>null</text></revision></page>
  <page><title>x</title><id>6</id><revision></page>
  text outside
  <page><title>end of file</title>
"""
REVISIONS = [(1, "Ada & Co", "B <b>", 10, None, "u", 77, None, " a\n\n <ref> "), (1, "Ada & Co", "B <b>", 11, 10, None, None, "::1", None),
             (5, "null", None, 50, None, None, None, None, "null")]
REJECTS = {("<page><title>cut off</title><id>2</id>", "malformed"), ("<page><title>end of file</title>", "malformed"),
           ("<page><title>no id</title><revision><id>3</id></revision></page>", "bad_id"),
           ("<page><title></title><id>4</id></page>", "bad_title"), ("<page><title>x</title><id>6</id><revision></page>", "malformed")}


@pytest.mark.parametrize("source", ["file", "lines", "lines in small blocks"])
def test_no_revision_is_lost_and_broken_pages_are_set_aside(spark, scratch_dir, source):
    if source == "file":
        path = os.path.join(scratch_dir, "dump.xml")
        with open(path, "w", encoding="utf-8") as file:
            file.write(FILE)
        elements = DX.page_elements(spark, path)
    else:
        lines = spark.createDataFrame([("dump.xml", i, x) for i, x in enumerate(FILE.split("\n"))], "file_name string, line_no long, line string")
        elements = DX.page_elements_of_lines(lines, 3 if "small" in source else 20_000)
    parsed = DX.parse_pages(elements)
    got = DX.page_revisions(parsed).select("page_id", "title", "redirect_title", "rev_id", "parent_id", "username", "user_id", "ip", "text")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[3]) == REVISIONS
    rejects = DX.page_rejects(parsed).collect()
    assert {(r["page"], r["reason"]) for r in rejects} == REJECTS and len(rejects) == len(REJECTS)
    assert {r["file_name"] for r in rejects} == {"dump.xml"}


def test_tables_of_lines_equal_a_plain_xml_reading(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    files: dict[str, list[str]] = {}
    for row in spark.read.parquet(f"{tables}/dump_xml.parquet").orderBy("file_name", "line_no").collect():
        files.setdefault(row["file_name"], []).append(row["line"])
    want, broken = [], []
    for name, lines in files.items():
        for element in re.findall(r"<page>(?:(?!<page>).)*", "\n".join(lines), re.DOTALL):
            text = element.split("</page>")[0] + "</page>" if "</page>" in element else element.rstrip()
            try:
                page = ET.fromstring(text)
                number = int(page.findtext("id", ""))
            except (ET.ParseError, ValueError):
                broken.append((name, text))
                continue
            want += [(name, number, page.findtext("title"), int(r.findtext("id")), r.findtext("timestamp"), r.findtext("text") or None)
                     for r in page.iter("revision")]
    got = jobs.load_dump_xml(spark, tables).selectExpr(
        "file_name", "page_id", "title", "rev_id", "date_format(rev_timestamp, \"yyyy-MM-dd'T'HH:mm:ss'Z'\")", "text").collect()
    key = str
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert sorted((r["file_name"], r["page"]) for r in jobs.dump_xml_rejects(spark, tables).collect()) == sorted(broken)


def test_extraction_from_files_equals_extraction_from_lines(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    os.makedirs(f"{scratch_dir}/xml")
    for name, lines in spark.read.parquet(f"{tables}/dump_xml.parquet").toPandas().sort_values("line_no").groupby("file_name"):
        with open(f"{scratch_dir}/xml/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines["line"]))
    with open(f"{scratch_dir}/types.txt", "w", encoding="utf-8") as file:
        file.writelines(e + "\n" for e in jobs.allow_list(spark, tables))
    out = jobs.extract_dump_files(spark, f"{scratch_dir}/xml", f"{scratch_dir}/types.txt", f"{scratch_dir}/out")

    def lines(persons):  # as JSON, since Python has no dates before year 1
        return sorted(r["line"] for r in PF.person_json(persons).collect())

    from_files = lines(jobs.read_person_json(spark, out))
    assert from_files and from_files == lines(jobs.extract_persons_xml(spark, tables))
    with pytest.raises(FileExistsError):
        jobs.extract_dump_files(spark, f"{scratch_dir}/xml", f"{scratch_dir}/types.txt", f"{scratch_dir}/out")
