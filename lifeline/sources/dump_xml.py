"""Page revisions from XML dump files.

A page element runs from ``<page>`` to the next ``</page>``.  If another ``<page>`` or the end
of the file comes first, the element ends there and is broken.  Page elements come either from
the files themselves or from a table of their lines; both ways cut a large file into many tasks.
One page element, with all its revisions, is one row and must fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<page>", "</page>"

#: Everything is read as text first, so that a wrong number is told apart from broken markup.
PAGE_XML_SCHEMA = """
    title string, ns string, id string, redirect struct<_title: string>,
    revision array<struct<
        id: string, parentid: string, timestamp: string,
        contributor: struct<username: string, id: string, ip: string>,
        text: struct<_VALUE: string, _bytes: string>>>,
    _broken string"""
_XML_OPTIONS = {"rowTag": "page", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken",
                "ignoreSurroundingSpaces": "false"}


def page_elements(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, page) of every page element in the XML files under ``path``.

    Files are read as records that end before ``<page>``, so Spark can split them anywhere.
    """
    records = spark.read.option("lineSep", START).text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")
    # the text before a file's first page is its header
    header = F.ltrim("value").rlike(r"^(\x{FEFF}|<\?xml|<mediawiki|<!--|$)")
    return records.where(F.col("value").contains(END) | ~header).select(
        "file_name", _trimmed(F.concat(F.lit(START), F.when(
            F.col("value").contains(END), F.concat(F.substring_index("value", END, 1), F.lit(END))).otherwise(F.col("value")))))


def _trimmed(page: F.Column) -> F.Column:
    return F.regexp_replace(page, r"\s+\z", "").alias("page")


def page_elements_of_lines(lines: DataFrame, block: int = 20_000) -> DataFrame:
    """(file_name, page) of every page element in a table of file_name, line_no and line.

    Files are worked on in blocks of lines.  Each block learns from the blocks before it
    where the last page began and ended; only those marks are ordered over a whole file.
    """
    parts = lines.select("file_name", "line_no", F.floor(F.col("line_no") / block).alias("block"),
                         F.posexplode(F.split("line", f"(?={START})|(?<={END})", -1)).alias("part", "text"))
    at = F.struct("line_no", "part")
    begun, ended = F.when(F.startswith("text", F.lit(START)), at), F.when(F.endswith("text", F.lit(END)), at)
    blocks_before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    marks = parts.groupBy("file_name", "block").agg(F.max(begun).alias("begun"), F.max(ended).alias("ended")).select(
        "file_name", "block", F.max("begun").over(blocks_before).alias("begun_before"),
        F.max("ended").over(blocks_before).alias("ended_before"))
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no", "part")
    placed = parts.withColumn("begun", F.max(begun).over(in_block.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("ended", F.max(ended).over(in_block.rowsBetween(Window.unboundedPreceding, -1))) \
        .join(marks, ["file_name", "block"]) \
        .withColumn("begun", F.coalesce("begun", "begun_before")).withColumn("ended", F.coalesce("ended", "ended_before"))
    inside = placed.where(F.col("begun").isNotNull() & (F.col("ended").isNull() | (F.col("ended") < F.col("begun"))))
    new_line = (F.col("part") == 0) & (at != F.col("begun"))
    piece = F.struct("line_no", "part", F.concat(F.when(new_line, "\n").otherwise(""), "text").alias("text"))
    pages = inside.groupBy("file_name", "begun").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return pages.select("file_name", _trimmed(F.array_join("pieces.text", "")))


def parse_pages(elements: DataFrame) -> DataFrame:
    """One row per page element: its parsed fields, or ``reason`` and the element's text.

    reason is 'malformed' for a broken element, 'bad_id' if the page has no integer id of its
    own, 'bad_title' if it has no title, else NULL.
    """
    read = elements.withColumn("p", F.from_xml("page", PAGE_XML_SCHEMA, _XML_OPTIONS))
    reason = F.when(~F.endswith("page", F.lit(END)) | F.col("p").isNull() | F.col("p._broken").isNotNull(), "malformed") \
        .when(~F.coalesce(F.col("p.id").rlike(r"^\s*[+-]?[0-9]+\s*$"), F.lit(False)) | F.col("p.id").try_cast("bigint").isNull(), "bad_id") \
        .when(F.coalesce("p.title", F.lit("")) == "", "bad_title")
    return read.withColumn("reason", reason).select(
        "file_name", "reason", F.when(F.col("reason").isNotNull(), F.col("page")).alias("page"),
        F.when(F.col("reason").isNull(), F.col("p")).alias("p"))


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Page elements that cannot be read, as they stand in the file, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "page", "reason")


def page_revisions(parsed: DataFrame) -> DataFrame:
    """One row per revision element of every readable page; absent and empty elements are NULL."""
    rows = parsed.where(F.col("reason").isNull()).select("file_name", "p", F.explode("p.revision").alias("r"))

    def text(name: str) -> F.Column:
        return F.nullif(F.col(name), F.lit(""))

    return rows.select(
        "file_name", F.col("p.id").try_cast("bigint").alias("page_id"), F.col("p.title").alias("title"),
        F.col("p.ns").try_cast("int").alias("ns"), text("p.redirect._title").alias("redirect_title"),
        F.col("r.id").try_cast("bigint").alias("rev_id"), F.col("r.parentid").try_cast("bigint").alias("parent_id"),
        F.col("r.timestamp").try_cast("timestamp").alias("rev_timestamp"),
        text("r.contributor.username").alias("username"), F.col("r.contributor.id").try_cast("bigint").alias("user_id"),
        text("r.contributor.ip").alias("ip"), text("r.text._VALUE").alias("text"))
