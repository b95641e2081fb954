"""Reading page revisions of a wiki dump stored as Parquet tables, and the infobox allow-list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_TYPE = T.StructType([
    T.StructField("_VALUE", T.StringType()),
    T.StructField("_bytes", T.LongType()),
])

CONTRIBUTOR_TYPE = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
])

REVISION_TYPE = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("contributor", CONTRIBUTOR_TYPE),
    T.StructField("comment", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("text", TEXT_TYPE),
    T.StructField("sha1", T.StringType()),
])

# One page revision as stored in the dump tables (declared, never inferred).
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("redirect_title", T.StringType()),
    T.StructField("revision", REVISION_TYPE),
    T.StructField("shard", T.StringType()),
])

def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """Page revisions stored as Parquet, read with the declared schema."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def flatten_pages(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The fields later jobs use, lifted out of the nested revision; no row dropped."""
    return raw.select(
        "page_id", "title", "ns", "redirect_title",
        F.col("revision.rev_id").alias("rev_id"),
        F.col("revision.parent_id").alias("parent_id"),
        F.col("revision.timestamp").alias("rev_timestamp"),
        F.col("revision.text._VALUE").alias("text"),
        F.col("revision.text._bytes").alias("text_bytes"),
        *extra,
    )


def page_text(raw: DataFrame) -> DataFrame:
    """Page id, stored title and wiki text of every revision row, copies kept."""
    return raw.select(
        F.col("page_id").alias("id"), "title", F.col("revision.text._VALUE").alias("text"),
    )


def read_allow_list(types: DataFrame) -> list[str]:
    """The infobox allow-list, in line order.  The list is small and does not grow
    with the dump, so it is read once on the driver as a job parameter."""
    return [r["entry"] for r in types.orderBy("line_no").select("entry").collect()]


def read_allow_list_file(spark: SparkSession, path: str) -> list[str]:
    """The infobox allow-list from a text file with one entry per line."""
    return [r["value"] for r in spark.read.text(path).collect()]
