"""The stored index: table folders plus an append-only commit log.

A version of the index is a list of folders: a whole one, then those of later changes.  Each holds
``persons``, their ``postings``, and what they add to ``term_stats`` and ``field_stats``.  A person in a
later folder replaces the one in earlier folders, so a refresh writes only what changed, and readers leave
replaced ids out.  After a number of changes, all are written together as a new whole folder.

A version becomes current only when a row naming its folders is appended to ``_commits``; a job stopped
before that leaves the previous version current, and readers never see a half-written index.  Postings are
partitioned by field and sorted by term, so a search reads only the fields it asks for and skips row
groups by term range.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.operators import index as I
from lifeline.session import path_exists

#: Changes beyond this many folders are written together with all others.
MAX_FOLDERS = 8
#: Declared, as an index without any term has no postings file to read it from.
POSTINGS_SCHEMA = "term string, id bigint, tf int, positions array<int>, field_len int, field string"


@dataclass
class Index:
    """An opened index version."""

    path: str
    persons: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame


def _commit_log(root: str) -> str:
    return f"{root}/_commits"


def current_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the last committed version, the whole one first; empty when nothing was committed."""
    log = _commit_log(root)
    if not path_exists(spark, log):
        return []
    row = spark.read.parquet(log).orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    return [] if row is None else list(row["folders"])


def open_index(spark: SparkSession, root: str) -> Index:
    """The current version of the index at ``root``; fails if there is none."""
    folders = current_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no committed index under {root}")
    return open_version(spark, folders)


def open_version(spark: SparkSession, folders: list[str]) -> Index:
    persons = [spark.read.parquet(f"{f}/persons") for f in folders]
    postings = [spark.read.schema(POSTINGS_SCHEMA).parquet(f"{f}/postings") for f in folders]
    term_stats = spark.read.parquet(*[f"{f}/term_stats" for f in folders])
    if len(folders) > 1:
        term_stats = term_stats.groupBy("field", "term").agg(F.sum("df").alias("df")).where(F.col("df") > 0)
    field_sums = spark.read.parquet(*[f"{f}/field_stats" for f in folders]).groupBy("field") \
        .agg(F.sum("doc_count").alias("doc_count"), F.sum("total_len").alias("total_len")).where(F.col("doc_count") > 0)
    return Index(
        path=folders[-1],
        persons=_current(persons, persons),
        postings=_current(postings, persons),
        term_stats=term_stats,
        field_stats=field_sums.select("field", "doc_count", (F.col("total_len") / F.col("doc_count")).alias("avg_len")),
    )


def _current(tables: list[DataFrame], persons: list[DataFrame]) -> DataFrame:
    """Rows of all folders' tables, without ids that a later folder replaces."""
    out, later = tables[-1], persons[-1].select("id")
    for table, own in zip(tables[-2::-1], persons[-2::-1], strict=True):
        out = out.unionByName(table.join(later, "id", "left_anti").select(*table.columns))
        later = later.union(own.select("id"))
    return out


def write_version(spark: SparkSession, root: str, persons: DataFrame) -> str:
    """Write persons and their whole index into a new folder and commit it; returns its path."""
    path = _new_folder(root)
    _write_tables(spark, path, persons, None)
    commit(spark, root, [path])
    return path


def write_changes(spark: SparkSession, root: str, changed: DataFrame, replaced: DataFrame) -> str:
    """Write new and changed persons as a change folder and commit it; returns its path.

    replaced: the indexed records that the changed ones take the place of, needed to correct the statistics.
    """
    folders, path = current_folders(spark, root), _new_folder(root)
    _write_tables(spark, path, changed, replaced)
    if len(folders) < MAX_FOLDERS:
        commit(spark, root, [*folders, path])
        return path
    return write_version(spark, root, open_version(spark, [*folders, path]).persons)


def _new_folder(root: str) -> str:
    return f"{root}/v-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _write_tables(spark: SparkSession, path: str, persons: DataFrame, replaced: DataFrame | None) -> None:
    persons.write.mode("errorifexists").parquet(f"{path}/persons")
    saved = spark.read.parquet(f"{path}/persons")
    # Range-partition on (field, term, id): tasks get balanced slices even of a term that most
    # persons have, and files come out sorted by term for row-group skipping.
    (I.postings(saved).repartitionByRange("field", "term", "id").sortWithinPartitions("field", "term", "id")
     .write.mode("errorifexists").partitionBy("field").parquet(f"{path}/postings"))
    # Statistics are derived from the written postings, so they always agree with them.
    written = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
    terms, fields = I.term_stats(written), I.field_sums(written)
    if replaced is not None:
        old = I.postings(replaced)
        terms = terms.union(I.term_stats(old).withColumn("df", -F.col("df"))) \
            .groupBy("field", "term").agg(F.sum("df").alias("df")).where(F.col("df") != 0)
        fields = fields.union(I.field_sums(old).select("field", -F.col("doc_count"), -F.col("total_len")))
    terms.write.mode("errorifexists").parquet(f"{path}/term_stats")
    fields.write.mode("errorifexists").parquet(f"{path}/field_stats")


def commit(spark: SparkSession, root: str, folders: list[str]) -> None:
    row = spark.createDataFrame([(folders[-1], folders)], "version string, folders array<string>") \
        .withColumn("committed_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(_commit_log(root))
