"""From raw documents to token ids: quality, toxicity, near duplicates, benchmark passages, encoding.

Every stage reads what the one before it kept and has the form ``stage(spark, docs, tables_dir)``.
All but the last return the columns of documents, whatever those are; the last adds ``token_ids``,
``n_tokens`` and ``exact``, in place of columns of these names.  Null and empty texts fail the quality rules.
Repeated rows are near duplicates, of which one stays.  Empty tables stay empty.  ``tables_dir`` also holds
labels.parquet and benchmark.parquet.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.llm import bpe, decontamination, quality, simhash, toxicity
from lifeline.session import new_run_dir


def _where(docs: DataFrame, add: Callable[[DataFrame, str], DataFrame], condition: Column) -> DataFrame:
    """Rows of docs for which the columns that ``add`` adds meet the condition.

    Columns get plain numbers as names meanwhile, so none of them can clash with an added one.
    """
    own = docs.toDF(*(f"in_{i}" for i in range(len(docs.columns))))
    return add(own, f"in_{docs.columns.index('text')}").where(condition).select(*own.columns).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _where(docs, lambda own, text: quality.judge(own, model, text), F.col("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _where(docs, lambda own, text: toxicity.with_toxicity(own, model, text), F.col("toxicity") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    key = F.xxhash64("doc_id", "text")
    found = decontamination.match_items(docs.select(key.alias("key"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
                                        id_column="key")
    leaks = found.where(F.size("matches") > 0).select("key").distinct()
    return docs.join(leaks, key == leaks["key"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add packed token ids, their number, and whether decoding them gives the text again."""
    # "exact" holds the decoded text until it is compared
    coded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), decoded_as="exact")
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")) \
        .withColumn("exact", F.col("exact") == F.coalesce("text", F.lit("")))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over documents.parquet, each written and read back by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
