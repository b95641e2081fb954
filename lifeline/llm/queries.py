"""Each operator over its whole table: ``query(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds documents.parquet, labels.parquet, benchmark.parquet and pages.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.llm import bpe, decontamination, html_text, language, quality, sharding, simhash, suffix_tree, token_files, toxicity, transducer
from lifeline.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str = TOKENIZER) -> str:
    """A file in the folder that the TOKENIZER_DIR setting names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 24 shards of equal row counts."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"))
    return sharding.assign_shards(docs, 24, seed=42).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "position")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, then report each one's place, length and checksum as read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer_file(), end_id=2)
    return token_files.checksums(spark, path)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and report digests of both."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, _tokenizer_file(), decoded_as="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def transducer_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a transducer over BPE ranks, decode the ids again and report digests of both."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return transducer.encode(docs, _tokenizer_file(RANKS), decoded_as="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in ten-word passages of the benchmark, and which items they are from."""
    found = decontamination.match_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches")["item_id"]))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        decontamination.covered(F.col("matches")).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"), "matches")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and the smallest id in its near-duplicate group."""
    found = simhash.groups(_table(spark, tables_dir, "documents").select("doc_id", "text"), shingle=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, tables_dir, "labels"))
    return quality.judge(docs, model).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, with the nearest labelled examples; a fifth of the ids is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(_fold(4) != 2))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from nine tenths of the ids, beside a unigram baseline."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = suffix_tree.fit(docs.where(_fold(10) != 0))
    return suffix_tree.score(docs, model).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
