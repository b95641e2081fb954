"""Token files: Parquet with one row per document and its token ids as a list column.

Columns: ``doc_id``, ``part`` (the file's number), ``part_start`` (ids in the same part before
this document), ``n_tokens`` and ``ids``.  Documents stand in ascending ``doc_id`` order; rows
with the same id are ordered by a hash of their text, and null ids come first.  Row groups and
pages have fixed sizes and every page has index entries, so a reader can take only the small
columns, or only the pages with the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.llm import bpe

#: Parquet writer settings by encoding of the ids: dictionary codes (vocabularies up to about 2 ** 18
#: ids), or deltas between neighbours for larger ones.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, encoding: str = "dictionary",
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10, parts: int | None = None) -> None:
    """Encode ``text`` of every row (null: empty), append ``end_id`` and write the files to the new folder ``path``.

    docs needs ``doc_id`` and ``text``; other columns are ignored.
    """
    session = docs.sparkSession
    parts = parts or int(session.conf.get("spark.sql.shuffle.partitions"))
    shared = session.sparkContext.broadcast(bpe.read_definition(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = bpe.encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, texts in bpe.steps(batch.column("text")):
                packed = [ids + end for ids in encoder.encode(texts)]
                ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array([part] * len(texts), pa.int32()),
                     pa.array(ends[:-1] + before, pa.int64()), pa.array(np.diff(ends), pa.int32()), ids],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                before += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").withColumn("_tie", F.xxhash64("text")) \
        .repartitionByRange(parts, "doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")
    ordered.mapInArrow(run, f"doc_id {kind}, part int, part_start long, n_tokens int, ids array<int>") \
        .write.options(**ENCODINGS[encoding]).option("parquet.block.size", row_group_bytes) \
        .option("parquet.page.size", page_bytes).option("compression", "zstd").parquet(path)


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``base``: the ids in all parts before each one.  Reads only the small columns."""
    sums = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    up_to_here = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("part", (F.sum("size").over(up_to_here) - F.col("size")).alias("base"))


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read back from the files: doc_id, start, n_tokens and the ids' CRC-32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, cuts = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            kept = ["doc_id", "part", "part_start", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())],
                                             [*kept, "ids_crc32"])

    rows = spark.read.parquet(path)
    kind = rows.schema["doc_id"].dataType.simpleString()
    summed = rows.mapInArrow(run, f"doc_id {kind}, part int, part_start long, n_tokens int, ids_crc32 long")
    # one row for each file
    return summed.join(F.broadcast(token_starts(spark, path)), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"),
        "ids_crc32")
