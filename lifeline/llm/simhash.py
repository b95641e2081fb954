"""Near-duplicate groups from 64-bit SimHash fingerprints, found with multi-index hashing.

Fingerprints are cut into two segments of 32 bits.  If two differ in at most 2 bits, either
their upper halves differ in at most one bit or their lower halves are equal.  So every
distinct fingerprint stands in a table under both halves and looks up its own halves and the
upper halves one bit away; the full distance of each match is then checked.

A half that very many fingerprints share would make their pairs explode.  Fingerprints that
meet such a half are linked by meeting points instead: two fingerprints differ in at most 2 bits
exactly if some value lies within one bit of both.  That links the same texts without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeline.session import stored


def fingerprints(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """SimHash of each text over the XXH64 (seed 42) of its word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of fewer words is one
    shingle; a text without words, or null, has fingerprint zero.
    """
    import xxhash

    digest, hashes, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        joined, n = b" ".join(words), len(words) - shingle + 1
        if n > 1:
            starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
            hashes += [digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), (starts[shingle:] - 1).tolist(), strict=True)]
        elif words:
            hashes.append(digest(joined, 42))
        sizes.append(max(1, n) if words else 0)
    out, sizes = np.zeros(len(texts), np.uint64), np.array(sizes)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(sizes) - sizes)[full]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        major = (2 * votes > sizes[full, None]).astype(np.uint8)
        out[full] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return out


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Replace the text by its ``fingerprint`` (long); the other columns stay."""
    kept = [c for c in docs.columns if c not in (text, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                values = fingerprints(part.column(text).to_pylist(), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(values)], [*kept, "fingerprint"])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField("fingerprint", T.LongType())]))


def _keys(own: bool) -> Column:
    """Table keys (both halves), or those to look up besides: the upper half with one set bit cleared.

    Of two halves one bit apart, one has the bit set, so clearing finds the pair once.
    """
    high, low = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    entry = lambda segment, key: F.struct(F.lit(segment).alias("segment"), key.alias("key"))
    if own:
        return F.array(entry(0, high), entry(1, low))
    masks = F.array(*[F.lit(1 << bit) for bit in range(32)])
    return F.transform(F.filter(masks, lambda m: high.bitwiseAND(m) != 0), lambda m: entry(0, high - m))


def links(distinct: DataFrame, crowded: int = 200) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints with 2 or fewer differing bits.

    distinct: ``fingerprint`` without repeats.  crowded: fingerprints under one key from which
    meeting points are used.
    """
    table = distinct.select("fingerprint", F.inline(_keys(True)))
    lookups = distinct.select("fingerprint", F.inline(_keys(False)))
    full = table.groupBy("segment", "key").count().where(F.col("count") > crowded).select("segment", "key")
    own = table.join(full, ["segment", "key"], "left_anti")
    a, b = own.withColumnRenamed("fingerprint", "a"), own.withColumnRenamed("fingerprint", "b")
    same = a.join(b, ["segment", "key"]).where(F.col("a") < F.col("b"))
    near = lookups.withColumnRenamed("fingerprint", "a").join(b, ["segment", "key"])
    close = same.unionByName(near).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).select("a", "b")

    meeting = table.join(full, ["segment", "key"], "left_semi") \
        .union(lookups.join(full, ["segment", "key"], "left_semi")).select("fingerprint").distinct()
    flips = F.array(F.lit(0), *[F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)])
    points = meeting.select("fingerprint", F.explode(F.transform(flips, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("point"))
    first = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")) \
        .where(F.col("a") < F.col("b"))
    # at most 65 fingerprints have a point in common
    by_point = points.join(first.select("point", "a"), "point").select("a", F.col("fingerprint").alias("b")).where("a < b")
    return close.unionByName(by_point).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes in pairs (a, b).

    Large-star and small-star steps: each one hangs neighbours onto the smallest known node, so
    chains of any length shrink in a logarithmic number of rounds.
    """
    edges = stored(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = both.join(low, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("root"))
        large = large.where("node > root").distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        edges = stored(small.select(F.col("root").alias("node"), F.col("low").alias("root"))
                       .union(low.select("node", "low")).where("node > root").distinct(), "links")
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.pmod(F.xxhash64("root", "node"), F.lit(1 << 20)))).first()
        if found == state:
            return edges.union(edges.select("root", "root").distinct())
        state = found


def groups(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id") -> DataFrame:
    """Every row (without its text) with ``fingerprint`` and ``component_id``, the smallest id in its group.

    ``root``, the group's smallest fingerprint, tells groups apart even if ids are null or repeated.  Rows are in one group if a chain of fingerprints, each 2 or fewer bits from the next, connects them.
    """
    rows = stored(with_fingerprint(docs, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    connected = components(links(distinct.select("fingerprint"))).toDF("fingerprint", "root")
    lowest = connected.join(distinct, "fingerprint").groupBy("root").agg(F.min("first_id").alias("lowest"))
    named = distinct.join(connected.join(lowest, "root"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"),
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("lowest")).alias("component_id"))
    return rows.drop("component_id", "root").join(named, "fingerprint")


def one_of_each(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs with one row left of each group: that with the smallest id, or one without an id if none has any."""
    columns, names = docs.columns, [f"in_{i}" for i in range(len(docs.columns))]  # so that no column can clash with one added here
    docs, id_column, text = docs.toDF(*names), names[columns.index(id_column)], names[columns.index(text)]
    key = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col("_text").alias("text"))
    hashed = docs.withColumn("_text", F.xxhash64(text))
    found = groups(hashed.select(id_column, "_text", F.col(text).alias("text")), shingle, id_column)
    best = found.groupBy("root").agg(F.min(key).alias("best"))
    counts = found.groupBy(id_column, "_text").count()
    kept = best.select(F.col("best.id").alias("_id"), F.col("best.text").alias("_best")).join(
        counts.toDF("_i", "_t", "_copies"), F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_best") == F.col("_t"))) \
        .select("_id", "_best", "_copies")
    winners = hashed.join(kept, F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_best")))
    repeated = winners.where("_copies > 1").dropDuplicates(["_id", "_best"])
    return winners.where("_copies = 1").unionByName(repeated).select(*names).toDF(*columns)
