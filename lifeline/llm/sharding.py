"""Reproducible shuffle of rows into shards.

Every row gets a global row number that depends only on the rows' values, never on files or
partitions.  A Feistel network permutes the numbers: it is a bijection on a rectangle a x b
that is barely larger than the number of rows, and a number that leaves the range of rows is
permuted again until it is back (cycle walking).  The new position alone tells shard and
slot, so anyone can compute where a row number went without a lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROUNDS = 8
#: Re-permutations spelled out.  Fewer than a numbers lie outside the rows' range, so this is
#: enough for every table of up to 4,096 rows, and beyond that a longer walk has odds under 64 ** -64.
_WALKS = 64


def permuted(number: Column, count: Column, seed: int) -> Column:
    """One pass of the Feistel network over the smallest near-square rectangle that holds ``count``."""
    a = F.ceil(F.sqrt(count.cast("double"))).cast("long")
    b = F.ceil(count / a).cast("long")

    def turn(s: Column, i: Column) -> Column:
        left, right = s["left"], s["right"]
        return F.when(i % 2 == 0, F.struct(
            ((left + F.pmod(F.xxhash64(right, i, F.lit(seed)), a)) % a).alias("left"), right.alias("right"))
        ).otherwise(F.struct(
            left.alias("left"), ((right + F.pmod(F.xxhash64(left, i, F.lit(seed)), b)) % b).alias("right")))

    start = F.struct(F.floor(number / b).cast("long").alias("left"), (number % b).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, turn,
                       lambda s: s["left"] * b + s["right"])


def numbered(rows: DataFrame, buckets: int = 8192, chunk: int = 100_000) -> DataFrame:
    """Add ``row_number`` (from 0, without gaps) and ``row_count`` to every row.

    Equal rows are interchangeable: they are counted before the shuffle, numbered as one and
    spread again in chunks, so a value that fills a third of the table loads no single task.
    Columns must be of types that can be grouped.
    """
    cols = [c for c in rows.columns if c not in ("row_number", "row_count")]
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumn("_key", F.xxhash64(*cols)).withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    up_to_here = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    sizes = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_size")).select(
        "_bucket", (F.sum("_size").over(up_to_here) - F.col("_size")).alias("_before"),
        F.sum("_size").over(Window.partitionBy()).alias("row_count"))
    in_bucket = Window.partitionBy("_bucket").orderBy("_key", *cols).rowsBetween(Window.unboundedPreceding, 0)
    first = F.sum("_copies").over(in_bucket) - F.col("_copies") + F.col("_before")
    # at most one row for each bucket
    placed = counted.join(F.broadcast(sizes), "_bucket").withColumn("_first", first)

    def spread(part: DataFrame, size: Column) -> DataFrame:
        return part.select(*cols, F.explode(F.sequence("_first", F.col("_first") + size - 1)).alias("row_number"),
                           "row_count")

    few = spread(placed.where(F.col("_copies") <= chunk), F.col("_copies"))
    many = placed.where(F.col("_copies") > chunk) \
        .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(chunk).cast("long")))) \
        .withColumn("_copies", F.least(F.lit(chunk), F.col("_copies") - F.col("_from"))) \
        .withColumn("_first", F.col("_first") + F.col("_from")).repartition("_first")
    return few.unionByName(spread(many, F.col("_copies")))


def assign_shards(rows: DataFrame, shards: int, seed: int = 0, chunk: int = 100_000) -> DataFrame:
    """Every row with its ``position`` in the shuffled order, ``shard`` and ``slot`` in the shard.

    Shard sizes differ by one row at most and slots have no gaps.  The same rows, shard count
    and seed give the same result on any cluster.  Input columns with the names of result
    columns are replaced.  Null values are values like any other; an empty table gives no rows.
    """
    names = ("row_number", "row_count", "position", "shard", "slot")
    out = numbered(rows.drop(*names), chunk=chunk)
    count = F.col("row_count")
    out = out.withColumn("position", permuted(F.col("row_number"), count, seed))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(_WALKS)), F.col("position"),
                         lambda x, _: F.when(x < count, x).otherwise(permuted(x, count, seed)))
    out = out.withColumn("position", F.when(F.col("position") < count, F.col("position")).otherwise(walked))
    return out.withColumn("shard", (F.col("position") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("position") / shards).cast("long")).drop("row_count")
