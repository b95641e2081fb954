"""The trie of what conversations have in common from their first turn on.

Conversations that begin with the same turns share those nodes, so a trie shows how much of a training
set is repeated context.  It is built by van Emde Boas recursion over the depth:

* A span of turns is cut at half its depth.  All sequences with the same turns above the cut get one name
  there, the smallest id among them.  Only the sequence of that name goes on above the cut, counted for all
  of them; below the cut each sequence goes on under its name.  Both halves are then cut in turn, all spans
  of a round in the same few joins, until a span is one turn deep.  Sequences enter at the first
  span that they fill to the middle, so a few very long ones cost the others nothing.
* Totals go the other way.  Once every node has the totals of the levels near it, those of the nodes half a
  span further down are grafted on, and twice as many levels are covered.

Both take as many rounds as the greatest length has binary digits.  No conversation is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeline.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def turns(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
          text: str = "text") -> DataFrame:
    """(sequence, position, digest, words): one row for each turn, positions from 1 without gaps.

    Turns are ordered by number, null first, then by role and text; repeated ones all count.  A null role or
    text is empty.  Rows without a conversation id belong to none and are left out.
    """
    value = lambda name: F.coalesce(F.col(name), F.lit(""))
    who, said = value(role), value(text)
    small = conversations.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("sequence"), F.col(turn).alias("number"), who.alias("role"),
        F.unhex(F.sha2(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, said), 256)).alias("digest"),
        F.regexp_count(said, F.lit(WORD)).cast("long").alias("words"), F.monotonically_increasing_id().alias("row"))
    # ranges of rows, not conversations, are the unit of work, so one conversation may fill many tasks
    order = [F.col("number").asc_nulls_first(), "role", "digest", "row"]
    ranges = stored(small.repartitionByRange("sequence", *order).withColumn("range", F.spark_partition_id()), "turns")
    sizes = ranges.groupBy("sequence", "range").count()
    before = Window.partitionBy("sequence").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("sequence", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_range = Window.partitionBy("sequence", "range").orderBy(*order)
    return ranges.withColumn("at", F.row_number().over(in_range)).join(starts, ["sequence", "range"]).select(
        "sequence", (F.col("before") + F.col("at")).alias("position"), "digest", "words")


def _cut(rows: DataFrame, half: int) -> tuple[DataFrame, DataFrame]:
    """Cut all spans of 2 * half turns in the middle.

    Returns the rows above and below, the latter under the name at the cut, and (sequence, depth, name) of the
    sequences that end at the cut.
    """
    rows = rows.withColumn("base", F.floor((F.col("position") - 1) / (2 * half)) * (2 * half))
    cut = F.col("base") + half
    above_cut = F.col("position") <= cut
    heads = rows.where((F.col("length") >= cut) & above_cut).groupBy("sequence", "base", "above").agg(
        F.max("weight").alias("weight"), F.max("length").alias("length"), F.bit_xor(F.xxhash64("position", "digest")).alias("x"),
        F.sum(F.xxhash64("digest", "position").cast("decimal(38,0)")).alias("y"))
    same = ["base", "above", "x", "y"]
    names = heads.groupBy(*same).agg(F.min("sequence").alias("name"), F.sum("weight").alias("total"))
    named = stored(heads.join(names, same).select("sequence", "base", "length", "name", "total"), "trie-cuts")
    halves = rows.join(named.drop("length"), ["sequence", "base"], "left")
    kept = F.col("name").isNull() | ~above_cut | (F.col("sequence") == F.col("name"))
    return halves.where(kept).select(
        "sequence", "position", "digest", "words", "length",
        F.when(above_cut, F.col("above")).otherwise(F.col("name")).alias("above"),
        F.when(above_cut, F.coalesce("total", "weight")).otherwise(F.col("weight")).alias("weight")), \
        named.where(F.col("length") == cut).select("sequence", F.col("length").alias("depth"), "name")


def _grafted(nodes: DataFrame, deepest: int) -> DataFrame:
    """(depth, name, leaves, saved): totals that each node gets from the nodes under it."""
    sources = nodes.where("depth > 0").select("depth", "name", F.col("parent").alias("up"), "leaves", "saved")
    reach, grafts = 1, None
    while reach <= deepest:
        given = sources.groupBy((F.col("depth") - reach).alias("depth"), F.col("up").alias("name")) \
            .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        given = stored(given, "trie-grafts")
        grafts = given if grafts is None else grafts.union(given)
        added = given.toDF("depth", "name", "more_leaves", "more_saved")
        further = sources.select((F.col("depth") + reach).alias("depth"), F.col("name").alias("up"), F.col("up").alias("up_up"))
        sources = stored(sources.where(F.col("depth") >= 2 * reach).join(added, ["depth", "name"], "left")
                         .join(further, ["depth", "up"]).select(
            "depth", "name", F.col("up_up").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "trie-totals")
        reach *= 2
    return grafts


def build(steps: DataFrame, sequences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of sequences, and where each of them ends.

    steps: (sequence, position, digest, words), positions from 1 without gaps, as ``turns`` gives them.
    sequences: all ids in a column ``sequence``, those without any step included.

    Returns nodes (depth, name, parent, n_sequences, n_children, n_leaves, saved_words) and ends (sequence,
    depth, name).  A node's name is its smallest member, so depth and name tell nodes apart; ``parent`` is the
    name one level up, null for the root at depth 0.  ``saved_words`` sums over the node and all under it the
    words of the last step times the members beyond the first.  Without sequences both are empty.
    """
    ids = stored(sequences.select("sequence").distinct(), "trie-sequences")
    lengths = steps.groupBy("sequence").agg(F.max("position").alias("length"))
    lowest, members = ids.agg(F.min("sequence"), F.count(F.lit(1))).first()
    pool = stored(steps.select("sequence", "position", "digest", "words").join(lengths, "sequence")
                  .withColumn("above", F.lit(lowest).cast(ids.schema["sequence"].dataType)).withColumn("weight", F.lit(1).cast("long")), "trie-steps")
    deepest = pool.agg(F.max("length")).first()[0] or 0
    root = ids.agg(F.min("sequence").alias("name")).where("name is not null")
    no_step = ids.join(lengths, "sequence", "left_anti").crossJoin(F.broadcast(root))  # the root is one row
    ends = no_step.select("sequence", F.lit(0).cast("long").alias("depth"), "name")
    half, rows = 1 << deepest.bit_length() >> 1, pool.limit(0)
    while half:
        entering = pool.where((F.col("length") >= half) & (F.col("length") < 2 * half))
        rows, ended = _cut(rows.unionByName(entering), half)
        rows, ends = stored(rows, "trie-spans"), ends.unionByName(ended)
        half //= 2
    named = rows.groupBy("position", "above", "digest").agg(
        F.min("sequence").alias("name"), F.sum("weight").alias("n_sequences"), F.max("words").alias("words"))

    level = named.select(F.col("position").alias("depth"), "name", F.col("above").alias("parent"), "n_sequences",
                         ((F.col("n_sequences") - 1) * F.col("words")).alias("saved"))
    level = level.unionByName(root.select(F.lit(0).cast("long").alias("depth"), "name", F.lit(None).cast(level.schema["parent"].dataType).alias("parent"),
                                          F.lit(members).cast("long").alias("n_sequences"), F.lit(0).cast("long").alias("saved")))
    children = level.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(level.join(children, ["depth", "name"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                   .withColumn("leaves", (F.col("n_children") == 0).cast("long")), "trie-nodes")
    own = nodes.select("depth", "name", "leaves", "saved")
    grafts = _grafted(nodes, deepest)
    totals = (own if grafts is None else own.unionByName(grafts)).groupBy("depth", "name") \
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_words"))
    return nodes.drop("leaves", "saved").join(totals, ["depth", "name"]), ends
