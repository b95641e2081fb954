"""Indexing: upserting person records and building the inverted index as tables.

The index is three ordinary tables:

* ``postings``    field, term, id, tf, positions, field_len
* ``term_stats``  field, term, df
* ``field_stats`` field, doc_count, avg_len

Postings are computed inside each person row (a person's fields are short), so
building them needs no shuffle; only the statistics aggregate across persons,
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeline.functions.analysis import STOP_WORDS, TEXT_FIELDS, iso_date, tokens

PERSON_COLUMNS = ["id", "title", "names", "birth_date", "death_date", "birth_place", "death_place"]
ORDER_COLUMNS = ["batch", "written_at", "file_name", "line_no"]


def upsert_persons(rows: DataFrame) -> DataFrame:
    """One record per id: the whole record of its latest line.

    Lines are ordered by batch, written_at, file_name, line_no; the greatest wins and
    replaces every field, NULLs included.  Re-applying a batch changes nothing.  The
    order columns of the winning line are kept so later batches can be merged in.
    """
    order = F.struct(*ORDER_COLUMNS)
    rec = F.struct(*PERSON_COLUMNS, *ORDER_COLUMNS)
    return rows.groupBy("id").agg(F.max_by(rec, order).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in PERSON_COLUMNS + ORDER_COLUMNS]
    )


def merge_persons(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge newer person lines into a stored persons table (same rule as upsert)."""
    cols = PERSON_COLUMNS + ORDER_COLUMNS
    return upsert_persons(current.select(*cols).unionByName(updates.select(*cols)))


def field_values(persons: DataFrame) -> DataFrame:
    """(id, field, ordinal, value): one row per field value and one per alias."""
    single = [
        F.struct(F.lit(f).alias("field"), F.lit(0).alias("ordinal"), v.alias("value"))
        for f, v in [
            ("title", F.col("title")),
            ("birth_date", iso_date(F.col("birth_date"))),
            ("death_date", iso_date(F.col("death_date"))),
            ("birth_place", F.col("birth_place")),
            ("death_place", F.col("death_place")),
        ]
    ]
    names = F.transform(
        F.coalesce(F.col("names"), F.array().cast("array<string>")),
        lambda v, i: F.struct(F.lit("names").alias("field"), i.alias("ordinal"), v.alias("value")),
    )
    return persons.select("id", F.inline(F.concat(F.array(*single), names)).alias("field", "ordinal", "value")) \
        .where(F.col("value").isNotNull()).select("id", "field", F.col("ordinal").cast("int"), "value")


def field_tokens(persons: DataFrame) -> DataFrame:
    """(id, field, toks): every token of a field in order, stop words as NULL.

    The names values form one sequence without gaps between aliases.
    """
    def one(name, value):
        return F.struct(F.lit(name).alias("field"), tokens(value).alias("toks"))

    names_toks = F.flatten(F.transform(
        F.coalesce(F.filter(F.col("names"), lambda v: v.isNotNull()), F.array().cast("array<string>")),
        lambda v: tokens(v),
    ))
    per_field = F.array(
        one("title", F.col("title")),
        F.struct(F.lit("names").alias("field"), names_toks.alias("toks")),
        one("birth_date", iso_date(F.col("birth_date"))),
        one("death_date", iso_date(F.col("death_date"))),
        one("birth_place", F.col("birth_place")),
        one("death_place", F.col("death_place")),
    )
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    out = persons.select("id", F.inline(per_field).alias("field", "toks"))
    return out.where(F.col("toks").isNotNull()).select(
        "id", "field",
        F.transform("toks", lambda t: F.when(~F.array_contains(stop, t), t)).alias("toks"),
    )


def analyze_text(persons: DataFrame) -> DataFrame:
    """(id, field, position, term): kept tokens with positions; stop words leave gaps."""
    toks = field_tokens(persons)
    return toks.select("id", "field", F.posexplode("toks").alias("position", "term")) \
        .where(F.col("term").isNotNull()).select("id", "field", F.col("position").cast("int"), "term")


def postings(persons: DataFrame) -> DataFrame:
    """(field, term, id, tf, positions, field_len), computed within each person row."""
    toks = field_tokens(persons)
    kept = F.filter(
        F.transform("toks", lambda t, i: F.struct(t.alias("t"), i.alias("p"))), lambda s: s["t"].isNotNull()
    )
    staged = toks.select("id", "field", kept.alias("kept")).where(F.size("kept") > 0)
    entries = F.transform(
        F.array_distinct(F.transform("kept", lambda s: s["t"])),
        lambda term: F.struct(
            term.alias("term"),
            F.transform(F.filter("kept", lambda s: s["t"] == term), lambda s: s["p"]).alias("positions"),
        ),
    )
    out = staged.select("id", "field", F.size("kept").alias("field_len"), F.inline(entries))
    return out.select(
        "field", "term", "id", F.size("positions").alias("tf"), "positions", F.col("field_len").cast("int"),
    )


def term_stats(posts: DataFrame) -> DataFrame:
    """(field, term, df): number of persons having the term in the field."""
    return posts.groupBy("field", "term").agg(F.count("*").alias("df"))


def field_sums(posts: DataFrame) -> DataFrame:
    """(field, doc_count, total_len) over the persons with a kept token in the field."""
    lens = posts.select("field", "id", "field_len").dropDuplicates(["field", "id"])
    return lens.groupBy("field").agg(F.count("*").alias("doc_count"), F.sum("field_len").alias("total_len"))


def field_stats(posts: DataFrame) -> DataFrame:
    """(field, doc_count, avg_len) over the persons with a kept token in the field."""
    return field_sums(posts).select("field", "doc_count", (F.col("total_len") / F.col("doc_count")).alias("avg_len"))


def field_stats_from_persons(persons: DataFrame) -> DataFrame:
    """Field statistics computed from the persons directly (no postings needed)."""
    toks = field_tokens(persons).select(
        "field", F.size(F.filter("toks", lambda t: t.isNotNull())).alias("n"),
    ).where(F.col("n") > 0)
    return toks.groupBy("field").agg(F.count("*").alias("doc_count"), F.avg("n").cast("double").alias("avg_len"))


def changed_ids(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids whose stored record differs between two persons tables (or is new)."""
    key = F.struct(*PERSON_COLUMNS, *ORDER_COLUMNS)
    a = old.select("id", key.alias("k_old"))
    b = new.select("id", key.alias("k_new"))
    return b.join(a, "id", "left").where(
        F.col("k_old").isNull() | ~F.col("k_old").eqNullSafe(F.col("k_new"))
    ).select("id")


__all__ = [
    "TEXT_FIELDS", "upsert_persons", "merge_persons", "field_values", "analyze_text", "postings",
    "term_stats", "field_sums", "field_stats", "changed_ids",
]
