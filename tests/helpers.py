"""Builders of small persons tables and indexes for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lifeline.operators import index as I
from lifeline.sources.index_store import Index

PERSON_SCHEMA = ("id bigint, title string, names array<string>, birth_date string, death_date string, "
                 "birth_place string, death_place string")


def persons_df(spark, rows):
    """rows: (id, title, names, birth, death, birth_place, death_place); dates as 'yyyy-MM-dd' text."""
    df = spark.createDataFrame(rows, PERSON_SCHEMA)
    return df.withColumn("birth_date", F.col("birth_date").try_cast("date")) \
        .withColumn("death_date", F.col("death_date").try_cast("date"))


def memory_index(spark, persons):
    posts = I.postings(persons).cache()
    return Index(path="memory", persons=persons, postings=posts, term_stats=I.term_stats(posts),
                 field_stats=I.field_stats(posts))


CLAUSE_SCHEMA = ("query_id bigint, clause_id int, parent_id int, occur string, kind string, field string, "
                 "value string, upper string, include_lower boolean, include_upper boolean, distance int, "
                 "boost double")


def clause(q, c, kind, value=None, field="title", occur="must", parent=None, upper=None, inc_lo=None,
           inc_hi=None, distance=None, boost=1.0):
    return (q, c, parent, occur, kind, field, value, upper, inc_lo, inc_hi, distance, boost)


def day(s):
    return dt.date.fromisoformat(s)
