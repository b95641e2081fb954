"""Text analysis shared by documents and queries: word tokens, lower-cased, stop words dropped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: letters, marks, digits and underscores, possibly joined by an apostrophe,
# a right single quote or a dot.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*"

# English stop words dropped from documents and queries (their positions stay as gaps).
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these",
    "they", "this", "to", "was", "will", "with",
]

# The searchable text fields, in index order; "names" is multi-valued.
TEXT_FIELDS = ["title", "names", "birth_date", "death_date", "birth_place", "death_place"]


def tokens(value: Column) -> Column:
    """All tokens of a string, lower-cased, stop words included (array<string>)."""
    return F.transform(F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def is_stop_word(term: Column) -> Column:
    return term.isin(STOP_WORDS)


def kept_terms(value: Column) -> Column:
    """Tokens of a query value with stop words dropped (array<string>)."""
    return F.filter(tokens(value), lambda t: ~is_stop_word(t))


def iso_date(d: Column) -> Column:
    """'yyyy-MM-dd', the year zero-padded to four digits, '-' first when negative."""
    return F.date_format(d, "yyyy-MM-dd")


def place_parts(place: Column) -> Column:
    """Comma-separated parts of a place, untrimmed, trailing empty parts dropped."""
    trimmed = F.regexp_replace(place, ",+$", "")
    return F.when(place.isNull(), F.lit(None)).when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, ",", -1))


def place_tokens(birth_place: Column, death_place: Column) -> Column:
    """Both places' parts in one list; NULL only when both places are NULL."""
    empty = F.array().cast("array<string>")
    return F.when(
        birth_place.isNull() & death_place.isNull(), F.lit(None).cast("array<string>")
    ).otherwise(F.concat(F.coalesce(place_parts(birth_place), empty), F.coalesce(place_parts(death_place), empty)))
