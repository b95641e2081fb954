"""Column expressions that read person facts out of wiki markup.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the whole extraction stays inside the JVM and inside
whole-stage code generation where Spark allows it.  None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter forms, in calendar order.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTHS_3 = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Namespace prefixes whose text is dropped from a title, through the first colon.
TITLE_NAMESPACES = ["User:", "Wikipedia:", "Talk:", "Template:"]

# The four infobox keys whose raw values an extraction cuts out of a page.
FIELD_KEYS = ["birth_date", "death_date", "birth_place", "death_place"]

# Date layouts tried in this order on the picked numbers joined by spaces; the first
# that fits the whole string wins.  Month and day take one or two digits, the year
# up to nine.  Each entry names the capture groups in order.
DATE_LAYOUTS = [
    (r"^([0-9]{1,2}) ([0-9]{1,2}), ([0-9]{1,9})$", ("m", "d", "y")),
    (r"^([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{1,9})$", ("d", "m", "y")),
    (r"^([0-9]{1,9}) ([0-9]{1,2}) ([0-9]{1,2})$", ("y", "m", "d")),
    (r"^([0-9]{1,2}), ([0-9]{1,9})$", ("m", "y")),
    (r"^([0-9]{1,2}) ([0-9]{1,9})$", ("m", "y")),
    (r"^([0-9]{1,9})$", ("y",)),
]

# Up to three numbers (digit runs with trailing commas): the first; a second after at
# most one character that is neither letter nor digit; a third after any non-digits.
# The second and third groups hold whole comma-joined runs, of which the last number
# counts.  The last group is the text after the third run.
_PICKS = r"(?s)^[^0-9]*([0-9]+,*)([^\p{L}0-9]?)((?:[0-9]+,*)*)([^0-9]*)((?:[0-9]+,*)*)(.*)$"
_LAST_NUMBER = r"([0-9]+,*)$"
# An era marker right after a number, past at most one non-letter.
_ERA_AFTER = r"^\P{L}?(?i:BC|B\.C\.)"
_ERA_ANYWHERE = r"[0-9],*\P{L}?(?i:BC|B\.C\.)"
# "Nth century", with an optional era marker after it.
_CENTURY = r"(?i)([0-9]+,*)(?:st|nd|rd|th)\P{L}+century(\P{L}?(?:BC|B\.C\.))?"

# An alias line: only white space, pipes, letters and underscores, then "name" in any
# case, "=", and the value: a run of letters, spaces, apostrophes, hyphens and dots.
# Only lines holding a lower-case "name" count; lines end at "\n".
_ALIAS_LINE = (
    r"(?md)^(?=[^\n]*name)[ \t\x0B\f\r|\p{L}_]*(?i:name)[ \t\x0B\f\r]*=[ \t\x0B\f\r]*"
    r"([\p{L} '\-.’]*)"
)

# Characters a place value may start with; anything else ends it.
_PLACE_RUN = r"^([\p{L}\[\]|.,'\s]*)"
# Characters at most U+0020 (white space and controls), stripped from both ends.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def clean_title(title: Column) -> Column:
    """Drop a User:/Wikipedia:/Talk:/Template: prefix and replace unsafe characters."""
    has_ns = None
    for ns in TITLE_NAMESPACES:
        cond = title.contains(ns)
        has_ns = cond if has_ns is None else (has_ns | cond)
    stripped = F.when(has_ns, F.regexp_replace(title, r"^[^:]*:", "")).otherwise(title)
    return F.translate(stripped, '"/\\:*?<>|', "'--------")


def normalize_months(value: Column) -> Column:
    """Rewrite month names (else three-letter forms) as numbers, month by month."""
    months = F.array(*[
        F.struct(F.lit(full).alias("full"), F.lit(short).alias("short"), F.lit(str(i + 1)).alias("num"))
        for i, (full, short) in enumerate(zip(MONTHS, MONTHS_3))
    ])
    return F.aggregate(
        months,
        value,
        lambda acc, m: F.when(acc.contains(m["full"]), F.replace(acc, m["full"], m["num"]))
        .when(acc.contains(m["short"]), F.replace(acc, m["short"], m["num"]))
        .otherwise(acc),
    )


def date_text(value: Column) -> Column:
    """The text the date rules read: months as numbers, square brackets removed."""
    return F.regexp_replace(normalize_months(value), r"[\[\]]", "")


def _signed_date(year: Column, month: Column, day: Column, negative: Column) -> Column:
    """A DateType value, or NULL for an impossible date or a year beyond 9999."""
    text = F.format_string("%s%04d-%02d-%02d", F.when(negative, "-").otherwise(""), year, month, day)
    return F.when(year <= 9999, text.try_cast("date"))


def century_date(prepared: Column) -> Column:
    """1 January of (N-1)*100 for the first "Nth century" mention, negated for BC."""
    number = F.regexp_replace(F.regexp_extract(prepared, _CENTURY, 1), ",", "")
    number = F.regexp_replace(number, r"^0+(?=[0-9])", "")
    era = F.regexp_extract(prepared, _CENTURY, 2) != ""
    n = F.when(F.length(number).between(1, 5), number.cast("int"))
    year = (n - 1) * 100
    signed = F.when(era, -year).otherwise(year)
    return F.when(
        prepared.rlike(_CENTURY) & (F.abs(signed) <= 9999),
        _signed_date(F.abs(signed), F.lit(1), F.lit(1), signed < 0),
    )


def has_century(prepared: Column) -> Column:
    return prepared.rlike(_CENTURY)


def has_era_marker(prepared: Column) -> Column:
    """True when BC, B.C., BCE or B.C.E. follows a number, or the century mention, after at most one non-letter."""
    return prepared.rlike(_ERA_ANYWHERE) | (F.regexp_extract(prepared, _CENTURY, 2) != "")


def picked_numbers(prepared: Column) -> tuple[Column, Column]:
    """The picked numbers joined by spaces, and whether an era marker follows the last."""
    g1 = F.regexp_extract(prepared, _PICKS, 1)
    gap = F.regexp_extract(prepared, _PICKS, 2)
    run2 = F.regexp_extract(prepared, _PICKS, 3)
    between = F.regexp_extract(prepared, _PICKS, 4)
    run3 = F.regexp_extract(prepared, _PICKS, 5)
    rest = F.regexp_extract(prepared, _PICKS, 6)
    g2 = F.regexp_extract(run2, _LAST_NUMBER, 1)
    g3 = F.regexp_extract(run3, _LAST_NUMBER, 1)
    joined = F.concat_ws(" ", F.nullif(g1, F.lit("")), F.nullif(g2, F.lit("")), F.nullif(g3, F.lit("")))
    tail = F.when(run3 != "", rest).when(run2 != "", between).otherwise(F.concat(gap, between))
    return joined, tail.rlike(_ERA_AFTER)


def layout_date(joined: Column, negative: Column) -> Column:
    """Read the joined numbers with the first fitting layout; NULL when none fits."""
    result = None
    for pattern, names in DATE_LAYOUTS:
        parts = {name: F.regexp_extract(joined, pattern, i + 1).cast("bigint") for i, name in enumerate(names)}
        y = parts["y"]
        m = parts.get("m", F.lit(1))
        d = parts.get("d", F.lit(1))
        value = _signed_date(y, m, d, negative)
        cond = joined.rlike(pattern)
        result = F.when(cond, value) if result is None else result.when(cond, value)
    return result


def parse_date(raw: Column) -> Column:
    """Read a free-text or template date value as a date (layouts, centuries, BC)."""
    prepared = date_text(raw)
    joined, era = picked_numbers(prepared)
    return F.when(has_century(prepared), century_date(prepared)).otherwise(layout_date(joined, era))


def raw_field(text: Column, key: str) -> Column:
    """Everything after the first occurrence of ``key`` up to the end of its line."""
    return F.regexp_extract(text, key + "(.*)", 1)


def clean_place(raw: Column) -> Column:
    """Reduce a raw wiki-linked place value to plain text; NULL when nothing is left."""
    after = F.regexp_replace(raw, r"^[^=]*=", "")
    run = F.regexp_extract(after, _PLACE_RUN, 1)
    text = F.regexp_replace(F.replace(run, F.lit("|"), F.lit(" ")), r"[\[\]']", "")
    text = F.regexp_replace(text, _EDGE_CONTROLS, "")
    return F.nullif(text, F.lit(""))


def alias_names(text: Column, title: Column) -> Column:
    """The cleaned title, then every value of a key ending in "name", without repeats."""
    values = F.regexp_extract_all(text, F.lit(_ALIAS_LINE), 1)
    trimmed = F.transform(
        values,
        lambda v: F.when(v.rlike(r"\p{L}"), F.regexp_replace(v, r"^\P{L}+|\P{L}+$", ""))
        .otherwise(F.regexp_replace(v, r"\s+$", "")),
    )
    kept = F.filter(trimmed, lambda v: v != "")
    return F.array_distinct(F.concat(F.array(title), F.coalesce(kept, F.array().cast("array<string>"))))


def infobox_pattern(entries: list[str]) -> str | None:
    """One case-insensitive regex admitting infoboxes whose type starts with an entry.

    Entries are literal text; empty and repeated entries are ignored.  Returns None
    when no entry is left, in which case nothing is admitted.
    """
    seen: list[str] = []
    for e in entries:
        if e is None or e == "" or e in seen:
            continue
        seen.append(e)
    if not seen:
        return None
    quoted = "|".join(r"\Q" + e.replace(r"\E", r"\E\\E\Q") + r"\E" for e in seen)
    return r"(?i)\{\{\s*infobox\s*(?:" + quoted + ")"


def infobox_type(text: Column) -> Column:
    """Lower-cased type of the first infobox: up to '|', '}' or line end, right-trimmed."""
    raw = F.regexp_extract(text, r"(?i)\{\{\s*infobox\s*([^|}\n\r\u0085\u2028\u2029]*)", 1)
    return F.lower(F.regexp_replace(raw, r"\s+$", ""))


def has_infobox(text: Column) -> Column:
    return text.rlike(r"(?i)\{\{\s*infobox")


def with_parsed_date(df, raw: str, out: str):
    """Add ``out`` = parse_date(``raw``) in stages, so each regex runs once per row.

    Staging the prepared text and the picked numbers as their own columns keeps the
    optimizer from inlining one costly expression into every place that reads it.
    """
    p, j, e = f"_{out}_text", f"_{out}_picks", f"_{out}_era"
    df = df.withColumn(p, date_text(F.col(raw)))
    joined, era = picked_numbers(F.col(p))
    df = df.withColumn(j, joined).withColumn(e, era)
    df = df.withColumn(
        out,
        F.when(has_century(F.col(p)), century_date(F.col(p))).otherwise(layout_date(F.col(j), F.col(e))),
    )
    return df.drop(p, j, e)
