"""Extraction: from page revisions to person records.

All per-row work (infobox filter, field cuts, title, alias, date and place rules)
is narrow and runs before any shuffle, so the only data that crosses the network
is the small extracted record, never the page text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeline.functions import wiki
from lifeline.functions.analysis import iso_date

PERSON_COLUMNS = ["id", "title", "names", "birth_date", "death_date", "birth_place", "death_place"]


def admits(text: Column, entries: list[str]) -> Column:
    """True when the text has an infobox whose type starts with an allow-list entry."""
    pattern = wiki.infobox_pattern(entries)
    if pattern is None:
        return F.lit(False)
    return F.coalesce(text.rlike(pattern), F.lit(False))


def distinct_revisions(flat: DataFrame) -> DataFrame:
    """One row per rev_id; exact copies of a revision count once."""
    return flat.dropDuplicates(["rev_id"])


def admitted(flat: DataFrame, entries: list[str]) -> DataFrame:
    """Revisions whose text admits an allow-listed infobox, exact copies included."""
    return flat.select("page_id", "rev_id", "title", "text").where(admits(F.col("text"), entries))


def filter_infobox(flat: DataFrame, entries: list[str]) -> DataFrame:
    """Revisions (one per rev_id) whose text admits an allow-listed infobox."""
    return distinct_revisions(admitted(flat, entries))


def with_raw_fields(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the raw birth/death date and place values cut from the text."""
    for key in wiki.FIELD_KEYS:
        df = df.withColumn(f"{key}_raw", wiki.raw_field(F.col(text), key))
    return df


def extract_fields(flat: DataFrame, entries: list[str]) -> DataFrame:
    """The raw values of each admitted revision; copies are dropped after the cut, so no page text is shuffled."""
    return distinct_revisions(with_raw_fields(admitted(flat, entries)).select(
        "page_id", "rev_id", *[f"{k}_raw" for k in wiki.FIELD_KEYS],
    ))


def with_person_fields(df: DataFrame, text: str = "text", title: str = "title") -> DataFrame:
    """Add the person columns computed from a revision's title and text.

    Adds ``clean_title``, ``names``, the four raw values and the parsed
    ``birth_date``, ``death_date``, ``birth_place`` and ``death_place``.
    """
    df = df.withColumn("clean_title", wiki.clean_title(F.col(title)))
    df = with_raw_fields(df, text)
    df = df.withColumn("names", wiki.alias_names(F.col(text), F.col("clean_title")))
    df = wiki.with_parsed_date(df, "birth_date_raw", "birth_date")
    df = wiki.with_parsed_date(df, "death_date_raw", "death_date")
    df = df.withColumn("birth_place", wiki.clean_place(F.col("birth_place_raw")))
    df = df.withColumn("death_place", wiki.clean_place(F.col("death_place_raw")))
    return df


def build_persons(flat: DataFrame, entries: list[str]) -> DataFrame:
    """One person record per distinct admitted revision (not only the latest)."""
    admitted = flat.select("page_id", "rev_id", "title", "text").where(admits(F.col("text"), entries))
    rows = with_person_fields(admitted).select(
        F.col("page_id").alias("id"), F.col("clean_title").alias("title"), "names",
        "birth_date", "death_date", "birth_place", "death_place", "rev_id",
    )
    return rows.dropDuplicates(["rev_id"])


def latest_page_revisions(flat: DataFrame) -> DataFrame:
    """Each page's current revision: greatest timestamp, ties by greatest rev_id.

    Every map task reduces a page to its latest revision before the shuffle.  Revisions are
    counted apart, from their ids alone, as a distinct count would shuffle every text.
    """
    rec = F.struct("rev_id", "rev_timestamp", "title", "ns", "redirect_title", "text")
    order = F.struct("rev_timestamp", "rev_id")
    revisions = flat.groupBy("page_id").agg(F.count_distinct("rev_id").alias("revisions"))
    agg = flat.groupBy("page_id").agg(F.max_by(rec, order).alias("r")) \
        .withColumnRenamed("page_id", "_page").join(revisions, F.col("_page").eqNullSafe(F.col("page_id")))
    return agg.select(
        "page_id", "r.rev_id", "r.rev_timestamp", "r.title", "r.ns", "r.redirect_title", "r.text", "revisions",
    )


def candidate_records(flat: DataFrame, entries: list[str]) -> DataFrame:
    """Per revision: its order key, whether it is admitted and, if so, its record.

    Extraction runs only on admitted revisions; others keep NULL fields and still
    take part in choosing a page's latest revision.
    """
    df = flat.select("page_id", "rev_id", "rev_timestamp", "title", "text")
    df = df.withColumn("admitted", admits(F.col("text"), entries))
    df = df.withColumn("text", F.when(F.col("admitted"), F.col("text")))
    df = with_person_fields(df)
    return df.select(
        "page_id", "rev_id", "rev_timestamp", "admitted",
        F.struct(
            F.col("page_id").alias("id"), F.col("clean_title").alias("title"), "names",
            "birth_date", "death_date", "birth_place", "death_place",
        ).alias("person"),
    )


def latest_records(candidates: DataFrame) -> DataFrame:
    """Reduce candidate rows to each page's latest revision (order key kept)."""
    agg = candidates.groupBy("page_id").agg(
        F.max_by(F.struct("rev_timestamp", "rev_id", "admitted", "person"), F.struct("rev_timestamp", "rev_id"))
        .alias("r"),
    )
    return agg.select("page_id", "r.rev_timestamp", "r.rev_id", "r.admitted", "r.person")


def persons_from_latest(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("admitted")).select("person.*")


def extract_persons(flat: DataFrame, entries: list[str]) -> DataFrame:
    """One person per page whose latest revision passes the infobox filter."""
    return persons_from_latest(latest_records(candidate_records(flat, entries)))


def raw_value_rows(flat: DataFrame, entries: list[str], keys: list[str]) -> DataFrame:
    """Distinct raw values of the given keys over admitted revisions (column ``raw``)."""
    fields = with_raw_fields(admitted(flat, entries))
    parts = [fields.select(F.col(f"{k}_raw").alias("raw")) for k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _latest_small(flat: DataFrame, value) -> DataFrame:
    """Per page, ``value`` (a small struct computed per revision) of its latest revision.

    The value is computed before the shuffle, so page text never crosses the network.
    """
    rows = flat.select("page_id", F.struct("rev_timestamp", "rev_id").alias("o"), value.alias("v"))
    return rows.groupBy("page_id").agg(F.max_by("v", "o").alias("v")).select("page_id", "v.*")


def infobox_type_census(flat: DataFrame, entries: list[str]) -> DataFrame:
    """Current pages per infobox type, and how many of them the allow-list admits."""
    text = F.col("text")
    value = F.struct(
        F.coalesce(wiki.has_infobox(text), F.lit(False)).alias("boxed"),
        wiki.infobox_type(text).alias("type"),
        admits(text, entries).alias("ok"),
    )
    pages = _latest_small(flat, value).where("boxed")
    return pages.groupBy("type").agg(
        F.count("*").alias("pages"), F.count_if(F.col("ok")).alias("admitted_pages"),
    )


def extraction_gaps(persons: DataFrame) -> DataFrame:
    """Per person field: number of persons and how many lack a value."""
    agg = persons.agg(
        F.count("*").alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ["birth_date", "death_date", "birth_place", "death_place"]],
        F.count_if(F.col("names").isNull() | (F.size("names") <= 1)).alias("names"),
    )
    fields = ["birth_date", "death_date", "birth_place", "death_place", "names"]
    stacked = ", ".join(f"'{f}', `{f}`" for f in fields)
    return agg.selectExpr(f"stack({len(fields)}, {stacked}) as (field, missing)", "n as persons") \
        .select("field", F.col("persons").cast("bigint"), F.col("missing").cast("bigint"))


def date_parse_failures(flat: DataFrame, entries: list[str]) -> DataFrame:
    """Non-empty raw date values of current admitted pages that give no date."""
    text = F.col("text")
    value = F.struct(
        admits(text, entries).alias("ok"),
        wiki.raw_field(text, "birth_date").alias("birth_date_raw"),
        wiki.raw_field(text, "death_date").alias("death_date_raw"),
    )
    admitted = _latest_small(flat, value).where("ok")
    rows = admitted.select(
        "page_id",
        F.explode(F.array(
            F.struct(F.lit("birth_date").alias("field"), F.col("birth_date_raw").alias("raw")),
            F.struct(F.lit("death_date").alias("field"), F.col("death_date_raw").alias("raw")),
        )).alias("f"),
    ).select("page_id", "f.field", "f.raw")
    rows = wiki.with_parsed_date(rows, "raw", "date")
    rows = rows.withColumn("value", F.regexp_replace(F.regexp_replace("raw", r"^[^=]*=", ""), r"^\s+|\s+$", ""))
    failed = rows.where((F.col("value") != "") & F.col("date").isNull())
    return failed.groupBy("field", "value").agg(F.count_distinct("page_id").alias("pages"))


def birth_dates_of(flat: DataFrame, entries: list[str], ids: DataFrame) -> DataFrame:
    """(id, page_value, page_date): the birth date that the current page of each of the ids gives, as written and as read.

    Pages without an allow-listed infobox have no row; a page that names no birth date has an empty value.
    The texts of all other pages are left unread.
    """
    wanted = flat.join(ids.select(F.col("id").alias("page_id")), "page_id", "left_semi")
    text = F.col("text")
    current = _latest_small(wanted, F.struct(admits(text, entries).alias("ok"), wiki.raw_field(text, "birth_date").alias("page_value")))
    return wiki.with_parsed_date(current.where("ok"), "page_value", "page_date") \
        .select(F.col("page_id").alias("id"), "page_value", "page_date")


def redirect_names(flat: DataFrame, entries: list[str]) -> DataFrame:
    """Extracted persons with the titles of redirect pages that lead to them as further names.

    A redirect names its target by the stored title of the target's latest revision; several
    persons may share it.  Redirects to redirects are not followed.
    """
    current = _latest_small(flat, F.struct("title", "redirect_title"))
    leading = current.where(F.col("redirect_title").isNotNull()).groupBy("redirect_title").agg(
        F.array_sort(F.collect_set(wiki.clean_title(F.col("title")))).alias("others"))
    stored_titles = current.select(F.col("page_id").alias("id"), F.col("title").alias("redirect_title"))
    persons = extract_persons(flat, entries).select("id", "title", "names")
    others = F.array_except(F.coalesce("others", F.array().cast("array<string>")), "names")
    return persons.join(stored_titles, "id").join(leading, "redirect_title", "left").withColumn("others", others).select(
        "id", "title", F.concat("names", "others").alias("names"), F.size("others").alias("added"))


def fact_history(flat: DataFrame, entries: list[str]) -> DataFrame:
    """Runs of successive admitted revisions of a page that give a fact the same value.

    Revisions are compared and numbered within periods of thirty days, and each period learns
    from the ones before it where it starts.  So a page with a large part of all revisions is
    spread over many tasks; only its changes are ordered together.
    """
    read = flat.select("page_id", "rev_id", "rev_timestamp", "title", "text").where(admits(F.col("text"), entries))
    facts = {"birth_date": iso_date(F.col("birth_date")), "death_date": iso_date(F.col("death_date")),
             "birth_place": F.col("birth_place"), "death_place": F.col("death_place")}
    rows = with_person_fields(read).select(
        F.col("page_id").alias("id"), "rev_id", "rev_timestamp",
        F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value")) for k, v in facts.items()]).alias("facts"),
    ).dropDuplicates(["rev_id"]).select("id", "rev_id", "rev_timestamp", F.inline("facts"))
    rows = rows.withColumn("period", F.coalesce(F.floor(F.unix_date(F.col("rev_timestamp").cast("date")) / 30), F.lit(-1 << 40)))

    order, value = F.struct("rev_timestamp", "rev_id"), F.struct("value")
    periods = Window.partitionBy("id", "field").orderBy("period")
    earlier = rows.groupBy("id", "field", "period").agg(F.count("*").alias("n"), F.max_by(value, order).alias("last")).select(
        "id", "field", "period", F.lag("last").over(periods).alias("last_before"),
        (F.sum("n").over(periods) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("id", "field")).alias("total"))
    in_period = Window.partitionBy("id", "field", "period").orderBy("rev_timestamp", "rev_id")
    numbered = rows.withColumn("number", F.row_number().over(in_period)).withColumn("previous", F.lag(value).over(in_period)) \
        .join(earlier, ["id", "field", "period"]).withColumn("number", F.col("number") + F.col("before")) \
        .withColumn("previous", F.coalesce("previous", "last_before"))
    starts = numbered.where(F.col("previous").isNull() | ~F.col("previous.value").eqNullSafe(F.col("value")))
    runs = Window.partitionBy("id", "field").orderBy("number")
    return starts.select(
        "id", "field", F.col("rev_id").alias("from_rev"), "value", F.col("rev_timestamp").alias("valid_from"),
        F.lead("rev_timestamp").over(runs).alias("valid_to"),
        (F.coalesce(F.lead("number").over(runs), F.col("total") + 1) - F.col("number")).alias("revisions"))
