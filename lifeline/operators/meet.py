"""Could two people have met?  Verdicts for request pairs, and the same rules as joins.

Dates are compared as DateType values (BC years are negative).  E is the
earlier-born and L the later-born of two people: equal births could meet; else
they could meet when E's death is unknown ("open") or not before L's birth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeline.functions.analysis import place_tokens

PERSON_COLUMNS = ["id", "title", "birth_date", "death_date", "birth_place", "death_place"]
MEETS = ["could_meet", "could_meet_open"]
# Width of the time buckets in which chains of meetings are searched, in days (25 years).
BUCKET_DAYS = 9131


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """One row per pair_id; resubmissions are exact copies and count once."""
    return pairs.dropDuplicates(["pair_id"])


def date_verdict(a_birth: Column, a_death: Column, b_birth: Column, b_death: Column) -> Column:
    """unknown_dates, could_meet, could_meet_open or could_not_meet; symmetric."""
    e_death = F.when(a_birth < b_birth, a_death).otherwise(b_death)
    l_birth = F.greatest(a_birth, b_birth)
    return (
        F.when(a_birth.isNull() | b_birth.isNull(), F.lit("unknown_dates"))
        .when(a_birth == b_birth, F.lit("could_meet"))
        .when(e_death.isNull(), F.lit("could_meet_open"))
        .when(e_death < l_birth, F.lit("could_not_meet"))
        .otherwise(F.lit("could_meet"))
    )


def likelihood(verdict: Column, a_places: Column, b_places: Column) -> Column:
    """HIGH when the place lists share a part, LOW when not; NULL if not computed."""
    return F.when(
        verdict.isin(*MEETS) & a_places.isNotNull() & b_places.isNotNull(),
        F.when(F.arrays_overlap(a_places, b_places), F.lit("HIGH")).otherwise(F.lit("LOW")),
    )


def pair_people(pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each distinct request with both resolved people as a_ and b_ columns, and a status."""
    p = distinct_pairs(pairs).select("pair_id", "query_a", "query_b", "asked_at")
    a = resolved.select(F.col("query_id").alias("query_a"), *[F.col(c).alias("a_" + c) for c in PERSON_COLUMNS])
    b = resolved.select(F.col("query_id").alias("query_b"), *[F.col(c).alias("b_" + c) for c in PERSON_COLUMNS])
    out = p.join(a, "query_a", "left").join(b, "query_b", "left")
    status = F.when(F.col("a_id").isNull() | F.col("b_id").isNull(), F.lit("unknown_person")) \
        .when(F.col("a_title") == F.col("b_title"), F.lit("same_person"))
    return out.withColumn("status", status)


def verdicts(paired: DataFrame) -> DataFrame:
    """Add verdict and likelihood to the output of pair_people."""
    v = F.coalesce(F.col("status"), date_verdict(
        F.col("a_birth_date"), F.col("a_death_date"), F.col("b_birth_date"), F.col("b_death_date")))
    out = paired.withColumn("verdict", v)
    a_places = place_tokens(F.col("a_birth_place"), F.col("a_death_place"))
    b_places = place_tokens(F.col("b_birth_place"), F.col("b_death_place"))
    return out.withColumn("likelihood", likelihood(F.col("verdict"), a_places, b_places))


VERDICT_COLUMNS = ["pair_id"] + ["a_" + c for c in PERSON_COLUMNS] + ["b_" + c for c in PERSON_COLUMNS] + [
    "verdict", "likelihood"]


def could_meet(pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    """The flagship table: both profiles, the verdict and the likelihood per request."""
    return verdicts(pair_people(pairs, resolved)).select(*VERDICT_COLUMNS)


def verdict_summary(table: DataFrame) -> DataFrame:
    return table.groupBy("verdict", "likelihood").agg(F.count_distinct("pair_id").alias("pairs"))


def undecided_people(table: DataFrame) -> DataFrame:
    """People without a birth date in requests that are undecided for want of dates, and the number of these requests."""
    sides = F.array(*[F.struct(F.col(f"{s}_id").alias("id"), F.col(f"{s}_title").alias("title"), F.col(f"{s}_birth_date").alias("birth"))
                      for s in "ab"])
    named = table.where("verdict = 'unknown_dates'").select("pair_id", F.inline(F.array_distinct(sides)))
    return named.where("birth is null").groupBy("id", "title").agg(F.count("*").alias("requests"))


def pairs_by_place(pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per place part that both people of a likely meeting share: the requests and the people in them."""
    likely = verdicts(pair_people(pairs, resolved)).where(F.col("likelihood") == "HIGH")
    shared = F.array_intersect(place_tokens(F.col("a_birth_place"), F.col("a_death_place")),
                               place_tokens(F.col("b_birth_place"), F.col("b_death_place")))
    rows = likely.select("pair_id", F.array("a_id", "b_id").alias("ids"), F.explode(shared).alias("place")) \
        .select("pair_id", "place", F.explode("ids").alias("id"))
    return rows.groupBy("place").agg(F.count_distinct("pair_id").alias("pairs"), F.count_distinct("id").alias("people"))


def meeting_periods(pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    """From when to when both people of a request were alive, and the elder's completed years at the start."""
    met = verdicts(pair_people(pairs, resolved)).where(F.col("verdict").isin(*MEETS))
    first, last = F.greatest("a_birth_date", "b_birth_date"), F.least("a_death_date", "b_death_date")
    elder = F.least("a_birth_date", "b_birth_date")

    def day_of_year(d: Column) -> Column:
        return F.month(d) * 100 + F.dayofmonth(d)

    age = F.year(first) - F.year(elder) - (day_of_year(first) < day_of_year(elder)).cast("int")
    return met.select("pair_id", first.alias("first_day"), last.alias("last_day"), F.datediff(last, first).alias("days"),
                      age.alias("elder_age"))


# ---------------------------------------------------------------------------- pairs of people

def _dated(persons: DataFrame) -> DataFrame:
    return persons.where(F.col("birth_date").isNotNull()).select(
        "id", "title",
        F.unix_date("birth_date").alias("b"), F.unix_date("death_date").alias("d"),
        place_tokens(F.col("birth_place"), F.col("death_place")).alias("places"),
    )


def _birth_buckets(dated: DataFrame, buckets: int) -> tuple[int, Callable[[Column], Column]]:
    """The latest birth, and a day's time bucket; all buckets have about equally many births.

    The borders are quantiles of the births, measured anew for each table, so a crowded era gets short buckets.
    """
    n, latest = dated.agg(F.count("*"), F.max("b")).first()
    parts = max(1, min(buckets, n // 100))
    at = [i / parts for i in range(1, parts)]
    borders = sorted(set(dated.agg(F.percentile_approx("b", at, 10_000)).first()[0] or [])) if at else []
    cuts = F.array(*map(F.lit, borders)) if borders else F.array().cast("array<int>")
    return latest, lambda day: F.size(F.filter(cuts, lambda border: border <= day))


def _meetings(persons: DataFrame, buckets: int, by_place: bool) -> DataFrame:
    """Pairs who could have met (e_ born first, l_ later), joined on time bucket and, if asked, on a common place part."""
    p = _dated(persons)
    latest, bucket = _birth_buckets(p, buckets)
    end = F.greatest(F.least(F.coalesce(F.col("d"), F.lit(latest)), F.lit(latest)), F.col("b"))
    names = ["id", "title", "b", "d", "places"]
    e = p.select(*[F.col(c).alias("e_" + c) for c in names], F.explode(F.sequence(bucket(F.col("b")), bucket(end))).alias("bucket"))
    lt = p.select(*[F.col(c).alias("l_" + c) for c in names], bucket(F.col("b")).alias("bucket"))
    keys = ["bucket"]
    if by_place:
        keys.append("part")
        e = e.withColumn("part", F.explode(F.array_distinct("e_places")))
        lt = lt.withColumn("part", F.explode(F.array_distinct("l_places")))
    met = e.join(lt, keys).where(
        (((F.col("e_b") < F.col("l_b")) & (F.col("e_d").isNull() | (F.col("e_d") >= F.col("l_b"))))
         | ((F.col("e_b") == F.col("l_b")) & (F.col("e_id") < F.col("l_id"))))
        & (F.col("e_title") != F.col("l_title")))
    if by_place:  # of a pair's common parts, only the first keeps it
        met = met.where(F.col("part") == F.array_min(F.array_intersect("e_places", "l_places")))
    verdict = F.when((F.col("e_b") != F.col("l_b")) & F.col("e_d").isNull(), F.lit("could_meet_open")).otherwise(F.lit("could_meet"))
    first = F.col("e_id") < F.col("l_id")
    return met.select(
        F.least("e_id", "l_id").alias("id_a"), F.greatest("e_id", "l_id").alias("id_b"), verdict.alias("verdict"),
        F.when(first, F.col("e_places")).otherwise(F.col("l_places")).alias("places_a"),
        F.when(first, F.col("l_places")).otherwise(F.col("e_places")).alias("places_b"))


def contemporaries(persons: DataFrame, buckets: int = 200) -> DataFrame:
    """Every unordered pair (id_a < id_b) of persons who could have met.

    An interval join without a nested loop: the earlier-born person's span, from birth to the later of birth and
    death (open spans end at the latest birth), covers time buckets; the later-born person joins on the bucket of
    its birth, so each candidate pair meets once, and the exact date rule filters the rest.
    """
    pairs = _meetings(persons, buckets, by_place=False)
    return pairs.withColumn("likelihood", likelihood(F.col("verdict"), F.col("places_a"), F.col("places_b")))


def contemporaries_same_place(persons: DataFrame, buckets: int = 200) -> DataFrame:
    """Contemporaries with a place part in common, and all their common parts.

    Persons are joined on time bucket and place part, so pairs without a common part are never formed.
    """
    return _meetings(persons, buckets, by_place=True).select(
        "id_a", "id_b", "verdict", F.array_sort(F.array_intersect("places_a", "places_b")).alias("shared"))


# ---------------------------------------------------------------------------- counting without pairs

# Days are shifted by OFFSET to be non-negative; 2^LEVELS days cover years -9999..9999.
OFFSET = 4_000_000
LEVELS = 23


def prefix_counts(points: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
    """For each query row (qid, keys..., x): the number of points with equal keys and pos < x.

    Positions are split into power-of-two blocks at every level; a prefix [0, x) is the
    union of at most LEVELS blocks, one per set bit of x.  Both sides become equi-join
    keys (keys, level, block), so counting needs no sort over all points and no
    nested loop, and a hot key is pre-aggregated to one row per block.
    """
    lv = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    blocks = points.select(*keys, "pos", lv).select(
        *keys, "level", F.expr("shiftright(pos, level)").alias("block"))
    counts = blocks.groupBy(*keys, "level", "block").agg(F.count("*").alias("n"))
    q = queries.select("qid", *keys, "x", lv).where(
        F.expr("shiftright(x, level) & 1") == 1
    ).select("qid", *keys, "level", (F.expr("shiftright(x, level)") - 1).alias("block"))
    got = q.join(counts, [*keys, "level", "block"]).groupBy("qid").agg(F.sum("n").alias("n"))
    return queries.select("qid").join(got, "qid", "left").select(
        "qid", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def contemporary_counts(persons: DataFrame) -> DataFrame:
    """(id, contemporaries, open) per person with a birth date, from range counts.

    For a person P: those born before P and alive at P's birth, those born after P
    within P's life, and those born the same day; people with P's own title are
    counted the same way and subtracted.  No pair is ever materialised.
    """
    p = _dated(persons).select(
        "id", "title", (F.col("b") + OFFSET).alias("b"),
        F.when(F.col("d").isNotNull(), F.greatest("d", "b") + OFFSET).alias("e"),
    )
    # A title held by one dated person needs no correction (it would count only the
    # person itself), so only shared titles get a title scope.
    shared = p.groupBy("title").agg(F.count("*").alias("holders")).where("holders > 1").select(
        "title", F.lit(True).alias("shared"))
    p = p.join(shared, "title", "left")
    scopes = F.when(F.col("shared"), F.array(F.lit("*"), F.concat(F.lit("t:"), F.col("title")))) \
        .otherwise(F.array(F.lit("*")))
    ps = p.select("id", "b", "e", F.explode(scopes).alias("scope"))
    points = ps.select("scope", F.lit("b").alias("kind"), F.col("b").alias("pos")) \
        .unionByName(ps.where(F.col("e").isNotNull()).select("scope", F.lit("e").alias("kind"), F.col("e").alias("pos"))) \
        .unionByName(ps.where(F.col("e").isNull()).select("scope", F.lit("o").alias("kind"), F.col("b").alias("pos")))
    asks = [
        ("b_lt", "b", F.col("b")),
        ("b_le", "b", F.col("b") + 1),
        ("e_lt", "e", F.col("b")),
        ("o_lt", "o", F.col("b")),
        ("b_le_end", "b", F.col("e") + 1),
    ]
    queries = None
    for name, kind, x in asks:
        q = ps.where(x.isNotNull()).select(
            F.struct("id", "scope", F.lit(name).alias("name")).alias("qid"), "scope", F.lit(kind).alias("kind"),
            x.alias("x"))
        queries = q if queries is None else queries.unionByName(q)
    counted = prefix_counts(points, queries, ["scope", "kind"])
    wide = counted.select("qid.id", "qid.scope", "qid.name", "n").groupBy("id", "scope").pivot(
        "name", [a[0] for a in asks]).agg(F.first("n"))
    totals = ps.groupBy("scope").agg(F.count("*").alias("total"))
    wide = wide.join(totals, "scope").join(p.select("id", "e"), "id")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    b_le_end = F.when(F.col("e").isNull(), F.col("total")).otherwise(z("b_le_end"))
    met = b_le_end - z("e_lt") - 1
    opened = z("o_lt") + F.when(F.col("e").isNull(), F.col("total") - z("b_le")).otherwise(0)
    per_scope = wide.select("id", "scope", met.alias("met"), opened.alias("opened"))
    return per_scope.groupBy("id").agg(
        F.sum(F.when(F.col("scope") == "*", F.col("met")).otherwise(-F.col("met"))).cast("bigint").alias("contemporaries"),
        F.sum(F.when(F.col("scope") == "*", F.col("opened")).otherwise(-F.col("opened"))).cast("bigint").alias("open"),
    )


# ---------------------------------------------------------------------------- reports

def alive_per_decade(persons: DataFrame, first: int = -800, last: int = 2020) -> DataFrame:
    """People alive on 1 January of each decade year (open deaths count as alive)."""
    p = persons.where(F.col("birth_date").isNotNull()).select("birth_date", "death_date")
    lo = F.greatest(F.lit(first), F.floor(F.year("birth_date") / 10) * 10)
    hi = F.least(F.lit(last), F.when(F.col("death_date").isNull(), F.lit(last))
                 .otherwise(F.floor(F.year("death_date") / 10) * 10 + 10))
    cand = p.where(lo <= hi).select("birth_date", "death_date",
                                    F.explode(F.sequence(lo.cast("int"), hi.cast("int"), F.lit(10))).alias("decade"))
    day = F.format_string("%s%04d-01-01", F.when(F.col("decade") < 0, "-").otherwise(""),
                          F.abs("decade")).try_cast("date")
    alive = cand.where((F.col("birth_date") <= day) & (F.col("death_date").isNull() | (F.col("death_date") >= day)))
    return alive.groupBy("decade").agg(
        F.count("*").alias("alive"), F.count_if(F.col("death_date").isNull()).alias("open"))


def births_by_century(persons: DataFrame) -> DataFrame:
    y = F.year("birth_date")
    century = F.when(y >= 1, F.floor((y - 1) / 100) + 1).when(y <= -1, -(F.floor((-y - 1) / 100) + 1)).otherwise(0)
    return persons.where(F.col("birth_date").isNotNull()).groupBy(century.cast("int").alias("century")).agg(
        F.count("*").alias("persons"), F.count_if(F.col("death_date").isNotNull()).alias("with_death"))


def place_parts_trimmed(place: Column) -> Column:
    parts = F.transform(F.split(place, ",", -1), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda s: s != "")


def place_gazetteer(persons: DataFrame) -> DataFrame:
    """Every stripped place part, with births, deaths and persons naming it."""
    rows = persons.select(
        "id", F.explode(F.concat(
            F.transform(F.coalesce(place_parts_trimmed(F.col("birth_place")), F.array().cast("array<string>")),
                        lambda s: F.struct(s.alias("part"), F.lit(True).alias("birth"))),
            F.transform(F.coalesce(place_parts_trimmed(F.col("death_place")), F.array().cast("array<string>")),
                        lambda s: F.struct(s.alias("part"), F.lit(False).alias("birth"))),
        )).alias("p")).select("id", "p.part", "p.birth")
    per = rows.groupBy("part", "id").agg(F.max(F.col("birth").cast("int")).alias("b"),
                                         F.max((~F.col("birth")).cast("int")).alias("d"))
    return per.groupBy("part").agg(F.sum("b").cast("bigint").alias("births"),
                                   F.sum("d").cast("bigint").alias("deaths"), F.count("*").alias("persons"))


def name_ambiguity(persons: DataFrame) -> DataFrame:
    names = persons.select("id", F.explode(F.array_distinct("names")).alias("name")).where(F.col("name").isNotNull())
    g = names.groupBy("name").agg(F.count_distinct("id").alias("persons"), F.array_sort(F.collect_set("id")).alias("ids"))
    return g.where(F.col("persons") >= 2)


def title_collisions(persons: DataFrame) -> DataFrame:
    g = persons.groupBy("title").agg(F.count_distinct("id").alias("persons"), F.array_sort(F.collect_set("id")).alias("ids"))
    return g.where(F.col("persons") >= 2)


def most_requested_people(pairs: DataFrame, resolved: DataFrame, persons: DataFrame) -> DataFrame:
    p = distinct_pairs(pairs)
    r = resolved.select("query_id", "id")
    named = p.join(r.withColumnRenamed("query_id", "query_a"), "query_a").select("pair_id", "id").unionByName(
        p.join(r.withColumnRenamed("query_id", "query_b"), "query_b").select("pair_id", "id")).distinct()
    counts = named.groupBy("id").agg(F.count("*").alias("requests"))
    return counts.join(persons.select("id", "title"), "id").select("id", "title", "requests")


def prefix_max(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query (qid, x): the greatest ``value`` among points with pos < x.

    The same power-of-two blocks as ``prefix_counts``, aggregated with max: each point
    feeds one block per level, each prefix reads at most LEVELS blocks.
    """
    lv = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    blocks = points.select("pos", "value", lv).select(
        "level", F.expr("shiftright(pos, level)").alias("block"), "value")
    best = blocks.groupBy("level", "block").agg(F.max("value").alias("value"))
    q = queries.select("qid", "x", lv).where(F.expr("shiftright(x, level) & 1") == 1) \
        .select("qid", "level", (F.expr("shiftright(x, level)") - 1).alias("block"))
    return q.join(best, ["level", "block"]).groupBy("qid").agg(F.max("value").alias("value"))


# An unknown death reaches past every birth.
OPEN_END = (1 << LEVELS) - 1


def life_spans(persons: DataFrame) -> DataFrame:
    """(id, title, b, e): shifted birth day and the last day a partner may be born.

    Two persons could have met exactly when their spans [b, e] intersect.
    """
    return persons.where(F.col("birth_date").isNotNull()).select(
        "id", "title", (F.unix_date("birth_date") + OFFSET).alias("b"),
        F.when(F.col("death_date").isNull(), F.lit(OPEN_END))
        .otherwise(F.greatest(F.unix_date("death_date") + OFFSET, F.unix_date("birth_date") + OFFSET)).alias("e"),
    )
