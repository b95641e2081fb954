"""Batch search over the stored index with BM25 ranking.

A batch of queries arrives as rows of a ``clauses`` table (one row per clause,
groups linked by ``parent_id``).  Each leaf clause kind becomes a join between the
clause rows and the term dictionary, producing the indexed terms that the clause
accepts, with their weights; only phrases and ids are looked up per person there.
Terms are numbered in order, so ranges and prefixes are two numbers, however many terms they accept.
Clauses that ask the same are looked up once for the whole batch.  Persons join in
where they meet the queries: each task holds the postings of some persons and answers
some of the queries on them, and only its answers leave it.  So what is written grows
with the index and the queries, not with the persons that every clause matches.

Joins are plain equi-joins (on field and term, or on a derived key such as a
prefix or a deletion variant); Spark picks broadcast or sort-merge per join from
runtime sizes, and adaptive execution splits skewed keys such as very common terms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeline.functions.analysis import STOP_WORDS, tokens
from lifeline.session import stored

K1 = 1.2
B = 0.75
MAX_FUZZY_TERMS = 50
DEFAULT_FUZZY_EDITS = 2
TEXT_KINDS = ["term", "phrase", "prefix", "wildcard", "regex", "fuzzy", "range"]
MATCH_COLUMNS = ["query_id", "clause_id", "id", "score"]
#: Terms that a clause accepts, from one number to another; without a weight, any such term gives the clause's boost.
TERM_COLUMNS = ["query_id", "first", "last", "weight"]
#: What a clause asks; clauses that agree in these have the same matches, up to their boost.
ASKED = ["kind", "field", "value", "upper", "include_lower", "include_upper", "distance"]
#: Persons, and their postings, that one task holds at most.
SLICE_PERSONS, SLICE_POSTINGS = 200_000, 4_000_000


# ---------------------------------------------------------------------------- clauses

def prepare_clauses(clauses: DataFrame) -> DataFrame:
    """One row per (query_id, clause_id), with the searched field resolved.

    A clause without a field searches ``names``; id clauses search the id key.
    """
    c = clauses.dropDuplicates(["query_id", "clause_id"])
    return c.withColumn(
        "field", F.when(F.col("kind") == "id", F.lit("id")).otherwise(F.coalesce(F.col("field"), F.lit("names")))
    ).withColumn("boost", F.coalesce(F.col("boost"), F.lit(1.0)))


def _stop_array():
    return F.array(*[F.lit(w) for w in STOP_WORDS])


def _term_count(value):
    """Number of terms a value analyses to (stop words dropped)."""
    stop = _stop_array()
    return F.size(F.filter(tokens(value), lambda t: ~F.array_contains(stop, t)))


def clause_terms(c: DataFrame) -> DataFrame:
    """Analysed query terms with their offsets in the value (stop words leave gaps).

    ``n`` is the clause's number of terms, computed in the row, so no aggregation is
    needed to tell one-term phrases or empty clauses apart.
    """
    stop = _stop_array()
    t = c.select("query_id", "clause_id", "kind", "field", "boost", "distance",
                 _term_count(F.col("value")).alias("n"),
                 F.posexplode(tokens(F.col("value"))).alias("offset", "term"))
    return t.where(~F.array_contains(stop, F.col("term")))


def _bm25_tf(tf, field_len, avg_len):
    return tf * (K1 + 1) / (tf + K1 * ((1 - B) + B * field_len / avg_len))


def _idf(df, n):
    return F.log(1 + (n - df + 0.5) / (df + 0.5))


# ---------------------------------------------------------------------------- leaf kinds

def term_weights(terms: DataFrame, tstats: DataFrame, fstats: DataFrame) -> DataFrame:
    """Term clauses (and one-term phrases): each analysed term is an alternative."""
    t = terms.where((F.col("kind") == "term") | ((F.col("kind") == "phrase") & (F.col("n") == 1)))
    t = t.join(tstats, ["field", "term"]).join(F.broadcast(fstats), "field")
    return t.withColumn("weight", F.col("boost") * _idf(F.col("df"), F.col("doc_count")))


def id_matches(c: DataFrame, terms: DataFrame, persons: DataFrame, n_persons: int) -> DataFrame:
    """Id clauses: an analysed term equal to a person's id written in decimal."""
    t = terms.where(F.col("kind") == "id").withColumn("key", F.col("term").try_cast("bigint")) \
        .where(F.col("key").isNotNull() & (F.col("key").cast("string") == F.col("term")))
    idf = math.log(1 + (n_persons - 0.5) / 1.5)
    m = t.join(persons.select(F.col("id").alias("key")), "key").select(
        "query_id", "clause_id", F.col("key").alias("id"), (F.col("boost") * F.lit(idf)).alias("score"))
    return m.groupBy("query_id", "clause_id", "id").agg(F.sum("score").alias("score"))


def _phrase_spread_weight(slop):
    """f = sum over first-term positions of 1/(1+spread) for spreads within the slop."""
    big = F.lit(1 << 30)

    def spread_for(d1):
        rest = F.slice(F.col("D"), 2, F.size(F.col("D")) - 1)
        candidates = F.filter(F.flatten(F.col("D")), lambda lo: (lo <= d1) & (lo >= d1 - slop))
        spreads = F.transform(
            candidates,
            lambda lo: F.greatest(
                d1, F.coalesce(F.array_max(F.transform(
                    rest, lambda di: F.coalesce(F.array_min(F.filter(di, lambda d: d >= lo)), big))), d1)
            ) - lo,
        )
        return F.array_min(spreads)

    spreads = F.transform(F.element_at(F.col("D"), 1), lambda d1: spread_for(d1))
    return F.aggregate(
        spreads, F.lit(0.0),
        lambda acc, s: acc + F.when(s <= slop, 1.0 / (1.0 + s)).otherwise(0.0),
    )


def phrase_matches(c: DataFrame, terms: DataFrame, postings: DataFrame, tstats: DataFrame,
                   fstats: DataFrame) -> DataFrame:
    """Phrases of two or more terms: positions in sequence, or within the slop."""
    p = terms.where((F.col("kind") == "phrase") & (F.col("n") >= 2)) \
        .withColumn("slop", F.coalesce(F.col("distance"), F.lit(0))).withColumnRenamed("offset", "i")
    p = p.withColumn("offset", F.col("i"))
    p = stored(p.join(tstats, ["field", "term"]).join(F.broadcast(fstats), "field"), "phrase-terms")
    idf_sum = p.groupBy("query_id", "clause_id").agg(
        F.sum(_idf(F.col("df"), F.col("doc_count"))).alias("idf_sum"), F.count("*").alias("present"))
    # Only persons having the phrase's rarest term can match, so common terms are looked up for those alone.
    rarest = p.groupBy("query_id", "clause_id").agg(F.min_by(F.struct("field", "term"), F.struct("df", "i")).alias("r"))
    able = rarest.select("query_id", "clause_id", "r.*").join(postings.select("field", "term", "id"), ["field", "term"])
    m = p.join(able.select("query_id", "clause_id", "id"), ["query_id", "clause_id"]).join(
        postings.select("field", "term", "id", "positions", "field_len"), ["field", "term", "id"])
    per = m.groupBy("query_id", "clause_id", "id").agg(
        F.sort_array(F.collect_list(F.struct(
            "i", F.transform("positions", lambda x: x - F.col("offset")).alias("d")))).alias("lists"),
        F.first("n").alias("n"), F.first("slop").alias("slop"), F.first("boost").alias("boost"),
        F.first("field_len").alias("field_len"), F.first("avg_len").alias("avg_len"),
    ).where(F.size("lists") == F.col("n"))
    per = per.withColumn("D", F.transform("lists", lambda s: s["d"]))
    per = per.withColumn("f", _phrase_spread_weight(F.col("slop"))).where(F.col("f") > 0)
    per = per.join(idf_sum, ["query_id", "clause_id"])
    score = F.col("boost") * F.col("idf_sum") * _bm25_tf(F.col("f"), F.col("field_len"), F.col("avg_len"))
    return per.select("query_id", "clause_id", "id", score.alias("score"))


def _dictionary(tstats: DataFrame, fields: DataFrame) -> DataFrame:
    return tstats.join(fields, "field", "left_semi")


def _prefix_keys(dictionary: DataFrame, lengths: DataFrame) -> DataFrame:
    """(field, m, key, term, number): each term's prefix of every length a clause uses."""
    d = dictionary.join(lengths, "field").where(F.length("term") >= F.col("m"))
    return d.select("field", "m", F.expr("substring(term, 1, m)").alias("key"), "term", "number")


def prefix_terms(c: DataFrame, tstats: DataFrame) -> DataFrame:
    """Prefix clauses: a term starting with the lower-cased value; constant score."""
    p = c.where((F.col("kind") == "prefix") & F.col("value").isNotNull()).select(
        "query_id", "clause_id", "field", "boost", F.lower("value").alias("key")).withColumn("m", F.length("key"))
    lengths = p.select("field", "m").distinct()
    keys = _prefix_keys(_dictionary(tstats, p.select("field").distinct()), lengths)
    return p.join(keys, ["field", "m", "key"])


def _wildcard_regex(value):
    """Java regex for a wildcard pattern: '*' any run, '?' one character, others literal."""
    quoted = F.concat(F.lit(r"\Q"), value, F.lit(r"\E"))
    quoted = F.replace(quoted, F.lit("*"), F.lit(r"\E.*\Q"))
    quoted = F.replace(quoted, F.lit("?"), F.lit(r"\E.\Q"))
    return F.concat(F.lit("(?s)^"), quoted, F.lit("$"))


def wildcard_terms(c: DataFrame, tstats: DataFrame) -> DataFrame:
    """Wildcard clauses matched against whole terms; the literal prefix narrows the join."""
    w = c.where((F.col("kind") == "wildcard") & F.col("value").isNotNull()).select(
        "query_id", "clause_id", "field", "boost", F.lower("value").alias("pattern"))
    w = w.where(~F.col("pattern").contains("\\"))
    w = w.withColumn("key", F.regexp_extract("pattern", r"^([^*?]*)", 1)).withColumn("m", F.length("key")) \
        .withColumn("regex", _wildcard_regex(F.col("pattern")))
    lengths = w.select("field", "m").distinct()
    keys = _prefix_keys(_dictionary(tstats, w.select("field").distinct()), lengths)
    return w.join(keys, ["field", "m", "key"]).where(F.expr("term rlike regex"))


def _regex_prefix(pattern):
    """A literal prefix every full match of the expression starts with ('' if unsure).

    The leading run of plain characters counts, minus its last character when a
    quantifier follows; an expression with an alternation anywhere gets no prefix.
    """
    run = F.regexp_extract(pattern, r"^([^\\.^$|?*+()\[\]{}]*)", 1)
    after = F.substr(pattern, F.length(run) + 1, F.lit(1))
    trimmed = F.when(after.isin("?", "*", "{"), F.substr(run, F.lit(1), F.length(run) - 1)).otherwise(run)
    return F.when(pattern.contains("|"), F.lit("")).otherwise(trimmed)


def regex_terms(c: DataFrame, tstats: DataFrame) -> DataFrame:
    """Regex clauses that fully match a term; an invalid expression matches nothing.

    A literal prefix of the expression, when there is one, narrows the candidate
    terms through the prefix-key join; the full expression then decides.
    """
    r = c.where((F.col("kind") == "regex") & F.col("value").isNotNull()).select(
        "query_id", "clause_id", "field", "boost", F.lower("value").alias("pattern"))
    r = r.where(F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)").isNotNull())
    r = r.withColumn("regex", F.concat(F.lit("^(?:"), F.col("pattern"), F.lit(")$")))
    r = r.where(F.expr("try_reflect('java.util.regex.Pattern', 'compile', regex)").isNotNull())
    r = r.withColumn("key", _regex_prefix(F.col("pattern"))).withColumn("m", F.length("key"))
    keys = _prefix_keys(_dictionary(tstats, r.select("field").distinct()), r.select("field", "m").distinct())
    return r.join(keys, ["field", "m", "key"]).where(F.expr("term rlike regex"))


def range_terms(c: DataFrame, tstats: DataFrame) -> DataFrame:
    """Range clauses in code-point order; bounds lower-cased, NULL bound open.

    Terms are bucketed by first character, and a clause joins only the buckets
    between its bounds' first characters, so no clause scans a whole field.
    """
    r = c.where(F.col("kind") == "range").select(
        "query_id", "clause_id", "field", "boost",
        F.lower("value").alias("lo"), F.lower("upper").alias("hi"),
        F.coalesce("include_lower", F.lit(True)).alias("inc_lo"),
        F.coalesce("include_upper", F.lit(True)).alias("inc_hi"),
    )
    d = _dictionary(tstats, r.select("field").distinct()).withColumn("c", F.substring("term", 1, 1))
    firsts = d.select("field", "c").distinct()
    lo_c = F.substring("lo", 1, 1)
    hi_c = F.substring("hi", 1, 1)
    buckets = r.join(firsts, "field").where(
        (F.col("lo").isNull() | (F.col("c") >= lo_c)) & (F.col("hi").isNull() | (F.col("c") <= hi_c)))
    t = F.col("term")
    return buckets.join(d, ["field", "c"]).where(
        (F.col("lo").isNull() | (t > F.col("lo")) | (F.col("inc_lo") & (t == F.col("lo"))))
        & (F.col("hi").isNull() | (t < F.col("hi")) | (F.col("inc_hi") & (t == F.col("hi"))))
    )


def deletion_variants(s, k: int):
    """``s`` and every string made from it by deleting up to ``k`` characters."""
    out = F.array(s)
    for _ in range(k):
        out = F.array_distinct(F.flatten(F.transform(
            out,
            lambda v: F.concat(F.array(v), F.when(F.length(v) > 0, F.transform(
                F.sequence(F.lit(1), F.length(v)),
                lambda i: F.concat(F.substr(v, F.lit(1), i - 1), F.substr(v, i + 1, F.length(v))),
            )).otherwise(F.array().cast("array<string>"))),
        )))
    return out


def fuzzy_terms(c: DataFrame, tstats: DataFrame, fstats: DataFrame, max_edits: int) -> DataFrame:
    """Fuzzy clauses: up to 50 terms within the edit limit, weighted by closeness.

    Candidates come from an equi-join on deletion variants (two strings within k
    edits share a string reachable by at most k deletions from each), then exact
    Levenshtein distance filters them.
    """
    f = c.where((F.col("kind") == "fuzzy") & F.col("value").isNotNull() & (F.col("value") != "")).select(
        "query_id", "clause_id", "field", "boost", F.lower("value").alias("v"),
        F.coalesce("distance", F.lit(DEFAULT_FUZZY_EDITS)).alias("k"))
    qv = f.select("query_id", "clause_id", "field", "v", "k",
                  F.explode(deletion_variants(F.col("v"), max_edits)).alias("key")) \
        .where(F.length("v") - F.length("key") <= F.col("k"))
    dictionary = _dictionary(tstats, f.select("field").distinct())
    # Only terms whose length is within reach of some clause value can be candidates.
    reach = f.groupBy("field").agg(
        (F.min(F.length("v")) - F.max("k")).alias("lo"), (F.max(F.length("v")) + F.max("k")).alias("hi"))
    near = dictionary.join(F.broadcast(reach), "field").where(F.length("term").between(F.col("lo"), F.col("hi")))
    dv = near.select("field", "term", F.explode(deletion_variants(F.col("term"), max_edits)).alias("key"))
    cand = qv.join(dv, ["field", "key"]).select("query_id", "clause_id", "field", "v", "k", "term").distinct()
    cand = cand.withColumn("edits", F.levenshtein("v", "term")).where(F.col("edits") <= F.col("k"))
    top = cand.withColumn("r", F.row_number().over(
        Window.partitionBy("query_id", "clause_id").orderBy("edits", "term"))).where(F.col("r") <= MAX_FUZZY_TERMS)
    top = top.join(dictionary, ["field", "term"]).join(F.broadcast(fstats), "field")
    top = top.withColumn("w", 1 - F.col("edits") / F.least(F.length("v"), F.length("term")))
    top = top.withColumn("max_df", F.max("df").over(Window.partitionBy("query_id", "clause_id")))
    top = top.join(f.select("query_id", "clause_id", "boost"), ["query_id", "clause_id"])
    return top.withColumn("weight", F.col("boost") * F.col("w") * _idf(F.col("max_df"), F.col("doc_count")))


def all_matches(c: DataFrame, persons: DataFrame) -> DataFrame:
    """Match-all clauses: every person, scoring the clause boost."""
    every = c.where(F.col("kind") == "all").select("query_id", "clause_id", F.col("boost").cast("double").alias("score"))
    return persons.select("id").crossJoin(F.broadcast(every))


def usable() -> Column:
    """Whether a clause counts.

    Term, id and phrase clauses whose value analyses to no term are dropped, as are
    pattern and fuzzy clauses without a value.  A group always counts.
    """
    kind, value = F.col("kind"), F.col("value")
    return (
        F.when(kind.isin("term", "id", "phrase"), F.coalesce(_term_count(value), F.lit(0)) > 0)
        .when(kind.isin("all", "range", "group"), F.lit(True))
        .when(kind == "fuzzy", value.isNotNull() & (value != ""))
        .when(kind.isin("prefix", "wildcard", "regex"), value.isNotNull())
        .otherwise(F.lit(False))
    )


def numbered_terms(tstats: DataFrame) -> DataFrame:
    """Term statistics with a ``number`` that grows with field and term, in code-point order."""
    return tstats.select("field", "term", "df").orderBy("field", "term").withColumn("number", F.monotonically_increasing_id())


def look_up(c: DataFrame, index, tstats: DataFrame, n_persons: int, list_all: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What leaf clauses accept: the terms, as TERM_COLUMNS; the numbers of all these terms; and matches.

    tstats: numbered term statistics.  Matches are those of the clauses that no set of terms describes: ids, phrases
    of several words and, if list_all is set, match-all clauses.
    """
    terms = clause_terms(c.where(F.col("kind").isin("term", "id", "phrase")))
    fstats = index.field_stats
    info = c.agg(F.collect_set("kind").alias("kinds"), F.max(F.when(
        F.col("kind") == "fuzzy", F.coalesce("distance", F.lit(DEFAULT_FUZZY_EDITS)))).alias("k")).first()
    kinds = set(info["kinds"] or [])
    single = ["query_id", F.col("number").alias("first"), F.col("number").alias("last")]
    no_weight = F.lit(None).cast("double").alias("weight")
    accepted = term_weights(terms, tstats, fstats).select(*single, "weight")
    for kind, find_terms in (("wildcard", wildcard_terms), ("regex", regex_terms)):
        if kind in kinds:
            accepted = accepted.unionByName(find_terms(c, tstats).select(*single, no_weight))
    if "fuzzy" in kinds:
        accepted = accepted.unionByName(fuzzy_terms(c, tstats, fstats, int(info["k"] or 0)).select(*single, "weight"))
    accepted = stored(accepted, "accepted-terms")
    numbers = accepted.select(F.col("first").alias("number"))
    for kind, find_terms in (("prefix", prefix_terms), ("range", range_terms)):
        if kind in kinds:
            found = find_terms(c, tstats).select("query_id", "number")
            # all terms between the first and the last are accepted too, so none of them is kept for its clause
            accepted = accepted.unionByName(found.groupBy("query_id").agg(
                F.min("number").alias("first"), F.max("number").alias("last")).select("*", no_weight))
            numbers = numbers.unionByName(found.select("number").distinct())
    matches = id_matches(c, terms, index.persons, n_persons).select(*MATCH_COLUMNS)
    if "phrase" in kinds:
        matches = matches.unionByName(phrase_matches(c, terms, index.postings, tstats, fstats).select(*MATCH_COLUMNS))
    if "all" in kinds and list_all:
        matches = matches.unionByName(all_matches(c, index.persons).select(*MATCH_COLUMNS))
    return accepted, numbers.distinct(), matches


# ---------------------------------------------------------------------------- combination

#: Ascending ids of the persons that a clause matches, and their scores.
Hits = tuple[np.ndarray, np.ndarray]
#: Stands for every person that no clause of the query names; below all real ids.
OTHERS = -(1 << 63)


def _scores_of(ids: np.ndarray, hits: Hits) -> tuple[np.ndarray, np.ndarray]:
    """The score that the hits give to each id (0 if none), and which ids are among them."""
    if not len(hits[0]):
        return np.zeros(len(ids)), np.zeros(len(ids), dtype=bool)
    at = np.minimum(np.searchsorted(hits[0], ids), len(hits[0]) - 1)
    among = hits[0][at] == ids
    return np.where(among, hits[1][at], 0.0), among


def _any_term(found: list[Hits], weights: np.ndarray) -> Hits:
    """Persons having any of a clause's terms: weighted scores are summed; without weights, each person scores 1."""
    ids = found[0][0] if len(found) == 1 else np.concatenate([f[0] for f in found])
    if np.isnan(weights[0]):
        ids = ids if len(found) == 1 else np.unique(ids)
        return ids, np.ones(len(ids))
    scores = np.concatenate([f[1] * w for f, w in zip(found, weights, strict=True)])
    if len(found) == 1:
        return ids, scores
    ids, at = np.unique(ids, return_inverse=True)
    return ids, np.bincount(at, scores, len(ids))


def combine_level(clauses: list[tuple[str, Hits]]) -> Hits:
    """Combine the clauses of one level: must all, no must_not, one should if no must; scores are summed."""
    musts, shoulds, nots = ([h for occur, h in clauses if occur == o] for o in ("must", "should", "must_not"))
    if musts:
        musts.sort(key=lambda h: len(h[0]))
        ids = musts[0][0]
        for h in musts[1:]:
            ids = ids[_scores_of(ids, h)[1]]
    elif len(shoulds) == 1:
        ids = shoulds[0][0]
    else:
        ids = np.unique(np.concatenate([np.empty(0, np.int64), *[h[0] for h in shoulds]]))
    for h in nots:
        ids = ids[~_scores_of(ids, h)[1]]
    return ids, sum((_scores_of(ids, h)[0] for h in musts + shoulds), np.zeros(len(ids)))


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    scores = np.round(scores, 6)
    edge = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > edge)
    return np.concatenate([above, np.flatnonzero(scores == edge)[:k - len(above)]])


def _answer(best: int | None, list_all: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Answers some queries on some of the persons, from the postings of these; see ``_answers``."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        asked = rows.filter(rows["query_id"].is_valid()).sort_by("query_id")
        first_slice = len(asked) and asked["slice"][0].as_py() == 0
        accepted = rows.filter(rows["terms"].is_valid())
        sizes = pc.list_value_length(accepted["terms"]).to_numpy()
        first, last, weights = (pc.struct_field(pc.list_flatten(accepted["terms"]), c).to_numpy() for c in TERM_COLUMNS[1:])
        terms = {n: slice(end - size, end) for n, size, end in zip(accepted["leaf"].to_pylist(), sizes, np.cumsum(sizes), strict=True)}
        rows = rows.filter(rows["id"].is_valid()).select(["number", "id", "score"])
        number, ids, scores = (c.to_numpy() for c in rows.columns)
        order = np.lexsort((ids, number))
        number, ids, scores = number[order], ids[order], scores[order]
        present, starts = np.unique(number, return_index=True)
        ends = np.append(starts, len(number))[1:]
        found = [(ids[i:j], scores[i:j]) for i, j in zip(starts, ends, strict=True)]
        own = {n: hits for n, hits in zip(present.tolist(), found, strict=True) if n < 0}
        first, last = np.searchsorted(present, first), np.searchsorted(present, last, "right")
        none = ids[:0], scores[:0]

        def matches(leaf: int | None) -> Hits:
            if leaf not in terms:
                return none if leaf is None else own.get(-1 - leaf, none)
            here = [(i, w) for a, b, w in zip(*(x[terms[leaf]].tolist() for x in (first, last, weights)), strict=True) for i in range(a, b)]
            return _any_term([found[i] for i, _ in here], np.array([w for _, w in here])) if here else none

        out, size = [], 0

        def written() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in list(zip(*out, strict=True))[:4]]
            parts = [p for o in out for p in o[4]]
            ids = pa.array(columns[1], mask=columns[1] == OTHERS)
            scores = pa.array(columns[2], mask=np.isnan(columns[2]))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), ids, scores, pa.array(columns[3]), pa.array(parts, PARTS)], ["query_id", "id", "score", "more", "parts"])

        columns = [asked[c].to_pylist() for c in ("query_id", "clause_id", "parent_id", "occur", "kind", "boost", "leaf")]
        for query, clauses in groupby(zip(*columns, strict=True), key=lambda r: r[0]):
            levels: dict[int | None, list] = {}
            for c in clauses:
                levels.setdefault(c[2], []).append(c)
            named = None
            if not list_all and any(c[4] == "all" for level in levels.values() for c in level):
                named = np.unique(np.concatenate([[OTHERS], *[matches(c[6])[0] for level in levels.values() for c in level]]))

            def hits(clause, levels=levels, named=named) -> Hits:
                _, number, _, _, kind, boost, leaf = clause
                if kind == "group":
                    ids, scores = combine_level([(c[3], hits(c)) for c in levels.get(number, [])])
                elif kind == "all" and named is not None:
                    ids, scores = named, np.ones(len(named))
                else:
                    ids, scores = matches(leaf)
                return ids, scores * boost

            top = [(c[1], c[3], hits(c)) for c in levels.get(None, [])]
            who, score = combine_level([(occur, h) for _, occur, h in top])
            total, parts = len(who), []
            if best is not None:
                kept = _best(score, best)
                who, score = who[kept], score[kept]
                adding = [(number, *_scores_of(who, h)) for number, occur, h in top if occur != "must_not"]
                parts = [[(number, s[i]) for number, s, among in adding if among[i]] for i in range(len(who))]
            elif named is not None and len(who) and who[0] == OTHERS:
                score, among = _scores_of(named, (who, score))
                who, score = named, np.where(among, score, np.nan)
                if not first_slice:
                    who, score = who[1:], score[1:]
            if len(who):
                more = np.zeros(len(who), np.int64)
                more[0] = total - len(who) if best is not None else 0
                out.append((np.full(len(who), query), who, score, more, parts or [None] * len(who)))
                size += len(who)
            if size > 100_000:
                yield written()
                out, size = [], 0
        if out:
            yield written()

    return answer


PARTS = pa.list_(pa.struct([("clause_id", pa.int32()), ("part", pa.float64())]))


def _fields_as_groups(c: DataFrame, fields: dict[str, float]) -> DataFrame:
    """Clauses without a field become groups of one clause for each of the fields, which has its weight as boost."""
    n = len(fields) + 1
    number = F.col("clause_id") * n

    def row(i, parent, occur, kind, field, boost):
        return F.struct((number + i).alias("clause_id"), parent.alias("parent_id"), occur.alias("occur"), kind.alias("kind"),
                        field.alias("field"), boost.alias("boost"))

    parent, occur, kind, boost = F.col("parent_id") * n, F.col("occur"), F.col("kind"), F.col("boost")
    each = [row(i, number, F.lit("should"), kind, F.lit(f), boost * float(w)) for i, (f, w) in enumerate(fields.items(), 1)]
    own = F.array(row(0, parent, occur, kind, F.col("field"), boost))
    group = F.array(row(0, parent, occur, F.lit("group"), F.col("field"), F.lit(1.0)), *each)
    rest = [x for x in c.columns if x not in ("clause_id", "parent_id", "occur", "kind", "field", "boost")]
    return c.select(*rest, F.inline(F.when(F.col("unfielded"), group).otherwise(own)))


def unfielded(clauses: DataFrame) -> F.Column:
    """Clauses that search text but name no field."""
    return clauses["field"].isNull() & clauses["kind"].isin(*TEXT_KINDS)


def _answers(clauses: DataFrame, index, fields: dict[str, float] | None, best: int | None = None, list_all: bool = True) -> DataFrame:
    """(query_id, id, score, more, parts) of every query's matches.

    best: list only this many persons of each query and task, count the others in ``more``, and say in ``parts`` what
    each top-level clause adds to a score.
    """
    c = prepare_clauses(clauses.withColumn("unfielded", unfielded(clauses))).withColumn("usable", usable()).where("usable")
    c = stored((_fields_as_groups(c, fields) if fields else c).withColumn("asked", F.to_json(F.struct(*ASKED))), "clauses")
    leaves = stored(c.where("kind != 'group'").select("asked", *ASKED).dropDuplicates(["asked"]).select(
        F.monotonically_increasing_id().alias("query_id"), F.lit(0).alias("clause_id"), F.lit(1.0).alias("boost"), "asked", *ASKED), "leaf-clauses")
    n_persons = index.persons.count()
    tstats = stored(numbered_terms(index.term_stats), "terms")
    accepted, numbers, matches = look_up(leaves, index, tstats, n_persons, list_all)
    terms = tstats.join(numbers, "number", "left_semi").select("field", "term", "number")
    # A person's part of a term's score; matches without terms get the number of their clause, counted down from -1.
    part = _bm25_tf(F.col("tf"), F.col("field_len"), F.col("avg_len"))
    entries = index.postings.select("field", "term", "id", "tf", "field_len").join(terms, ["field", "term"]) \
        .join(F.broadcast(index.field_stats), "field").select("number", "id", part.alias("score"))
    entries = stored(entries.unionByName(matches.select((-1 - F.col("query_id")).alias("number"), "id", "score")), "entries")
    accepted = stored(accepted.groupBy(F.col("query_id").alias("leaf")).agg(
        F.collect_list(F.struct(*TERM_COLUMNS[1:])).alias("terms")), "accepted-by-clause")

    slices = max(1, math.ceil(n_persons / SLICE_PERSONS), math.ceil(entries.count() / SLICE_POSTINGS))
    tasks = 2 * clauses.sparkSession.sparkContext.defaultParallelism
    shares = max(1, min(math.ceil(tasks / slices), c.count() // 1_000))

    def each(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))).alias(name)

    plan = stored(c.join(leaves.select("asked", F.col("query_id").alias("leaf")), "asked", "left").select(
        "query_id", "clause_id", "parent_id", "occur", "kind", "boost", "leaf",
        F.pmod(F.xxhash64("query_id"), F.lit(shares).cast("bigint")).alias("share")), "asked-clauses")
    needed = plan.select("share", "leaf").where("leaf is not null").distinct().join(accepted, "leaf")
    sent = entries.select("*", F.pmod(F.xxhash64("id"), F.lit(slices).cast("bigint")).alias("slice"), each("share", shares))
    for part_of_task in (needed, plan):
        sent = sent.unionByName(part_of_task.select("*", each("slice", slices)), allowMissingColumns=True)
    return sent.groupBy("share", "slice").applyInArrow(
        _answer(best, list_all), "query_id bigint, id bigint, score double, more bigint, parts array<struct<clause_id: int, part: double>>") \
        .withColumn("score", F.round("score", 6))


def search(clauses: DataFrame, index, fields: dict[str, float] | None = None) -> DataFrame:
    """(query_id, id, score): every matching person of every query, score rounded to 6 places.

    fields: answer clauses without a field on each of these fields, with its boost, instead of on names.
    To count or rank persons without listing them all, use ``find``.
    """
    return _answers(clauses, index, fields).select("query_id", "id", "score")


def find(clauses: DataFrame, index, fields: dict[str, float] | None = None, best: int | None = None) -> DataFrame:
    """The matches of every query in a short form, which ``count_hits``, ``top_hits`` and ``resolve_person`` read.

    best: the persons of each query's so many first ranks are among the rows (query_id, id, score, more); ``more``
    counts matching persons without a row.  If None, all matches are listed as (query_id, id, score), except that
    a row without an id stands for every person that has no row of its own for the query; a row without a
    score says that its person is not among those.
    """
    if best is None:
        return stored(_answers(clauses, index, fields, list_all=False).select("query_id", "id", "score"), "found")
    return stored(_answers(clauses, index, fields, best).select("query_id", "id", "score", "more"), "found")


# ---------------------------------------------------------------------------- results

def rank_hits(matches: DataFrame, k: int | None = 10) -> DataFrame:
    """(query_id, rank, id, score): best first, ties by smaller id; ranks 1..k."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = matches.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _with_first_others(matches: DataFrame, persons: DataFrame, k: int, read: int = 1_000) -> DataFrame:
    """Matches with an id each: of all other persons, only the k with the smallest ids, as they score alike.

    Ids are read in order, ``read`` at first, and more only for queries that have rows of their own for nearly all of those.
    """
    own = matches.where("id is not null and score is not null")
    waiting = matches.where("id is null").select("query_id", "score")
    while not waiting.isEmpty():
        ids = [r["id"] for r in persons.select("id").orderBy("id").limit(read).collect()]
        if not ids:
            break
        first = waiting.withColumn("id", F.explode(F.lit(ids))).join(
            matches.where("id is not null").select("query_id", "id"), ["query_id", "id"], "left_anti")
        first = stored(rank_hits(first.select("query_id", "id", "score"), k), "first-others")
        done = first.groupBy("query_id").count().where(F.col("count") >= k) if len(ids) == read else waiting
        own = own.unionByName(first.join(done.select("query_id"), "query_id", "left_semi").select("query_id", "id", "score"))
        waiting, read = waiting.join(done, "query_id", "left_anti"), read * 10
    return own


def top_hits(matches: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """The k best persons per query, with title; persons are joined after the top-k."""
    top = rank_hits(_with_first_others(matches, persons, k), k)
    return top.join(persons.select("id", "title"), "id").select("query_id", "rank", "id", "title", "score")


def explain_hits(clauses: DataFrame, index, k: int = 10) -> DataFrame:
    """What every top-level clause adds to the score of each of a query's k best persons.

    One row per hit and clause that the person matches, a group being one clause; the parts add up to the score.
    Excluding clauses and those that the search leaves out have no row.
    """
    found = stored(_answers(clauses, index, None, k), "found")
    hits = found.join(rank_hits(found, k).select("query_id", "rank", "id"), ["query_id", "id"])
    kinds = prepare_clauses(clauses).select("query_id", "clause_id", "kind")
    return hits.select("query_id", "rank", "id", F.inline("parts")).join(kinds, ["query_id", "clause_id"]) \
        .select("query_id", "rank", "id", "clause_id", "kind", "part")


def resolve_person(matches: DataFrame, persons: DataFrame) -> DataFrame:
    """Each query's rank-1 person with the whole record and its score."""
    best = rank_hits(_with_first_others(matches, persons, 1), 1)
    cols = ["id", "title", "names", "birth_date", "death_date", "birth_place", "death_place"]
    return best.join(persons.select(*cols), "id").select("query_id", *cols, "score")


def count_hits(matches: DataFrame, clauses: DataFrame, persons: DataFrame) -> DataFrame:
    """(query_id, total_hits) for every query of the batch, zero when nothing matches."""
    queries = clauses.select("query_id").distinct()
    others = F.when(F.count_if(F.col("id").isNull()) > 0, F.lit(persons.count()) - F.count("id")).otherwise(0)
    more = F.sum("more") if "more" in matches.columns else F.lit(0)
    counts = matches.groupBy("query_id").agg(
        (F.count_if(F.col("id").isNotNull() & F.col("score").isNotNull()) + others + more).alias("n"))
    return queries.join(counts, "query_id", "left").select(
        "query_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_hits"))


def search_batch(matches: DataFrame, clauses: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """Hit counts and the k best persons of every query; one row with NULLs when none match."""
    totals = count_hits(matches, clauses, persons)
    top = top_hits(matches, persons, k)
    return totals.join(top, "query_id", "left").select(
        "query_id", "total_hits", "rank", "id", "title", "score")


def spelling(clauses: DataFrame, term_stats: DataFrame, max_edits: int = 2) -> DataFrame:
    """The nearest indexed term for every searched term that its field lacks.

    Fewest edits win, then the more widespread term, then code-point order; NULLs when no term
    is within ``max_edits``.  Candidates share a string that both reach by deleting characters.
    """
    asked = clause_terms(prepare_clauses(clauses).where(F.col("kind") == "term")) \
        .select("query_id", "clause_id", "term", "field").distinct()
    missing = stored(asked.join(term_stats, ["field", "term"], "left_anti"), "missing-terms")
    words = missing.select("field", "term").distinct().withColumn("key", F.explode(deletion_variants(F.col("term"), max_edits)))
    known = term_stats.select("field", F.col("term").alias("suggestion"), "df") \
        .withColumn("key", F.explode(deletion_variants(F.col("suggestion"), max_edits)))
    near = words.join(known, ["field", "key"]).withColumn("edits", F.levenshtein("term", "suggestion")) \
        .where(F.col("edits") <= max_edits)
    best = near.groupBy("field", "term").agg(F.min(F.struct("edits", (-F.col("df")).alias("_"), "suggestion", "df")).alias("b"))
    return missing.join(best, ["field", "term"], "left").select(
        "query_id", "clause_id", "term", "field", "b.suggestion", "b.edits", "b.df")
