"""Whole jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds Parquet tables named ``<table>.parquet``: ``dump_pages``,
``dump_xml``, ``infobox_types``, ``person_files``, ``query_clauses`` and ``meet_pairs``.  Jobs
that store results write them under a fresh folder inside ``spark.checkpoint.dir``
and return a DataFrame read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeline.functions import wiki
from lifeline.functions.analysis import place_tokens
from lifeline.operators import extract as X
from lifeline.operators import graph as G
from lifeline.operators import index as I
from lifeline.operators import meet as M
from lifeline.operators import search as S
from lifeline.session import lasting_dir, new_run_dir, path_exists, require_absent, stored
from lifeline.sources import dump as D
from lifeline.sources import dump_xml as DX
from lifeline.sources import index_store
from lifeline.sources import person_files as PF

#: Changes with the layout of stored indexes, so that none of another layout is opened.
INDEX_FORMAT = 2
PERSON_COLUMNS = ["id", "title", "names", "birth_date", "death_date", "birth_place", "death_place"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_dump_table(spark, f"{tables_dir.rstrip('/')}/dump_pages.parquet")


def flat_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flatten_pages(pages(spark, tables_dir))


def allow_list(spark: SparkSession, tables_dir: str) -> list[str]:
    return D.read_allow_list(table(spark, tables_dir, "infobox_types"))


def person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.read_person_lines_table(spark, f"{tables_dir.rstrip('/')}/person_files.parquet")


# ---------------------------------------------------------------------------- extraction

def read_pages(spark, tables_dir):
    """Page revisions with the nested revision fields lifted out; every row kept."""
    return flat_pages(spark, tables_dir)


def page_text(spark, tables_dir):
    """Page id, stored title and wiki text of every revision row."""
    return D.page_text(pages(spark, tables_dir))


def latest_page_revisions(spark, tables_dir):
    """Each page's current revision (latest timestamp, then rev_id) and its revision count."""
    return X.latest_page_revisions(flat_pages(spark, tables_dir))


def filter_infobox(spark, tables_dir):
    """Distinct revisions whose text has an allow-listed infobox."""
    return X.filter_infobox(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))


def extract_fields(spark, tables_dir):
    """Raw birth/death date and place values cut from each admitted revision."""
    return X.extract_fields(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))


def clean_titles(spark, tables_dir):
    """Every distinct stored title with its cleaned form."""
    titles = pages(spark, tables_dir).select("title").distinct()
    return titles.select("title", wiki.clean_title(F.col("title")).alias("clean_title"))


def extract_aliases(spark, tables_dir):
    """Names of each admitted revision: cleaned title, then each '...name =' value."""
    admitted = X.admitted(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))
    admitted = admitted.withColumn("clean_title", wiki.clean_title(F.col("title")))
    return X.distinct_revisions(
        admitted.select("page_id", "rev_id", wiki.alias_names(F.col("text"), F.col("clean_title")).alias("names")))


def _raw_dates(spark, tables_dir):
    return X.raw_value_rows(flat_pages(spark, tables_dir), allow_list(spark, tables_dir), ["birth_date", "death_date"])


def normalize_months(spark, tables_dir):
    """Distinct raw date values with month names rewritten as numbers."""
    return _raw_dates(spark, tables_dir).select("raw", wiki.normalize_months(F.col("raw")).alias("normalized"))


def extract_dates(spark, tables_dir):
    """Distinct raw date values with the date they read as (NULL when unreadable)."""
    return wiki.with_parsed_date(_raw_dates(spark, tables_dir), "raw", "date").select("raw", "date")


def century_dates(spark, tables_dir):
    """Raw date values naming a century, with the first day of that century."""
    raws = _raw_dates(spark, tables_dir).withColumn("_p", wiki.date_text(F.col("raw")))
    return raws.where(wiki.has_century(F.col("_p"))).select("raw", wiki.century_date(F.col("_p")).alias("date"))


def era_dates(spark, tables_dir):
    """Raw date values with a BC/BCE marker after a number, with their (negative-year) date."""
    raws = _raw_dates(spark, tables_dir).withColumn("_p", wiki.date_text(F.col("raw")))
    marked = raws.where(wiki.has_era_marker(F.col("_p"))).select("raw")
    return wiki.with_parsed_date(marked, "raw", "date").select("raw", "date")


def clean_places(spark, tables_dir):
    """Distinct raw place values reduced to plain text."""
    raws = X.raw_value_rows(flat_pages(spark, tables_dir), allow_list(spark, tables_dir),
                            ["birth_place", "death_place"])
    return raws.select("raw", wiki.clean_place(F.col("raw")).alias("place"))


def build_persons(spark, tables_dir):
    """One person record per distinct admitted revision, older revisions included."""
    return X.build_persons(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))


PERSON_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())), T.StructField("birth_date", T.StringType()),
    T.StructField("death_date", T.StringType()), T.StructField("birth_place", T.StringType()),
    T.StructField("death_place", T.StringType()),
])


def read_person_json(spark: SparkSession, path: str) -> DataFrame:
    """Person records written by write_person_json, with dates as DateType."""
    df = spark.read.schema(PERSON_JSON_SCHEMA).json(path)
    return df.select("id", "title", "names", F.col("birth_date").try_cast("date").alias("birth_date"),
                     F.col("death_date").try_cast("date").alias("death_date"), "birth_place", "death_place")


def run_extraction(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Extract persons from the dump into JSON lines at ``out_dir`` (must not exist)."""
    persons = X.extract_persons(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))
    PF.write_person_json(persons, out_dir)
    return out_dir


def extract_persons(spark, tables_dir):
    """Whole extraction run: one person per page from its latest revision, stored as JSON lines."""
    out = run_extraction(spark, tables_dir, new_run_dir(spark, "persons") + "/json")
    return read_person_json(spark, out)


def write_persons(spark, tables_dir):
    """The extracted persons as the JSON lines written to a new output folder."""
    out = run_extraction(spark, tables_dir, new_run_dir(spark, "persons") + "/json")
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("line"))


def _load_xml(spark: SparkSession, elements: DataFrame, run: str) -> DataFrame:
    """Parse page elements once and write their revisions and rejects under ``run``; returns the revisions."""
    parsed = stored(DX.parse_pages(elements), "xml-pages")
    DX.page_rejects(parsed).write.parquet(f"{run}/rejects")
    DX.page_revisions(parsed).write.parquet(f"{run}/revisions")
    return spark.read.parquet(f"{run}/revisions")


def _xml_pages(spark, tables_dir):
    return DX.page_elements_of_lines(table(spark, tables_dir, "dump_xml"))


def load_dump_xml(spark, tables_dir):
    """Every revision of the readable pages in XML dump files (broken pages go to a quarantine table)."""
    return _load_xml(spark, _xml_pages(spark, tables_dir), new_run_dir(spark, "xml-load"))


def dump_xml_rejects(spark, tables_dir):
    """Page elements of XML dump files that cannot be read as pages, with the reason."""
    run = new_run_dir(spark, "xml-load")
    _load_xml(spark, _xml_pages(spark, tables_dir), run)
    return spark.read.parquet(f"{run}/rejects")


def run_xml_extraction(spark: SparkSession, elements: DataFrame, entries: list[str], out_dir: str) -> str:
    """Extract persons from page elements into JSON lines at ``out_dir`` (must not exist)."""
    require_absent(spark, out_dir)
    revisions = _load_xml(spark, elements, new_run_dir(spark, "xml-load"))
    PF.write_person_json(X.extract_persons(revisions, entries), out_dir)
    return out_dir


def extract_dump_files(spark: SparkSession, xml_path: str, allow_list_file: str, out_dir: str) -> str:
    """Extract persons from the XML dump files under a path, with an allow-list text file."""
    return run_xml_extraction(spark, DX.page_elements(spark, xml_path), D.read_allow_list_file(spark, allow_list_file), out_dir)


def extract_persons_xml(spark, tables_dir):
    """Whole extraction run on XML dump files: one person per page from its latest revision over all files."""
    out = run_xml_extraction(spark, _xml_pages(spark, tables_dir), allow_list(spark, tables_dir),
                             new_run_dir(spark, "persons") + "/json")
    return read_person_json(spark, out)


def redirect_names(spark, tables_dir):
    """Extracted persons with the titles of redirects that lead to them as further names."""
    return X.redirect_names(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))


def person_fact_history(spark, tables_dir):
    """How each page's birth and death facts changed over its admitted revisions."""
    return X.fact_history(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))


def infobox_type_census(spark, tables_dir):
    """Current pages per infobox type, and how many the allow-list admits."""
    return X.infobox_type_census(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))


def extraction_gaps(spark, tables_dir):
    """Per person field, how many extracted persons lack a value."""
    return X.extraction_gaps(extract_persons(spark, tables_dir))


def date_parse_failures(spark, tables_dir):
    """Non-empty raw dates of current admitted pages that read as no date, with page counts."""
    return X.date_parse_failures(flat_pages(spark, tables_dir), allow_list(spark, tables_dir))


# ---------------------------------------------------------------------------- indexing

def load_person_files(spark, tables_dir):
    """Valid person lines of the person files (rejects are written to a quarantine table)."""
    classified = PF.classify_person_lines(person_lines(spark, tables_dir))
    run = new_run_dir(spark, "person-load")
    PF.line_rejects(classified).write.parquet(f"{run}/rejects")
    return PF.person_rows(classified)


def person_line_rejects(spark, tables_dir):
    """Lines of person files that are not valid person records, with the reason."""
    classified = PF.classify_person_lines(person_lines(spark, tables_dir))
    run = new_run_dir(spark, "person-load")
    PF.line_rejects(classified).write.parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/rejects")


def upsert_persons(spark, tables_dir):
    """One record per id: the whole record of its latest line."""
    rows = PF.person_rows(PF.classify_person_lines(person_lines(spark, tables_dir)))
    return I.upsert_persons(rows).select(*PERSON_COLUMNS, "batch")


def build_index_from_lines(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Indexing run: check lines, quarantine rejects, upsert, write a committed version.

    If ``root`` holds an index already, the lines are merged into it.
    """
    if index_store.current_folders(spark, root):
        return refresh_index_root(spark, root, lines)
    return index_store.write_version(spark, root, I.upsert_persons(_checked_persons(spark, root, lines)))


def _checked_persons(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Valid person lines; the others go to the quarantine of the index.  Lines are parsed once."""
    classified = stored(PF.classify_person_lines(lines), "lines")
    PF.line_rejects(classified).write.mode("append").parquet(f"{root}/quarantine")
    return PF.person_rows(classified)


def index_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the index of ``tables_dir`` is kept: the same folder in every session until the person files change."""
    return lasting_dir(spark, f"indexes-{INDEX_FORMAT}", f"{tables_dir}/person_files.parquet")


def indexed(spark: SparkSession, tables_dir: str) -> index_store.Index:
    """The index of index_persons over ``tables_dir``; built if no session has stored it yet."""
    root = index_root(spark, tables_dir)
    if not index_store.current_folders(spark, root):
        build_index_from_lines(spark, person_lines(spark, tables_dir), root)
    return index_store.open_index(spark, root)


def index_persons(spark, tables_dir):
    """Whole indexing run: load, upsert and store persons, postings and statistics."""
    root = index_root(spark, tables_dir)
    build_index_from_lines(spark, person_lines(spark, tables_dir), root)
    return index_store.open_index(spark, root).persons.select(*PERSON_COLUMNS)


def refresh_index_root(spark: SparkSession, root: str, new_lines: DataFrame) -> str:
    """Merge new person lines into the index at ``root`` and commit a refreshed version; returns its newest folder.

    Only new ids and those whose record changed are analysed and written.  The version before stays current
    until the commit row is appended, and stays readable.  Without any change, nothing is committed.
    """
    old = index_store.open_index(spark, root)
    rows = _checked_persons(spark, root, new_lines)
    known = stored(old.persons.join(rows.select("id").distinct(), "id", "left_semi"), "known-persons")
    merged = stored(I.merge_persons(known, rows), "merged-persons")
    changed = stored(I.changed_ids(known, merged), "changed-ids")
    if changed.isEmpty():
        return old.path
    return index_store.write_changes(spark, root, merged.join(changed, "id", "left_semi"), known.join(changed, "id", "left_semi"))


def index_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Index all person files (*.json) of a data folder and its subfolders into the index at ``root``.

    Returns per file its person lines, rejected lines, and the ids whose indexed record comes from it.  An index at
    ``root`` is added to; the same files again change nothing.  Fails before writing if there is no such folder.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    lines = PF.read_person_folder(spark, folder)
    build_index_from_lines(spark, lines, root)
    counts = PF.classify_person_lines(lines).groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("persons"), F.count_if(F.col("reason").isNotNull()).alias("rejects"))
    won = index_store.open_index(spark, root).persons.groupBy("file_name").agg(F.count("*").alias("indexed"))
    zero = F.lit(0).cast("bigint")
    return PF.person_file_names(spark, folder).join(counts, "file_name", "left").join(won, "file_name", "left").select(
        "file_name", *[F.coalesce(c, zero).alias(c) for c in ("persons", "rejects", "indexed")])


def refresh_index(spark, tables_dir):
    """Index built from the first batches, then refreshed with the last; returns its postings."""
    lines = person_lines(spark, tables_dir)
    root = new_run_dir(spark, "index")
    build_index_from_lines(spark, lines.where(F.col("batch") <= 1), root)
    refresh_index_root(spark, root, lines.where(F.col("batch") > 1))
    return index_store.open_index(spark, root).postings.select(
        "field", "term", "id", "tf", "positions", "field_len")


def append_index_runs(spark, tables_dir):
    """Index the person files batch by batch, each run on the same index, and report what each run did."""
    lines, root, report = person_lines(spark, tables_dir), new_run_dir(spark, "index"), []
    for (batch,) in lines.select("batch").distinct().orderBy("batch").collect():
        run = lines.where(F.col("batch") == batch)
        ids = PF.person_rows(PF.classify_person_lines(run)).select("id").distinct()
        known = index_store.open_index(spark, root).persons if report else None
        build_index_from_lines(spark, run, root)
        replaced = ids.join(known, "id", "left_semi").count() if report else 0
        now = index_store.open_index(spark, root)
        report.append((batch, ids.count() - replaced, replaced, now.persons.count(), now.postings.count()))
    return spark.createDataFrame(report, "batch int, added bigint, replaced bigint, persons bigint, postings bigint")


def merge_dump(spark: SparkSession, tables_dir: str) -> index_store.Index:
    """A new index in which freshly extracted dump records replace the indexed ones by id; the old one stays.

    Dump records count as written now, in the latest batch, so lines of later batches replace them.
    """
    idx = indexed(spark, tables_dir)
    dumped = extract_persons(spark, tables_dir)
    latest = idx.persons.agg(F.max("batch")).first()[0] or 0
    files = idx.persons.join(dumped.select("id"), "id", "left_anti").withColumn("source", F.lit("files"))
    fresh = dumped.select(*PERSON_COLUMNS, F.lit(latest).alias("batch"), F.current_timestamp().alias("written_at"),
                          F.lit("dump").alias("file_name"), F.lit(0).alias("line_no"), F.lit("dump").alias("source"))
    path = index_store.write_version(spark, new_run_dir(spark, "index-merged"), files.unionByName(fresh))
    return index_store.open_version(spark, [path])


def update_index_from_dump(spark, tables_dir):
    """Indexed persons with freshly extracted dump records replacing theirs by id."""
    return merge_dump(spark, tables_dir).persons.select(*PERSON_COLUMNS, "source")


def field_values(spark, tables_dir):
    """Each indexed person spread into searchable field values, one row per alias."""
    return I.field_values(indexed(spark, tables_dir).persons)


def analyze_text(spark, tables_dir):
    """Kept word terms of every field value with their positions."""
    return I.analyze_text(indexed(spark, tables_dir).persons)


def build_index(spark, tables_dir):
    """The stored postings: per field, term and person, frequency and positions."""
    return indexed(spark, tables_dir).postings.select("field", "term", "id", "tf", "positions", "field_len")


def term_stats(spark, tables_dir):
    """Per field and term, how many persons contain the term."""
    return indexed(spark, tables_dir).term_stats


def field_stats(spark, tables_dir):
    """Per field, persons with text in it and their average length in terms."""
    return indexed(spark, tables_dir).field_stats


def top_terms_per_field(spark, tables_dir):
    """The twenty most widespread terms of each field."""
    from pyspark.sql import Window
    w = Window.partitionBy("field").orderBy(F.col("df").desc(), F.col("term").asc())
    ts = indexed(spark, tables_dir).term_stats
    return ts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20).select(
        "field", F.col("rank").cast("int"), "term", "df")


# ---------------------------------------------------------------------------- search

def clauses(spark, tables_dir):
    return table(spark, tables_dir, "query_clauses")


def _queries_with(c: DataFrame, cond) -> DataFrame:
    chosen = c.groupBy("query_id").agg(F.max(cond.cast("int")).alias("ok")).where("ok = 1").select("query_id")
    return c.join(chosen, "query_id", "left_semi")


def _only_top_level(c: DataFrame, kind: str) -> DataFrame:
    bad = (F.col("kind") != kind) | F.col("parent_id").isNotNull()
    chosen = c.groupBy("query_id").agg(F.max(bad.cast("int")).alias("bad")).where("bad = 0").select("query_id")
    return c.join(chosen, "query_id", "left_semi")


def search_boolean(spark, tables_dir):
    """Every matching person of every query, with its BM25 score."""
    return S.search(clauses(spark, tables_dir), indexed(spark, tables_dir))


def search_terms(spark, tables_dir):
    """Matches of the queries made only of top-level term clauses."""
    return S.search(_only_top_level(clauses(spark, tables_dir), "term"), indexed(spark, tables_dir))


def search_ids(spark, tables_dir):
    """Matches of the queries made only of top-level id clauses."""
    return S.search(_only_top_level(clauses(spark, tables_dir), "id"), indexed(spark, tables_dir))


def _search_kind(kind):
    def job(spark, tables_dir):
        c = _queries_with(clauses(spark, tables_dir), F.col("kind") == kind)
        return S.search(c, indexed(spark, tables_dir))
    job.__name__ = f"search_{kind}"
    job.__doc__ = f"Matches of the queries that have at least one {kind} clause."
    return job


search_phrase = _search_kind("phrase")
search_prefix = _search_kind("prefix")
search_wildcard = _search_kind("wildcard")
search_regex = _search_kind("regex")
search_fuzzy = _search_kind("fuzzy")
search_range = _search_kind("range")


def search_field_boosts(spark, tables_dir):
    """Queries with clauses that name no field, answered on titles (double weight) and names."""
    c = clauses(spark, tables_dir)
    return S.search(_queries_with(c, S.unfielded(c)), indexed(spark, tables_dir), {"title": 2.0, "names": 1.0})


def query_spelling(spark, tables_dir):
    """For each searched word that no person has, the nearest indexed word."""
    return S.spelling(clauses(spark, tables_dir), indexed(spark, tables_dir).term_stats)


def _matches(spark, tables_dir, best):
    """The best matches of the clause batch and the number of others, searched once for this job."""
    return S.find(clauses(spark, tables_dir), indexed(spark, tables_dir), best=best)


def count_hits(spark, tables_dir):
    """Number of matching persons per query, zero included."""
    return S.count_hits(_matches(spark, tables_dir, 1), clauses(spark, tables_dir), indexed(spark, tables_dir).persons)


def top_hits(spark, tables_dir):
    """The ten best persons of each query."""
    return S.top_hits(_matches(spark, tables_dir, 10), indexed(spark, tables_dir).persons)


def explain_hits(spark, tables_dir):
    """How much each clause adds to the score of the ten best persons of each query."""
    return S.explain_hits(clauses(spark, tables_dir), indexed(spark, tables_dir))


def resolve_person(spark, tables_dir):
    """Each query's best person with the whole record."""
    return S.resolve_person(_matches(spark, tables_dir, 1), indexed(spark, tables_dir).persons)


def search_batch(spark, tables_dir):
    """Answer the whole clause batch against the stored index and write the hits table."""
    idx = indexed(spark, tables_dir)
    c = clauses(spark, tables_dir)
    hits = S.search_batch(_matches(spark, tables_dir, 10), c, idx.persons)
    out = new_run_dir(spark, "hits")
    hits.write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------- meeting

def answer_from_index(spark: SparkSession, index: index_store.Index, pairs: DataFrame, clauses: DataFrame) -> DataFrame:
    """Answer meeting requests from an opened index alone, all in one search.

    One row per request: how many persons each of its queries matches, the best one with its score, and whether
    the two could have met.
    """
    asked = M.distinct_pairs(pairs)
    named = asked.select(F.col("query_a").alias("query_id")).union(asked.select("query_b")).distinct()
    matches = S.find(clauses.join(named, "query_id", "left_semi"), index, best=1)
    resolved = stored(S.resolve_person(matches, index.persons), "resolved")
    found = stored(S.count_hits(matches, named, index.persons).join(resolved.select("query_id", "score"), "query_id", "left"), "found")
    verdicts = M.could_meet(asked, resolved).join(asked.select("pair_id", "query_a", "query_b"), "pair_id")
    for side in "ab":
        verdicts = verdicts.join(found.toDF(f"query_{side}", f"{side}_hits", f"{side}_score"), f"query_{side}", "left")
    return verdicts.select("pair_id", *[f"{side}_{c}" for side in "ab" for c in ("hits", "id", "title", "score")], "verdict", "likelihood")


def ask_index_folder(spark, tables_dir):
    """Meeting requests answered from the index folder that an earlier session stored."""
    return answer_from_index(spark, indexed(spark, tables_dir), pairs_table(spark, tables_dir), clauses(spark, tables_dir))


def verdict_changes(spark, tables_dir):
    """Requests whose answer changes once the dump's persons are merged into the index."""
    update = merge_dump(spark, tables_dir)
    answers = [answer_from_index(spark, index, pairs_table(spark, tables_dir), clauses(spark, tables_dir))
               for index in (indexed(spark, tables_dir), update)]
    kept = ["a_id", "b_id", "verdict", "likelihood"]
    old, new = (a.select("pair_id", *[F.col(c).alias(f"{age}_{c}") for c in kept]) for a, age in zip(answers, ("old", "new"), strict=True))
    same = F.lit(True)
    for c in kept:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return old.join(new, "pair_id").where(~same).select("pair_id", *[f"{age}_{c}" for c in kept for age in ("old", "new")])


def _resolved(spark, tables_dir):
    """Rank-1 person of every query that a request names, stored once: both sides of each request read it."""
    asked = pairs_table(spark, tables_dir)
    named = asked.select(F.col("query_a").alias("query_id")).union(asked.select("query_b")).distinct()
    idx = indexed(spark, tables_dir)
    matches = S.find(clauses(spark, tables_dir).join(named, "query_id", "left_semi"), idx, best=1)
    return stored(S.resolve_person(matches, idx.persons), "resolved")


def pairs_table(spark, tables_dir):
    return table(spark, tables_dir, "meet_pairs")


def verdict_table(spark, tables_dir) -> DataFrame:
    return M.could_meet(pairs_table(spark, tables_dir), _resolved(spark, tables_dir))


def could_meet(spark, tables_dir):
    """Resolve every request's two queries in one batch, decide each request, write the verdicts."""
    out = new_run_dir(spark, "verdicts")
    verdict_table(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def pair_status(spark, tables_dir):
    """Both resolved people of each request, flagged unknown or identical."""
    paired = M.pair_people(pairs_table(spark, tables_dir), _resolved(spark, tables_dir))
    return paired.select("pair_id", "a_id", "a_title", "b_id", "b_title", "status")


def lifespan_overlap(spark, tables_dir):
    """The date verdict of each request."""
    return verdict_table(spark, tables_dir).select("pair_id", "verdict")


def place_likelihood(spark, tables_dir):
    """HIGH or LOW meeting likelihood of requests that could have met."""
    return verdict_table(spark, tables_dir).where(F.col("verdict").isin(*M.MEETS)).select("pair_id", "likelihood")


def verdict_summary(spark, tables_dir):
    """Requests counted by verdict and likelihood."""
    return M.verdict_summary(verdict_table(spark, tables_dir))


def meet_pairs_by_place(spark, tables_dir):
    """Likely meetings grouped by the place part that the two people share."""
    return M.pairs_by_place(pairs_table(spark, tables_dir), _resolved(spark, tables_dir))


def meeting_periods(spark, tables_dir):
    """For each request whose people could have met, when both were alive and the elder's age then."""
    return M.meeting_periods(pairs_table(spark, tables_dir), _resolved(spark, tables_dir))


def birth_date_repairs(spark, tables_dir):
    """People whose missing birth date leaves requests undecided, with the date that their page gives."""
    asked = stored(M.undecided_people(verdict_table(spark, tables_dir)), "undecided-people")
    dates = X.birth_dates_of(flat_pages(spark, tables_dir), allow_list(spark, tables_dir), asked)
    return asked.join(dates, "id", "left").select("id", "title", "requests", "page_value", "page_date")


def place_tokens_job(spark, tables_dir):
    """Each person's birth and death places as one list of comma-separated parts."""
    p = indexed(spark, tables_dir).persons
    return p.select("id", place_tokens(F.col("birth_place"), F.col("death_place")).alias("places"))


def _persons(spark, tables_dir):
    return indexed(spark, tables_dir).persons


def contemporaries(spark, tables_dir):
    """Every pair of indexed persons who could have met, with the likelihood."""
    return M.contemporaries(_persons(spark, tables_dir)).select("id_a", "id_b", "verdict", "likelihood")


def contemporaries_same_place(spark, tables_dir):
    """Contemporary pairs sharing a place part, with the shared parts."""
    return M.contemporaries_same_place(_persons(spark, tables_dir))


def contemporary_counts(spark, tables_dir):
    """Per person, how many others could have met them (and how many open-ended)."""
    return M.contemporary_counts(_persons(spark, tables_dir))


def approx_contemporary_counts(spark, tables_dir):
    """Estimated contemporaries per person (computed exactly by range counts)."""
    counts = M.contemporary_counts(_persons(spark, tables_dir))
    return counts.select("id", F.col("contemporaries").cast("double").alias("estimate"))


def name_ambiguity(spark, tables_dir):
    """Names carried by several persons, with their ids."""
    return M.name_ambiguity(_persons(spark, tables_dir))


def title_collisions(spark, tables_dir):
    """Titles held by several persons, with their ids."""
    return M.title_collisions(_persons(spark, tables_dir))


def place_gazetteer(spark, tables_dir):
    """Every place part with the persons born, died or either there."""
    return M.place_gazetteer(_persons(spark, tables_dir))


def births_by_century(spark, tables_dir):
    """Persons per century of birth, BC centuries negative."""
    return M.births_by_century(_persons(spark, tables_dir))


def alive_per_decade(spark, tables_dir):
    """Persons alive on 1 January of each decade year from -800 to 2020."""
    return M.alive_per_decade(_persons(spark, tables_dir)).select(
        F.col("decade").cast("int"), "alive", "open")


def most_requested_people(spark, tables_dir):
    """Persons ranked by how many requests name them."""
    return M.most_requested_people(pairs_table(spark, tables_dir), _resolved(spark, tables_dir),
                                   _persons(spark, tables_dir))


def alias_clusters(spark, tables_dir):
    """Connected groups of persons linked by shared names."""
    return G.alias_clusters(_persons(spark, tables_dir))


def meet_chain_length(spark, tables_dir):
    """Per request, the fewest could-have-met links joining the two people (up to six)."""
    persons = _persons(spark, tables_dir)
    resolved = _resolved(spark, tables_dir).where(F.col("birth_date").isNotNull())
    p = M.distinct_pairs(pairs_table(spark, tables_dir))
    a = resolved.select(F.col("query_id").alias("query_a"), F.col("id").alias("a_id"))
    b = resolved.select(F.col("query_id").alias("query_b"), F.col("id").alias("b_id"))
    requests = p.join(a, "query_a").join(b, "query_b").select("pair_id", "a_id", "b_id")
    return G.chain_hops(persons, requests)


def approx_lifespan_quantiles(spark, tables_dir):
    """Approximate lifespan quantiles in days."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    p = _persons(spark, tables_dir).where(
        F.col("birth_date").isNotNull() & F.col("death_date").isNotNull() & (F.col("death_date") >= F.col("birth_date")))
    span = F.datediff("death_date", "birth_date").cast("bigint")
    got = p.agg(F.percentile_approx(span, qs, 10000).alias("v"))
    return got.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("lifespan_days")))) \
        .select(F.col("q").cast("double"), F.col("lifespan_days").cast("bigint"))


def approx_distinct_names(spark, tables_dir):
    """Estimated numbers of distinct names and distinct place parts."""
    p = _persons(spark, tables_dir)
    empty = F.array().cast("array<string>")
    tagged = F.concat(
        F.transform(F.coalesce("names", empty), lambda v: F.struct(F.lit("n").alias("k"), v.alias("v"))),
        F.transform(F.concat(F.coalesce(M.place_parts_trimmed(F.col("birth_place")), empty),
                             F.coalesce(M.place_parts_trimmed(F.col("death_place")), empty)),
                    lambda v: F.struct(F.lit("p").alias("k"), v.alias("v"))),
    )
    rows = p.select(F.inline(tagged))
    return rows.agg(
        F.approx_count_distinct(F.when(F.col("k") == "n", F.col("v")), 0.005).cast("double").alias("distinct_names"),
        F.approx_count_distinct(F.when(F.col("k") == "p", F.col("v")), 0.005).cast("double").alias("distinct_places"),
    )


def dump_index_drift(spark, tables_dir):
    """Per id, how the dump's extracted record relates to the indexed one.

    status is 'only_dump', 'only_files', 'same' or 'changed'; ``changed`` lists the
    person fields whose values differ.  A refresh from the dump would touch exactly
    the 'only_dump' and 'changed' ids.
    """
    fields = ["title", "names", "birth_date", "death_date", "birth_place", "death_place"]
    dump = extract_persons(spark, tables_dir).select("id", F.struct(*fields).alias("d"))
    files = indexed(spark, tables_dir).persons.select("id", F.struct(*fields).alias("f"))
    both = dump.join(files, "id", "full")
    diffs = F.filter(F.array(*[
        F.when(~F.col(f"d.{c}").eqNullSafe(F.col(f"f.{c}")), F.lit(c)) for c in fields
    ]), lambda x: x.isNotNull())
    status = (F.when(F.col("f").isNull(), "only_dump").when(F.col("d").isNull(), "only_files")
              .when(F.size(diffs) == 0, "same").otherwise("changed"))
    return both.select("id", status.alias("status"),
                       F.when(F.col("d").isNotNull() & F.col("f").isNotNull(), diffs)
                       .otherwise(F.array().cast("array<string>")).alias("changed"))
