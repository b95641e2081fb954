"""SQL statements (DuckDB dialect) stating what some jobs return, used as tests.

Each statement reads the tables as views named after them and returns the same
columns as the job of the same name.  Only jobs whose whole result SQL can state
plainly have an entry.
"""

PAGE_TEXT = """
SELECT page_id AS id, title, revision.text._VALUE AS text FROM dump_pages
"""

READ_PAGES = """
SELECT page_id, title, ns, redirect_title, revision.rev_id AS rev_id, revision.parent_id AS parent_id,
       revision."timestamp" AS rev_timestamp, revision.text._VALUE AS text, revision.text._bytes AS text_bytes
FROM dump_pages
"""

LATEST_PAGE_REVISIONS = """
WITH revs AS (
  SELECT DISTINCT page_id, revision.rev_id AS rev_id, revision."timestamp" AS rev_timestamp, title, ns,
         redirect_title, revision.text._VALUE AS text
  FROM dump_pages
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_timestamp DESC, rev_id DESC) AS r,
         count(DISTINCT rev_id) OVER (PARTITION BY page_id) AS revisions
  FROM revs
)
SELECT page_id, rev_id, rev_timestamp, title, ns, redirect_title, text, revisions FROM ranked WHERE r = 1
"""

CLEAN_TITLES = """
SELECT title,
       translate(replace(CASE WHEN title LIKE '%User:%' OR title LIKE '%Wikipedia:%' OR title LIKE '%Talk:%'
                                   OR title LIKE '%Template:%'
                              THEN substr(title, strpos(title, ':') + 1) ELSE title END, '"', ''''),
                 '/\\:*?<>|', '--------') AS clean_title
FROM (SELECT DISTINCT title FROM dump_pages)
"""

# Person lines: a complete JSON object with an integer id and a string title.
_PERSON_LINES = """
WITH counted AS (
  SELECT * FROM person_files
  WHERE file_name LIKE '%.json' AND regexp_matches(line, '\\S')
), typed AS (
  SELECT *,
         CASE WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
              WHEN coalesce(json_type(line, '$.id'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_id'
              WHEN coalesce(json_type(line, '$.title'), '') <> 'VARCHAR' THEN 'bad_title'
         END AS reason
  FROM counted
)
"""

PERSON_LINE_REJECTS = _PERSON_LINES + """
SELECT batch, file_name, line_no, line, reason FROM typed WHERE reason IS NOT NULL
"""

# The indexed persons' ids, titles and names: the latest line per id.
_INDEXED = _PERSON_LINES + """
, persons AS (
  SELECT CAST(json_extract(line, '$.id') AS BIGINT) AS id,
         arg_max(json_extract_string(line, '$.title'), (batch, written_at, file_name, line_no)) AS title,
         arg_max(CASE WHEN json_type(line, '$.names') = 'ARRAY'
                      THEN json_extract_string(line, '$.names[*]') END,
                 (batch, written_at, file_name, line_no)) AS names
  FROM typed WHERE reason IS NULL GROUP BY 1
)
"""

TITLE_COLLISIONS = _INDEXED + """
SELECT title, count(DISTINCT id) AS persons, list(DISTINCT id ORDER BY id) AS ids
FROM persons GROUP BY title HAVING count(DISTINCT id) >= 2
"""

NAME_AMBIGUITY = _INDEXED + """
, named AS (SELECT DISTINCT id, unnest(names) AS name FROM persons)
SELECT name, count(DISTINCT id) AS persons, list(DISTINCT id ORDER BY id) AS ids
FROM named WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
"""

REQUEST_WINDOWS = """
WITH requests AS (SELECT DISTINCT pair_id, session_id, asked_at, received_at FROM meet_pairs),
windows AS (
  SELECT pair_id, session_id, date_trunc('hour', asked_at) AS window_start,
         date_trunc('hour', asked_at) + INTERVAL 1 HOUR AS window_end, received_at
  FROM requests
)
SELECT window_start, window_end, count(DISTINCT pair_id) AS requests, count(DISTINCT session_id) AS sessions
FROM windows WHERE received_at <= window_end + INTERVAL 6 HOUR
GROUP BY window_start, window_end
"""

# Person records per valid line: missing values (absent, JSON null, 'null') are NULL;
# dates must read 'yyyy-MM-dd' with an optional '-' and at least four year digits.
_PERSON_RECORDS = _PERSON_LINES + """
, fields AS (
  SELECT batch, file_name, line_no, written_at,
         CAST(json_extract(line, '$.id') AS BIGINT) AS id,
         json_extract_string(line, '$.title') AS title,
         CASE WHEN json_type(line, '$.names') = 'ARRAY' THEN json_extract_string(line, '$.names[*]') END AS names,
         CASE WHEN json_type(line, '$.birth_date') = 'VARCHAR' THEN json_extract_string(line, '$.birth_date') END AS bd,
         CASE WHEN json_type(line, '$.death_date') = 'VARCHAR' THEN json_extract_string(line, '$.death_date') END AS dd,
         nullif(CASE WHEN json_type(line, '$.birth_place') = 'VARCHAR'
                     THEN json_extract_string(line, '$.birth_place') END, 'null') AS birth_place,
         nullif(CASE WHEN json_type(line, '$.death_place') = 'VARCHAR'
                     THEN json_extract_string(line, '$.death_place') END, 'null') AS death_place
  FROM typed WHERE reason IS NULL
), records AS (
  SELECT *,
    CASE WHEN regexp_matches(bd, '^-?[0-9]{4,}-[0-9]{2}-[0-9]{2}$')
              AND CAST(regexp_extract(bd, '^-?([0-9]+)-', 1) AS BIGINT) <= 9999
         THEN try(make_date(CAST(regexp_extract(bd, '^(-?[0-9]+)-', 1) AS BIGINT),
                            CAST(regexp_extract(bd, '-([0-9]{2})-[0-9]{2}$', 1) AS BIGINT),
                            CAST(regexp_extract(bd, '-([0-9]{2})$', 1) AS BIGINT))) END AS birth_date,
    CASE WHEN regexp_matches(dd, '^-?[0-9]{4,}-[0-9]{2}-[0-9]{2}$')
              AND CAST(regexp_extract(dd, '^-?([0-9]+)-', 1) AS BIGINT) <= 9999
         THEN try(make_date(CAST(regexp_extract(dd, '^(-?[0-9]+)-', 1) AS BIGINT),
                            CAST(regexp_extract(dd, '-([0-9]{2})-[0-9]{2}$', 1) AS BIGINT),
                            CAST(regexp_extract(dd, '-([0-9]{2})$', 1) AS BIGINT))) END AS death_date
  FROM fields
)
"""

LOAD_PERSON_FILES = _PERSON_RECORDS + """
SELECT batch, file_name, line_no, written_at, id, title, names, birth_date, death_date, birth_place, death_place
FROM records
"""

_PERSONS = _PERSON_RECORDS + """
, winners AS (
  SELECT id, arg_max({'title': title, 'names': names, 'birth_date': birth_date, 'death_date': death_date,
                      'birth_place': birth_place, 'death_place': death_place, 'batch': batch},
                     (batch, written_at, file_name, line_no)) AS r
  FROM records GROUP BY id
), persons AS (
  SELECT id, r.title AS title, r.names AS names, r.birth_date AS birth_date, r.death_date AS death_date,
         r.birth_place AS birth_place, r.death_place AS death_place, r.batch AS batch
  FROM winners
)
"""

UPSERT_PERSONS = _PERSONS + """
SELECT id, title, names, birth_date, death_date, birth_place, death_place, batch FROM persons
"""


def _parts(place: str) -> str:
    """Comma-separated parts of a place, trailing empty parts dropped (SQL text)."""
    trimmed = f"regexp_replace({place}, ',+$', '')"
    return (f"CASE WHEN {place} IS NULL OR {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({trimmed}, ',') END")


_PLACE_LIST = (f"CASE WHEN birth_place IS NULL AND death_place IS NULL THEN NULL "
               f"ELSE list_concat({_parts('birth_place')}, {_parts('death_place')}) END")

PLACE_TOKENS = _PERSONS + f"""
SELECT id, {_PLACE_LIST} AS places FROM persons
"""

# Every pair of dated persons with different titles whose lifespans allow a meeting.
_PAIRS = _PERSONS + f"""
, dated AS (
  SELECT id, title, birth_date AS b, death_date AS d, {_PLACE_LIST} AS places
  FROM persons WHERE birth_date IS NOT NULL
), pairs AS (
  SELECT x.id AS id_a, y.id AS id_b,
         CASE WHEN x.b = y.b THEN 'could_meet'
              WHEN (CASE WHEN x.b < y.b THEN x.d ELSE y.d END) IS NULL THEN 'could_meet_open'
              ELSE 'could_meet' END AS verdict,
         CASE WHEN x.places IS NULL OR y.places IS NULL THEN NULL
              WHEN list_has_any(x.places, y.places) THEN 'HIGH' ELSE 'LOW' END AS likelihood
  FROM dated x JOIN dated y ON x.id < y.id AND x.title <> y.title
  WHERE x.b = y.b
     OR (CASE WHEN x.b < y.b THEN x.d ELSE y.d END) IS NULL
     OR (CASE WHEN x.b < y.b THEN x.d ELSE y.d END) >= greatest(x.b, y.b)
)
"""

CONTEMPORARIES = _PAIRS + """
SELECT id_a, id_b, verdict, likelihood FROM pairs
"""

CONTEMPORARY_COUNTS = _PAIRS + """
, sides AS (SELECT id_a AS id, verdict FROM pairs UNION ALL SELECT id_b AS id, verdict FROM pairs)
SELECT d.id, coalesce(c.n, 0) AS contemporaries, coalesce(c.o, 0) AS open
FROM dated d LEFT JOIN (
  SELECT id, count(*) AS n, count(*) FILTER (WHERE verdict = 'could_meet_open') AS o FROM sides GROUP BY id
) c USING (id)
"""

BIRTHS_BY_CENTURY = _PERSONS + """
SELECT CAST(CASE WHEN y >= 1 THEN floor((y - 1) / 100) + 1
                 WHEN y <= -1 THEN -(floor((-y - 1) / 100) + 1) ELSE 0 END AS INTEGER) AS century,
       count(*) AS persons, count(death_date) AS with_death
FROM (SELECT year(birth_date) AS y, death_date FROM persons WHERE birth_date IS NOT NULL)
GROUP BY 1
"""

ALIVE_PER_DECADE = _PERSONS + """
SELECT CAST(t.d AS INTEGER) AS decade, count(*) AS alive, count(*) FILTER (WHERE death_date IS NULL) AS open
FROM persons, range(-800, 2021, 10) AS t(d)
WHERE birth_date IS NOT NULL AND birth_date <= make_date(t.d, 1, 1)
  AND (death_date IS NULL OR death_date >= make_date(t.d, 1, 1))
GROUP BY t.d
"""

PLACE_GAZETTEER = _PERSONS + """
, raw_parts AS (
  SELECT id, 'b' AS side, unnest(string_split(birth_place, ',')) AS raw FROM persons WHERE birth_place IS NOT NULL
  UNION ALL
  SELECT id, 'd' AS side, unnest(string_split(death_place, ',')) AS raw FROM persons WHERE death_place IS NOT NULL
), parts AS (
  SELECT id, side, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS part FROM raw_parts
)
SELECT part, count(DISTINCT id) FILTER (WHERE side = 'b') AS births,
       count(DISTINCT id) FILTER (WHERE side = 'd') AS deaths, count(DISTINCT id) AS persons
FROM parts WHERE part <> '' GROUP BY part
"""

_ISO = "printf('%s%04d-%02d-%02d', CASE WHEN year({d}) < 0 THEN '-' ELSE '' END, abs(year({d})), month({d}), day({d}))"

FIELD_VALUES = _PERSONS + f"""
SELECT id, 'title' AS field, 0 AS ordinal, title AS value FROM persons WHERE title IS NOT NULL
UNION ALL
SELECT id, 'names', CAST(i - 1 AS INTEGER), names[i]
FROM (SELECT id, names, unnest(range(1, len(names) + 1)) AS i FROM persons WHERE names IS NOT NULL)
WHERE names[i] IS NOT NULL
UNION ALL
SELECT id, 'birth_date', 0, {_ISO.format(d='birth_date')} FROM persons WHERE birth_date IS NOT NULL
UNION ALL
SELECT id, 'death_date', 0, {_ISO.format(d='death_date')} FROM persons WHERE death_date IS NOT NULL
UNION ALL
SELECT id, 'birth_place', 0, birth_place FROM persons WHERE birth_place IS NOT NULL
UNION ALL
SELECT id, 'death_place', 0, death_place FROM persons WHERE death_place IS NOT NULL
"""


_TOKEN = "'[\\p{L}\\p{M}\\p{N}_]+(?:[''’.][\\p{L}\\p{M}\\p{N}_]+)*'"
_STOP = ("['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', "
         "'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', "
         "'they', 'this', 'to', 'was', 'will', 'with']")

# Index statistics over the persons: kept tokens with positions, then BM25 inputs.
_INDEX = _PERSONS + f"""
, fvals AS (
  SELECT id, 'title' AS field, [title] AS vals FROM persons WHERE title IS NOT NULL
  UNION ALL SELECT id, 'names', list_filter(names, lambda x: x IS NOT NULL) FROM persons WHERE names IS NOT NULL
  UNION ALL SELECT id, 'birth_date', [{_ISO.format(d='birth_date')}] FROM persons WHERE birth_date IS NOT NULL
  UNION ALL SELECT id, 'death_date', [{_ISO.format(d='death_date')}] FROM persons WHERE death_date IS NOT NULL
  UNION ALL SELECT id, 'birth_place', [birth_place] FROM persons WHERE birth_place IS NOT NULL
  UNION ALL SELECT id, 'death_place', [death_place] FROM persons WHERE death_place IS NOT NULL
), toks AS (
  SELECT id, field,
         flatten(list_transform(vals, lambda v: list_transform(regexp_extract_all(v, {_TOKEN}), lambda t: lower(t)))) AS ts
  FROM fvals
), kept AS (
  SELECT id, field, term FROM (SELECT id, field, unnest(ts) AS term FROM toks)
  WHERE NOT list_contains({_STOP}, term)
), tf AS (SELECT field, term, id, count(*) AS tf FROM kept GROUP BY ALL),
flen AS (SELECT field, id, count(*) AS field_len FROM kept GROUP BY ALL),
dfs AS (SELECT field, term, count(DISTINCT id) AS df FROM kept GROUP BY ALL),
fstats AS (SELECT field, count(*) AS doc_count, avg(field_len) AS avg_len FROM flen GROUP BY field)
"""

# Queries made only of top-level term clauses, scored with BM25 (k1 = 1.2, b = 0.75).
SEARCH_TERMS = _INDEX + f"""
, clauses AS (SELECT DISTINCT * FROM query_clauses),
eligible AS (
  SELECT query_id FROM clauses GROUP BY query_id
  HAVING bool_and(kind = 'term' AND parent_id IS NULL)
), qterms AS (
  SELECT query_id, clause_id, occur, field, boost, unnest(terms) AS term FROM (
    SELECT c.query_id, clause_id, occur, coalesce(field, 'names') AS field, boost,
           list_filter(list_transform(regexp_extract_all(value, {_TOKEN}), lambda t: lower(t)),
                       lambda t: NOT list_contains({_STOP}, t)) AS terms
    FROM clauses c JOIN eligible USING (query_id))
), usable AS (
  SELECT query_id, count(DISTINCT clause_id) FILTER (WHERE occur = 'must') AS n_must,
         count(DISTINCT clause_id) FILTER (WHERE occur = 'should') AS n_should
  FROM qterms GROUP BY query_id
), hits AS (
  SELECT q.query_id, q.clause_id, q.occur, t.id,
         sum(q.boost * ln(1 + (s.doc_count - d.df + 0.5) / (d.df + 0.5))
             * t.tf * 2.2 / (t.tf + 1.2 * (0.25 + 0.75 * l.field_len / s.avg_len))) AS score
  FROM qterms q JOIN tf t USING (field, term) JOIN dfs d USING (field, term)
       JOIN flen l ON l.field = q.field AND l.id = t.id JOIN fstats s ON s.field = q.field
  GROUP BY ALL
), per AS (
  SELECT query_id, id,
         count(*) FILTER (WHERE occur = 'must') AS must_hits,
         count(*) FILTER (WHERE occur = 'should') AS should_hits,
         count(*) FILTER (WHERE occur = 'must_not') AS not_hits,
         sum(score) FILTER (WHERE occur <> 'must_not') AS score
  FROM hits GROUP BY ALL
)
SELECT query_id, id, round(coalesce(score, 0), 6) AS score
FROM per JOIN usable USING (query_id)
WHERE must_hits = n_must AND not_hits = 0 AND (n_must > 0 OR should_hits > 0) AND n_must + n_should > 0
"""


ALL: dict[str, str] = {
    "page_text": PAGE_TEXT,
    "read_pages": READ_PAGES,
    "latest_page_revisions": LATEST_PAGE_REVISIONS,
    "clean_titles": CLEAN_TITLES,
    "person_line_rejects": PERSON_LINE_REJECTS,
    "title_collisions": TITLE_COLLISIONS,
    "name_ambiguity": NAME_AMBIGUITY,
    "request_windows": REQUEST_WINDOWS,
    "load_person_files": LOAD_PERSON_FILES,
    "upsert_persons": UPSERT_PERSONS,
    "place_tokens": PLACE_TOKENS,
    "contemporaries": CONTEMPORARIES,
    "contemporary_counts": CONTEMPORARY_COUNTS,
    "births_by_century": BIRTHS_BY_CENTURY,
    "alive_per_decade": ALIVE_PER_DECADE,
    "place_gazetteer": PLACE_GAZETTEER,
    "field_values": FIELD_VALUES,
    "search_terms": SEARCH_TERMS,
}
