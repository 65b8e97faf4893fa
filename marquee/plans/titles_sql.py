"""What the jobs over ``title_feed`` and ``title_store`` return, as DuckDB SQL.

Each constant states one job's rules a second time, as plain SQL over the tables registered as views
under their own names.  ``CLEANED_FEED_SQL`` is the cleaned feed; most others select from it.
"""

from __future__ import annotations

from marquee.functions.dates import MONTHS, MONTHS_SHORT
from marquee.schema import CATALOGUE_COLUMNS, NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_FEED_TEXT = ("source_file", "show_id", "type", "title", "director", "cast_members", "country",
              "date_added", "release_year", "rating", "duration", "listed_in", "description")


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _parse(x: str) -> list[str]:
    long_re = "(" + "|".join(MONTHS) + ") [0-9]{1,2}, [0-9]{4}"
    short_re = "(" + "|".join(MONTHS_SHORT) + ") [0-9]{1,2}, [0-9]{4}"
    return [
        f"CASE WHEN regexp_full_match({x}, '{long_re}') THEN try_strptime({x}, '%B %d, %Y') END",
        f"CASE WHEN regexp_full_match({x}, '{short_re}') THEN try_strptime({x}, '%b %d, %Y') END",
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') END",
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END",
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y') END",
    ]


def _year(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS BIGINT) END")


def _format_index(x: str) -> str:
    p = _parse(x)
    return "CASE " + " ".join(f"WHEN ({p[i]}) IS NOT NULL THEN {i}" for i in range(5)) + " ELSE -1 END"


def _by_index(x: str, idx: str) -> str:
    p = _parse(x)
    return ("CASE " + " ".join(f"WHEN {idx} = {i} THEN {p[i]}" for i in range(5))
            + f" ELSE coalesce({', '.join(p)}) END")


_TYPED = f"""
WITH base AS (
  SELECT * REPLACE ({', '.join(f'{_tok(c)} AS {c}' for c in _FEED_TEXT)}) FROM title_feed
), titled AS (
  SELECT * FROM base WHERE title IS NOT NULL
), choice AS (
  SELECT {_format_index('v')} AS idx
  FROM (SELECT arg_min(date_added, row_id) AS v FROM titled WHERE date_added IS NOT NULL)
), typed AS (
  SELECT t.* REPLACE (
    CAST({_by_index('t.date_added', 'c.idx')} AS TIMESTAMP) AS date_added,
    {_year('t.release_year')} AS release_year,
    coalesce(t.country, 'Unknown') AS country)
  FROM titled t, choice c
)"""
CLEANED_FEED_SQL = f"""{_TYPED}
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY title, date_added ORDER BY row_id) = 1
"""


def _over_cleaned(select: str) -> str:
    return f"WITH cleaned AS ({CLEANED_FEED_SQL}) {select}"


_TRIM = "regexp_replace({c}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')"


def _trim(c: str) -> str:
    return _TRIM.format(c=c)


def _staging(src: str) -> str:
    return (f"SELECT CAST(show_id AS VARCHAR) AS show_id, {_trim('title')} AS title, {_trim('type')} AS type, "
            f"{_trim('country')} AS country, CAST(release_year AS INTEGER) AS release_year, "
            f"CAST(date_added AS TIMESTAMP) AS date_added, listed_in, description FROM {src} WHERE title IS NOT NULL")


def _mart(staging: str) -> str:
    return f"""
SELECT coalesce(nullif(country, ''), 'Unknown') AS country,
       CAST(count(*) AS BIGINT) AS title_count,
       CAST(count(*) FILTER (WHERE type = 'Movie') AS BIGINT) AS movie_count,
       CAST(count(*) FILTER (WHERE type = 'TV Show') AS BIGINT) AS tv_show_count,
       CAST(min(release_year) AS INTEGER) AS min_release_year,
       CAST(max(release_year) AS INTEGER) AS max_release_year
FROM ({staging}) s GROUP BY 1 ORDER BY title_count DESC, country"""


def _top(src: str, count: str, name: str, keep_null: bool) -> str:
    where = "" if keep_null else "WHERE country IS NOT NULL"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {name} DESC, country ASC NULLS LAST) AS INTEGER) AS rank, country, {name}
FROM (SELECT country, CAST({count} AS BIGINT) AS {name} FROM {src} {where} GROUP BY country)
ORDER BY {name} DESC, country ASC NULLS LAST LIMIT 10"""


CLEAN_TITLES_SQL = CLEANED_FEED_SQL
COUNT_TITLES_SQL = _over_cleaned("SELECT CAST(count(*) AS BIGINT) AS nb_titres FROM cleaned")
DISTINCT_COUNTRIES_SQL = _over_cleaned("SELECT CAST(count(DISTINCT country) AS BIGINT) AS nb_pays_uniques FROM cleaned")
COUNT_BY_TYPE_SQL = _over_cleaned("SELECT type, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY type")
COUNT_BY_YEAR_SQL = _over_cleaned(
    "SELECT release_year, CAST(count(*) AS BIGINT) AS n FROM cleaned WHERE release_year IS NOT NULL GROUP BY 1")
MISSING_DATE_RATE_SQL = _over_cleaned(
    "SELECT avg(CASE WHEN date_added IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS taux_date_added_manquante FROM cleaned")
TOP_COUNTRIES_SQL = _over_cleaned(_top("cleaned", "count(*)", "n", keep_null=False))
COUNTRY_BAR_WIDTHS_SQL = _over_cleaned(
    f"SELECT country, n, CAST(floor(n / max(n) OVER () * 300) AS INTEGER) AS width "
    f"FROM ({_top('cleaned', 'count(*)', 'n', keep_null=False)})")
ROW_RECONCILIATION_SQL = _over_cleaned(
    "SELECT r AS raw_rows, c AS cleaned_rows, r - c AS dropped_rows FROM "
    "(SELECT CAST((SELECT count(*) FROM title_feed) AS BIGINT) AS r, CAST((SELECT count(*) FROM cleaned) AS BIGINT) AS c)")
RECONCILE_BY_FILE_SQL = _over_cleaned(
    "SELECT f.source_file, CAST(f.n AS BIGINT) AS raw_rows, CAST(coalesce(k.n, 0) AS BIGINT) AS cleaned_rows, "
    "CAST(f.n - coalesce(k.n, 0) AS BIGINT) AS dropped_rows FROM "
    "(SELECT source_file, count(*) n FROM title_feed GROUP BY 1) f LEFT JOIN "
    "(SELECT source_file, count(*) n FROM cleaned GROUP BY 1) k USING (source_file)")
CLEANING_LOSSES_SQL = f"""{_TYPED}, marked AS (
  SELECT t.row_id, t.source_file, t.line_no, t.date_added, t.release_year,
         {_tok('f.date_added')} AS raw_date, {_tok('f.release_year')} AS raw_year,
         first_value(t.row_id) OVER (PARTITION BY t.title, t.date_added ORDER BY t.row_id) AS kept
  FROM typed t JOIN title_feed f USING (row_id)
)
SELECT row_id, source_file, line_no, 'missing_title' AS reason, CAST(NULL AS VARCHAR) AS lost_value,
       CAST(NULL AS BIGINT) AS kept_row_id
FROM title_feed WHERE row_id NOT IN (SELECT row_id FROM typed)
UNION ALL SELECT row_id, source_file, line_no, 'duplicate', NULL, kept FROM marked WHERE row_id <> kept
UNION ALL SELECT row_id, source_file, line_no, 'bad_date', raw_date, NULL
FROM marked WHERE row_id = kept AND date_added IS NULL AND raw_date IS NOT NULL
UNION ALL SELECT row_id, source_file, line_no, 'bad_year', raw_year, NULL
FROM marked WHERE row_id = kept AND release_year IS NULL AND raw_year IS NOT NULL"""
TITLE_HISTORY_SQL = f"""{_TYPED}, states AS (
  SELECT * FROM typed WHERE show_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY show_id, drop_date ORDER BY row_id DESC) = 1
), compared AS (
  SELECT *, row_number() OVER entry AS place, lag(title) OVER entry AS title0, lag(type) OVER entry AS type0,
         lag(country) OVER entry AS country0, lag(release_year) OVER entry AS year0, lag(date_added) OVER entry AS date0
  FROM states WINDOW entry AS (PARTITION BY show_id ORDER BY drop_date)
)
SELECT show_id, title, type, country, release_year, date_added, drop_date AS valid_from,
       lead(drop_date) OVER (PARTITION BY show_id ORDER BY drop_date) AS valid_to
FROM compared
WHERE place = 1 OR title IS DISTINCT FROM title0 OR type IS DISTINCT FROM type0 OR country IS DISTINCT FROM country0
   OR release_year IS DISTINCT FROM year0 OR date_added IS DISTINCT FROM date0"""


def _latest(column: str, text: bool = True) -> str:
    usable = f"{_trim(column)} <> ''" if text else f"{column} IS NOT NULL"
    return f"last({column} ORDER BY drop_date NULLS FIRST, row_id) FILTER (WHERE {usable})"


BEST_KNOWN_CATALOGUE_SQL = f"""{_TYPED.replace("coalesce(t.country, 'Unknown')", "t.country")}
SELECT show_id, {_latest('type')} AS type, {_latest('title')} AS title, {_latest('director')} AS director,
       {_latest('cast_members')} AS cast_members, coalesce({_latest('country')}, 'Unknown') AS country,
       {_latest('date_added', text=False)} AS date_added, {_latest('release_year', text=False)} AS release_year,
       {_latest('rating')} AS rating, {_latest('duration')} AS duration, {_latest('listed_in')} AS listed_in,
       {_latest('description')} AS description
FROM typed WHERE show_id IS NOT NULL GROUP BY show_id HAVING {_latest('title')} IS NOT NULL"""
CATALOGUE_CUBE_SQL = f"""
WITH entries AS ({BEST_KNOWN_CATALOGUE_SQL}),
countries AS (SELECT show_id, {_trim('part')} AS country FROM (SELECT show_id, unnest(string_split(country, ',')) AS part FROM entries) WHERE {_trim('part')} <> ''),
genres AS (SELECT show_id, {_trim('part')} AS genre FROM (SELECT show_id, unnest(string_split(listed_in, ',')) AS part FROM entries) WHERE {_trim('part')} <> '')
SELECT c.country, g.genre, e.release_year, count(DISTINCT e.show_id) AS title_count,
       count(DISTINCT e.show_id) FILTER (WHERE {_trim('e.type')} = 'Movie') AS movie_count,
       count(DISTINCT e.show_id) FILTER (WHERE {_trim('e.type')} = 'TV Show') AS tv_show_count
FROM entries e LEFT JOIN countries c USING (show_id) LEFT JOIN genres g USING (show_id)
GROUP BY CUBE (c.country, g.genre, e.release_year)
HAVING (grouping(c.country) = 1 OR c.country IS NOT NULL) AND (grouping(g.genre) = 1 OR g.genre IS NOT NULL)
   AND (grouping(e.release_year) = 1 OR e.release_year IS NOT NULL)"""
_CREDITS = f"""
WITH RECURSIVE entries AS ({BEST_KNOWN_CATALOGUE_SQL}),
credits AS (
  SELECT show_id, role, {_trim('part')} AS name FROM (
    SELECT show_id, 'director' AS role, unnest(string_split(director, ',')) AS part FROM entries
    UNION ALL SELECT show_id, 'cast', unnest(string_split(cast_members, ',')) FROM entries)
  WHERE {_trim('part')} <> '')"""
PEOPLE_PROFILES_SQL = f"""{_CREDITS},
people AS (SELECT DISTINCT show_id, name FROM credits),
shared AS (SELECT a.name, b.name AS other, count(*) AS n FROM people a JOIN people b ON a.show_id = b.show_id AND a.name <> b.name GROUP BY 1, 2),
top AS (SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, other) = 1)
SELECT c.name, count(DISTINCT c.show_id) FILTER (WHERE role = 'director') AS directed_count,
       count(DISTINCT c.show_id) FILTER (WHERE role = 'cast') AS cast_count,
       min(e.release_year) AS first_year, max(e.release_year) AS last_year, any_value(t.other) AS top_colleague, coalesce(any_value(t.n), 0) AS shared_count
FROM credits c JOIN entries e USING (show_id) LEFT JOIN top t ON t.name = c.name GROUP BY c.name"""
DUPLICATE_ENTRIES_SQL = f"""{_CREDITS},
keys AS (SELECT DISTINCT show_id, lower({_trim('title')}) AS title, lower(name) AS person FROM credits JOIN entries USING (show_id)),
links AS (SELECT DISTINCT a.show_id AS a, b.show_id AS b FROM keys a JOIN keys b ON a.title = b.title AND a.person = b.person AND a.show_id <> b.show_id),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT min(r.b) AS group_id, r.a AS show_id, any_value(e.title) AS title, any_value(e.type) AS type, any_value(e.release_year) AS release_year
FROM reached r JOIN entries e ON e.show_id = r.a GROUP BY r.a"""
CHECK_NOT_NULL_SQL = _over_cleaned(
    "SELECT row_id, 'title' AS column_name FROM cleaned WHERE title IS NULL UNION ALL "
    "SELECT row_id, 'country' FROM cleaned WHERE country IS NULL UNION ALL "
    "SELECT row_id, 'release_year' FROM cleaned WHERE release_year IS NULL")
CHECK_ACCEPTED_VALUES_SQL = _over_cleaned(
    "SELECT row_id, type FROM cleaned WHERE type IS NOT NULL AND type NOT IN ('Movie', 'TV Show')")
CHECK_RANGE_SQL = _over_cleaned(
    "SELECT row_id, release_year FROM cleaned WHERE release_year IS NOT NULL "
    "AND (release_year < 1900 OR release_year > 2030)")
CHECK_UNIQUE_SQL = _over_cleaned(
    "SELECT title, CAST(count(*) AS BIGINT) AS n FROM cleaned WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1")
VALIDATE_SCHEMA_SQL = _over_cleaned(
    "SELECT row_id, 'title' AS column_name, 'not_null' AS \"check\", CAST(NULL AS VARCHAR) AS failure_case "
    "FROM cleaned WHERE title IS NULL UNION ALL "
    "SELECT row_id, 'country', 'not_null', NULL FROM cleaned WHERE country IS NULL UNION ALL "
    "SELECT row_id, 'type', 'accepted_values', type FROM cleaned "
    "WHERE type IS NOT NULL AND type NOT IN ('Movie', 'TV Show') UNION ALL "
    "SELECT row_id, 'release_year', 'in_range', CAST(release_year AS VARCHAR) FROM cleaned "
    "WHERE release_year IS NOT NULL AND (release_year < 1900 OR release_year > 2030)")
VALIDATION_FAILURE_COUNTS_SQL = (
    f"SELECT column_name, \"check\", CAST(count(*) AS BIGINT) AS failures FROM ({VALIDATE_SCHEMA_SQL}) "
    "GROUP BY 1, 2")
STAGING_TITLES_SQL = _over_cleaned(_staging("cleaned"))
MART_BY_COUNTRY_SQL = _over_cleaned(_mart(_staging("cleaned")))
PERCENT_LABEL_SQL = _over_cleaned(
    "SELECT drop_date, avg(CASE WHEN date_added IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS missing_rate, "
    "printf('%.1f%%', round_even(avg(CASE WHEN date_added IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE * 100, 1)) AS label "
    "FROM cleaned GROUP BY drop_date")
DROP_NULL_TITLES_SQL = f"SELECT row_id, title FROM (SELECT row_id, {_tok('title')} AS title FROM title_feed) WHERE title IS NOT NULL"
COERCE_RELEASE_YEAR_SQL = f"SELECT row_id, {_year(_tok('release_year'))} AS release_year FROM title_feed"
FILL_COUNTRY_SQL = f"SELECT row_id, coalesce({_tok('country')}, 'Unknown') AS country FROM title_feed"
TRIM_TEXT_SQL = f"SELECT row_id, {_trim('title')} AS title, {_trim('type')} AS type, {_trim('country')} AS country FROM title_feed"
PARSE_DATE_ADDED_SQL = f"""
WITH d AS (SELECT row_id, {_tok('date_added')} AS date_added FROM title_feed),
choice AS (SELECT {_format_index('v')} AS idx FROM (SELECT arg_min(date_added, row_id) AS v FROM d WHERE date_added IS NOT NULL))
SELECT row_id, CAST({_by_index('d.date_added', 'c.idx')} AS TIMESTAMP) AS date_added FROM d, choice c"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH d AS (SELECT row_id, {_tok('title')} AS title, {_tok('date_added')} AS date_added FROM title_feed),
choice AS (SELECT {_format_index('v')} AS idx FROM (SELECT arg_min(date_added, row_id) AS v FROM d WHERE date_added IS NOT NULL)),
parsed AS (SELECT row_id, title, CAST({_by_index('d.date_added', 'c.idx')} AS TIMESTAMP) AS date_added FROM d, choice c)
SELECT row_id, title, date_added FROM parsed
QUALIFY row_number() OVER (PARTITION BY title, date_added ORDER BY row_id) = 1"""

_ISO_TRIMMED = f"regexp_replace({_tok('date_added')}, '^\\s+|\\s+$', '', 'g')"
TRY_CAST_TIMESTAMP_SQL = (
    f"SELECT row_id, CASE WHEN regexp_full_match({_ISO_TRIMMED}, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?') "
    f"THEN TRY_CAST(replace({_ISO_TRIMMED}, 'T', ' ') AS TIMESTAMP) END AS date_added FROM title_feed")

# Stored-table checks.
TABLE_SCAN_SQL = "SELECT * FROM title_store"
FILTER_RELEASE_YEAR_SQL = "SELECT * FROM title_store WHERE release_year = 2020"
PROJECT_TITLE_TYPE_SQL = "SELECT title, type FROM title_store"
FILTER_RECENT_MOVIES_SQL = "SELECT * FROM title_store WHERE type = 'Movie' AND release_year >= 2020"
COUNT_WHERE_COUNTRY_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM title_store WHERE country = 'Japan'"
DEDUP_STORE_SQL = "SELECT DISTINCT * FROM title_store"
TOP_COUNTRIES_STORED_SQL = _top("title_store", "count(title)", "title_count", keep_null=True)
MART_BY_COUNTRY_STORED_SQL = _mart(_staging("title_store"))
CAST_COLUMNS_SQL = "SELECT CAST(show_id AS VARCHAR) AS show_id, CAST(release_year AS INTEGER) AS release_year FROM title_store"
BLANK_TO_UNKNOWN_SQL = "SELECT coalesce(nullif(country, ''), 'Unknown') AS country FROM title_store"
MODEL_TESTS_SQL = f"""
WITH seed AS (SELECT * FROM title_store), staging AS ({_staging('seed')}), mart AS ({_mart('SELECT * FROM staging')})
SELECT 'seed' AS model, 'title' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS failures FROM seed
UNION ALL SELECT 'seed', 'type', 'accepted_values', CAST(count(DISTINCT type) FILTER (WHERE type NOT IN ('Movie', 'TV Show')) AS BIGINT) FROM seed
UNION ALL SELECT 'staging', 'title', 'not_null', CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM staging
UNION ALL SELECT 'staging', 'release_year', 'not_null', CAST(count(*) FILTER (WHERE release_year IS NULL) AS BIGINT) FROM staging
UNION ALL SELECT 'mart', 'country', 'not_null', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM mart
UNION ALL SELECT 'mart', 'country', 'unique', CAST((SELECT count(*) FROM (SELECT country FROM mart WHERE country IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
"""
MODEL_TESTS_SQL = f"SELECT *, failures = 0 AS passed FROM ({MODEL_TESTS_SQL})"

# Grades of typed scores.
_SCORE = ("CASE WHEN regexp_full_match(regexp_replace(score_text, '^\\s+|\\s+$', '', 'g'), "
          "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
          "THEN TRY_CAST(regexp_replace(score_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
SCORE_GRADE_SQL = f"""
SELECT entry_id, score, coalesce(score >= 0 AND score <= 1, false) AS is_valid,
  CASE WHEN NOT coalesce(score >= 0 AND score <= 1, false) THEN NULL
       WHEN score >= 0.9 THEN 'A' WHEN score >= 0.8 THEN 'B' WHEN score >= 0.7 THEN 'C'
       WHEN score >= 0.6 THEN 'D' ELSE 'F' END AS grade
FROM (SELECT entry_id, {_SCORE} AS score FROM grade_inputs)"""
GRADE_DISTRIBUTION_SQL = (
    f"SELECT CASE WHEN is_valid THEN grade ELSE 'invalid' END AS grade, CAST(count(*) AS BIGINT) AS entries "
    f"FROM ({SCORE_GRADE_SQL}) GROUP BY 1")

def _summary(src: str) -> str:
    return f"""
SELECT
  CAST((SELECT count(*) FROM {src}) AS BIGINT) AS nb_titres,
  CAST((SELECT count(DISTINCT country) FROM {src}) AS BIGINT) AS nb_pays_uniques,
  (SELECT map_from_entries(list(struct_pack(k := coalesce(type, 'nan'), v := n) ORDER BY n DESC, type ASC NULLS LAST))
     FROM (SELECT type, CAST(count(*) AS BIGINT) AS n FROM {src} GROUP BY type)) AS repartition_par_type,
  (SELECT map_from_entries(list(struct_pack(k := country, v := n) ORDER BY n DESC, country))
     FROM (SELECT country, CAST(count(*) AS BIGINT) AS n FROM {src} WHERE country IS NOT NULL
           GROUP BY country ORDER BY n DESC, country LIMIT 10)) AS top_10_pays,
  (SELECT map_from_entries(list(struct_pack(k := CAST(release_year AS VARCHAR), v := n) ORDER BY release_year))
     FROM (SELECT release_year, CAST(count(*) AS BIGINT) AS n FROM {src} WHERE release_year IS NOT NULL
           GROUP BY release_year)) AS titres_par_annee,
  (SELECT CAST(avg(CASE WHEN date_added IS NULL THEN 1.0 ELSE 0.0 END) AS DOUBLE) FROM {src}) AS taux_date_added_manquante
"""


SUMMARY_REPORT_SQL = _over_cleaned(_summary("cleaned"))

DAILY_CLEANED_SQL = f"""
WITH base AS (
  SELECT * REPLACE ({', '.join(f'{_tok(c)} AS {c}' for c in _FEED_TEXT)}) FROM title_feed
), titled AS (
  SELECT * FROM base WHERE title IS NOT NULL
), choice AS (
  SELECT drop_date, {_format_index('v')} AS idx
  FROM (SELECT drop_date, arg_min(date_added, row_id) AS v FROM titled WHERE date_added IS NOT NULL GROUP BY drop_date)
), typed AS (
  SELECT t.* REPLACE (
    CAST({_by_index('t.date_added', 'coalesce(c.idx, -1)')} AS TIMESTAMP) AS date_added,
    {_year('t.release_year')} AS release_year,
    coalesce(t.country, 'Unknown') AS country)
  FROM titled t LEFT JOIN choice c USING (drop_date)
)
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY drop_date, title, date_added ORDER BY row_id) = 1
"""

REPORTS_BY_DROP_SQL = f"""
WITH cleaned AS ({DAILY_CLEANED_SQL}),
days AS (SELECT DISTINCT drop_date FROM title_feed),
totals AS (
  SELECT drop_date, CAST(count(*) AS BIGINT) AS nb_titres, CAST(count(DISTINCT country) AS BIGINT) AS nb_pays_uniques,
         CAST(avg(CASE WHEN date_added IS NULL THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS taux_date_added_manquante
  FROM cleaned GROUP BY drop_date),
types AS (
  SELECT drop_date, map_from_entries(list(struct_pack(k := coalesce(type, 'nan'), v := n) ORDER BY n DESC, type ASC NULLS LAST)) AS m
  FROM (SELECT drop_date, type, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1, 2) GROUP BY drop_date),
tops AS (
  SELECT drop_date, map_from_entries(list(struct_pack(k := country, v := n) ORDER BY n DESC, country)) AS m
  FROM (SELECT drop_date, country, CAST(count(*) AS BIGINT) AS n,
               row_number() OVER (PARTITION BY drop_date ORDER BY count(*) DESC, country) AS rk
        FROM cleaned WHERE country IS NOT NULL GROUP BY 1, 2)
  WHERE rk <= 10 GROUP BY drop_date),
years AS (
  SELECT drop_date, map_from_entries(list(struct_pack(k := CAST(release_year AS VARCHAR), v := n) ORDER BY release_year)) AS m
  FROM (SELECT drop_date, release_year, CAST(count(*) AS BIGINT) AS n FROM cleaned WHERE release_year IS NOT NULL GROUP BY 1, 2)
  GROUP BY drop_date)
SELECT d.drop_date, coalesce(t.nb_titres, 0) AS nb_titres, coalesce(t.nb_pays_uniques, 0) AS nb_pays_uniques,
       coalesce(ty.m, MAP {{}}) AS repartition_par_type, coalesce(tp.m, MAP {{}}) AS top_10_pays,
       coalesce(y.m, MAP {{}}) AS titres_par_annee, t.taux_date_added_manquante
FROM days d LEFT JOIN totals t USING (drop_date) LEFT JOIN types ty USING (drop_date)
     LEFT JOIN tops tp USING (drop_date) LEFT JOIN years y USING (drop_date)
"""
SUMMARY_REPORT_STORED_SQL = _summary("title_store")

_CATALOGUE = ", ".join(CATALOGUE_COLUMNS)


def _cleaned_by(partition: str, order: str, fixed_long_date: bool) -> str:
    """Cleaned feed with keep-first per ``partition`` + (title, date) in ``order`` order."""
    if fixed_long_date:
        date_expr = f"CAST({_parse('t.date_added')[0]} AS TIMESTAMP)"
        choice, join = "", ""
    else:
        group = f"{partition}, " if partition else ""
        choice = (f", choice AS (SELECT {group}{_format_index('v')} AS idx FROM (SELECT {group}arg_min(date_added, row_id) AS v "
                  f"FROM titled WHERE date_added IS NOT NULL {'GROUP BY ' + partition if partition else ''}))")
        join = f" LEFT JOIN choice c USING ({partition})" if partition else ", choice c"
        date_expr = f"CAST({_by_index('t.date_added', 'coalesce(c.idx, -1)')} AS TIMESTAMP)"
    keys = f"{partition}, title, date_added" if partition else "title, date_added"
    return f"""
WITH base AS (SELECT * REPLACE ({', '.join(f'{_tok(c)} AS {c}' for c in _FEED_TEXT)}) FROM title_feed),
titled AS (SELECT * FROM base WHERE title IS NOT NULL){choice},
typed AS (
  SELECT t.* REPLACE ({date_expr} AS date_added, {_year('t.release_year')} AS release_year,
                      coalesce(t.country, 'Unknown') AS country)
  FROM titled t{join})
SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"""


def _model_tests(seed: str) -> str:
    return f"""
WITH seed AS ({seed}), staging AS ({_staging('seed')}), mart AS ({_mart('SELECT * FROM staging')}),
t AS (
SELECT 'seed' AS model, 'title' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS failures FROM seed
UNION ALL SELECT 'seed', 'type', 'accepted_values', CAST(count(DISTINCT type) FILTER (WHERE type NOT IN ('Movie', 'TV Show')) AS BIGINT) FROM seed
UNION ALL SELECT 'staging', 'title', 'not_null', CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM staging
UNION ALL SELECT 'staging', 'release_year', 'not_null', CAST(count(*) FILTER (WHERE release_year IS NULL) AS BIGINT) FROM staging
UNION ALL SELECT 'mart', 'country', 'not_null', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM mart
UNION ALL SELECT 'mart', 'country', 'unique', CAST((SELECT count(*) FROM (SELECT country FROM mart WHERE country IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT))
SELECT *, failures = 0 AS passed FROM t"""


STORE_REPLACE_SQL = _over_cleaned(f"SELECT {_CATALOGUE} FROM cleaned")
STORE_APPEND_SQL = _over_cleaned(f"SELECT {_CATALOGUE} FROM title_store UNION ALL SELECT {_CATALOGUE} FROM cleaned")
STORE_FAIL_IF_EXISTS_SQL = f"SELECT {_CATALOGUE} FROM title_store"
DAILY_REPLAY_SQL = (f"WITH daily AS ({DAILY_CLEANED_SQL}) "
                    f"SELECT {_CATALOGUE} FROM title_store UNION ALL SELECT {_CATALOGUE} FROM daily")
MATERIALIZE_MODEL_SQL = _over_cleaned(
    f"SELECT 'staging' AS model, 'view' AS kind, CAST(count(*) AS BIGINT) AS row_count FROM ({_staging('cleaned')}) "
    f"UNION ALL SELECT 'mart', 'table', CAST(count(*) AS BIGINT) FROM ({_mart(_staging('cleaned'))})")
BUILD_MODELS_SQL = _model_tests(CLEANED_FEED_SQL)
TABLE_WRITE_MODES_SQL = _over_cleaned(
    "SELECT m.mode, m.mode = 'fail' AS raised_value_error, s.n AS rows_before, "
    "CASE m.mode WHEN 'replace' THEN c.n WHEN 'append' THEN s.n + c.n ELSE s.n END AS rows_after "
    "FROM (VALUES ('replace'), ('append'), ('fail')) m(mode), "
    "(SELECT CAST(count(*) AS BIGINT) AS n FROM title_store) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM cleaned) c")
RUN_PIPELINE_SQL = _over_cleaned(
    f"""SELECT q.query, q.row_count FROM (
  WITH st AS (SELECT {_CATALOGUE} FROM title_store UNION ALL SELECT {_CATALOGUE} FROM cleaned)
  SELECT 'titles_of_2020' AS query, CAST(count(*) FILTER (WHERE release_year = 2020) AS BIGINT) AS row_count FROM st
  UNION ALL SELECT 'titles_and_types', CAST(count(*) AS BIGINT) FROM st
  UNION ALL SELECT 'recent_movies', CAST(count(*) FILTER (WHERE type = 'Movie' AND release_year >= 2020) AS BIGINT) FROM st
  UNION ALL SELECT 'japan_count', CAST(1 AS BIGINT)) q""")

STREAM_CLEANED_SQL = _cleaned_by("", "landed_at, row_id", fixed_long_date=True)
STREAM_CLEAN_FEED_SQL = STREAM_CLEANED_SQL
STREAM_SUMMARY_REPORT_SQL = f"WITH kept AS ({STREAM_CLEANED_SQL}) {_summary('kept')}"
STREAM_MART_BY_COUNTRY_SQL = f"WITH kept AS ({STREAM_CLEANED_SQL}) {_mart(_staging('kept'))}"
STREAM_COUNTS_BY_DROP_SQL = (
    f"SELECT drop_date, CAST(count(*) AS BIGINT) AS raw_rows, "
    f"CAST(count(*) FILTER (WHERE ({_tok('title')}) IS NULL) AS BIGINT) AS null_titles, "
    "CAST(count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > drop_date) AS BIGINT) AS late_rows "
    "FROM title_feed GROUP BY drop_date")
STREAM_STORE_APPEND_SQL = (
    f"WITH per_file AS ({_cleaned_by('source_file', 'row_id', fixed_long_date=False)}) "
    f"SELECT {_CATALOGUE} FROM title_store UNION ALL SELECT {_CATALOGUE} FROM per_file")

STREAM_TOP_COUNTRIES_STORED_SQL = _top(f"({STREAM_STORE_APPEND_SQL})", "count(title)", "title_count", keep_null=True)
MERGE_CATALOGUE_SQL = f"""{_TYPED}, latest AS (
  SELECT * FROM typed WHERE show_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY drop_date DESC NULLS LAST, row_id DESC) = 1)
SELECT {_CATALOGUE} FROM latest
UNION ALL SELECT {_CATALOGUE} FROM title_store s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.show_id = s.show_id)"""


def _as_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c.endswith("date_added") else f"CAST({c} AS VARCHAR)"


STORE_DIFFERENCES_SQL = f"""{_TYPED}, latest AS (
  SELECT * FROM typed WHERE show_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY drop_date DESC NULLS LAST, row_id DESC) = 1)
SELECT show_id, 'not_stored' AS difference, NULL AS column_name, NULL AS stored_value, NULL AS delivered_value
FROM latest WHERE show_id NOT IN (SELECT show_id FROM title_store WHERE show_id IS NOT NULL)
UNION SELECT show_id, 'not_delivered', NULL, NULL, NULL FROM title_store WHERE show_id NOT IN (SELECT show_id FROM latest)
""" + "".join(f"""UNION SELECT show_id, 'changed', '{c}', {_as_text('s.' + c)}, {_as_text('l.' + c)}
FROM title_store s JOIN latest l USING (show_id) WHERE s.{c} IS DISTINCT FROM l.{c}
""" for c in CATALOGUE_COLUMNS if c != "show_id")
UNDO_APPEND_SQL = _over_cleaned(f"SELECT {_CATALOGUE} FROM title_store EXCEPT ALL SELECT {_CATALOGUE} FROM cleaned")

_REQUIRED = "('title', 'date_added', 'release_year', 'country', 'type')"
CHECK_TYPES_SQL = f"""
SELECT table_name, column_name, expected_type, actual_type FROM (
  SELECT table_name, column_name,
         CASE column_name WHEN 'release_year' THEN 'bigint' WHEN 'date_added' THEN 'timestamp' ELSE 'string' END AS expected_type,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns
  WHERE table_name IN ('title_feed', 'title_store') AND column_name IN {_REQUIRED})
WHERE NOT (actual_type = expected_type OR (expected_type = 'timestamp' AND actual_type = 'timestamp_ntz'))"""
REQUIRE_COLUMNS_SQL = f"""
SELECT t.table_name, r.column_name
FROM (VALUES ('title_feed'), ('title_store'), ('feed_records')) t(table_name),
     (SELECT unnest(['title', 'date_added', 'release_year', 'country', 'type']) AS column_name) r
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                  WHERE c.table_name = t.table_name AND c.column_name = r.column_name)"""
SQL_QUERY_SQL = "SELECT * FROM title_store"
