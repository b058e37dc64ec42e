"""Shared DuckDB definitions used by the reference SQL of the jobs.

Each job's reference SQL states what the job returns in plain SQL over the
raw input tables (registered as views under their own names).  Tests run
both and compare.  These common table expressions repeat the parsing rules
of the readers.
"""

# Blank characters around log fields: space, tab, carriage return.
_LINE_BLANKS = "' ' || chr(9) || chr(13)"

VALID_RATINGS_CTE = f"""
rating_parts AS (
    SELECT line, file, string_split(line, '::') AS p FROM rating_lines
),
rating_fields AS (
    SELECT line, file,
           trim(p[1], {_LINE_BLANKS}) AS f1, trim(p[2], {_LINE_BLANKS}) AS f2,
           trim(p[3], {_LINE_BLANKS}) AS f3, trim(p[4], {_LINE_BLANKS}) AS f4
    FROM rating_parts
),
rating_typed AS (
    SELECT line, file,
        CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS user_id,
        CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS movie_id,
        CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts
    FROM rating_fields
),
rating_checked AS (
    SELECT *, coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL
                       AND rating IS NOT NULL AND ts IS NOT NULL, false) AS valid
    FROM rating_typed
),
ratings AS (
    SELECT user_id, movie_id, rating, ts, file FROM rating_checked WHERE valid
),
labelled AS (
    SELECT user_id, movie_id, rating, ts, file,
           CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation'
                ELSE 'test' END AS split
    FROM ratings
)"""

CATALOG_CTE = f"""
movie_fields AS (
    SELECT line, trim(string_split(line, '::')[1], {_LINE_BLANKS}) AS f1,
           trim(string_split(line, '::')[2], {_LINE_BLANKS}) AS f2
    FROM movie_lines
),
movie_checked AS (
    SELECT line,
        CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS movie_id,
        CASE WHEN f2 <> '' THEN f2 END AS title
    FROM movie_fields
),
movie_rows AS (
    SELECT movie_id, title FROM movie_checked WHERE movie_id IS NOT NULL AND title IS NOT NULL
),
catalog AS (
    SELECT movie_id, max(title) AS title FROM movie_rows GROUP BY movie_id
)"""

OFFER_CTE = """
votes AS (
    SELECT movie_id, count(*) AS n_votes FROM ratings GROUP BY movie_id
),
top_votes AS (
    SELECT movie_id, n_votes FROM votes ORDER BY n_votes DESC, movie_id LIMIT 50
),
offered AS (
    SELECT t.movie_id, t.n_votes, c.title FROM top_votes t LEFT JOIN catalog c USING (movie_id)
    WHERE CAST('0x' || substr(md5('42:' || CAST(t.movie_id AS VARCHAR)), 1, 8) AS BIGINT)
          < 0.2 * 4294967296
),
answer_checked AS (
    SELECT a.answer_id, a.user_id, a.movie_id, a.entry, a.entered_at,
        CASE WHEN regexp_full_match(trim(a.entry, ' ' || chr(9)), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(a.entry, ' ' || chr(9)) AS INTEGER) END AS score,
        o.movie_id IS NOT NULL AS is_offered
    FROM answers a LEFT JOIN offered o ON a.movie_id = o.movie_id
),
personal AS (
    SELECT answer_id, CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id,
           CAST(score AS DOUBLE) AS rating
    FROM answer_checked WHERE is_offered AND score IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
