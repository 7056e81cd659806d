"""Exact, brute-force deduplication queries in DuckDB SQL that enumerate every window and pair."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_WINDOWS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL.format(text="text")} AS words
    FROM documents
), places AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 13 AS complete
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, complete AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY content), false) AS lost
    FROM windows
), kept AS (
    SELECT row_no, place, word FROM judged
    QUALIFY NOT bool_or(lost) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING)
), rest AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (row_no)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL.format(text=_LOWER_CASE_SQL)} AS words
    FROM documents
), sets AS (
    SELECT row_no, doc_id, list_distinct(
        if(len(words) < 2, words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    ) AS shingles
    FROM texts
), members AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle
    FROM sets WHERE doc_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT one.row_no AS one, other.row_no AS other
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links ON row_no = one
), classes AS (
    SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN classes USING (row_no)
"""
