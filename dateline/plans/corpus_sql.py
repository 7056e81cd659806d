"""The results of ``dateline.plans.corpus`` in DuckDB SQL, as far as they need no CSV reader."""

from dateline.operators.corpus import EXCLUDED_CATEGORIES
from dateline.plans.shared_sql import STOP_WORDS, words

READ_LABELLED_FILES = r"""
SELECT file_name, record ->> 'category' AS category, record ->> 'headline' AS headline,
       record ->> 'short_description' AS short_description
FROM (SELECT file_name, CASE WHEN json_valid(line) THEN line END AS record
      FROM (SELECT file_name, unnest(regexp_split_to_array(file_text, '\r?\n')) AS line
            FROM corpus_files WHERE ends_with(file_name, '.json')))
WHERE json_type(record) = 'OBJECT'"""

MAP_CATEGORIES = f"""
SELECT category,
       CASE WHEN list_bool_or([contains(category, part) FOR part IN {list(EXCLUDED_CATEGORIES)}])
                THEN NULL
            WHEN regexp_matches(category, '(BLACK|QUEER|LATINO) VOICES') THEN 'RIGHTS'
            WHEN contains(category, 'ARTS') THEN 'ARTSCULTURE'
            WHEN contains(category, 'STYLE') THEN 'STYLEBEAUTY'
            WHEN contains(category, 'COMEDY') THEN 'ENTERTAINMENT'
            ELSE nullif(regexp_replace(category, '[^[:alnum:]]', '', 'g'), '') END AS class_name,
       count(*) AS n_records
FROM labelled_news GROUP BY category"""

BUILD_TRAINING_SET = rf"""
SELECT * REPLACE (regexp_replace(text, '[^[:alnum:] \t-\r]', '', 'g') AS text)
FROM (SELECT 'labelled' AS corpus, record_id, class_name AS category,
             concat_ws(' ', headline, short_description) AS text
      FROM labelled_news JOIN ({MAP_CATEGORIES}) USING (category) WHERE class_name IS NOT NULL
      UNION ALL
      SELECT 'war', record_id, 'WAR', concat_ws(' ', headlines, summary) FROM war_news)"""

INDEX_CLASSES = f"""
SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS label,
       count(*) AS n_rows, count(*) OVER () AS n_classes
FROM ({BUILD_TRAINING_SET}) GROUP BY category"""

SPLIT_TEXTS = f"""(
SELECT *, CASE WHEN md5('202:' || record_id)[1:4] < 'd99a' THEN 'train' ELSE 'test' END AS side
FROM ({BUILD_TRAINING_SET}))"""

SPLIT_TRAINING_SET = f"SELECT * EXCLUDE (text) FROM {SPLIT_TEXTS}"

TOKENIZE_TRAINING_TEXT = f"""
SELECT corpus, record_id, words, [word FOR word IN words IF NOT list_contains(stop, word)] AS terms
FROM (SELECT *, {words("text")} AS words,
             (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop
      FROM ({BUILD_TRAINING_SET}))"""


def term_occurrences(relation: str) -> str:
    """Return SQL that explodes ``text`` into one row per ``term`` occurrence, minus stop words."""
    return f"""(
FROM (SELECT * EXCLUDE (text), unnest({words("text")}) AS term FROM {relation})
WHERE term NOT IN {STOP_WORDS})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)::BIGINT"


def _rotate_left(value: str, bits: int) -> str:
    return f"(((({value}) << {bits}) | (({value}) >> {32 - bits})) & 4294967295)"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def with_bucket(relation: str) -> str:
    """Return SQL that adds a ``bucket`` for each ASCII term using MurmurHash3 (x86_32, seed 42)."""
    block = " + ".join(
        f"(ascii(term[4 * i + {n + 1}])::BIGINT << {8 * n})" for n in range(4)
    )
    return f"""(
WITH blocks AS (
    SELECT term, [{_murmur3_mix_block("block")} FOR block IN
                  [{block} FOR i IN range(length(term) // 4 + 1)]] AS scrambled
    FROM (SELECT DISTINCT term FROM {relation})),
body AS (
    SELECT term, xor(xor(list_reduce(
        [42::BIGINT] || scrambled[:-2],
        lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + {0xE6546B64}) & 4294967295
    ), scrambled[-1]), length(term)) AS h FROM blocks),
mixed_once AS (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM body),
mixed_twice AS (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed_once),
signed AS (SELECT term, xor(h, h >> 16) - (h >> 31) * 4294967296 AS h FROM mixed_twice)
SELECT * EXCLUDE (h), ((h % 250000 + 250000) % 250000)::INT AS bucket
FROM {relation} JOIN signed USING (term))"""


HASHED_TERM_COUNTS = f"""
WITH uses AS MATERIALIZED {term_occurrences(f"({BUILD_TRAINING_SET})")}
SELECT corpus, record_id, bucket, count(*) AS n_terms FROM {with_bucket("uses")} GROUP BY ALL"""
