"""DuckDB SQL equivalents of the queries in ``dateline.plans.articles``."""

from dateline.operators.articles import ARTICLE_COLUMNS
from dateline.plans.messages_sql import (
    DECODE_MESSAGES,
    LOCATION_AND_HOST,
    STAGED_FIELDS,
)
from dateline.plans.models_sql import with_model
from dateline.plans.shared_sql import (
    DATED_ARTICLES,
    HAS_VALID_LOCATION,
    top_category_by_country,
)

_WITH_CLASSIFIED_MESSAGES = with_model(f"({DECODE_MESSAGES})")
_ARTICLE_WINDOW = "OVER (PARTITION BY publish_date, source_url)"
_ARTICLE_PROJECTION = f"""title, description, publish_date, predicted AS category, source_url,
    country_name, country_code, {LOCATION_AND_HOST}"""

PREDICTION_CONFIDENCE = f"""{_WITH_CLASSIFIED_MESSAGES}
SELECT msg_offset, predicted AS category, runner_up, score, confidence FROM classified"""

CLASSIFY_MESSAGE_STREAM = f"""{_WITH_CLASSIFIED_MESSAGES}
SELECT msg_offset, {_ARTICLE_PROJECTION} FROM classified"""

STAGED_FILES_TO_INDEX = f"""{with_model(f"(FROM {STAGED_FIELDS} WHERE COLUMNS(*) IS NOT NULL)")}
SELECT {_ARTICLE_PROJECTION} FROM classified QUALIFY read_id = max(read_id) {_ARTICLE_WINDOW}"""

STREAM_TOP_CATEGORY = top_category_by_country(f"({CLASSIFY_MESSAGE_STREAM})")

LOAD_ARTICLE_TABLE = f"""
FROM {DATED_ARTICLES} WHERE {HAS_VALID_LOCATION}
QUALIFY article_id = max(article_id) {_ARTICLE_WINDOW}"""

UPSERT_ARTICLES = f"""
SELECT {", ".join(ARTICLE_COLUMNS)},
       CASE WHEN count(msg_offset) {_ARTICLE_WINDOW} = 0 THEN 'kept'
            WHEN count(article_id) {_ARTICLE_WINDOW} = 0 THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM (FROM indexed_articles UNION ALL BY NAME FROM ({CLASSIFY_MESSAGE_STREAM}))
QUALIFY row_number() OVER (PARTITION BY publish_date, source_url
                           ORDER BY msg_offset DESC NULLS LAST, article_id DESC) = 1"""

CLASSIFY_UNSEEN_ARTICLES = f"""
FROM ({CLASSIFY_MESSAGE_STREAM}) ANTI JOIN indexed_articles USING (publish_date, source_url)
QUALIFY msg_offset = min(msg_offset) {_ARTICLE_WINDOW}"""

_STORED_TEXTS = "(SELECT *, title || ' ' || description AS text FROM indexed_articles)"

RECLASSIFY_STORED_ARTICLES = f"""{with_model(_STORED_TEXTS)}
SELECT article_id, classified.category AS old_category, predicted AS category,
       predicted <> classified.category AS changed
FROM classified"""

_NON_BLANK_ARTICLES = (
    "(FROM indexed_articles WHERE regexp_matches(title || description, '[^ ]'))"
)

PURGE_BLANK_ARTICLES = f"""
SELECT country_code, whole.country_total - coalesce(purged.country_total, 0) AS n_removed,
       coalesce(purged.country_total, 0) AS n_left,
       whole.category AS top_before, purged.category AS top_after
FROM ({top_category_by_country("indexed_articles")}) whole
LEFT JOIN ({top_category_by_country(_NON_BLANK_ARTICLES)}) purged USING (country_code)"""

REFRESH_DAILY_COUNTS = f"""
SELECT publish_day, country_code, category, count(*) AS n_articles, max(publish_ts) AS last_ts
FROM {DATED_ARTICLES} GROUP BY ALL"""
