"""DuckDB SQL equivalents of the ``dateline.plans.dashboards`` queries that have exact results."""

from dateline.plans.corpus_sql import term_occurrences
from dateline.plans.shared_sql import (
    DATED_ARTICLES,
    HAS_VALID_LOCATION,
    top_category_by_country,
    parse_timestamp,
    words,
)

CATEGORY_COUNTS = """
SELECT category, count(*) AS n_articles, count(*) / sum(count(*)) OVER () AS share
FROM indexed_articles GROUP BY category"""

TOP_CATEGORY_PER_COUNTRY = top_category_by_country("indexed_articles")

TOP_CRIME_COUNTRIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, country_code))::INT AS rank, country_code,
       count(*) AS n_articles
FROM indexed_articles WHERE category = 'CRIME' GROUP BY country_code QUALIFY rank <= 20"""

COUNTRY_CATEGORY_SHARES = """
SELECT *, share / world_share AS lift
FROM (SELECT country_code, category, count(*) AS n_articles,
             count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share,
             sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER () AS world_share
      FROM indexed_articles GROUP BY country_code, category)"""

TOP_HOSTS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, host))::INT AS rank, host, count(*) AS n_articles
FROM indexed_articles WHERE host IS NOT NULL GROUP BY host QUALIFY rank <= 50"""

TOP_HOSTS_PER_COUNTRY = """
SELECT country_code,
       (row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, host))::INT AS rank,
       host, count(*) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM indexed_articles WHERE host IS NOT NULL GROUP BY country_code, host QUALIFY rank <= 5"""

PUBLISHER_PROFILES = f"""
SELECT host, count(*) AS n_articles, count(DISTINCT source_url) AS n_urls,
       count(DISTINCT country_code) AS n_countries,
       first(category ORDER BY in_category DESC, category) AS top_category,
       first(country_code ORDER BY in_country DESC, country_code) AS top_country,
       min(publish_ts) AS first_ts, max(publish_ts) AS last_ts
FROM (SELECT *, {parse_timestamp("publish_date")} AS publish_ts,
             count(*) OVER (PARTITION BY host, category) AS in_category,
             count(*) OVER (PARTITION BY host, country_code) AS in_country
      FROM indexed_articles WHERE host IS NOT NULL)
GROUP BY host"""

_DAY = f"CASE WHEN {parse_timestamp('publish_date')} IS NOT NULL THEN publish_date[1:8] END"

COVERAGE_TOTALS = f"""
SELECT facet, facet_value, count(*) AS n_articles, count(DISTINCT source_url) AS n_urls,
       count(DISTINCT host) AS n_hosts, count(DISTINCT country_name) AS n_places
FROM (SELECT *, unnest(['all', 'country', 'category', 'day']) AS facet,
             unnest(['all', country_code, category, coalesce({_DAY}, 'invalid')]) AS facet_value
      FROM indexed_articles)
GROUP BY ALL"""

SIMILAR_COUNTRIES = """
WITH counts AS (
    SELECT country_code, category, count(*) AS n,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY country_code)) AS norm
    FROM indexed_articles GROUP BY country_code, category),
cosines AS (
    SELECT a.country_code, b.country_code AS other_code,
           sum(a.n * b.n) / any_value(a.norm * b.norm) AS similarity
    FROM counts a JOIN counts b ON a.category = b.category AND a.country_code <> b.country_code
    GROUP BY ALL)
SELECT country_code,
       (row_number() OVER (PARTITION BY country_code
                           ORDER BY round(similarity, 9) DESC, other_code))::INT AS rank,
       other_code, similarity
FROM cosines QUALIFY rank <= 5"""

ARTICLES_OVER_TIME = f"""
SELECT bucket_start, count(article_id) AS n_articles
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-26', INTERVAL 1 HOUR) hours(bucket_start)
LEFT JOIN {DATED_ARTICLES} ON date_trunc('hour', publish_ts) = bucket_start
GROUP BY bucket_start"""

CATEGORY_SPIKES = f"""
WITH counts AS (
    SELECT country_code, category, publish_day, count(*) AS n_articles
    FROM {DATED_ARTICLES} GROUP BY ALL)
SELECT *, 7 * (n_articles + 1) / (n_week_before + 7) AS spike_ratio
FROM (SELECT *, (SELECT coalesce(sum(b.n_articles), 0)::BIGINT FROM counts b
                 WHERE b.country_code = a.country_code AND b.category = a.category
                   AND a.publish_day - b.publish_day BETWEEN 1 AND 7) AS n_week_before
      FROM counts a)"""

WEEKLY_LEADING_CATEGORY = f"""
SELECT *, lag(category) OVER (PARTITION BY country_code ORDER BY week_start) AS previous_category,
       coalesce(previous_category <> category, false) AS changed
FROM (SELECT country_code, date_trunc('week', publish_day)::DATE AS week_start, category,
             count(*) AS n_articles
      FROM {DATED_ARTICLES} GROUP BY country_code, week_start, category
      QUALIFY row_number() OVER (PARTITION BY country_code, week_start
                                 ORDER BY count(*) DESC, category) = 1)"""

RECURRING_URLS = f"""
SELECT source_url, count(*) AS n_rows, count(DISTINCT publish_ts) AS n_batches,
       min(publish_ts) AS first_ts, max(publish_ts) AS last_ts,
       max(date_diff('second', previous_ts, publish_ts)) AS longest_gap_seconds,
       count(DISTINCT country_code) AS n_countries, count(DISTINCT category) AS n_categories
FROM (SELECT *, lag(publish_ts) OVER (PARTITION BY source_url ORDER BY publish_ts) AS previous_ts
      FROM {DATED_ARTICLES})
GROUP BY source_url HAVING n_batches >= 2"""

ARTICLE_MAP_POINTS = f"""
SELECT article_id, location[1] AS longitude, location[2] AS latitude, category, title,
       description, source_url, country_name, publish_date
FROM indexed_articles
WHERE {HAS_VALID_LOCATION} AND longitude BETWEEN -125 AND 45 AND latitude BETWEEN 20 AND 70"""

MAP_GRID_CELLS = f"""
SELECT cell_x, cell_y, count(*) AS n_articles, avg(location[1]) AS longitude,
       avg(location[2]) AS latitude, first(category ORDER BY n DESC, category) AS top_category
FROM (SELECT *, floor(location[1])::INT AS cell_x, floor(location[2])::INT AS cell_y,
             count(*) OVER (PARTITION BY cell_x, cell_y, category) AS n
      FROM indexed_articles WHERE {HAS_VALID_LOCATION})
GROUP BY ALL"""

MAP_HOTSPOTS = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT cell_x, cell_y, n_articles FROM ({MAP_GRID_CELLS})
    QUALIFY n_articles >= avg(n_articles) OVER ()),
reached AS (
    SELECT *, cell_x AS x, cell_y AS y FROM busy
    UNION
    SELECT r.cell_x, r.cell_y, r.n_articles, b.cell_x, b.cell_y
    FROM reached r JOIN busy b
      ON abs(b.cell_y - r.y) <= 1 AND abs(b.cell_x - r.x) IN (0, 1, 359, 360))
SELECT *, count(*) OVER hotspot AS hotspot_cells,
       (sum(n_articles) OVER hotspot)::BIGINT AS hotspot_articles
FROM (SELECT cell_x, cell_y, n_articles, min(x) AS hotspot_x, first(y ORDER BY x, y) AS hotspot_y
      FROM reached GROUP BY ALL)
WINDOW hotspot AS (PARTITION BY hotspot_x, hotspot_y)"""

LATEST_ARTICLES_PER_PLACE = f"""
SELECT country_code, country_name,
       (row_number() OVER (PARTITION BY country_code, country_name
                           ORDER BY publish_date DESC, article_id DESC))::INT AS rank,
       article_id, publish_date, title, category, source_url
FROM (FROM {DATED_ARTICLES}
      QUALIFY row_number() OVER (PARTITION BY country_code, country_name, source_url
                                 ORDER BY publish_date DESC, article_id DESC) = 1)
QUALIFY rank <= 3"""

_ARTICLE_WORDS = f"({words('title')} || {words('description')})"

SEARCH_ARTICLES = f"""
SELECT article_id, title, source_url, publish_date, country_code, category,
       len(list_intersect({_ARTICLE_WORDS}, ['election', 'ceasefire', 'flood']))::INT AS n_matched
FROM indexed_articles WHERE n_matched > 0"""

SEARCH_FACETS = f"""
SELECT facet, facet_value, count(*) AS n_articles
FROM (SELECT unnest(['country', 'category', 'host', 'day']) AS facet,
             unnest([country_code, category, host, {_DAY}]) AS facet_value
      FROM indexed_articles WHERE list_has_all({_ARTICLE_WORDS}, ['police', 'court']))
WHERE facet_value IS NOT NULL GROUP BY ALL"""

TOP_TITLE_TERMS = f"""
SELECT country_code,
       (row_number() OVER (PARTITION BY country_code ORDER BY n_articles DESC, term))::INT AS rank,
       term, n_articles
FROM (SELECT country_code, term, count(DISTINCT article_id) AS n_articles
      FROM {term_occurrences("(SELECT article_id, country_code, title AS text FROM indexed_articles)")}
      GROUP BY ALL)
QUALIFY rank <= 10"""
