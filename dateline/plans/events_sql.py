"""DuckDB SQL equivalents of the ``dateline.plans.events`` queries that need no HTML parser."""

from dateline.plans.shared_sql import parse_coordinate

PARSE_EVENTS = f"""
SELECT file_name, row_idx, split_part(file_name, '.', 1) AS publish_date,
       nullif(cells[53], '') AS country_name, nullif(cells[54], '') AS country_code,
       {parse_coordinate("cells[57]")} AS latitude, {parse_coordinate("cells[58]")} AS longitude,
       nullif(cells[61], '') AS source_url
FROM (SELECT DISTINCT file_name, row_idx, string_split(line, chr(9)) AS cells FROM export_lines)"""

_EVENTS_WITH_VERDICT = f"""(
SELECT * EXCLUDE (flaw), coalesce(flaw, CASE
    WHEN row_idx > min(row_idx) OVER (PARTITION BY file_name, source_url, flaw) THEN 'repeated'
    ELSE 'kept' END) AS verdict
FROM (SELECT *, CASE
          WHEN country_name IS NULL OR country_code IS NULL OR latitude IS NULL
            OR longitude IS NULL OR source_url IS NULL THEN 'incomplete'
          WHEN latitude = longitude THEN 'equal' END AS flaw
      FROM ({PARSE_EVENTS})))"""

CLEAN_EVENTS = (
    f"SELECT * EXCLUDE (verdict) FROM {_EVENTS_WITH_VERDICT} WHERE verdict = 'kept'"
)

BATCH_DROP_REASONS = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'incomplete') AS n_incomplete,
       count(*) FILTER (verdict = 'equal') AS n_equal_coordinates,
       count(*) FILTER (verdict = 'repeated') AS n_repeated_url,
       count(*) FILTER (verdict = 'kept') AS n_kept
FROM {_EVENTS_WITH_VERDICT} GROUP BY file_name"""

FETCH_PAGES = f"""
SELECT source_url, html, html IS NOT NULL AS fetched
FROM (SELECT DISTINCT source_url FROM ({CLEAN_EVENTS})) LEFT JOIN page_fetches USING (source_url)
QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""
