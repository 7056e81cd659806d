"""DuckDB reference SQL for the deterministic queries in ``dateline.plans.messages``."""

from dateline.operators.messages import FIELDS
from dateline.plans.shared_sql import parse_coordinate, parse_timestamp, url_host

STAGED_CELLS = """(
SELECT *, [nullif(CASE WHEN length(cell) > 1 AND cell[1] = '"' AND cell[-1] = '"'
                       THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
           FOR cell IN string_split(line, chr(9))] AS cells
FROM staged_lines WHERE record_tag = 'app.news')"""

STAGED_FIELDS = f"""(
SELECT read_id, {", ".join(f"cells[{idx}] AS {name}" for idx, name in enumerate(FIELDS, 1))}
FROM {STAGED_CELLS})"""

FORWARD_STAGED_FILES = f"""
SELECT * RENAME (_c0 AS row_idx), to_json(struct_pack({", ".join(FIELDS)}))::VARCHAR AS message
FROM {STAGED_FIELDS}"""

PROFILE_STAGED_BATCHES = f"""
SELECT file_name, field_name, count(*) AS n_rows, count(cell) AS n_non_null,
       count(*) FILTER (regexp_full_match(cell, ' +')) AS n_blank
FROM (SELECT file_name, unnest({list(FIELDS)}) AS field_name, unnest(cells[1:10]) AS cell
      FROM (FROM {STAGED_CELLS} WHERE line_no <> 0
            QUALIFY read_id = max(read_id) OVER (PARTITION BY file_name, line_no)))
GROUP BY file_name, field_name"""

_VALUES = ", ".join(
    f"json_extract_string(body, '$.{name}') AS {name}" for name in FIELDS
)
_MISSING = ", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in FIELDS)

_PARSED_MESSAGES = f"""(
SELECT *, {_VALUES}, concat_ws(',', {_MISSING}) AS missing
FROM (SELECT *, CASE WHEN NOT json_valid(decode(payload)) THEN NULL
                     WHEN json_type(decode(payload)) = 'OBJECT' THEN decode(payload) END AS body
      FROM article_messages))"""

DECODE_MESSAGES = f"""
SELECT msg_offset, sent_at, _c0 AS row_idx, {", ".join(FIELDS[1:])}
FROM {_PARSED_MESSAGES} WHERE missing = ''"""

REJECTED_MESSAGES = f"""
SELECT msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN source_url = 'source_url' THEN 'header' ELSE 'incomplete' END AS reason,
       CASE WHEN body IS NOT NULL THEN missing END AS missing_fields
FROM {_PARSED_MESSAGES} WHERE missing <> ''"""

LOCATION_AND_HOST = f"""[{parse_coordinate("longitude")}, {parse_coordinate("latitude")}] AS location,
    {url_host("source_url")} AS host"""

LOCATE_ARTICLES = f"""
SELECT msg_offset, source_url, {LOCATION_AND_HOST}, {parse_timestamp("publish_date")} AS publish_ts
FROM ({DECODE_MESSAGES})"""

DATED_MESSAGES = f"""(
SELECT *, {parse_timestamp("publish_date")} AS publish_ts
FROM ({DECODE_MESSAGES}) WHERE publish_ts IS NOT NULL)"""

STREAM_HOURLY_COUNTRY_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country_code,
       count(*) AS n_articles
FROM (SELECT country_code, time_bucket(INTERVAL 15 MINUTE, publish_ts)
             - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {DATED_MESSAGES})
GROUP BY window_start, country_code"""

STREAM_BATCH_DELAY = f"""
SELECT publish_ts, count(*) AS n_messages, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(publish_ts) > 900000000) AS n_overdue
FROM {DATED_MESSAGES} GROUP BY publish_ts"""
