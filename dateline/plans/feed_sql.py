"""DuckDB SQL equivalents of the ``dateline.plans.feed`` queries that need no ZIP reader."""

from dateline.plans.shared_sql import parse_timestamp, tokens

LIST_EXPORTS = f"""
SELECT archive_url, count(*) AS n_listed,
       split_part(split_part(archive_url, '/', -1), '.', 1) AS publish_date,
       {parse_timestamp("publish_date")} AS publish_ts,
       contains(archive_url, '2023') AS in_period
FROM (SELECT unnest({tokens("line")}) AS archive_url FROM feed_manifest)
WHERE contains(archive_url, 'export') GROUP BY archive_url"""

LATEST_EXPORT = f"""
SELECT *, archive_url IN (SELECT archive_url FROM ({LIST_EXPORTS})) AS listed
FROM (SELECT poll_id, polled_at, {tokens("body")}[3] AS archive_url FROM feed_polls)
WHERE contains(archive_url, 'export') ORDER BY polled_at DESC, poll_id DESC LIMIT 1"""

FEED_GAPS = f"""
SELECT *, (ceil(date_diff('second', last_before, first_after) / 900) - 1)::BIGINT AS n_missing
FROM (SELECT lag(publish_ts) OVER (ORDER BY publish_ts) AS last_before, publish_ts AS first_after
      FROM (SELECT DISTINCT publish_ts FROM ({LIST_EXPORTS}) WHERE publish_ts IS NOT NULL))
WHERE date_diff('second', last_before, first_after) > 900"""
