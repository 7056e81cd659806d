"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses a 14-digit ``yyyyMMddHHmmss`` timestamp, returning null if invalid."""
    parsed = f"try_strptime({expr}, '%Y%m%d%H%M%S')"
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{14}}') AND {expr} >= '0001'
        AND strftime({parsed}, '%Y%m%d%H%M%S') = {expr} THEN {parsed} END)"""


def tokens(text: str) -> str:
    """Build SQL that tokenizes text on Unicode whitespace."""
    return rf"regexp_extract_all({text}, '[^\pZ\t-\r\x1c-\x1f\x85]+')"


def words(text: str) -> str:
    """Build SQL that extracts lowercase words, keeping the U+0130 dot that DuckDB would drop."""
    return f"regexp_extract_all(lower(replace({text}, chr(304), 'i' || chr(775))), '[a-z0-9_]+')"


def parse_coordinate(expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, returning null if invalid."""
    parsed = f"try_cast({expr} AS DOUBLE)"
    return rf"""(CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite({parsed}) THEN {parsed} END)"""


def url_host(url: str) -> str:
    """Build SQL that extracts the hostname from a valid URL. IPv6 hosts are not supported."""
    label = "[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
    scheme = "[A-Za-z][A-Za-z0-9+.-]*"
    host_pattern = rf"^(?:{scheme}:)?//(?:[^/?#@]*@)?((?:{label}\.)*{label}\.?)(?::\d*)?(?:[/?#]|$)"
    return rf"""(CASE WHEN NOT regexp_matches({url}, '[\pZ\pC"<>\\^`{{|}}]|#.*#')
        AND NOT contains(regexp_replace({url}, '%[[:xdigit:]]{{2}}', '', 'g'), '%')
        THEN nullif(regexp_extract({url}, '{host_pattern}', 1), '') END)"""


STOP_WORDS = "(SELECT lower(word) FROM stop_words)"

DATED_ARTICLES = f"""(
SELECT *, {parse_timestamp("publish_date")} AS publish_ts, publish_ts::DATE AS publish_day
FROM indexed_articles WHERE publish_ts IS NOT NULL)"""

HAS_VALID_LOCATION = """(len(location) = 2 AND isfinite(location[1] + location[2])
    AND location[1] BETWEEN -180 AND 180 AND location[2] BETWEEN -90 AND 90)"""


def top_category_by_country(articles: str) -> str:
    """Build SQL for each country's most frequent category, its count and the country total."""
    return f"""
SELECT country_code, category, count(*) AS n_articles,
       (sum(count(*)) OVER (PARTITION BY country_code))::BIGINT AS country_total
FROM {articles} GROUP BY country_code, category
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, category) = 1"""
