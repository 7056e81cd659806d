"""Hand-computed results on synthetic rows: ties, boundaries, the antimeridian and empty hours."""

from datetime import date, timedelta

import pytest

from dateline.plans import articles, corpus, dashboards, events, feed, messages
from tests.support.ahead import running_ahead
from tests.support.compare import assert_column_values
from tests.support.tables import (
    at,
    event_line,
    export_url,
    payload,
    staged_line,
    write_table,
)

U1, U2, U3, U4 = (f"https://a.example/{number}" for number in range(1, 5))
NEW_YEAR = at("2024-01-01")
ONE_HOUR_IN = at("2024-01-01 01:00")
SUNDAY_NIGHT = at("2024-01-07 23:59:59")
MONDAY = at("2024-01-08")
LAST_DAY = at("2024-02-26")
QUARTER_HOUR = timedelta(minutes=15)

TITLES_AND_DESCRIPTIONS = {
    1: ("The Flood, flood", "police court"),
    2: ("FLOOD vote", ""),
    3: ("floods", "Police"),
    4: (" ", " "),
    5: ("court_case", "election flood"),
    6: ("vote", ""),
    7: ("POLICE", "court"),
    8: ("the", ""),
}
OTHER_FIELDS = {
    1: ("20240101000000", "CRIME", U1, "Rome", "IT", [179.5, 0.5], "a"),
    2: ("20240101000000", "CRIME", U1, "Rome", "IT", [179.25, 0.25], "a"),
    3: ("20240107235959", "ARTS", U1, "Rome", "IT", [-180, 1.5], "A"),
    4: ("20240108000000", "ARTS", U2, "Rome", "IT", [-179.5, 1], None),
    5: ("20240101010000", "CRIME", U1, "Paris", "FR", [45, 70], "a"),
    6: ("20240108000000", "CRIME", U3, "Paris", "FR", [45.01, 70], "b"),
    7: ("20240230000000", "WAR", U4, "rome", "it", [0, 91], "b"),
    8: ("20240226000000", "WAR", U3, "Lyon", "FR", [10, 10], "A"),
}

TABLES = {
    "indexed_articles": [
        (n, *TITLES_AND_DESCRIPTIONS[n], *OTHER_FIELDS[n]) for n in OTHER_FIELDS
    ],
    "article_messages": [
        (1, NEW_YEAR + QUARTER_HOUR, payload(text="goal")),
        (2, at("2024-01-01 00:15:00.000001"), payload(title="Later", text="police")),
        (
            3,
            NEW_YEAR,
            payload(
                publish_date="20240101001500",
                source_url="https://me@WWW.B.example:8/x",
                country_code="FR",
                latitude="41,9",
                longitude=" 1e1 ",
                text="troops",
            ),
        ),
        (
            4,
            NEW_YEAR,
            payload(
                publish_date="20240101240000", source_url="//a_b.example", text=" "
            ),
        ),
        (5, NEW_YEAR, b""),
        (6, NEW_YEAR, payload()[:-1]),
        (7, NEW_YEAR, payload(_c0=None, source_url="source_url")),
        (8, NEW_YEAR, payload(text=None).replace(b'"title"', b'"Title"')),
    ],
    "staged_lines": [
        (1, "1.csv", 0, "app.news", staged_line(_c0="", title="title")),
        (2, "1.csv", 1, "app.news", staged_line(title='"A ""first"" try"')),
        (3, "1.csv", 1, "app.news", staged_line(title="  ", text="court")),
        (4, "1.csv", 2, "app.news", ""),
        (5, "agent.log", 1, "app.log", staged_line()),
    ],
    "feed_manifest": [
        (0, f"1 x {export_url('20140220230000')}\t2 y {export_url('20140220231500')}"),
        (1, export_url("20140220230000")),
        (2, export_url("20140221000001")),
        (3, f"{export_url('2014')} {export_url('20140220233000').upper()}"),
    ],
    "feed_polls": [
        (9, NEW_YEAR, f"1 x {export_url('2014')}"),
        (2, MONDAY, f"1 x {export_url('2015')} 2 y z"),
        (1, MONDAY, f"1 x {export_url('2016')}"),
        (3, LAST_DAY, "503 Service Unavailable"),
    ],
    "export_lines": [
        ("1.export.CSV", 0, event_line(U1, latitude="5", longitude="5.0")),
        ("1.export.CSV", 1, event_line(U1, latitude="NaN")),
        ("1.export.CSV", 2, event_line(U1, latitude=" +1e2 ", code="NA")),
        ("1.export.CSV", 2, event_line(U1, latitude=" +1e2 ", code="NA")),
        ("1.export.CSV", 3, event_line(U1)),
        ("2.export.CSV", 0, event_line(U1)),
        ("2.export.CSV", 1, event_line(U2)),
    ],
    "page_fetches": [
        (3, U1, NEW_YEAR, 200, "old"),
        (1, U1, MONDAY, 200, "tied"),
        (2, U1, MONDAY, 404, "newest"),
    ],
    "labelled_news": [
        *((n, "", "Goal!", "SPORTS", "the", "", "") for n in range(40)),
        *((n, "", "police", "CRIME", "court", "", "") for n in range(40, 60)),
        (60, "", "beach", "TRAVEL", "", "", ""),
    ],
    "war_news": [(n, "troops", None, "", "") for n in range(20)],
    "stop_words": [("the",)],
}

ARTICLE_COUNTS_BY_HOUR = {
    NEW_YEAR: 2,
    ONE_HOUR_IN: 1,
    at("2024-01-07 23:00"): 1,
    MONDAY: 2,
}
ALL_HOURS = [NEW_YEAR + timedelta(hours=hour) for hour in range(56 * 24)]

# Maps each query to the columns to compare (None for all) and the expected rows.
EXPECTED = {
    dashboards.category_counts: (
        None,
        [("CRIME", 4, 0.5), ("ARTS", 2, 0.25), ("WAR", 2, 0.25)],
    ),
    dashboards.top_category_per_country: (
        None,
        [("IT", "ARTS", 2, 4), ("FR", "CRIME", 2, 3), ("it", "WAR", 1, 1)],
    ),
    dashboards.top_crime_countries: (None, [(1, "FR", 2), (2, "IT", 2)]),
    dashboards.country_category_shares: (
        None,
        [
            ("IT", "CRIME", 2, 1 / 2, 0.5, 1.0),
            ("IT", "ARTS", 2, 1 / 2, 0.25, 2.0),
            ("FR", "CRIME", 2, 2 / 3, 0.5, 4 / 3),
            ("FR", "WAR", 1, 1 / 3, 0.25, 4 / 3),
            ("it", "WAR", 1, 1.0, 0.25, 4.0),
        ],
    ),
    dashboards.top_hosts: (None, [(1, "a", 3), (2, "A", 2), (3, "b", 2)]),
    dashboards.top_hosts_per_country: (
        None,
        [
            ("IT", 1, "a", 2, 2 / 3),
            ("IT", 2, "A", 1, 1 / 3),
            *(("FR", rank, host, 1, 1 / 3) for rank, host in enumerate("Aab", 1)),
            ("it", 1, "b", 1, 1.0),
        ],
    ),
    dashboards.publisher_profiles: (
        None,
        [
            ("a", 3, 1, 2, "CRIME", "IT", NEW_YEAR, ONE_HOUR_IN),
            ("A", 2, 2, 2, "ARTS", "FR", SUNDAY_NIGHT, LAST_DAY),
            ("b", 2, 2, 2, "CRIME", "FR", MONDAY, MONDAY),
        ],
    ),
    dashboards.coverage_totals: (
        None,
        [
            ("all", "all", 8, 4, 3, 4),
            ("country", "IT", 4, 2, 2, 1),
            ("country", "FR", 3, 2, 3, 2),
            ("country", "it", 1, 1, 1, 1),
            ("category", "CRIME", 4, 2, 2, 2),
            ("category", "ARTS", 2, 2, 1, 1),
            ("category", "WAR", 2, 2, 2, 2),
            ("day", "20240101", 3, 1, 1, 2),
            ("day", "20240107", 1, 1, 1, 1),
            ("day", "20240108", 2, 2, 1, 2),
            ("day", "20240226", 1, 1, 1, 1),
            ("day", "invalid", 1, 1, 1, 1),
        ],
    ),
    dashboards.similar_countries: (
        None,
        [
            ("IT", 1, "FR", 4 / 40**0.5),
            ("FR", 1, "IT", 4 / 40**0.5),
            ("FR", 2, "it", 1 / 5**0.5),
            ("it", 1, "FR", 1 / 5**0.5),
        ],
    ),
    dashboards.articles_over_time: (
        None,
        [(hour, ARTICLE_COUNTS_BY_HOUR.get(hour, 0)) for hour in ALL_HOURS],
    ),
    dashboards.category_spikes: (
        None,
        [
            ("IT", "CRIME", date(2024, 1, 1), 2, 0, 3.0),
            ("IT", "ARTS", date(2024, 1, 7), 1, 0, 2.0),
            ("IT", "ARTS", date(2024, 1, 8), 1, 1, 1.75),
            ("FR", "CRIME", date(2024, 1, 1), 1, 0, 2.0),
            ("FR", "CRIME", date(2024, 1, 8), 1, 1, 1.75),
            ("FR", "WAR", date(2024, 2, 26), 1, 0, 2.0),
        ],
    ),
    dashboards.weekly_leading_category: (
        None,
        [
            ("IT", date(2024, 1, 1), "CRIME", 2, None, False),
            ("IT", date(2024, 1, 8), "ARTS", 1, "CRIME", True),
            ("FR", date(2024, 1, 1), "CRIME", 1, None, False),
            ("FR", date(2024, 1, 8), "CRIME", 1, "CRIME", False),
            ("FR", date(2024, 2, 26), "WAR", 1, "CRIME", True),
        ],
    ),
    dashboards.recurring_urls: (
        None,
        [
            (U1, 4, 3, NEW_YEAR, SUNDAY_NIGHT, 7 * 86_400 - 3601, 2, 2),
            (U3, 2, 2, MONDAY, LAST_DAY, 49 * 86_400, 1, 2),
        ],
    ),
    dashboards.article_map_points: ("article_id longitude latitude", [(5, 45.0, 70.0)]),
    dashboards.map_grid_cells: (
        None,
        [
            (179, 0, 2, 179.375, 0.375, "CRIME"),
            (-180, 1, 2, -179.75, 1.25, "ARTS"),
            (45, 70, 2, 45.005, 70.0, "CRIME"),
            (10, 10, 1, 10.0, 10.0, "WAR"),
        ],
    ),
    dashboards.map_hotspots: (
        None,
        [
            (179, 0, 2, -180, 1, 2, 4),
            (-180, 1, 2, -180, 1, 2, 4),
            (45, 70, 2, 45, 70, 1, 2),
        ],
    ),
    dashboards.latest_articles_per_place: (
        "country_name rank article_id",
        [
            ("Rome", 1, 4),
            ("Rome", 2, 3),
            ("Paris", 1, 6),
            ("Paris", 2, 5),
            ("Lyon", 1, 8),
        ],
    ),
    dashboards.search_articles: ("article_id n_matched", [(1, 1), (2, 1), (5, 2)]),
    dashboards.search_facets: (
        "facet_value n_articles",
        [(value, 1) for value in ("IT", "it", "CRIME", "WAR", "a", "b", "20240101")],
    ),
    dashboards.top_title_terms: (
        None,
        [
            ("IT", 1, "flood", 2),
            ("IT", 2, "floods", 1),
            ("IT", 3, "vote", 1),
            ("FR", 1, "court_case", 1),
            ("FR", 2, "vote", 1),
            ("it", 1, "police", 1),
        ],
    ),
    articles.refresh_daily_counts: (
        "country_code category n_articles last_ts",
        [
            ("IT", "CRIME", 2, NEW_YEAR),
            ("IT", "ARTS", 1, SUNDAY_NIGHT),
            ("IT", "ARTS", 1, MONDAY),
            ("FR", "CRIME", 1, ONE_HOUR_IN),
            ("FR", "CRIME", 1, MONDAY),
            ("FR", "WAR", 1, LAST_DAY),
        ],
    ),
    articles.load_article_table: ("article_id", [(2,), (3,), (4,), (5,), (6,), (8,)]),
    articles.purge_blank_articles: (
        None,
        [
            ("IT", 1, 3, "ARTS", "CRIME"),
            ("FR", 0, 3, "CRIME", "CRIME"),
            ("it", 0, 1, "WAR", "WAR"),
        ],
    ),
    articles.reclassify_stored_articles: (
        "article_id category changed",
        [(n, "CRIME" if n in (1, 3, 7) else "SPORTS", n != 1) for n in range(1, 9)],
    ),
    articles.classify_message_stream: (
        "msg_offset category",
        [(1, "SPORTS"), (2, "CRIME"), (3, "WAR"), (4, "SPORTS")],
    ),
    articles.stream_top_category: (None, [("IT", "SPORTS", 2, 3), ("FR", "WAR", 1, 1)]),
    articles.classify_unseen_articles: (
        "msg_offset category",
        [(3, "WAR"), (4, "SPORTS")],
    ),
    articles.upsert_articles: (
        "title merge_action",
        [
            ("Later", "updated"),
            *[("Goal", "inserted")] * 2,
            *(
                (title, "kept")
                for title in ("floods", " ", "court_case", "vote", "POLICE", "the")
            ),
        ],
    ),
    articles.staged_files_to_index: ("title category", [("  ", "CRIME")]),
    messages.decode_messages: (
        "msg_offset text",
        [(1, "goal"), (2, "police"), (3, "troops"), (4, " ")],
    ),
    messages.rejected_messages: (
        None,
        [
            (5, "empty", None),
            (6, "malformed", None),
            (7, "header", "_c0"),
            (8, "incomplete", "title,text"),
        ],
    ),
    messages.locate_articles: (
        "location host publish_ts",
        [
            *[([12.5, 41.9], "a.example", NEW_YEAR)] * 2,
            ([10.0, None], "WWW.B.example", NEW_YEAR + QUARTER_HOUR),
            ([12.5, 41.9], None, None),
        ],
    ),
    messages.stream_hourly_country_counts: (
        "window_end country_code n_articles",
        [
            *(
                (NEW_YEAR + quarters * QUARTER_HOUR, "IT", 2)
                for quarters in (1, 2, 3, 4)
            ),
            *(
                (NEW_YEAR + quarters * QUARTER_HOUR, "FR", 1)
                for quarters in (2, 3, 4, 5)
            ),
        ],
    ),
    messages.stream_batch_delay: (
        "publish_ts n_messages first_sent n_overdue",
        [
            (NEW_YEAR, 2, NEW_YEAR + QUARTER_HOUR, 1),
            (NEW_YEAR + QUARTER_HOUR, 1, NEW_YEAR, 0),
        ],
    ),
    messages.forward_staged_files: (
        "read_id row_idx title",
        [
            (1, None, "title"),
            (2, "0", 'A "first" try'),
            (3, "0", "  "),
            (4, None, None),
        ],
    ),
    messages.profile_staged_batches: (
        "n_rows n_non_null n_blank",
        [(2, 1, 1)] + [(2, 1, 0)] * 9,
    ),
    feed.list_exports: (
        "n_listed publish_ts in_period",
        [
            (2, at("2014-02-20 23:00"), True),
            (1, at("2014-02-20 23:15"), True),
            (1, at("2014-02-21 00:00:01"), False),
            (1, None, False),
        ],
    ),
    feed.latest_export: (None, [(2, MONDAY, export_url("2015"), False)]),
    feed.feed_gaps: (None, [(at("2014-02-20 23:15"), at("2014-02-21 00:00:01"), 3)]),
    events.parse_events: (
        "row_idx country_code latitude",
        [
            (0, "IT", 5.0),
            (1, "IT", None),
            (2, "NA", 100.0),
            *((n, "IT", 41.9) for n in (3, 0, 1)),
        ],
    ),
    events.clean_events: ("publish_date row_idx", [("1", 2), ("2", 0), ("2", 1)]),
    events.batch_drop_reasons: (
        None,
        [("1.export.CSV", 4, 1, 1, 1, 1), ("2.export.CSV", 2, 0, 0, 0, 2)],
    ),
    events.fetch_pages: (None, [(U1, "newest", True), (U2, None, False)]),
    corpus.map_categories: (
        None,
        [("SPORTS", "SPORTS", 40), ("CRIME", "CRIME", 20), ("TRAVEL", None, 1)],
    ),
    corpus.build_training_set: (
        "category text",
        [("SPORTS", "Goal the")] * 40
        + [("CRIME", "police court"), ("WAR", "troops")] * 20,
    ),
}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by_hand")
    for table_name, table_rows in TABLES.items():
        write_table(input_dir, table_name, table_rows)
    with running_ahead(spark, str(input_dir), EXPECTED) as get_query_rows:
        yield get_query_rows


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_results(rows, query):
    assert_column_values(rows(query), *EXPECTED[query])
