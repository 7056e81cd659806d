"""A small dataset covering all input tables, in which nearly every row is an edge case.

All data is synthetic, including the corrupt archives, pages and messages and the username and
password embedded in one URL.
"""

import math
import zipfile
from pathlib import Path

from tests.support.tables import (
    article,
    at,
    event_line,
    export_url,
    message_fields,
    make_html_page,
    payload,
    staged_line,
    write_table,
    make_zip,
)

URLS = [f"https://a.example/{number}" for number in range(12)]

EVENT_LINES = [
    event_line(URLS[0], "0", "-0.0"),
    event_line(URLS[0]),
    event_line(URLS[0], "48.9", "2.4", "Paris, France", "FR"),
    event_line(URLS[1], code=""),
    event_line(URLS[1], " +1e1 ", "-.5", '"Fort" \\ "Q', "NA"),
    event_line(URLS[2], "30", "30.0"),
    event_line(URLS[2], "1e-7", "500.", " padded ", " "),
    event_line(URLS[3], name="carriage\rreturn"),
    event_line(URLS[4], name='"'),
    event_line(URLS[5], name="# São Tomé \U0001f30d", code="null"),
    *(event_line(url) for url in URLS[6:]),
    event_line(URLS[0].upper()),
    event_line(f"{URLS[0]} "),
    *(
        event_line("https://b.example/", bad_lat)
        for bad_lat in ("NaN", "41,9", "1e999", "1d", "0x1p3", "")
    ),
    event_line("https://long.example/") + "\tsurplus\tcells",
    event_line("https://short.example/")[:110],
    event_line(""),
]

STAMPS = [
    "20240101000000",
    "20240101001500",
    "20240107235959",
    "20240108000000",
    "20240225235959",
    "20240226000000",
    "20240310023000",
    "20231231235959",
    "20240229120007",
    "19691231235959",
    "15821010000000",
    "20240231000000",
    "20240101240000",
    "20240101000060",
    "00000101000000",
    "2024010100000",
    "20240101000000\n",
    " 20240101000000",
    "",
]

LOCATIONS = [
    [12.5, 41.9],
    [180.0, 90.0],
    [-180.0, 89.5],
    [179.5, 88.0],
    [-125.0, 20.0],
    [45.0, 70.0],
    [-0.5, -0.5],
    [0.0, 0.0],
    [12.5, None],
    [12.5, 91.0],
    [math.nan, 30.0],
    [12.5],
    [1.0, 30.0, 3.0],
    [],
]


def write_edge_case_tables(data_dir: Path) -> None:
    tables = (
        _feed_tables()
        | _page_tables()
        | _message_tables()
        | _article_tables()
        | _corpus_tables()
    )
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def _feed_tables() -> dict:
    events_tsv = "\n".join(EVENT_LINES)
    uncompressed_zip = make_zip(
        ("20230101011500.export.CSV", events_tsv), method=zipfile.ZIP_STORED
    )
    archives = {
        "20230101000000": make_zip(("20230101000000.export.CSV", events_tsv)),
        "20230101001500": make_zip(
            ("20230101000000.export.CSV", events_tsv), ("a.txt", "second")
        ),
        "20230101003000": make_zip(("20230101003000.export.CSV", "")),
        "20230101004500": make_zip(),
        "20230101010000": None,
        "20230101011500": uncompressed_zip.replace(b"Paris", b"Parix"),
        "20230101013001": uncompressed_zip[:-30],
        "20230102000000": b"<html>try later</html>",
        "20140220230000": make_zip(
            ("no/stamp here", "\r\n\r\n".join(EVENT_LINES) + "\r\n")
        ),
        "20150101000000": make_zip(
            (".hidden", events_tsv.encode().replace(b"Rome", b"R\xff\xe2\x82me"))
        ),
        "20160101000000": make_zip(
            ("20160101000000.export.CSV", EVENT_LINES[1] + "\r")
        ),
        "20170101000000": make_zip(("20170101000000.export.CSV", events_tsv)),
    }
    timestamps = [*list(archives)[:-1], "20230101234500", "20230231000000", "2023"]
    manifest_lines = [f"1 a {export_url(ts)}" for ts in timestamps] + [
        f"\u00a01\u2003a\x1c{export_url(timestamps[0])}\r",
        f"{export_url(timestamps[1])} {export_url(timestamps[1])}",
        "1 a http://feed.example/20230101000000.EXPORT.CSV.zip export-notes.txt",
        "",
    ]
    poll_bodies = [
        *(
            f"1 a {export_url(ts)}\n2 b other"
            for ts in [*timestamps[:7], timestamps[0], timestamps[9]]
        ),
        f"\t1\u00a0a\u3000{export_url('20170101000000')}",
        "Please try again later",
        "too few",
        "",
        None,
    ]
    raw_lines = [
        *EVENT_LINES,
        "",
        event_line(URLS[8].replace("a.", "c."), name="line\r\nbreak\n"),
    ]
    return {
        "feed_manifest": list(enumerate(manifest_lines)),
        "feed_polls": [
            (n, at("2023-06-01"), body) for n, body in enumerate(poll_bodies)
        ],
        "export_archives": [
            (export_url(ts), content) for ts, content in archives.items()
        ],
        "export_lines": [
            *(
                (file_name, row_idx, line)
                for file_name in (
                    "20240311000000.export.CSV",
                    "20240311000000.again",
                    "",
                )
                for row_idx, line in [*enumerate(raw_lines), *enumerate(raw_lines[:5])]
            ),
            ("nothing kept", 7, ""),
        ],
    }


def _page_tables() -> dict:
    early, late = at("2024-01-01"), at("2024-01-02")
    fetches = [
        (URLS[0], late, 200, make_html_page("loses the tie", "x")),
        (
            URLS[0],
            late,
            404,
            make_html_page(" Big \u00a0 goal! ", "A 2-1\x1c match &amp; more."),
        ),
        (URLS[0], early, 200, make_html_page("older", "x")),
        (URLS[1], early, 200, make_html_page("403 Forbidden", "senate vote")),
        (URLS[2], early, 200, make_html_page("! !", "? ?")),
        (URLS[3], early, 200, make_html_page("troops", "border")),
        (URLS[4], early, 200, make_html_page("vote", "vote")),
        (URLS[5], early, 200, make_html_page("goal", "team")),
        (URLS[6], early, 200, make_html_page("403", "x")),
        (URLS[7], early, 200, make_html_page("Новости", "x")),
        (URLS[8], early, 200, make_html_page("no fallback", "x")),
        (URLS[8], late, None, None),
        (URLS[9], early, 200, ""),
        (URLS[10], early, 200, make_html_page("", "")),
        ("https://c.example/8", early, 200, make_html_page(" ERROR", "x")),
        ("no host", early, 200, make_html_page("ERROR", "x")),
        ("http://a_b.example/", early, 200, "<head><title>Only a title</title>"),
    ]
    return {"page_fetches": [(n - 3, *fetch) for n, fetch in enumerate(fetches)]}


def _message_tables() -> dict:
    header = {name: name for name in message_fields()}
    variants = [
        {},
        {},
        {"title": "Newer", "text": "senate vote"},
        {"source_url": "https://user:made-up@WWW.A.example:80/x", "latitude": "abc"},
        {
            "source_url": "http://a.example/x y",
            "longitude": " 1e2 ",
            "country_code": "it",
        },
        {"source_url": "a.example/x", "title": " ", "description": " ", "text": " "},
        {"source_url": "http://a_b.example/", "text": "zebra Troops_x \u212aing don't"},
        {
            "source_url": "http://10.0.0.1/",
            "country_name": '"Fort ""Q"""',
            "text": "THE the",
        },
        {"source_url": "//b.example", "country_name": '"', "latitude": "Infinity"},
        {"source_url": URLS[5], "title": ""},
        {"source_url": URLS[6], "title": '""', "text": "goal " * 3000},
        *(
            {"publish_date": ts, "source_url": URLS[2], "country_code": "NA"}
            for ts in STAMPS
        ),
    ]
    payloads = [payload(**variant) for variant in variants] + [
        payload(**header | {"_c0": None}),
        payload(_c0=17, latitude=41.5, extra={"title": None}, source_url=URLS[7]),
        payload(title=None, text=None),
        payload().replace(b'"title"', b'"Title"'),
        payload()[:-1],
        payload() + b" trailing",
        b"[" + payload() + b"]",
        *(b"{}", b"null", b"17", b" ", b"", None),
    ]
    timestamps = [
        at("2024-01-01 00:15"),
        at("2024-01-01 00:15:00.000001"),
        at("2023-12-31 23:59:59.5"),
    ]
    lines = [staged_line(**header | {"_c0": ""}), *(staged_line(**v) for v in variants)]
    lines += ["", "1\tshort", staged_line(source_url=URLS[8]) + "\tsurplus"]
    staged_rows = [
        ("20240101000000.csv", n, "app.news", line) for n, line in enumerate(lines)
    ] + [
        (
            "20240101000000.csv",
            1,
            "app.news",
            staged_line(title="Read again", description="  "),
        ),
        ("header only.csv", 0, "app.news", lines[0]),
        ("agent.log", 0, "agent.warn", 'flush of "articles" took 5 s'),
        ("agent.log", 1, "App.news", staged_line()),
    ]
    return {
        "article_messages": [
            (3 * n - 5, timestamps[n % 3], body) for n, body in enumerate(payloads)
        ],
        "staged_lines": [(2 * n - 5, *row) for n, row in enumerate(staged_rows)],
    }


def _article_tables() -> dict:
    texts = [
        ("ELECTION! Flood", "police_court elections"),
        ("The police", "Courté cease-fire ceasefire"),
        (" ", " "),
        ("", "  "),
        ("\t", " "),
        ("goal goal Goal", "\u212aing \u0130s the team"),
        ("troops", "border " * 2000),
    ]
    country_codes = ["IT", "it", "IT ", "", "NA", "\uff21", "\U0001f30d", "FR", "DE"]
    categories = [
        "POLITICS",
        "CRIME",
        "crime",
        "",
        "\uff21",
        "\U0001f30d",
        "CRIME",
        "WAR",
    ]
    hosts = ["a.example", "A.example", "www.a.example", None, ""]
    rows = [
        article(
            n - 10,
            title=texts[n % 7][0],
            description=texts[n % 7][1],
            publish_date=STAMPS[n % len(STAMPS)],
            category=categories[n * n // 7 % 8],
            source_url=URLS[n % 11],
            country_name=f"Place {n % 2}",
            country_code="IT" if n % 3 == 0 else country_codes[n // 3 % 9],
            location=LOCATIONS[n % len(LOCATIONS)],
            host=hosts[n % 5],
        )
        for n in range(330)
    ]
    singleton_rows = [
        article(
            1000,
            country_code="BLANK",
            title=" ",
            description="",
            host=None,
            category="ALONE",
        ),
        article(
            1001, host="undated.example", publish_date="export", location=[100.0, 10.0]
        ),
        article(1002, country_code="TWIN1", location=[101.0, -10.0]),
        article(2**62, country_code="TWIN2", location=[-100.0, -90.0]),
    ]
    return {"indexed_articles": rows + singleton_rows}


def _corpus_tables() -> dict:
    records = [
        ("SPORTS", "Goal, match!", "the team's goal"),
        ("POLITICS", "Senate vote", None),
        (" SPORTS ", None, "team\x0bmatch\u00a0day"),
        ("POLITICS", "", "don't vote_now \u212aing"),
        ("COMEDY ARTS", None, None),
        ("TRAVEL & STYLE", "excluded", "x"),
        ("LIFESTYLE", "dress", "the " * 50),
        ("travel", "hotel beach", "café"),
        ("EVERGREEN", "excluded", "x"),
        ("QUEER VOICES ARTS", "rights", "vote market"),
        ("??", "no class", "x"),
        (None, "no class", "x"),
        ("SPORTS", "goal " * 500, "market"),
    ]
    labelled_rows = [
        (n - 20, None, headline, category, description)
        for n, (category, headline, description) in enumerate(records * 7)
    ]
    labelled_rows += [(n, None, f"rare{n}", f"RARE {n}", None) for n in range(100, 112)]
    war_rows = [
        (n, "Troops at the border" if n % 4 else None, "army\r\nraid")
        for n in range(-2, 14)
    ]
    record = '{"category": "SCIENCE", "headline": "hotel rare100 \\u00e9", "short_description": 17}'
    files = [
        (
            "a.json",
            f'{record}\r\n\n  \n{record}\n{record[:-9]}\n{record} x\n[{record}]\n{{}}\n"x"',
        ),
        ("b.json", '{"Category": "X", "headline": "", "meta": {"category": "inner"}}'),
        ("c.JSON", record),
        ("empty.json", ""),
        (
            "a.csv",
            'Headlines,Summary,P\r\n"a, ""b""\r\nc",d\\,e,f\r\n\r\nonly\r\n,\r\n"", x \r\n',
        ),
        ("b.csv", '\nPress,"SUMMARY",headlines' + "\nx,dress dress dress,hotel" * 2),
        ("c.csv", "Summary\n \nno headline column\n"),
        ("empty.csv", ""),
    ]
    stop_words = ["THE", "at", "don't", "", "a b", "x'); --"]
    return {
        "labelled_news": labelled_rows,
        "war_news": war_rows,
        "corpus_files": files,
        "stop_words": [(word,) for word in stop_words],
    }
