"""Reference implementations, using standard library parsers, of jobs that SQL cannot express."""

import csv
import io
import re
import string
import zipfile
from functools import cache
from html.parser import HTMLParser
from math import isfinite

from tests.support.tables import read_table

PLACEHOLDERS = {"title": " ", "description": " ", "text": " "}


class _HeadParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.in_head = self.in_title = False
        self.titles, self.descriptions = [], []

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "head":
            self.in_head = True
        elif self.in_head and tag == "title":
            self.in_title = True
            self.titles.append("")
        elif self.in_head and tag == "meta" and attributes.get("name") == "description":
            self.descriptions.append(attributes.get("content"))

    def handle_endtag(self, tag):
        self.in_head &= tag != "head"
        self.in_title &= tag not in ("title", "head")

    def handle_data(self, data):
        if self.in_title:
            self.titles[-1] += data


def parse_metadata(html: str | None) -> dict:
    parser = _HeadParser()
    parser.feed(html or "")
    parser.close()
    return {
        "title": [*parser.titles, None][0],
        "description": [*parser.descriptions, None][0],
    }


@cache
def page_texts(data_dir: str) -> dict[str, dict]:
    fetches = read_table(data_dir, "page_fetches")
    fetches.sort(key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))
    return {fetch["source_url"]: _page_text(fetch["html"]) for fetch in fetches}


def _page_text(html: str | None) -> dict:
    metadata = parse_metadata(html)
    if html is None:
        return {"outcome": "failed", **PLACEHOLDERS}
    if None in metadata.values():
        return {"outcome": "no_metadata", **PLACEHOLDERS}
    if metadata["title"] in ("ERROR", "403"):
        return {"outcome": "error_title", **PLACEHOLDERS}
    allowed_chars = set(string.ascii_letters + string.digits + " ")
    cleaned = {
        name: "".join(c for c in " ".join(value.split()) if c in allowed_chars)
        for name, value in metadata.items()
    }
    return {"outcome": "ok", **cleaned, "text": " ".join(cleaned.values())}


def get_page_text(data_dir: str, url: str) -> dict:
    return page_texts(data_dir).get(url, {"outcome": "not_fetched", **PLACEHOLDERS})


@cache
def readable_archives(data_dir: str) -> dict[str, tuple[str, list[str]]]:
    """Map each readable archive's URL to the name and non-empty lines of its first member."""
    members = {}
    for row in read_table(data_dir, "export_archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"] or b""))
            name = archive.namelist()[0]
            text = archive.read(name).decode(errors="replace")
        except (zipfile.BadZipFile, IndexError):
            continue
        members[row["archive_url"]] = name, [
            line for line in re.split("\r?\n", text) if line
        ]
    return members


def listed(data_dir: str, period: str = "") -> set[str]:
    lines = (row["line"] for row in read_table(data_dir, "feed_manifest"))
    return {
        url
        for line in lines
        for url in line.split()
        if "export" in url and period in url
    }


def announced(data_dir: str) -> set[str]:
    bodies = (row["body"] or "" for row in read_table(data_dir, "feed_polls"))
    return {url for body in bodies for url in body.split()[2:3]}


def staged(data_dir: str, urls: set[str]) -> list[dict]:
    rows = []
    for archive_url in urls & set(readable_archives(data_dir)):
        member_name, lines = readable_archives(data_dir)[archive_url]
        for event in _clean_events(lines):
            page_text = get_page_text(data_dir, event["source_url"])
            scraped = {column: page_text[column] for column in PLACEHOLDERS}
            timestamp = member_name.split(".")[0]
            rows.append(
                {
                    "archive_url": archive_url,
                    **event,
                    **scraped,
                    "publish_date": timestamp,
                }
            )
    return rows


def _clean_events(lines: list[str]) -> list[dict]:
    events_by_url = {}
    for row_idx, line in enumerate(lines):
        fields = [field or None for field in line.split("\t")] + [None] * 61
        event = {
            "row_idx": row_idx,
            "country_name": fields[52],
            "country_code": fields[53],
            "latitude": _parse_finite_float(fields[56]),
            "longitude": _parse_finite_float(fields[57]),
            "source_url": fields[60],
        }
        if None not in event.values() and event["latitude"] != event["longitude"]:
            events_by_url.setdefault(event["source_url"], event)
    return list(events_by_url.values())


def _parse_finite_float(value: str | None) -> float | None:
    try:
        return float(value) if isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def war_records(files: list[dict]) -> list[dict]:
    rows = []
    for file in files:
        records = [
            r for r in csv.reader(io.StringIO(file["file_text"], newline="")) if r
        ]
        for record in records[1:] if file["file_name"].endswith(".csv") else []:
            fields = dict(zip(map(str.lower, records[0]), record))
            values = {
                name: fields.get(name) or None for name in ("headlines", "summary")
            }
            rows.append({"file_name": file["file_name"], **values})
    return rows
