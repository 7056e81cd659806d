"""Row builders and helpers for reading and writing input tables without Spark."""

import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dateline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def read_table(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_table(data_dir: str | Path, name: str, rows: list) -> None:
    """Append one Parquet part file to a table. Rows are dicts, or tuples in schema order."""
    column_defs = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in column_defs])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def event_line(
    url, latitude="41.9", longitude="12.5", name="Rome, Italy", code="IT"
) -> str:
    fields = ["x"] * 61
    fields[52], fields[53], fields[56], fields[57], fields[60] = (
        name,
        code,
        latitude,
        longitude,
        url,
    )
    return "\t".join(fields)


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def export_url(timestamp: str) -> str:
    return f"http://feed.example/{timestamp}.export.CSV.zip"


def make_html_page(title: str, description: str) -> str:
    meta = f'<meta name="description" content="{description}">'
    return f"<html><head><title>{title}</title>{meta}</head><body>text</body></html>"


def message_fields(**overrides) -> dict:
    return {
        "_c0": "0",
        "country_name": "Rome, Italy",
        "country_code": "IT",
        "latitude": "41.9",
        "longitude": "12.5",
        "source_url": "https://a.example/1",
        "title": "Goal",
        "description": "team match",
        "text": "Goal team match",
        "publish_date": "20240101000000",
    } | overrides


def payload(**overrides) -> bytes:
    return json.dumps(message_fields(**overrides)).encode()


def staged_line(**overrides) -> str:
    return "\t".join(message_fields(**overrides).values())


def article(article_id: int, **overrides) -> dict:
    return {
        "article_id": article_id,
        "title": "Vote",
        "description": "the senate votes",
        "publish_date": "20240101000000",
        "category": "POLITICS",
        "source_url": f"https://a.example/{article_id}",
        "country_name": "Rome, Italy",
        "country_code": "IT",
        "location": [12.5, 41.9],
        "host": "a.example",
    } | overrides


def create_articles_df(spark, rows: list[dict]):
    return spark.createDataFrame(rows, SCHEMAS["indexed_articles"])
