"""Elasticsearch sink that exports classified articles for use in dashboards."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.operators.articles import ARTICLE_COLUMNS, ARTICLE_KEY, rejection_reason
from dateline.sources.http import Response, http_put_json
from dateline.sources.quarantine import quarantine_rows

_FORMAT = "es"
_DEFAULT_PORT = 9200
_ALREADY_THERE = "resource_already_exists_exception"
_FIELD_TYPES = {
    "title": {"type": "text"},
    "description": {"type": "text"},
    "publish_date": {"type": "date", "format": "yyyyMMddHHmmss"},
    "location": {"type": "geo_point"},
}


def index_mapping() -> dict:
    """Return the create-index request body. Fields used for grouping are mapped as keywords."""
    fields = {
        name: _FIELD_TYPES.get(name, {"type": "keyword"}) for name in ARTICLE_COLUMNS
    }
    return {"mappings": {"properties": fields}}


def documents(articles: DataFrame) -> DataFrame:
    """Return the articles valid for the mapping, with a ``document_id`` hashed from their key."""
    document_id = F.sha2(F.concat_ws("\t", *ARTICLE_KEY), 256).alias("document_id")
    return articles.filter(rejection_reason().isNull()).select(
        document_id, *ARTICLE_COLUMNS
    )


@dataclass(frozen=True)
class SearchIndex:
    """An index on comma-separated ``nodes``. Writes require the ``elasticsearch-spark`` package."""

    nodes: str
    name: str
    quarantine_dir: str
    put: Callable[[str, dict], Response] = http_put_json

    def create(self) -> None:
        """Create the index with ``index_mapping`` if it does not already exist."""
        response = self.put(
            f"{_node_url(self.nodes.split(',')[0])}/{self.name}", index_mapping()
        )
        if response.status >= 300 and _ALREADY_THERE not in response.text():
            raise ConnectionError(
                f"The index {self.name} could not be created: {response.text()}"
            )

    def write(self, articles: DataFrame) -> None:
        """Index articles by key, so replays are idempotent, and quarantine invalid ones.

        The index is created first because dynamic mapping would not infer the ``geo_point`` type.
        """
        self.create()
        options = {
            "es.nodes": self.nodes,
            "es.mapping.id": "document_id",
            "es.mapping.exclude": "document_id",
        }
        rejected = articles.withColumn("reason", rejection_reason()).dropna(
            subset="reason"
        )
        if not rejected.isEmpty():
            quarantine_rows(
                rejected, self.quarantine_dir, "articles that the index would refuse"
            )
        documents(articles).write.save(self.name, _FORMAT, "append", **options)


def _node_url(node: str) -> str:
    """Return a node's URL, adding the connector's default scheme and port if they are missing."""
    url = node.strip().rstrip("/")
    url = url if "://" in url else f"http://{url}"
    return url if urlsplit(url).port else f"{url}:{_DEFAULT_PORT}"
