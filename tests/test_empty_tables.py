"""Tests that queries handle empty input tables, before the feed has delivered any data."""

import shutil

import pytest

from dateline.plans.catalogue import all_queries
from dateline.sources.tables import SCHEMAS
from tests.support.ahead import running_ahead
from tests.support.tables import write_table

CORPUS_TABLES = ["labelled_news", "war_news"]
CORPUS_MODULES = ("dateline.plans.corpus", "dateline.plans.models")
QUERIES_READING_OTHER_TABLES = (
    "read_labelled_files",
    "read_war_files",
    "unseen_term_rate",
)

QUERIES = [
    query
    for name, query in all_queries().items()
    if query.__module__ not in CORPUS_MODULES or name in QUERIES_READING_OTHER_TABLES
]


@pytest.fixture(scope="module")
def only_corpora(awkward, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        if name in CORPUS_TABLES:
            shutil.copytree(f"{awkward}/{name}.parquet", input_dir / f"{name}.parquet")
        else:
            write_table(input_dir, name, [])
    return str(input_dir)


@pytest.fixture(scope="module")
def rows(spark, only_corpora):
    with running_ahead(spark, only_corpora, QUERIES) as get_query_rows:
        yield get_query_rows


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_input(rows, query):
    if query.__name__ == "articles_over_time":
        assert {row["n_articles"] for row in rows(query)} == {0}
    else:
        assert rows(query) == []
