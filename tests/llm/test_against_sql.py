"""Check queries against their SQL equivalents in DuckDB, on combined sample and edge-case rows."""

import pytest

from dateline.llm import queries, queries_sql
from tests.llm.corpora import create_documents_df, odd_rows, read_document_rows
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_windows, queries_sql.REPEATED_WINDOWS),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["windows", "classes"],
)
def test_query_matches_reference_sql(spark, sample, tmp_path, query, sql):
    rows = odd_rows() + read_document_rows(sample)
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    assert_same_rows(
        query(spark, tmp_path), run_sql(tmp_path, sql, documents=documents)
    )
