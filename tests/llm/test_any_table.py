"""Contract tests: every operator must handle empty tables and column name collisions."""

import pytest
from pyspark.sql import functions as F

from dateline.llm import bpe, fingerprints, queries
from dateline.llm.licenses import scan_licenses
from dateline.llm.minhash import near_duplicates
from dateline.llm.mixing import cycling_weights, plan_mix
from dateline.llm.quality_classifier import fit_quality_model, score_quality
from dateline.llm.quality_rules import apply_quality_rules
from dateline.llm.substring_dedup import remove_repeated_windows
from dateline.llm.suffix_dedup import remove_repeated_bytes
from dateline.llm.token_counts import count_tokens
from dateline.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import create_documents_df, odd_rows
from tests.support.ahead import running_ahead
from tests.support.compare import assert_same_rows

INTERMEDIATE_COLUMNS = (
    "block bucket class col content counts draw key marks n node quality set sketch start variant "
    "weight words"
).split()
RESULT_COLUMNS = (
    "component_id copies fingerprint kept kept_text n_removed n_words score size target token_ids"
).split()


def round_trip(documents):
    tokenizer = bpe.BytePairCode.from_file(resolve_tokenizer_path(queries.BPE_FILE))
    return bpe.decode(bpe.encode(documents, tokenizer), tokenizer)


def classify(documents):
    labels = documents.select(
        "doc_id", (F.length("text") > 100).cast("int").alias("quality")
    )
    return score_quality(documents, fit_quality_model(documents, labels))


OPERATORS = {
    "mix": lambda documents: plan_mix(documents, cycling_weights(1), 1.5),
    "rules": apply_quality_rules,
    "counts": lambda documents: count_tokens(documents, {"a": -1.0}),
    "bytes": remove_repeated_bytes,
    "fingerprints": fingerprints.fingerprint_texts,
    "similar": fingerprints.similar_documents,
    "licenses": scan_licenses,
    "bpe": round_trip,
    "minhash": near_duplicates,
    "windows": remove_repeated_windows,
    "classifier": classify,
}
ROWS = [row for row in odd_rows() if len(row[1] or "") < 5000]


def make_operator_runner(operator, rows, *extra_columns: str):
    def run(spark, _):
        columns = dict.fromkeys(["source", *extra_columns], F.lit("mine"))
        return operator(create_documents_df(spark, rows).withColumns(columns))

    return run


RUNS = {
    name: {
        "empty": make_operator_runner(operator, []),
        "blank": make_operator_runner(operator, [(None, None), (1, None), (2, "")]),
        "plain": make_operator_runner(operator, ROWS),
        "clashing": make_operator_runner(
            operator, ROWS, *INTERMEDIATE_COLUMNS, *RESULT_COLUMNS, "a.b"
        ),
    }
    for name, operator in OPERATORS.items()
}


@pytest.fixture(scope="module")
def results(spark):
    with running_ahead(
        spark, "", [run for runs in RUNS.values() for run in runs.values()]
    ) as get_rows:
        yield get_rows


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_tables_blank_rows_and_column_collisions(results, name):
    empty, blank, baseline, colliding = map(results, RUNS[name].values())
    assert (len(empty), len(blank), len(baseline)) == (0, 3, len(ROWS))
    assert_same_rows(
        [{column: row[column] for column in baseline[0]} for row in colliding], baseline
    )
    passthrough_columns = {*INTERMEDIATE_COLUMNS, *RESULT_COLUMNS, "a.b"} - set(
        baseline[0]
    )
    assert {row[column] for row in colliding for column in passthrough_columns} == {
        "mine"
    }
