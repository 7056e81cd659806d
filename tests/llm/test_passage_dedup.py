"""Test both passage deduplicators against brute-force references that index every window."""

import hashlib
import os
import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from dateline.llm import anchors, exchange, queries, substring_dedup, suffix_arrays
from dateline.llm.substring_dedup import remove_repeated_windows
from dateline.llm.suffix_dedup import remove_repeated_bytes
from dateline.llm.texts import Texts
from tests.llm import plain
from tests.llm.corpora import (
    crowded_rows,
    create_documents_df,
    odd_rows,
    read_document_rows,
)
from tests.support.compare import assert_same_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abaab", b"a" * 20]), min_size=1
)


def two_letter_rows():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)]
    return [(rng.randint(0, 50), text) for text in texts]


@pytest.fixture
def sent(monkeypatch) -> list:
    """Capture the DataFrame shuffled into each ``applyInArrow`` call, in call order."""
    captured_dfs = []
    original_apply = GroupedData.applyInArrow

    def spy_apply(grouped, *args):
        captured_dfs.append(grouped._df)
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    return captured_dfs


@settings(deadline=None)
@given(repetitive_bytes.map(b"".join), st.integers(1, 60))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_arrays.suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(order) == list(range(len(text))) and padded == sorted(padded)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert suffix_arrays.lcp_array(data, order, depth).tolist() == expected


@given(st.lists(st.lists(st.binary(min_size=3, max_size=3), min_size=1), min_size=1))
def test_sorted_runs_merge_in_byte_order(runs):
    all_keys = [key for run in runs for key in sorted(run)]
    keys, indices = suffix_arrays.merge_sorted(
        [np.array(sorted(run), "S3") for run in runs]
    )
    assert (
        keys.tobytes()
        == b"".join(sorted(all_keys))
        == b"".join(all_keys[i] for i in indices)
    )


@given(st.lists(repetitive_bytes.map(b"".join), min_size=1), st.integers(1, 60))
def test_each_substring_has_one_content_defined_anchor(strings, length):
    texts, seen = Texts.of(pa.array(strings)), {}
    _, starts, counts, hashes = anchors.stretches(texts, length)
    assert counts.sum() == sum(max(len(text) - length + 1, 0) for text in strings)
    for first, count, anchor in zip(starts, counts, hashes):
        for start in range(first, first + count):
            assert (
                seen.setdefault(texts.data[start : start + length].tobytes(), anchor)
                == anchor
            )


@pytest.mark.parametrize(
    "rows, length, shard_bytes",
    [
        (odd_rows, 50, 1 << 20),
        (odd_rows, 50, 2000),
        (crowded_rows, 50, 3000),
        (two_letter_rows, 17, 100),
        (two_letter_rows, 1, 500),
    ],
)
def test_removes_repeated_bytes_regardless_of_shard_size(
    spark, rows, length, shard_bytes
):
    result = remove_repeated_bytes(
        create_documents_df(spark, rows()), length, shard_bytes
    )
    assert_same_rows(result.drop("text"), plain.remove_duplicate_bytes(rows(), length))


def test_shuffle_payloads_are_independent_of_input_order(spark, sent):
    """Retried tasks must be deterministic: the failed attempt's output may already be in use."""

    def collect_last_payloads(operator, rows) -> list:
        operator(create_documents_df(spark, rows).coalesce(1))
        return sorted(sent[-2].collect(), key=repr)

    for operator in (remove_repeated_bytes, remove_repeated_windows):
        rows = crowded_rows(90)
        assert collect_last_payloads(operator, rows) == collect_last_payloads(
            operator, rows[::-1]
        )


def test_combining_levels_reduce_to_a_single_group():
    levels = [
        exchange.combining_levels(n_senders, 10) for n_senders in (0, 10, 11, 1001)
    ]
    assert levels == [[1], [1], [2, 1], [101, 11, 2, 1]]


@pytest.mark.parametrize(
    "operator",
    [
        partial(remove_repeated_bytes, min_length=17, shard_bytes=100),
        partial(remove_repeated_windows, window=3, bucket_bytes=300),
    ],
)
def test_hot_key_fan_in_is_bounded_per_bucket(spark, monkeypatch, sent, operator):
    """All 400 batches or shards contain the text; the target fan-in is ten copies per bucket."""
    monkeypatch.setattr(substring_dedup, "_BATCH_BYTES", 100)
    text = "one shared phrase"
    result = operator(
        create_documents_df(spark, [(doc_id, text) for doc_id in range(2000)])
    )
    assert [row.doc_id for row in result.filter("kept_text != ''").collect()] == [0]

    n_levels = len(exchange.combining_levels(2000 * len(text) // 100, 10))
    for shuffle_df in sent[-1 - n_levels : -1]:
        copies = Counter()
        for payload in shuffle_df.filter("strings IS NOT NULL").collect():
            copies[payload.bucket] += zstandard.decompress(payload.strings).count(
                text.encode()
            )
        assert 0 < max(copies.values()) <= 50


def test_multilevel_combining_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(
        exchange, "combining_levels", lambda n_senders, max_fan_in: [7, 3, 1]
    )
    monkeypatch.setattr(substring_dedup, "_BATCH_BYTES", 5000)
    rows = crowded_rows(240) + [row for row in odd_rows() if len(row[1] or "") < 5000]
    byte_dedup_df = remove_repeated_bytes(
        create_documents_df(spark, rows), shard_bytes=6000
    )
    assert_same_rows(byte_dedup_df.drop("text"), plain.remove_duplicate_bytes(rows, 50))
    window_dedup_df = remove_repeated_windows(
        create_documents_df(spark, rows), bucket_bytes=4000
    )
    assert_same_rows(
        window_dedup_df.drop("text"), plain.remove_duplicate_windows(rows, 13)
    )


def test_matches_respect_document_boundaries_and_min_length(spark):
    rows = [
        (1, "a" * 20 + "b" * 29),
        (2, "c" * 30),
        (3, "b" * 29 + "c" * 30),
        (4, "a" * 20 + "b" * 30),
    ]
    assert {
        row.n_removed
        for row in remove_repeated_bytes(create_documents_df(spark, rows)).collect()
    } == {0}


@pytest.mark.parametrize(
    "rows, window, minimiser, bucket_bytes",
    [
        (odd_rows, 13, 3, 2 << 20),
        (crowded_rows, 13, 3, 2 << 20),
        (crowded_rows, 13, 3, 4000),
        (two_letter_rows, 9, 2, 200),
        (two_letter_rows, 1, 1, 200),
    ],
)
def test_removes_repeated_windows_with_and_without_hot_minimisers(
    spark, rows, window, minimiser, bucket_bytes
):
    result = remove_repeated_windows(
        create_documents_df(spark, rows()), window, minimiser, bucket_bytes
    )
    assert_same_rows(
        result.drop("text"), plain.remove_duplicate_windows(rows(), window)
    )


def test_queries_return_digests_of_deduplicated_text(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected_byte_rows = plain.remove_duplicate_bytes(read_document_rows(data_dir), 50)
    for row in expected_byte_rows:
        row["n_spans"] = len(row.pop("removed_spans"))
        row["kept_sha256"] = hashlib.sha256(row.pop("kept_bytes")).hexdigest()
        del row["kept_text"]
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected_byte_rows)

    expected_window_rows = plain.remove_duplicate_windows(
        read_document_rows(data_dir), 13
    )
    for row in expected_window_rows:
        row["kept_sha256"] = hashlib.sha256(row.pop("kept_text").encode()).hexdigest()
    assert_same_rows(queries.repeated_windows(spark, data_dir), expected_window_rows)
