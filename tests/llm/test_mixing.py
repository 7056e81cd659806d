"""Check source targets against iterative redistribution, and systematic sampling error bounds."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dateline.llm import queries
from dateline.llm.mixing import cycling_weights, mix_sources, named_weights, plan_mix
from tests.llm.plain import split_words
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "doc_id long, text string, source string"


def redistribute_targets(sizes: dict, total_share: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining = total_share * sum(sizes.values()) - sum(capped_targets.values())
        uncapped = [source for source in sizes if source not in capped_targets]
        shares = {
            s: remaining * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        if not (
            over_cap := [
                source for source in uncapped if shares[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | shares
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}


def assert_meets_targets(plan: list[dict], total_share: float) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in redistribute_targets(sizes, total_share).items():
        rows, expected = by_source[source], target / max(sizes[source], 1)
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                abs(row["copies"] - expected) < 1
                and row["taken"] == row["copies"] * row["size"]
            )
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["Z", "a", "", None, "￿", "🙂"]
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1.5)), rng.choice(sources))
        for i in range(3000)
    ]
    duplicates = [(i, "one\ttwo\x0bthree\xa0four", "hot") for i in range(3000, 4500)]
    edge_cases = [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, " ", "blank"),
        (3, "w " * 200_000, "long"),
    ]
    return rows + duplicates + edge_cases + [(7, "the same row", "Z")] * 9


@pytest.mark.parametrize("total_share", [0.3, 1.5, 2.5])
def test_each_source_is_within_one_document_of_target(spark, total_share):
    documents = spark.createDataFrame(make_skewed_rows(), SCHEMA)
    plan = collect_rows(plan_mix(documents, cycling_weights(5, 2, 1), total_share))
    assert len(plan) == len(make_skewed_rows())
    assert all(row["size"] == len(split_words(row["text"])) for row in plan)
    assert_meets_targets(plan, total_share)


def test_mix_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def collect_plan(rows: list[tuple], n_partitions: int, seed: int) -> Counter:
        documents = spark.createDataFrame(rows, SCHEMA).repartition(n_partitions)
        return Counter(
            plan_mix(documents, F.lit(1), 0.7, seed=seed).drop("text").collect()
        )

    baseline = collect_plan(make_skewed_rows(), 1, 0)
    assert (
        baseline
        == collect_plan(make_skewed_rows()[::-1], 7, 0)
        != collect_plan(make_skewed_rows(), 1, 1)
    )


def test_random_offsets_give_unbiased_copy_counts(spark):
    rows = [(i, "a b", f"source {i}") for i in range(2000)]
    plan = plan_mix(spark.createDataFrame(rows, SCHEMA), F.lit(1), total_share=1.3)
    assert plan.agg(F.avg("copies")).first()[0] == pytest.approx(1.3, abs=0.04)


def test_emits_one_row_per_copy_and_drops_unweighted_sources(spark):
    rows = [(1, "a b", "books", "x"), (2, "c d", "spam", "y"), (3, "e f", None, "z")]
    documents = spark.createDataFrame(rows, f"{SCHEMA}, copies string")
    mixed_df = mix_sources(documents, named_weights({"books": 1}))
    assert_same_rows(mixed_df, collect_rows(documents.filter("doc_id = 1")) * 2)


def test_query_meets_targets_without_python_udfs(spark, sample):
    plan = queries.source_mix(spark, sample)
    assert_meets_targets(collect_rows(plan), 1.5)
    physical_plan = plan._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in physical_plan for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
