"""Tests for the error bounds and invariants of approximate and non-deterministic queries."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from dateline.models import country_families, themes
from dateline.operators import sketches
from dateline.plans import dashboards, messages, messages_sql, models, models_sql
from dateline.plans.corpus_sql import term_occurrences
from dateline.plans.shared_sql import DATED_ARTICLES
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import article, create_articles_df, read_table


def test_stream_deduplicates_articles_without_modifying_them(spark, data_dir):
    accepted = {
        row["msg_offset"]: row
        for row in run_sql(data_dir, messages_sql.DECODE_MESSAGES)
    }
    deduplicated = collect_rows(messages.stream_unique_articles(spark, data_dir))

    def get_dedup_keys(rows):
        return [(row["publish_date"], row["source_url"]) for row in rows]

    assert sorted(get_dedup_keys(deduplicated)) == sorted(
        set(get_dedup_keys(accepted.values()))
    )
    assert all(
        row.items() <= accepted[row["msg_offset"]].items() for row in deduplicated
    )


@pytest.mark.parametrize(
    ("first", "last"), [(None, None), (date(2024, 1, 7), date(2024, 1, 8))]
)
def test_distinct_coverage_is_within_five_percent(spark, data_dir, first, last):
    exact_rows = run_sql(
        data_dir,
        f"""SELECT country_code, count(*) AS n_articles, count(DISTINCT source_url) AS urls,
                   count(DISTINCT host) AS hosts
            FROM {DATED_ARTICLES}
            WHERE publish_day BETWEEN '{first or date.min}' AND '{last or date.max}'
            GROUP BY ALL""",
    )
    result_df = dashboards.approx_distinct_coverage(
        spark, data_dir, first_day=first, last_day=last
    )
    estimates = {row["country_code"]: row for row in collect_rows(result_df)}
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates[exact["country_code"]]
        assert estimate["n_articles"] == exact["n_articles"]
        for metric in ("urls", "hosts"):
            assert abs(estimate[f"approx_{metric}"] - exact[metric]) <= max(
                2, 0.05 * exact[metric]
            )


def test_distinct_coverage_error_is_bounded_at_high_cardinality(spark):
    articles_df = spark.range(600_000).selectExpr(
        "concat('2024010', id % 7 + 1, '000000') AS publish_date",
        "'IT' AS country_code",
        "string(id % 200000) AS source_url",
        "string(id % 30000) AS host",
    )
    estimate = sketches.estimate_coverage(
        sketches.daily_coverage_sketches(articles_df)
    ).first()
    assert estimate.approx_urls == pytest.approx(200_000, rel=0.05)
    assert estimate.approx_hosts == pytest.approx(30_000, rel=0.05)


def assert_frequent_terms(
    result: list[dict], term_counts: dict[tuple[str, str], int]
) -> None:
    totals = Counter()
    for (category, _), count in term_counts.items():
        totals[category] += count
    reported = {(row["category"], row["term"]): row for row in result}
    assert {
        key for key, n in term_counts.items() if n >= 0.005 * totals[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert row["total_terms"] == totals[key[0]]
        assert term_counts[key] >= 0.004 * row["total_terms"]
        assert abs(row["approx_uses"] - term_counts[key]) <= 0.001 * row["total_terms"]


def test_frequent_terms_are_complete_and_within_error_bounds(spark, data_dir):
    texts_sql = (
        "(SELECT category, title || ' ' || description AS text FROM indexed_articles)"
    )
    exact_rows = run_sql(
        data_dir,
        f"SELECT *, count(*) AS n FROM {term_occurrences(texts_sql)} GROUP BY ALL",
    )
    term_counts = {(row["category"], row["term"]): row["n"] for row in exact_rows}
    assert_frequent_terms(
        collect_rows(dashboards.approx_frequent_terms(spark, data_dir)), term_counts
    )


def test_frequent_terms_error_is_bounded_at_high_cardinality(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 2)
    articles_df = spark.range(0, 400_000, numPartitions=6).selectExpr(
        "'A' AS category",
        "concat('common', int(sqrt(id % 10000))) AS title",
        "concat('rare', id) AS description",
    )
    term_counts = Counter(
        ("A", f"common{math.isqrt(n % 10_000)}") for n in range(400_000)
    )
    term_counts.update(("A", f"rare{n}") for n in range(400_000))
    assert_frequent_terms(
        collect_rows(sketches.frequent_terms(articles_df, (), 0.005)), term_counts
    )


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""SELECT publish_ts::DATE AS day,
                   list_sort(list(floor((epoch_us(sent_at) - epoch_us(publish_ts)) / 1e6)::BIGINT))
                       AS delays
            FROM {messages_sql.DATED_MESSAGES} GROUP BY ALL""",
    )
    result = collect_rows(messages.approx_delay_quantiles(spark, data_dir))
    quantiles_by_day = {row["publish_day"]: row for row in result}
    assert len(quantiles_by_day) == len(exact_rows)
    for exact in exact_rows:
        row, delays = quantiles_by_day[exact["day"]], exact["delays"]
        assert (row["n_messages"], row["max_seconds"]) == (len(delays), delays[-1])
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * len(delays)))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(delays))
            assert row[f"p{percentile}_seconds"] in delays[min_rank - 1 : max_rank]


def assert_stable_clusters(result: list[dict], articles: list[dict]) -> None:
    categories = sorted({row["category"] for row in articles})
    counts_by_country = defaultdict(Counter)
    for row in articles:
        counts_by_country[row["country_code"]][row["category"]] += 1
    profiles = {
        country_code: tuple(
            counts[category] / counts.total() for category in categories
        )
        for country_code, counts in counts_by_country.items()
    }
    members = defaultdict(list)
    for row in result:
        members[row["cluster_id"]].append(profiles[row["country_code"]])
    centroids = {
        cluster: np.mean(points, axis=0) for cluster, points in members.items()
    }

    assert sorted(row["country_code"] for row in result) == sorted(profiles)
    assert sorted(centroids) == list(range(min(5, len(set(profiles.values())))))
    assert sum(len(set(points)) for points in members.values()) == len(
        set(profiles.values())
    )
    for row in result:
        profile = profiles[row["country_code"]]
        distances = {
            cluster: math.dist(profile, centroid)
            for cluster, centroid in centroids.items()
        }
        assert row["n_articles"] == counts_by_country[row["country_code"]].total()
        assert row["distance"] == pytest.approx(distances[row["cluster_id"]], abs=1e-9)
        assert row["distance"] <= min(distances.values()) + 0.001


def test_country_clustering_converges(spark, data_dir):
    result = collect_rows(dashboards.cluster_countries(spark, data_dir))
    assert_stable_clusters(result, read_table(data_dir, "indexed_articles"))


@pytest.mark.parametrize("n_profiles", [1, 3, 5, 6, 7])
def test_country_clustering_converges_with_few_similar_profiles(spark, n_profiles):
    category_lists = [
        ["WAR"],
        *(["A"] * (20 + n) + ["B"] for n in range(n_profiles - 1)),
    ]
    articles = [
        article(0, country_code=f"{index}{suffix}", category=category)
        for index, categories in enumerate(category_lists)
        for suffix, n_copies in (("a", 1), ("b", 2))
        for category in categories * n_copies
    ]
    result_df = country_families.cluster_countries(
        create_articles_df(spark, articles), 5
    )
    assert_stable_clusters(collect_rows(result_df), articles)


def test_logistic_model_accuracy_is_within_tolerance_of_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    [baseline] = run_sql(data_dir, models_sql.HOLDOUT_ACCURACY)
    result = collect_rows(models.logistic_topic_model(spark, data_dir))
    assert len(result) == baseline["n_test"] >= 1000
    n_correct = sum(row["predicted"] == row["category"] for row in result)
    assert n_correct / len(result) >= baseline["accuracy"] - 0.05


def test_logistic_model_predicts_known_class_for_every_holdout_row(spark, awkward):
    rows = run_sql(awkward, f"{models_sql.with_model()} FROM split")
    holdout_texts = {
        (r["corpus"], r["record_id"]): r["text"] for r in rows if r["side"] == "test"
    }
    result = collect_rows(models.logistic_topic_model(spark, awkward))
    assert sorted((row["corpus"], row["record_id"]) for row in result) == sorted(
        holdout_texts
    )
    assert {r["predicted"] for r in result} <= {
        r["category"] for r in rows if r["side"] == "train"
    }
    assert all(0 < row["confidence"] <= 1 for row in result)
    text_predictions = {
        (holdout_texts[row["corpus"], row["record_id"]], row["predicted"])
        for row in result
    }
    assert len(text_predictions) == len(set(holdout_texts.values()))


def test_each_article_is_assigned_one_theme_within_its_category(spark, data_dir):
    result = collect_rows(dashboards.discover_subtopics(spark, data_dir))
    expected = run_sql(data_dir, "SELECT article_id, category FROM indexed_articles")
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in result], expected
    )
    theme_sizes = Counter((row["category"], row["theme_id"]) for row in result)
    for row in result:
        assert 0 <= row["theme_id"] <= 6
        assert row["theme_articles"] == theme_sizes[row["category"], row["theme_id"]]
        assert 0 <= row["similarity"] <= 1 + 1e-9
        assert row["theme_id"] == themes.NO_THEME or row["theme_terms"]


@pytest.mark.parametrize("centre_cells", [themes.MAX_CENTRE_CELLS, 1])
def test_synthetic_themes_are_recovered_and_labelled(spark, monkeypatch, centre_cells):
    monkeypatch.setattr(themes, "MAX_CENTRE_CELLS", centre_cells)
    true_themes = {
        "SPORTS": ["tennis", "chess", "rowing"],
        "SCIENCE": ["space", "genes", "rocks"],
    }
    rng = np.random.default_rng(7)
    articles = [
        article(-1, category="SPORTS", title=" ", description=" ", host="blank")
    ]
    for category, theme_names in true_themes.items():
        for theme_name in theme_names * 80:
            theme_terms = [f"{theme_name}{n}" for n in rng.choice(10, 5)]
            noise_terms = [f"filler{n}" for n in rng.zipf(1.5, 6)]
            text = " ".join([category, *theme_terms, *noise_terms])
            articles.append(
                article(len(articles), category=category, title=text, host=theme_name)
            )

    articles_df = create_articles_df(spark, articles)
    themes_df = themes.discover_themes(articles_df, ("the",), n_themes=3)
    joined_df = themes_df.join(
        articles_df.select("article_id", F.col("host").alias("planted")), "article_id"
    )
    counts = Counter(
        (row["planted"], row["theme_id"], row["theme_terms"])
        for row in collect_rows(joined_df)
    )
    assert counts.pop(("blank", themes.NO_THEME, "")) == 1
    for (theme_name, _, label), n_articles in counts.most_common(6):
        assert n_articles >= 76
        assert all(term.startswith(theme_name) for term in label.split(", "))
