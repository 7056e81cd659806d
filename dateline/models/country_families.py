"""Cluster countries by topic distribution using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.models.naive_bayes import MAX_CLASSES
from dateline.operators.ranking import count_articles
from dateline.runtime import collect_at_most, materialize

_MAX_ITERATIONS = 1_000
_MAX_STARTS = 25


def cluster_countries(articles: DataFrame, n_clusters: int) -> DataFrame:
    """Return each country's ``cluster_id`` and its ``distance`` from the cluster centroid.

    A country's profile is its fraction of articles per topic, so it is independent of volume.
    The result has fewer than ``n_clusters`` clusters only if there are fewer distinct profiles.
    """
    counts = materialize(count_articles(articles, "country_code", "category"))
    topics = collect_at_most(
        counts.select("category").distinct(), MAX_CLASSES, "classes"
    )
    counts_by_topic = F.map_from_entries(
        F.collect_list(F.struct("category", "n_articles"))
    )
    topic_shares = F.transform(
        F.lit(sorted(row.category for row in topics)).cast("array<string>"),
        lambda topic: F.coalesce(
            F.col("per_topic")[topic] / F.col("n_articles"), F.lit(0.0)
        ),
    )
    countries = (
        counts.groupBy("country_code")
        .agg(
            F.sum("n_articles").alias("n_articles"), counts_by_topic.alias("per_topic")
        )
        .select("country_code", "n_articles", topic_shares.alias("profile"))
    )
    profiles = materialize(
        countries.groupBy("profile").count().sortWithinPartitions("profile")
    )
    n_clusters = min(n_clusters, profiles.count())
    if n_clusters < 2:
        single_cluster_columns = {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        return countries.drop("profile").withColumns(single_cluster_columns)

    model = _fit_kmeans(profiles, n_clusters)
    centroids = F.array(*(F.lit(centroid) for centroid in model.clusterCenters()))
    squared_diffs = F.zip_with(
        "profile", F.get(centroids, "cluster_id"), lambda a, b: (a - b) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return model.transform(countries).select(
        "country_code", "n_articles", "cluster_id", distance.alias("distance")
    )


def _fit_kmeans(profiles: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means to convergence on distinct, weighted profiles, with no empty clusters.

    Random initialization yields exactly ``n_clusters`` centroids, which the default mode does not
    guarantee. If a cluster ends up empty, the fit is retried with a different seed.
    """
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=n_clusters,
            featuresCol="profile",
            weightCol="count",
            predictionCol="cluster_id",
            initMode="random",
            seed=seed,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        ).fit(profiles)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"No start of k-means gave {n_clusters} non-empty clusters.")
