"""End-to-end pipeline that computes the top topic per country from the feed and the corpora."""

from pyspark.sql import DataFrame

from dateline.jobs import articles, ingest, training
from dateline.models.features import TextFeatures
from dateline.models.scoring import Classifier
from dateline.models.store import ModelNotFoundError, has_model
from dateline.operators.coverage import top_category_per_country
from dateline.sources.folders import small_file_read_conf
from dateline.sources.web import Web
from dateline.sources.workspace import Workspace


def run_end_to_end(
    manifest: DataFrame,
    web: Web,
    workspace: Workspace,
    period: str | None = None,
    training_set: DataFrame | None = None,
    features: TextFeatures | None = None,
    archives_per_commit: int | None = None,
) -> DataFrame:
    """Stage, classify and upsert a period's articles, and return the table's top topic per country.

    If the workspace has no model, one is trained first; ``training_set`` and ``features`` are
    required only in that case. Each group of archives is classified as soon as it is staged.
    Reruns do not create duplicate articles.
    """
    if not has_model(workspace.spark, workspace.model_dir):
        if training_set is None or features is None:
            raise ModelNotFoundError(
                f"There is no model in {workspace.model_dir} and no corpus."
            )
        training.train(training_set, features, workspace.model_dir)
    classifier = Classifier.load(workspace.spark, workspace.model_dir)

    def classify(version: int) -> None:
        staged_df = workspace.staging.articles(version)
        with small_file_read_conf(workspace.spark):
            articles.index_staged(staged_df, classifier, workspace.articles)

    ingest.backfill(
        manifest, web, workspace.staging, period, archives_per_commit, classify
    )
    return top_category_per_country(workspace.articles.read())
