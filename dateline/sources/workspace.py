"""The output directory layout shared by all jobs in a deployment."""

from functools import cached_property

from pyspark.sql import SparkSession

from dateline.runtime import new_work_folder
from dateline.sources.article_table import ArticleTable
from dateline.sources.staging import StagingFolder
from dateline.sources.topics import FolderTopic


class Workspace:
    """An output folder, by default a new one under ``spark.checkpoint.dir``.

    The serving model is stored inside it, unless several workspaces share one ``model_dir``.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, model_dir: str | None = None
    ):
        self.spark = spark
        self.path = str(path or new_work_folder(spark)).rstrip("/")
        self.model_dir = model_dir or self / "models/topic"

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def staging(self) -> StagingFolder:
        """The staged batches."""
        return StagingFolder(self.spark, self / "staging")

    @cached_property
    def articles(self) -> ArticleTable:
        """The article table."""
        return ArticleTable(self.spark, self / "articles")

    @property
    def topic(self) -> FolderTopic:
        """The folder-backed ``articles`` message topic."""
        return FolderTopic(self / "topics/articles")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return self / f"checkpoints/{stream_name}"

    def quarantine(self, kind: str) -> str:
        """Return the quarantine path for one kind of invalid input."""
        return self / f"quarantine/{kind}"
