"""Queries that build a training set from the corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.functions.text import terms
from dateline.operators import corpus
from dateline.operators.corpus import DEFAULT_RULES, LabelRules
from dateline.plans.inputs import build_text_features, load_training_set
from dateline.sources.quarantine import quarantine_rows
from dateline.sources.tables import Tables
from dateline.sources.workspace import Workspace


def read_labelled_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the labelled corpus's JSON Lines files and quarantine malformed lines."""
    lines = corpus.split_json_lines(
        Tables(spark, data_dir).read("corpus_files", spread=True)
    )
    quarantine = Workspace(spark, output_dir).quarantine("corpus_lines")
    quarantine_rows(
        corpus.find_malformed_lines(lines), quarantine, "malformed corpus lines"
    )
    return corpus.parse_labelled_records(lines)


def read_war_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the war corpus's CSV files, using each file's own header."""
    return corpus.parse_war_records(
        Tables(spark, data_dir).read("corpus_files", spread=True)
    )


def map_categories(
    spark: SparkSession, data_dir: str, *, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Map each source category to a class using the label rules, or to null if excluded."""
    return corpus.map_categories_to_classes(
        Tables(spark, data_dir).read("labelled_news"), rules
    )


def build_training_set(
    spark: SparkSession, data_dir: str, *, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Combine the labelled and war corpora into one dataset of class labels and cleaned text."""
    return load_training_set(Tables(spark, data_dir), rules)


def index_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per class and index the classes by descending frequency."""
    return corpus.build_class_index(
        load_training_set(Tables(spark, data_dir), spread=False)
    )


def split_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to an 85/15 train/test split that is deterministic across clusters."""
    training_df = load_training_set(Tables(spark, data_dir), spread=False).drop("text")
    return training_df.withColumn(
        "side", F.when(corpus.is_training_row(), "train").otherwise("test")
    )


def tokenize_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize training text into lowercase ``words`` and stop-word-filtered ``terms``."""
    tables = Tables(spark, data_dir)
    return load_training_set(tables).select(
        "corpus",
        "record_id",
        terms("text").alias("words"),
        terms("text", tables.stop_words()).alias("terms"),
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms of each training text per feature hash bucket."""
    tables = Tables(spark, data_dir)
    counts = build_text_features(tables).explode(
        load_training_set(tables), "corpus", "record_id"
    )
    return counts.withColumnRenamed("feature", "bucket")
