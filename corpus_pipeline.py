"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last preserve the input columns, whatever their names. The first stage drops null
and empty texts, and the second drops duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.llm import mixing, queries
from dateline.llm.batches import apply_preserving_columns, use_small_arrow_batches
from dateline.llm.minhash import without_near_duplicates
from dateline.llm.quality_rules import apply_quality_rules
from dateline.llm.suffix_dedup import remove_repeated_bytes
from dateline.runtime import new_work_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    use_small_arrow_batches(spark)
    return apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document of each group that shares 80% of its five-word shingles.

    Rows with the same ``doc_id`` and ``text`` are also deduplicated.
    """
    use_small_arrow_batches(spark)
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document, and update ``n_chars``.

    Documents that become empty are dropped.
    """

    def deduplicate_text(df: DataFrame) -> DataFrame:
        non_empty_df = remove_repeated_bytes(df).filter("kept_text != ''")
        return non_empty_df.withColumn("text", F.col("kept_text"))

    use_small_arrow_batches(spark)
    deduplicated_df = apply_preserving_columns(docs, deduplicate_text)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet the per-source targets, preserving ``doc_id``."""
    weight = mixing.cycling_weights(*queries.MIX_WEIGHTS)
    return mixing.mix_sources(docs, weight, **queries.MIX_OPTIONS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, token count, and digests of the ids and decoded text."""
    use_small_arrow_batches(spark)
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared work folder as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    work_dir = new_work_folder(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
