"""Predefined queries that run each operator on the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.llm import bpe, licenses, mixing
from dateline.llm.minhash import near_duplicates
from dateline.llm.quality_classifier import fit_quality_model, score_quality
from dateline.llm.quality_rules import apply_quality_rules
from dateline.llm.statistics import REPETITION_COUNTS
from dateline.llm.substring_dedup import remove_repeated_windows
from dateline.llm.suffix_dedup import remove_repeated_bytes
from dateline.llm.token_counts import count_tokens, read_unigram_scores
from dateline.llm.vocabularies import resolve_tokenizer_path
from dateline.sources.tables import Tables

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Weights are assigned round-robin to sources in code point order. The total budget is 150% of the
# corpus word count.
MIX_WEIGHTS = 5, 2, 1
MIX_OPTIONS = {"total_share": 1.5, "max_copies": 2}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    tables = Tables(spark, data_dir)
    return tables.spread(spark.read.parquet(tables.path("documents")), "documents")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with its source's size and target."""
    weight = mixing.cycling_weights(*MIX_WEIGHTS)
    plan = mixing.plan_mix(read_documents(spark, data_dir), weight, **MIX_OPTIONS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, compression ratio and quality rule outcome."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id", *REPETITION_COUNTS, "base_failed", "kept", "reason", "ratio"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and tokens, using a 32,000-piece unigram model."""
    scores = read_unigram_scores(resolve_tokenizer_path(PIECE_FILE, tokenizer_dir))
    token_counts = count_tokens(read_documents(spark, data_dir), scores)
    return token_counts.select("doc_id", "n_words", "n_tokens")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and output digests."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact base notices, plus labels and spans including fuzzy matches."""
    base_notices = F.filter("notices", lambda match: match["base"])
    spans = F.transform(
        "notices", lambda m: F.concat_ws(":", m["label"], m["start"], m["end"])
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_notices).alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(base_notices), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.array_join(spans, ",").alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded text."""
    return encode_and_decode(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_and_decode(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip ``documents`` through BPE; return ``token_digests`` columns plus ``token_ids``."""
    tokenizer = bpe.BytePairCode.from_file(
        resolve_tokenizer_path(BPE_FILE, tokenizer_dir)
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(documents, tokenizer).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively linked by word bigram Jaccard similarity of at least 80%."""
    clusters = near_duplicates(read_documents(spark, data_dir), shingle_words=2)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return counts and output digests."""
    return remove_repeated_windows(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 30_000
) -> DataFrame:
    """Score each document's quality with rules fitted on the training split of ``labels``.

    A quarter of the IDs are held out. Training uses at most ``max_examples`` of the other labels.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_documents(spark, data_dir)
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = score_quality(
        documents, fit_quality_model(documents, train_labels, max_examples)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
