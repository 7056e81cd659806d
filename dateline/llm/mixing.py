"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Each source gets a target word count, which determines the expected number of copies of each of its
documents. A cumulative sum of these expectations, starting at a random offset, assigns an interval
to each document, and the document is sampled once per integer in its interval. Documents are
ordered by size, so a source misses its target by less than the size of its largest document.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateline.llm.batches import apply_preserving_columns, temp_column_name

# Sum expectations as decimals so that the results do not depend on aggregation order.
_EXPECTATION_TYPE = "decimal(27,12)"
# Salt each (source, size) group into this many blocks to avoid skew from large duplicate groups.
_NUM_SALTS = 1024
_SIZE_CLASSES_PER_DOUBLING = 8


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, with a null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted or null sources."""
    names = F.lit(list(weights))
    values = F.lit([float(weight) for weight in weights.values()])
    return F.coalesce(
        F.map_from_arrays(names, values)[F.col("source")], F.lit(float(default))
    )


def plan_mix(
    documents: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``total_share`` times the corpus word count is allocated to sources by ``weight``,
    an expression over ``source``. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. Also adds ``size`` (word count),
    ``source_size``, ``target`` and ``taken`` (word count across all copies).

    Null is treated as a separate source. Sources with no words or no weight are not sampled.
    Duplicate rows count separately. The result depends on ``seed``, but not on partitioning or row
    order.
    """
    size = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    block_key = F.struct(
        "source", size.alias("size"), F.pmod(row_hash, _NUM_SALTS).alias("salt")
    )

    temp_cols = block_col, hash_col, plan = [temp_column_name() for _ in range(3)]
    df = documents.withColumns({block_col: block_key, hash_col: row_hash})
    blocks = df.groupBy(F.col(block_col).alias("block")).agg(F.count("*").alias("n"))
    sources = _compute_source_targets(blocks, weight, total_share, max_copies, seed)
    plans = _compute_block_offsets(blocks, sources).select(F.struct("*").alias(plan))
    df = df.join(plans, F.col(block_col) == F.col(plan)["block"])
    plan = F.col(plan)

    start = plan["start"] + _exclusive_prefix_sum(
        plan["expected"], [block_col], [hash_col, "doc_id"]
    )
    copies = (F.floor(start + plan["expected"]) - F.floor(start)).cast("int")
    output_cols = {
        "size": plan["block"]["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return (
        df.withColumns(output_cols)
        .withColumn("taken", F.expr("copies * size"))
        .drop(*temp_cols)
    )


def mix_sources(documents: DataFrame, weight: Column, **options) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, returning only the input columns."""

    def replicate_rows(df: DataFrame) -> DataFrame:
        exploded_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
        return plan_mix(df, weight, **options).select("*", exploded_copies)

    return apply_preserving_columns(documents, replicate_rows)


def _compute_source_targets(
    blocks: DataFrame, weight: Column, total_share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return one row per source with its target, expected copies per document and random offset.

    Uses water-filling: sources reach their caps in order of cap / weight. Treating any prefix of
    that order as capped and allocating the remaining budget gives a lower bound on the words per
    unit of weight, and the correct prefix gives the exact value. The level is therefore the maximum
    over all prefixes, so no iterative redistribution is needed.
    """
    source_size = F.sum(F.col("block.size") * F.col("n")).alias("source_size")
    sources = blocks.groupBy(F.col("block.source").alias("source")).agg(source_size)
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )

    cap = max_copies * F.col("source_size")
    window = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    budget = total_share * F.sum("source_size").over(window.rowsBetween(first, last))
    capped_words = F.coalesce(F.sum(cap).over(window.rowsBetween(first, -1)), F.lit(0))
    level = F.try_divide(
        budget - capped_words, F.sum("weight").over(window.rowsBetween(0, last))
    )
    max_level = F.coalesce(
        F.max("level").over(window.rowsBetween(first, last)), F.lit(0.0)
    )
    target = F.least(cap.cast("double"), max_level * F.col("weight"))
    sources = sources.withColumn("level", level).withColumn("target", target)

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), 10**9) / 10**9
    return sources.select(
        "source",
        "source_size",
        "target",
        expected_copies.cast(_EXPECTATION_TYPE).alias("expected"),
        offset.cast(_EXPECTATION_TYPE).alias("offset"),
    )


def _compute_block_offsets(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each block's offset within its source with a two-level prefix sum: over size classes,
    then over the blocks in each class. Only the class totals are shuffled by source."""
    size_class = F.floor(F.log2(F.col("block.size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    blocks = blocks.withColumn(
        "class", F.struct("block.source", size_class.alias("sizes"))
    )
    interval_length = F.col("n").cast("decimal(15,0)") * F.col("expected").cast(
        "decimal(22,12)"
    )

    class_offset = F.col("offset") + _exclusive_prefix_sum(
        interval_length, ["source"], ["class"]
    )
    size_classes = (
        blocks.groupBy("class")
        .agg(F.sum("n").alias("n"))
        .join(sources, F.col("class.source").eqNullSafe(F.col("source")))
        .select(
            "class", "source_size", "target", "expected", class_offset.alias("base")
        )
    )
    block_offset = F.col("base") + _exclusive_prefix_sum(
        interval_length, ["class"], ["block"]
    )
    return blocks.join(size_classes, "class").select(
        "block", "source_size", "target", "expected", block_offset.alias("start")
    )


def _exclusive_prefix_sum(
    value: Column | str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0)).cast(_EXPECTATION_TYPE)
