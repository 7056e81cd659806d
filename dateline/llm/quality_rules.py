"""Compression-based quality rules: prose has a compression ratio within a length-dependent band.

Repetitive and templated text compresses much better than prose, and encoded or random data much
worse. These effects can cancel out in the document-level ratio, so fixed-size chunks are measured
as well. Menus and symbol spam compress only slightly better than prose. No fixed band is narrow
enough to catch them, so the document-level band is fitted to the corpus.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dateline.llm import arrays
from dateline.llm.batches import (
    make_batch_udf,
    make_struct_array,
    valid_text_bytes,
    with_struct_fields,
)
from dateline.llm.statistics import REPETITION_COUNTS, TextCounts
from dateline.llm.texts import Texts

_COMPRESSION_SCHEMA = (
    "ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)

_SIZE_CLASSES_PER_DOUBLING = 2
# At this sample size, the robust standard deviation still has a relative error of about 1/6.
_MIN_TEXTS_PER_CLASS = 50
# Converts the median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
# The ratio of prose varies by about this value / sqrt(bytes). Used as a floor, since
# near-duplicates can make the observed deviation artificially low.
_CHANCE_DEVIATION = 0.5


@dataclass(frozen=True)
class CompressionBands:
    """Bounds on the compression ratio (compressed bytes per byte of text).

    ``limits`` holds (bytes, min ratio, max ratio), interpolated over log length. The defaults
    accommodate prose in alphabetic scripts. Their upper bound is just below the ratio of Base64,
    which dense scripts such as Chinese approach, so raise it for those scripts.

    ``usual`` holds corpus statistics as (bytes, median ratio, robust standard deviation). It
    narrows the document-level band to ``deviations_below`` and ``deviations_above`` around the
    median. The upper margin is wider because good prose with a rich vocabulary or in a less common
    language has a higher ratio. None means not yet fitted; an empty tuple applies only ``limits``.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.55, 1.20),
        (128, 0.48, 1.05),
        (256, 0.40, 0.90),
        (512, 0.35, 0.80),
        (1024, 0.30, 0.75),
        (4096, 0.24, 0.70),
        (65536, 0.16, 0.65),
    )
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3
    usual: tuple[tuple[float, float, float], ...] | None = None
    deviations_below: float = 3.5
    deviations_above: float = 7.0

    def at(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the corpus-independent lower and upper ratio bounds for the given text lengths."""
        knots, lower, upper = np.array(self.limits).T
        interpolate = partial(np.interp, np.log(np.maximum(lengths, 1)), np.log(knots))
        return interpolate(lower), interpolate(upper)

    def narrowed_at(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fixed bounds narrowed around the corpus median ratios in ``usual``."""
        lower, upper = self.at(lengths)
        if not self.usual:
            return lower, upper
        lengths = np.maximum(lengths, 1)
        knots, medians, deviations = np.array(self.usual).T
        interpolate = partial(np.interp, np.log(lengths), np.log(knots))
        deviation = np.maximum(
            interpolate(deviations), _CHANCE_DEVIATION / np.sqrt(lengths)
        )
        fitted_lower = interpolate(medians) - self.deviations_below * deviation
        fitted_upper = interpolate(medians) + self.deviations_above * deviation
        # Outside the fitted length range, widen each bound by as much as its fixed limit widens.
        clamped_lower, clamped_upper = self.at(np.clip(lengths, knots[0], knots[-1]))
        fitted_lower += np.minimum(lower - clamped_lower, 0)
        fitted_upper += np.maximum(upper - clamped_upper, 0)
        return np.clip(fitted_lower, lower, upper), np.clip(fitted_upper, lower, upper)


def apply_quality_rules(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Evaluate documents against the corpus. Adds ``kept``, a rejection ``reason`` and all metrics.

    ``base_failed`` flags documents with too few words, or too many in repeated 8-word windows.
    Other documents are rejected if their zstandard ``ratio`` is outside the band for their length,
    or if too many of their chunks are. The last chunk overlaps the previous one where needed, so
    all chunks have the same size.

    If ``bands.usual`` is None, it is fitted eagerly in an initial pass over all documents. Only the
    fixed limits apply if no size class (two per doubling of length) has 50 distinct texts. Use
    separate calls for languages that compress very differently, such as those in other scripts.

    Null or empty texts have counts of 0, a null ratio and too few words. Texts shorter than a chunk
    are only evaluated as a whole. Values exactly at a limit pass, and duplicate rows get the same
    result.
    """
    if bands.usual is None:
        fixed_bands = replace(bands, usual=())
        first_pass = apply_quality_rules(
            documents, fixed_bands, min_words, max_repeat_percent
        )
        bands = replace(bands, usual=_compute_ratio_stats(first_pass))

    counts_schema = ", ".join(f"{name} long" for name in REPETITION_COUNTS)
    metrics_udf = make_batch_udf(
        partial(_compute_quality_metrics, bands),
        f"{counts_schema}, {_COMPRESSION_SCHEMA}",
    )
    with_metrics = with_struct_fields(documents, metrics_udf(valid_text_bytes()))

    too_short = F.col("n_words") < min_words
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_few_words")
        .when(too_repetitive, "repeated_windows")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            n_outlier_chunks > bands.max_odd_chunk_share * F.col("n_chunks"),
            "odd_chunks",
        )
    )
    output_cols = {
        "base_failed": too_short | too_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_metrics.withColumns(output_cols)


def _compute_ratio_stats(results: DataFrame) -> tuple[tuple[float, float, float], ...]:
    """Return (bytes, median ratio, robust deviation) per size class, over distinct kept texts."""
    size_class = F.floor(
        _SIZE_CLASSES_PER_DOUBLING * F.log2(F.octet_length(valid_text_bytes()))
    )
    # Rounding bounds the row count per class. Rejected texts get a null ratio, because filtering
    # them out would make Spark evaluate the UDF twice for the remaining rows.
    ratio = F.when(F.col("kept"), F.round("ratio", 4))
    median = F.percentile("ratio", 0.5, F.col("n")).over(
        Window.partitionBy("size_class")
    )
    mad = F.percentile(F.abs(F.col("ratio") - F.col("median")), 0.5, F.col("n"))
    class_stats = (
        results.select(
            size_class.alias("size_class"), ratio.alias("ratio"), F.xxhash64("text")
        )
        .distinct()
        .groupBy("size_class", "ratio")
        .agg(F.count("ratio").alias("n"))
        .withColumn("median", median)
        .groupBy("size_class", "median")
        .agg(mad, F.sum("n").alias("n_texts"))
        .filter(F.col("n_texts") >= _MIN_TEXTS_PER_CLASS)
        .collect()
    )
    if not class_stats:
        return ()
    size_classes, medians, mads, _ = np.array(sorted(class_stats)).T
    lengths = 2 ** ((size_classes + 0.5) / _SIZE_CLASSES_PER_DOUBLING)
    deviations = _MAD_SCALE_FACTOR * _running_median(mads)
    return tuple(
        zip(lengths.tolist(), _running_median(medians).tolist(), deviations.tolist())
    )


def _running_median(values: np.ndarray) -> np.ndarray:
    """Apply a 3-point median filter to smooth out an interior class dominated by one template."""
    padded = np.pad(values, 1, "edge")
    return np.median([padded[:-2], values, padded[2:]], axis=0)


def _compute_quality_metrics(
    bands: CompressionBands, column: pa.Array
) -> pa.StructArray:
    texts = Texts.of(column)
    compress = zstandard.ZstdCompressor(
        level=bands.level, write_content_size=False
    ).compress

    def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        parts = (
            texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return np.array([len(compress(part)) for part in parts]) / np.maximum(
            ends - starts, 1
        )

    lengths = texts.lengths
    chunk_size = bands.chunk_bytes
    n_chunks = np.where(lengths < chunk_size, 0, -(-lengths // chunk_size))
    rows = arrays.lengths_to_segment_ids(n_chunks)
    offsets = np.minimum(
        arrays.concat_ranges(0, n_chunks) * chunk_size, lengths[rows] - chunk_size
    )
    chunk_ratios = compute_ratios(
        texts.offsets[rows] + offsets, texts.offsets[rows] + offsets + chunk_size
    )

    (lower, upper), (chunk_lower, chunk_upper) = bands.narrowed_at(lengths), bands.at(
        chunk_size
    )
    return make_struct_array(
        **TextCounts(texts).repetition(),
        ratio=pa.array(
            compute_ratios(texts.offsets[:-1], texts.offsets[1:]), mask=lengths == 0
        ),
        min_ratio=lower,
        max_ratio=upper,
        n_chunks=n_chunks,
        n_repetitive_chunks=np.bincount(
            rows[chunk_ratios < chunk_lower], minlength=len(texts)
        ),
        n_incompressible_chunks=np.bincount(
            rows[chunk_ratios > chunk_upper], minlength=len(texts)
        ),
    )
