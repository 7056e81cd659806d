"""Training corpus preparation: source file parsing, label mapping and the train/test split."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateline.functions.records import (
    split_csv_cells,
    split_csv_records,
    unquote_csv_cell,
    parse_json_object,
    string_schema,
)
from dateline.functions.reuse import once
from dateline.functions.text import (
    join_text,
    strip_non_alphanumeric,
    null_if_empty,
    strip_special,
)
from dateline.operators.files import expand_and_rebalance

LABELLED_SCHEMA = string_schema("category", "headline", "short_description")
WAR_SCHEMA = string_schema("headlines", "summary")
WAR_CLASS = "WAR"

SPLIT_SEED = 202
TRAIN_SHARE = 0.85

# Editorial categories containing any of these substrings are too ambiguous to train on.
EXCLUDED_CATEGORIES = (
    "WORLDPOST",
    "PARENTING",
    "GREEN",
    "U.S. NEWS",
    "MONEY",
    "WORLD NEWS",
    "WEDDINGS",
    "HOME & LIVING",
    "TASTE",
    "FIFTY",
    "WEIRD NEWS",
    "GOOD NEWS",
    "HEALTHY LIVING",
    "PARENTS",
    "MEDIA",
    "COLLEGE",
    "WOMEN",
    "IMPACT",
    "TRAVEL",
    "DIVORCE",
)

# (substring, class) pairs that merge related editorial categories. The first match wins.
MERGED_CATEGORIES = (
    ("BLACK VOICES", "RIGHTS"),
    ("QUEER VOICES", "RIGHTS"),
    ("LATINO VOICES", "RIGHTS"),
    ("ARTS", "ARTSCULTURE"),
    ("STYLE", "STYLEBEAUTY"),
    ("COMEDY", "ENTERTAINMENT"),
)


@dataclass(frozen=True)
class LabelRules:
    """Rules that map editorial categories to classes by case-sensitive substring matching."""

    excluded: Sequence[str] = EXCLUDED_CATEGORIES
    merged: Sequence[tuple[str, str]] = MERGED_CATEGORIES

    def class_name(self, category: Column) -> Column:
        """Return the class for a category, or null if it is excluded or has no letter or digit."""
        merged_classes = (
            F.when(category.contains(substring), name)
            for substring, name in self.merged
        )
        name = F.coalesce(
            *merged_classes, null_if_empty(strip_non_alphanumeric(category))
        )
        if not self.excluded:
            return name
        return F.when(~category.rlike("|".join(map(re.escape, self.excluded))), name)


DEFAULT_RULES = LabelRules()


def split_json_lines(files: DataFrame) -> DataFrame:
    """Split the ``.json`` files in ``(file_name, file_text)`` into one row per line."""
    line = F.explode(F.split("file_text", r"\r?\n")).alias("line")
    json_files = files.filter(F.col("file_name").endswith(".json"))
    return expand_and_rebalance(
        json_files, "file_text", lambda df: df.select("file_name", line)
    )


def parse_labelled_records(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``LABELLED_SCHEMA`` columns, dropping lines that are not JSON objects."""
    fields = {name: F.col("record")[name] for name in LABELLED_SCHEMA.names}
    records = _with_parsed_record(lines).filter(F.col("record").isNotNull())
    return records.withColumns(fields).drop("line", "record")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not exactly one complete JSON object."""
    non_blank_lines = lines.filter(F.col("line").rlike(r"\S"))
    return (
        _with_parsed_record(non_blank_lines)
        .filter(F.col("record").isNull())
        .drop("record")
    )


def parse_war_records(files: DataFrame) -> DataFrame:
    """Parse the ``.csv`` files into records with the ``WAR_SCHEMA`` columns.

    Column order varies between files, whereas Spark's CSV source applies one order to all of them.
    Each field is therefore looked up case-insensitively in its own file's header.
    """
    header = F.transform(
        split_csv_cells(F.get("records", 0)),
        lambda cell: F.lower(unquote_csv_cell(cell)),
    )
    positions = {
        name: (F.array_position(header, name) - 1).cast("int")
        for name in WAR_SCHEMA.names
    }

    def explode_records(df: DataFrame) -> DataFrame:
        file_records = df.select(
            "file_name", once(split_csv_records(F.col("file_text"))).alias("records")
        )
        data_record = F.explode(F.slice("records", 2, F.size("records"))).alias(
            "record"
        )
        return file_records.withColumns(positions).select(
            "file_name", *positions, data_record
        )

    return (
        expand_and_rebalance(
            files.filter(F.col("file_name").endswith(".csv")),
            "file_text",
            explode_records,
        )
        .withColumn("cells", split_csv_cells(F.col("record")))
        .select(
            "file_name",
            *(unquote_csv_cell(F.get("cells", name)).alias(name) for name in positions),
        )
    )


def map_categories_to_classes(
    labelled: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return each editorial category with its class, if any, and its record count."""
    counts = labelled.groupBy("category").agg(F.count("*").alias("n_records"))
    class_name = rules.class_name(F.col("category")).alias("class_name")
    return counts.select("category", class_name, "n_records")


def combine_training_corpora(
    labelled: DataFrame, war: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Union both corpora as ``(corpus, record_id, category, text)``, keeping duplicate texts."""
    labelled_texts = labelled.select(
        F.lit("labelled").alias("corpus"),
        "record_id",
        once(rules.class_name(F.col("category"))).alias("category"),
        strip_special(join_text("headline", "short_description")).alias("text"),
    )
    war_texts = war.select(
        F.lit("war").alias("corpus"),
        "record_id",
        F.lit(WAR_CLASS).alias("category"),
        strip_special(join_text("headlines", "summary")).alias("text"),
    )
    return labelled_texts.dropna(subset="category").unionByName(war_texts)


def with_content_id(records: DataFrame) -> DataFrame:
    """Add a ``record_id`` by hashing every column except ``file_name``.

    The ID is deterministic across runs and keeps duplicate records on the same side of the split.
    """
    content_columns = (name for name in records.columns if name != "file_name")
    return records.withColumn("record_id", F.xxhash64(*content_columns))


def is_training_row(
    seed: int = SPLIT_SEED, train_fraction: float = TRAIN_SHARE
) -> Column:
    """Return whether a row is in the training set, using the first 16 bits of a ``record_id`` hash.

    Unlike ``randomSplit``, this does not depend on how the rows are partitioned.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("record_id").cast("string")))
    return F.conv(digest.substr(1, 4), 16, 10).cast("int") < train_fraction * 2**16


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into the training and held-out sets shared by all model jobs."""
    return df.filter(is_training_row()), df.filter(~is_training_row())


def build_class_index(df: DataFrame) -> DataFrame:
    """Index classes from 0 by descending row count. The global window has only one row per class."""
    by_size = Window.orderBy(F.desc("n_rows"), "category")
    all_classes = by_size.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy("category")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "category",
            (F.row_number().over(by_size) - 1).alias("label"),
            "n_rows",
            F.count("*").over(all_classes).alias("n_classes"),
        )
    )


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "record", once(parse_json_object(F.col("line"), LABELLED_SCHEMA))
    )
