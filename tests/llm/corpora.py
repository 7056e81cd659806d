"""Small test corpora. All texts are synthetic, including the corrupted copies."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.llm.plain import Rows

SYLLABLES = (
    "an ber cho di el fa gün hi jo ka lé mi no ör pa qui ra so tu vi 語 ж".split()
)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def odd_rows() -> Rows:
    """Return edge cases: nulls, empty and very long texts, duplicates, shared passages and ties."""
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 30)
    long_text = random_text(rng, 25_000)
    return [
        (-5, f"{random_text(rng, 20)} {passage}"),
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r "),
        (3, "one"),
        (4, "ONE"),
        (10, base_text),
        (10, base_text),
        (10, f"{random_text(rng, 40)}\n{base_text[:200]}"),
        (11, base_text),
        (12, base_text.replace(" ", " \n\t")),
        (13, base_text.upper()),
        (14, mutate_words(rng, base_text, 1)),
        (15, mutate_words(rng, base_text, 30)),
        (None, base_text),
        (None, None),
        (20, f"{passage} {random_text(rng, 15)} {passage}\n{passage}\n{passage}"),
        (21, "echo " * 400),
        (22, "echo " * 13),
        (23, "\x00" * 70 + " a\xa0b c\x1c\x85d 🙂 <|endoftext|> it's #1 & <b>"),
        (24, "\x00" * 55),
        (25, "é" + "x" * 48 + "é"),
        (26, "ĩ" + "x" * 48 + "è"),
        (30, long_text),
        (31, mutate_words(rng, long_text, 40)),
        (32, "z" * 3000),
        (2**63 - 1, f"{passage} {random_text(rng, 5)}"),
    ]


def crowded_rows(n_rows: int = 600) -> Rows:
    """Return equal parts exact duplicates, varied near duplicates and texts sharing one line."""
    rng = random.Random(2)
    duplicate_text = random_text(rng, 60)
    base_text = random_text(rng, 100)
    shared_line = random_text(rng, 10)
    texts = []
    for _ in range(n_rows // 3):
        overlap_text = f"{random_text(rng, 12)} {shared_line} {random_text(rng, rng.randint(0, 12))}"
        texts += [
            duplicate_text,
            mutate_words(rng, base_text, rng.randint(1, 9)),
            overlap_text,
        ]
    return list(zip(rng.sample(range(10 * n_rows), len(texts)), texts))


def read_document_rows(data_dir) -> Rows:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def create_documents_df(spark, rows: Rows) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")
