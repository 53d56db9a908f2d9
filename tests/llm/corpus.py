"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapcast.sources.tables import literal_table


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return literal_table(spark, [dict(zip(columns, row)) for row in rows], schema)


def tokenize_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "an",
        "er",
        "tion",
        "é",
        "the",
        "ou",
        "ly",
        "ñ",
        "st",
        "ing",
        "or",
        "ei",
        "ku",
        "mi",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)
