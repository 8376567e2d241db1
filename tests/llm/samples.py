"""Helpers for building small test DataFrames. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.frames import create_small_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "id twin row size kept content tokens spans rank serial load lot lines range target ids start".split()

VOCABULARY = [
    f"{stem}{number}"
    for number in range(300)
    for stem in ("w", "Wörter", "longerthaneightbytes")
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random text with a Zipf-like word distribution."""
    return " ".join(
        rng.choices(
            VOCABULARY, [1 / (rank + 5) for rank in range(len(VOCABULARY))], k=n_words
        )
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.choice([0, 1, 1])
    return " ".join(words)


def documents(spark: SparkSession, records: Iterable[tuple] | dict) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text[, source])`` records, plus ``CONFLICTING_COLUMNS``."""
    records = [
        (*record, None)[:3]
        for record in (records.items() if isinstance(records, dict) else records)
    ]
    df = create_small_df(
        spark, records, "doc_id bigint, text string, source string"
    ).repartition(3)
    return df.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            **{name: F.lit(name) for name in CONFLICTING_COLUMNS},
        }
    )


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> None:
    assert result_df.dtypes == source_df.dtypes
    assert {tuple(row) for row in result_df.select(*CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }
