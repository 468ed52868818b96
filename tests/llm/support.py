"""Synthetic documents for the corpus tests."""

import random
import string
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.sources.tables import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row salt score label kept name key word words counts n_rows text_hash text_sha256 node root "
    "size length start end offset ids piece found rule host path digest payload kind owner last"
).split()

_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(_VOCABULARY_RNG.choices(string.ascii_lowercase + "éß", k=2 + n % 7))
    for n in range(3000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def generate_text(rng: random.Random, num_lines: int = 6) -> str:
    """Generate synthetic text with two sentences per line."""

    def generate_sentence() -> str:
        return " ".join(generate_words(rng, rng.randint(6, 14))).capitalize() + "."

    return "\n".join(
        f"{generate_sentence()} {generate_sentence()}" for _ in range(num_lines)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names and repartition. Results must not change."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_literal_df(spark, padded_rows, "doc_id long, text string, source string")
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from (page_id, url, html) tuples."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a labels DataFrame from (doc_id, label) tuples."""
    return create_literal_df(spark, rows, f"doc_id long, {label_col} int")
