"""Test block-based exact deduplication against full-text comparison."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyrisk.llm import exact_dedup
from tests.llm.support import documents
from tests.support import assert_same_rows


@pytest.mark.parametrize("handles", ["distinct", "colliding"])
def test_duplicate_groups_match_full_text_comparison(spark, monkeypatch, handles):
    if handles == "colliding":
        monkeypatch.setattr(
            exact_dedup, "_handle", lambda block: F.xxhash64(block) % 11
        )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaaaé\x00 ", k=rng.randrange(14))) for _ in range(600)
    ]
    texts += (
        ["a" * length for length in range(30)] + ["hot text"] * 300 + [None, "A", "a "]
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        matching_ids = [n for n, other in enumerate(texts) if (other or "") == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        return (
            doc_id,
            matching_ids[-1],
            len(matching_ids),
            doc_id == matching_ids[-1],
            digest,
            1,
        )

    groups = exact_dedup.duplicate_groups(
        documents(spark, enumerate(texts)), block_bytes=3
    )
    assert_same_rows(
        groups, [build_expected_row(n, text or "") for n, text in enumerate(texts)]
    )


def test_drop_exact_duplicates_handles_edge_cases(spark, either_join):
    long_text = "long text " * 50_000
    expected = [
        (2, None),
        (4, long_text),
        (5, long_text + "!"),
        (6, "x"),
        (6, "y"),
        (None, "no id"),
    ]
    duplicates = [(1, ""), (3, long_text), (4, long_text), (None, "x"), (None, "no id")]
    df = documents(spark, expected + duplicates)
    deduplicated_df = exact_dedup.drop_exact_duplicates(df, block_bytes=100_000)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
