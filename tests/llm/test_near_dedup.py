"""Test near-duplicate clustering against all-pairs comparison, using synthetic duplicates."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyrisk.llm.components import connected_components
from tallyrisk.llm.near_dedup import (
    NearDedupPolicy,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyrisk.llm.order_minhash import has_common_subsequence, sketch
from tallyrisk.sources.tables import create_literal_df
from tests.llm.support import documents, generate_words
from tests.support import assert_same_rows, get_stage_metrics, to_tuples

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=20)


def lcs_length(first: list, second: list) -> int:
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row, row = row, [0]
        for col, other in enumerate(second):
            row.append(
                prev_row[col] + 1 if item == other else max(prev_row[col + 1], row[-1])
            )
    return row[-1]


def brute_force_clusters(texts: list[str]) -> list[int]:
    shingles = [list(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    counts, cluster_ids = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        min_lcs = 4 * (len(shingles[a]) + len(shingles[b])) / 9
        is_candidate = (
            cluster_ids[a] != cluster_ids[b]
            and (counts[a] & counts[b]).total() >= min_lcs
        )
        if is_candidate and lcs_length(shingles[a], shingles[b]) >= min_lcs:
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


@given(SEQUENCES, SEQUENCES, st.integers(1, 20))
def test_banded_alignment_matches_full_lcs(first, second, min_lcs):
    expected = lcs_length(first, second) >= min_lcs
    assert (
        has_common_subsequence(np.array(first), np.array(second), min_lcs) == expected
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    items = np.arange(1, 201, dtype=np.uint64)
    texts = [items, items, items[::-1], np.tile(items, 10)]
    sketches = sketch(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), 50, 4)
    assert [(row == sketches[0]).mean() for row in sketches[1:]] == [1, 0, 0]


@pytest.fixture(scope="module")
def families():
    """Return texts and their expected cluster IDs.

    Covers a large, loosely connected cluster, a long chain of edits, pairs near the similarity
    threshold, and texts that share a passage.
    """
    rng = random.Random(0)

    def apply_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = generate_words(
                rng, rng.randrange(3)
            )
        return words

    base_words = generate_words(rng, 90)
    passage = generate_words(rng, 60)
    chain = [generate_words(rng, 90)]
    texts = [apply_edits(base_words, rng.randrange(7)) for _ in range(110)]
    texts += [apply_edits(words, 1) for words in texts[:30]]
    texts += [passage + generate_words(rng, rng.randrange(2, 40)) for _ in range(50)]
    for _ in range(30):
        chain.append(apply_edits(chain[-1], 1))
        texts += [original := generate_words(rng, 100), apply_edits(original, 3)]
    texts = [" ".join(words) for words in rng.sample(texts + chain, len(texts + chain))]
    return texts, brute_force_clusters(texts)


@pytest.mark.parametrize("block_texts", [512, 8])
def test_clusters_match_brute_force(spark, families, block_texts):
    texts, expected = families
    policy = NearDedupPolicy(block_texts=block_texts)
    clusters = near_duplicate_classes(documents(spark, enumerate(texts)), policy)
    assert [row.class_id for row in sorted(clusters.collect())] == expected
    assert 50 < len(set(expected)) < len(texts) - 100


def test_drop_near_duplicates_handles_edge_cases(spark, either_join):
    rng = random.Random(1)
    long_doc = generate_words(rng, 60_000)
    halves = [" ".join(generate_words(rng, 100)) for _ in "ab"]
    expected = [
        (1, None),
        (4, "one two"),
        (6, "one two three"),
        (7, " ".join(long_doc)),
        (None, "x"),
    ]
    expected += [
        (9, " ".join(halves)),
        (10, " ".join(halves[::-1])),
        (10, "another under one id"),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, "One\tTWO"),
        (None, "one two"),
        (4, "one two"),
        (1, None),
    ]
    duplicates.append(
        (8, " ".join(word if n % 99 else "changed" for n, word in enumerate(long_doc)))
    )
    df = documents(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1000, 1500)]
    components = connected_components(create_literal_df(spark, edges, "a long, b long"))
    sizes = components.groupBy("component").agg({"node": "count"})
    assert sorted(size for _, size in to_tuples(sizes)) == [201, 500]


def test_small_graph_runs_in_few_stages(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert (
        len(get_stage_metrics(spark, lambda: connected_components(chain).collect()))
        < 10
    )


def test_graph_exceeding_task_limit_is_contracted_first(spark, monkeypatch):
    monkeypatch.setattr("tallyrisk.llm.components.LINKS_PER_TASK", 20)
    chains = (
        spark.range(200).filter("id % 50 != 1").selectExpr("id AS a", "id + 1 AS b")
    )
    members = (
        connected_components(chains).groupBy("component").agg({"node": "collect_list"})
    )
    expected = [
        list(range(max(0, end - 50), min(end, 201))) for end in range(2, 203, 50)
    ]
    assert sorted(sorted(nodes) for _, nodes in to_tuples(members)) == expected
