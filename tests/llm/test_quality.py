"""Test the line classifier and learned quality rules. The low-quality texts are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyrisk.llm.crf import LinearChainCRF
from tallyrisk.llm.decision_lists import first_matching_rule, learn_rules
from tallyrisk.llm.line_quality import fit_line_quality
from tallyrisk.llm.quality_rules import COUNTS, apply_quality_rules, fit_quality_rules
from tallyrisk.sources.tables import create_literal_df
from tests.llm.support import documents, labels, generate_text
from tests.support import assert_same_rows, to_tuples

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " 4711 "),
]


def corpus(spark, seed: int):
    """Generate documents and quality labels, with every fourth document corrupted."""
    rng = random.Random(seed)
    rows = [
        (
            n,
            (
                generate_text(rng)
                if n % 4
                else TEXT_CORRUPTIONS[n % 3](generate_text(rng))
            ),
        )
        for n in range(240)
    ]
    label_rows = [(n, min(n % 4, 1)) for n in range(240)]
    return documents(spark, rows), labels(spark, "quality", label_rows)


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 8])
    features = rng.normal(size=(8, 3))
    targets = rng.integers(0, 2, 8)
    params = rng.normal(size=4)
    labellings = np.array(list(product([0, 1], repeat=8)))
    transition_counts = np.delete(np.diff(labellings) != 0, [3, 4], axis=1).sum(axis=1)
    statistics = np.column_stack([labellings @ features, -transition_counts])
    probabilities = np.exp(statistics @ params) / np.exp(statistics @ params).sum()
    target_index = (labellings == targets).all(axis=1).argmax()

    crf = LinearChainCRF(params[:3], params[3])
    loss, gradient = crf.loss(features, targets, offsets)
    assert crf.marginals(features, offsets) == pytest.approx(probabilities @ labellings)
    assert loss == pytest.approx(-np.log(probabilities[target_index]))
    assert gradient == pytest.approx(
        probabilities @ statistics - statistics[target_index]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_line_quality(*corpus(spark, 0))


def collect_assessments(df, model) -> list:
    return [
        row[1]
        for row in df.select("doc_id", model.assess()).orderBy("doc_id").collect()
    ]


def test_classifier_predicts_unseen_documents_correctly(spark, model):
    results = collect_assessments(corpus(spark, 1)[0], model)
    assert [result.score >= 0.5 for result in results] == [
        n % 4 > 0 for n in range(240)
    ]


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 3)}\n\n{TEXT_CORRUPTIONS[1](generate_text(rng, 3))}\n{generate_text(rng, 3)}"
    ((score, line_scores),) = collect_assessments(documents(spark, [(1, text)]), model)
    predictions = [
        None if line_score is None else line_score > 0.5 for line_score in line_scores
    ]
    assert predictions == [True] * 3 + [None] + [False] * 3 + [True] * 3
    lengths = [len(line) for line in text.split("\n")]
    assert score == pytest.approx(
        np.average([s or 0 for s in line_scores], weights=lengths)
    )


def test_classifier_handles_edge_cases_and_empty_training_set(spark, model):
    long_text = generate_text(random.Random(3), 20_000)
    df = documents(
        spark, [(None, None), (1, ""), (1, ""), (2, " \n\t"), (3, long_text)]
    )
    assert [round(result.score) for result in collect_assessments(df, model)] == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert collect_assessments(df.limit(0), model) == []
    untrained_model = fit_line_quality(df.limit(0), labels(spark, "quality", []))
    assert (
        collect_assessments(documents(spark, [(1, "word")]), untrained_model)[0].score
        == 0.5
    )


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    dup_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(words) < max(
        50, 2 * len(dup_positions)
    )
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        dup_lines,
        len(dup_positions),
        base_failed,
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng, alphabet = random.Random(0), [*"ab#😀\xa0\x85\x00", *"    \n\n\r\t\x0b"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    numbers = " ".join(map(str, range(25)))
    texts += [None, "", "a a a", "a a a a", numbers + " a" * 25, numbers + " a" * 26]
    rows = [*enumerate([*texts, generate_text(rng, 10_000)]), (None, "x"), (None, "x")]
    result_df = apply_quality_rules(documents(spark, rows), [])
    expected = [
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", *COUNTS, "base_failed"), expected)
    assert result_df.filter("kept = base_failed").isEmpty()


def test_sequential_covering_recovers_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    examples = rng.random((4000, 3)).view([(name, float) for name in "abc"]).ravel()
    targets = (examples["a"] > 0.6) & (examples["b"] <= 0.5) | (examples["c"] > 0.9)
    rules = learn_rules(examples[:3000], (targets ^ (rng.random(4000) < 0.02))[:3000])
    test_df = create_literal_df(
        spark, examples[3000:].tolist(), "a double, b double, c double"
    )
    predictions = np.array(
        [
            rule is not None
            for (rule,) in to_tuples(test_df.select(first_matching_rule(rules)))
        ]
    )
    assert (predictions == targets[3000:]).mean() > 0.98 and len(rules) <= 4


def test_learned_rules_reject_unseen_corrupted_documents_with_reason(spark):
    rules = fit_quality_rules(*corpus(spark, 0))
    results = sorted(apply_quality_rules(corpus(spark, 1)[0], rules).collect())
    assert [row.kept for row in results] == [n % 4 > 0 for n in range(240)]
    assert {row.rule for row in results if not row.kept} == set(map(str, rules))


def test_single_class_or_empty_labels_produce_no_rules(spark):
    df, labels_df = corpus(spark, 0)
    for subset_df in (
        labels_df.filter("quality = 0"),
        labels_df.filter("quality = 1"),
        labels_df.limit(0),
    ):
        assert fit_quality_rules(df, subset_df) == []
