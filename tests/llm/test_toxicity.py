"""Tests for toxic passage detection. All insults and surrounding text are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyrisk.llm.corpus import labelled_sample
from tallyrisk.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments
from tests.llm.support import documents, labels, generate_words
from tests.support import assert_same_rows, to_tuples

INSULTS = ["grobnik", "zlorper", "quaffle"]


def reference_max_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    total, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    left = reference_max_segments(scores[:first], offset)
    right = reference_max_segments(scores[last + 1 :], offset + last + 1)
    return [*left, (first + offset, last + offset, total), *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == reference_max_segments(scores)


def text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_words(rng, 150)
    for _ in range(3 * is_toxic):
        words[rng.randrange(150)] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit on examples of which a third are near-duplicate toxic texts with a rare benign word."""
    rng = random.Random(1)
    template = f"{text(rng, True)} petunia"
    texts = [text(rng, n % 4 == 0) for n in range(400)] + [
        f"{template} {n}" for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0 or n >= 400)) for n in range(600)]
    return fit_toxicity(
        documents(spark, enumerate(texts)), labels(spark, "toxic", label_rows)
    )


def collect_assessments(spark, model, rows) -> list:
    assessed_df = documents(spark, rows).select("doc_id", model.assess().alias("found"))
    return [row.found for row in assessed_df.orderBy("doc_id").collect()]


def test_classifies_unseen_documents_without_overfitting_to_duplicates(spark, model):
    rng = random.Random(2)
    results = collect_assessments(
        spark, model, [(n, text(rng, n % 2 == 1)) for n in range(200)]
    )
    assert [result.score >= 0.5 for result in results] == [False, True] * 100
    assert set(model.terms) == set(INSULTS)


def test_locates_toxic_passages_in_long_document(spark, model):
    rng = random.Random(3)
    passages = ["Grobnik,zlorper «QUAFFLE» grobnik", "quaffle 😀 " * 3 + "zlorper"]
    clean = [" ".join(generate_words(rng, 200_000)) for _ in range(3)]
    long_text = f"{clean[0]} {passages[0]}!\n{clean[1]} ({passages[1]}) {clean[2]}"
    toxic, benign = collect_assessments(
        spark, model, [(1, long_text), (2, " ".join(clean))]
    )
    assert [
        long_text[passage.start : passage.end] for passage in toxic.passages
    ] == passages
    assert toxic.score > 0.99 and benign.score == 0
    assert all(passage.p_value <= model.significance for passage in toxic.passages)


def test_drop_toxic_evaluates_null_empty_and_duplicate_rows_independently(spark, model):
    clean = [
        (1, None, None),
        (2, "", "a"),
        (None, " \n", "b"),
        (3, "so", "c"),
        (3, "so", "c"),
    ]
    docs_df = documents(spark, [*clean, (3, "grobnik zlorper quaffle")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "source"), clean)
    assert drop_toxic(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_score_is_zero_when_training_data_lacks_a_class(spark, marks):
    rows = [(1, "grobnik")]
    model = fit_toxicity(documents(spark, rows), labels(spark, "toxic", marks))
    assert collect_assessments(spark, model, rows)[0].score == 0


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark, [(n, None) for n in (None, 0, 1, 2, 3, 3, *range(4, 40))]
    )
    label_rows = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (3, 1),
        *((n, 0) for n in range(4, 40)),
    ]
    sample_df = labelled_sample(
        docs_df, labels(spark, "toxic", label_rows), "toxic", 10
    )
    assert sorted(to_tuples(sample_df.groupBy("label", "text").count())) == [
        (0, "", 5),
        (1, "", 1),
    ]
