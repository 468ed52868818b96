"""Tests comparing the distributed rank and join primitives with NumPy and plain Python."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrisk.operators import ranks
from tallyrisk.operators.evaluation import roc_auc
from tallyrisk.operators.joins import lookup_join, salt_hot_keys, sparse_join
from tallyrisk.operators.ranks import compute_exact_quantiles
from tallyrisk.schemas import LABEL_COLUMN
from tallyrisk.sources.tables import create_literal_df
from tests.support import assert_same_rows, pairwise_auc, to_tuples

QUANTILES = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.99, "most": 1.0}


def test_quantiles_match_numpy_on_edge_case_distributions(spark, either_ranking):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(size=2000) * 10.0 ** rng.integers(-200, 200, 2000),
        "narrow": 1e6 + rng.random(2001) * 1e-3,
        "tied": rng.integers(-2, 3, 3000).astype(float),
        "extreme": np.array([-1e307, -1e-320, 0.0, 5e-324, 1e307]),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }
    rows = [(key, value) for key, values in groups.items() for value in values.tolist()]
    df = create_literal_df(
        spark, [*rows, ("single", None), ("void", None)], "key string, x double"
    )
    expected = [
        (key, *np.quantile(values, list(QUANTILES.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "x", QUANTILES), expected, tolerance=1e-13
    )


def test_slices_are_bounded_and_ordered_for_tightly_clustered_values(
    spark, monkeypatch
):
    monkeypatch.setattr(ranks, "MAX_WINDOW_ROWS", 20_000)
    skewed_df = spark.range(0, 600_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "1e6 + (id * 7919 % 600011) * 1e-9 AS x"
    )
    slices = (
        ranks.with_slices(skewed_df, ["key"], ["x"]).filter("key = -1").groupBy("slice")
    )
    _, sizes, min_values, max_values = zip(
        *sorted(to_tuples(slices.agg(F.count("*"), F.min("x"), F.max("x"))))
    )
    assert sum(sizes) == 200_000 and max(sizes) <= 20_000
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_values, min_values[1:])
    )

    hot_key_values = skewed_df.filter("key = -1").toArrow()["x"].to_numpy()
    actual = (
        compute_exact_quantiles(skewed_df, ["key"], "x", QUANTILES)
        .filter("key = -1")
        .first()
    )
    assert actual[1:] == pytest.approx(
        np.quantile(hot_key_values, list(QUANTILES.values())), abs=2e-10, rel=0
    )


def test_quantiles_are_null_for_empty_input(spark):
    empty_df = create_literal_df(spark, [], "x double")
    assert to_tuples(compute_exact_quantiles(empty_df, [], "x", {"middle": 0.5})) == [
        (None,)
    ]
    with pytest.raises(ValueError):
        compute_exact_quantiles(empty_df, [], "x", {"beyond": 50})


def test_roc_auc_matches_pairwise_auc(spark, either_ranking):
    rng = np.random.default_rng(2)
    scores = np.concatenate([rng.random(300).round(2), [0.0, 0.0, 1.0, 1.0, 1e-200]])
    labels = (rng.random(len(scores)) < 0.2 + 0.5 * scores).astype(int)
    rows = [("mixed", *pair) for pair in zip(scores.tolist(), labels.tolist())]
    rows += [("all good", 0.3, 0), ("all bad", 0.3, 1)]
    df = create_literal_df(
        spark, rows, f"key string, probability double, {LABEL_COLUMN} int"
    )
    expected = [
        ("mixed", pairwise_auc(scores, labels)),
        ("all good", None),
        ("all bad", None),
    ]
    assert_same_rows(roc_auc(df, ["key"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_preserves_rows_with_hot_and_null_keys(spark, either_join, how):
    keys = (
        ["hot"] * 400 + ["absent"] * 300 + [None] * 200 + [f"k{n}" for n in range(300)]
    )
    lookup = {"hot": 1, None: 2, "unused": 3} | {f"k{n}": n for n in range(0, 300, 2)}
    joined_df = lookup_join(
        create_literal_df(spark, zip(keys), "key string"),
        create_literal_df(spark, lookup.items(), "key string, x int"),
        "key",
        how,
    )
    expected = {
        "inner": [(key, lookup[key]) for key in keys if key in lookup],
        "left": [(key, lookup.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in lookup],
        "left_anti": [(key,) for key in keys if key not in lookup],
    }
    assert Counter(to_tuples(joined_df)) == Counter(expected[how])


def test_salting_distributes_duplicate_hot_key_rows_evenly(spark):
    skewed_df = spark.range(0, 24_000, 1, 8).select(
        F.expr("if(id % 3 = 0, -1, id) AS key")
    )
    salted_df, lookup_df = salt_hot_keys(skewed_df, skewed_df.distinct(), "key")
    rows_per_salt = to_tuples(
        salted_df.filter("key = -1").groupBy("salt").count().select("count")
    )
    assert rows_per_salt == [(1000,)] * 8
    assert lookup_df.count() < 16_001 + 8 * 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_when_filter_exceeds_capacity(spark, monkeypatch, how):
    df = spark.range(2000).selectExpr("id", "int(nullif(id % 900, 5)) AS key")
    lookup_df = spark.range(200).selectExpr("nullif(id * 7, 0) AS key", "id AS value")
    expected_df = lookup_join(df, lookup_df, "key", how)
    monkeypatch.setattr("tallyrisk.operators.joins.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("tallyrisk.operators.joins.MAX_FILTER_ROWS", 1)
    assert_same_rows(sparse_join(df, lookup_df, "key", how), expected_df)
