"""Tests for box plots, bootstrap intervals and profiles against NumPy and SQL on synthetic data."""

import math

import numpy as np
import pytest

from tallyrisk.operators import exploration
from tallyrisk.queries import profiling, profiling_sql
from tallyrisk.schemas import LABEL_COLUMN
from tallyrisk.sources.tables import create_literal_df
from tests.support import assert_same_rows, write_all_tables, random_ledger, run_sql


def test_whiskers_include_value_equal_to_iqr_fence(spark, either_ranking, either_join):
    values = [-9.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 7.5, None]
    rows = [(0, value, int(value == 3.0)) for value in values] + [
        (2, 5.0, 1),
        (None, 1.0, 1),
    ]
    df = create_literal_df(spark, rows, f"{LABEL_COLUMN} int, x double, flag int")
    assert_same_rows(
        exploration.box_statistics(df, "x", "flag"),
        [(0, 2, 3, 4, 10, 2, 7, 2, 0.3), (2, 5, 5, 5, 1, 5, 5, 0, 1)],
    )


def test_bootstrap_interval_matches_row_level_resampling(spark):
    flags_by_label = {0: [1] * 120 + [0] * 280, 1: [1] * 7, 2: [0, 1], None: [1]}
    rows = [(label, flag) for label in flags_by_label for flag in flags_by_label[label]]
    df = create_literal_df(spark, rows, f"{LABEL_COLUMN} int, flag int")
    mixed, all_flagged = sorted(exploration.bootstrap_flag_rate(df, "flag").collect())

    means = (
        np.random.default_rng(1).choice(flags_by_label[0], (20_000, 400)).mean(axis=1)
    )
    tolerance = 0.5 * math.sqrt(0.3 * 0.7 / 400)
    assert mixed[:3] == (0, 400, 0.3) and all_flagged == (1, 7, 1.0, 1.0, 1.0)
    assert mixed[3:] == pytest.approx(np.percentile(means, [2.5, 97.5]), abs=tolerance)
    assert mixed in exploration.bootstrap_flag_rate(df.repartition(3), "flag").collect()


@pytest.mark.parametrize("name", ["input_profile", "ledger_summary"])
def test_profiles_match_sql_on_dirty_ledger(spark, either_ranking, tmp_path, name):
    labels = [("C1", None), (None, None)]
    input_dir = write_all_tables(
        tmp_path, {"ledger": random_ledger(200), "customer_labels": labels}
    )
    expected = run_sql(input_dir, getattr(profiling_sql, name.upper()))
    assert_same_rows(getattr(profiling, name)(spark, input_dir), expected)
