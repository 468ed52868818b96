"""Tests for request log metrics and drift detection. The malformed responses are synthetic."""

import math

import numpy as np
from pyspark.sql import functions as F

from tallyrisk.operators import drift, evaluation, service
from tallyrisk.sources.tables import create_literal_df
from tests.support import assert_same_rows, at, call, create_df, to_tuples

RESPONSE_CASES = {
    ' {"prediction": 1.0, "probability": 1}\n': ("ok", 1, 1.0),
    '{"prediction": 7, "prediction": 0, "probability": "0.5"}': ("ok", 0, None),
    '{"prediction": 0e0, "probability": 1.5}': ("ok", 0, None),
    None: ("invalid_json", None, None),
    '{"prediction": 1} trailing': ("invalid_json", None, None),
    '[{"prediction": 1}]': ("invalid_json", None, None),
    '{"result": {"prediction": 1}, "Prediction": 1}': (
        "missing_prediction",
        None,
        None,
    ),
    '{"prediction": null}': ("bad_type", None, None),
    '{"prediction": true}': ("bad_type", None, None),
    '{"prediction": "1"}': ("bad_type", None, None),
    '{"prediction": {"a": 1, "a": 1}}': ("bad_type", None, None),
    '{"prediction": 0.58, "probability": 0.58}': ("bad_value", None, None),
    '{"prediction": 1e999}': ("bad_value", None, None),
}


def test_responses_are_classified_by_first_matching_outcome(spark):
    log_df = create_df(
        spark,
        "request_log",
        [call(n, body=body) for n, body in enumerate(RESPONSE_CASES)] * 2,
    )
    calls = sorted(
        to_tuples(
            service.deduplicate_calls(log_df, "outcome", "prediction", "probability")
        )
    )
    assert (
        dict(zip(RESPONSE_CASES, (row[1:] for row in calls), strict=True))
        == RESPONSE_CASES
    )


def test_errors_are_grouped_by_type(spark):
    calls = [
        call(1, status=None, error="Request error: refused: twice"),
        call(2, status=None),
        call(3, status=None, error=" timeout "),
        call(4, status=201),
        call(5, error="ignored"),
    ]
    assert_same_rows(
        service.count_errors_by_type(create_df(spark, "request_log", calls * 2)),
        [("Request error", 2, 0.5), (" timeout ", 1, 0.25), ("HTTP 201", 1, 0.25)],
    )


def test_throughput_includes_all_calls_and_latency_excludes_failures(
    spark, either_ranking
):
    calls = [
        call(1, latency=10.0),
        call(2, latency=30.0, when="2025-03-03T10:00:01"),
        call(3, latency=4000.0, status=503),
        call(4, latency=None, caller="instant"),
        call(5, latency=0.0001234, caller="brief", status=500),
    ]
    assert_same_rows(
        service.build_load_test_report(
            create_df(spark, "request_log", calls + calls[:1])
        ),
        [
            ("app", 3, 2, 1, 200 / 3, 4.0, 0.75, 0.5, 20, 10, 30, 20, math.sqrt(200)),
            ("instant", 1, 1, 0, 100, 0, 0, 0, 0, 0, 0, 0, None),
            ("brief", 1, 0, 1, 0, 1.234e-7, 1 / 1.234e-7, 0, 0, 0, 0, 0, None),
        ],
    )


def test_service_alerts_fire_only_when_thresholds_are_exceeded(spark, either_ranking):
    def make_hourly_calls(hour, statuses, latency):
        started_at = f"2025-03-09T0{hour}:30:00"
        return [
            call(1000 * hour + n, started_at, latency, status)
            for n, status in enumerate(statuses)
        ]

    calls_at_threshold = make_hourly_calls(2, [404, 500] + [200] * 198, 100.0)
    calls_over_threshold = make_hourly_calls(3, [404, None] + [200] * 197, 100.5)
    log_df = create_df(
        spark,
        "request_log",
        calls_at_threshold + calls_over_threshold + make_hourly_calls(4, [302], None),
    )
    assert [
        (row[0].hour, *row[-3:])
        for row in sorted(to_tuples(service.build_service_alerts(log_df)))
    ] == [
        (2, False, False, False),
        (3, True, True, True),
        (4, False, False, False),
    ]


def test_model_evaluation_uses_latest_prediction_per_customer(spark, either_ranking):
    def make_scored_call(call_id, customer_id, probability):
        body = (
            f'{{"probability": {probability}, "prediction": {int(probability >= 0.5)}}}'
        )
        return call(call_id, customer=customer_id, body=body)

    calls = [
        make_scored_call(1, "A", 0.1),
        make_scored_call(2, "A", 0.4),
        make_scored_call(3, "B", 0.4),
        make_scored_call(4, "torn", 1),
    ]
    labels_df = create_df(
        spark, "customer_labels", [("A", 1), ("B", 0), ("torn", 0), ("torn", 1)]
    )
    metrics_df = evaluation.evaluate_logged_models(
        create_df(spark, "request_log", calls), labels_df
    )
    assert_same_rows(metrics_df, [("v1", 2, 0, 0, 1, 1, None, 0.0, 0.5, 0.26)])


def test_probability_equal_to_threshold_is_flagged(spark):
    scores = [(0.25, 0), (0.5, 1), (0.5, 0), (0.7, 1)]
    scored_df = create_literal_df(
        spark, scores, "probability double, defaulted_within_90d int"
    )
    assert_same_rows(
        evaluation.decision_thresholds(scored_df, steps=4),
        [
            (0.25, 4, 0, None, 0.5, 1),
            (0.5, 4, 0.25, 0, 2 / 3, 1),
            (0.75, 4, 1, 0.5, None, 0),
        ],
    )


def test_psi_uses_baseline_deciles_and_null_bin(spark, either_ranking):
    rng = np.random.default_rng(3)
    baseline = rng.poisson(4, 137).tolist()
    current = [*rng.poisson(6, 200).tolist(), None]
    rows = [(True, value) for value in baseline] + [(False, value) for value in current]
    bin_edges = [
        sorted(baseline)[math.ceil(k * len(baseline) / 10) - 1] for k in range(1, 10)
    ]

    def get_bin_shares(values):
        bins = [
            10 if value is None else sum(edge < value for edge in bin_edges)
            for value in values
        ]
        return np.maximum(np.bincount(bins, minlength=11) / len(values), 0.0001)

    psi = (
        (get_bin_shares(current) - get_bin_shares(baseline))
        * np.log(get_bin_shares(current) / get_bin_shares(baseline))
    ).sum()
    df = create_literal_df(spark, rows, "early boolean, x int")
    assert_same_rows(
        drift.feature_drift(df, F.col("early"), ["x"]), [("x", 137, 201, psi)]
    )
    assert to_tuples(drift.feature_drift(df, F.lit(False), ["x"])) == [
        ("x", 0, 338, None)
    ]


def test_request_drift_computes_exact_ks_distance(spark, either_ranking):
    rng = np.random.default_rng(4)
    baseline = rng.normal(size=150).round(1)
    values_by_week = {
        "2025-03-03": rng.normal(0.5, size=80).round(2),
        "2025-03-10": np.array([-9.0]),
    }

    def compute_ks_distance(values):
        return max(
            abs((values <= x).mean() - (baseline <= x).mean())
            for x in [*values, *baseline]
        )

    request_rows = [
        (at(week_start), x)
        for week_start, values in values_by_week.items()
        for x in values.tolist()
    ]
    requests_df = create_literal_df(
        spark, request_rows, "received_at timestamp_ntz, x double"
    )
    customers_df = create_literal_df(spark, zip([*baseline.tolist(), None]), "x double")
    assert_same_rows(
        drift.request_drift(requests_df, customers_df, ["x"]),
        [
            (at(week_start).date(), "x", len(x), compute_ks_distance(x))
            for week_start, x in values_by_week.items()
        ],
    )
    no_baseline_df = drift.request_drift(
        requests_df, customers_df.filter("x IS NULL"), ["x"]
    )
    assert to_tuples(no_baseline_df.select("ks_distance")) == [(None,)] * 2
