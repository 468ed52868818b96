"""Tests for request validation and scoring. The malformed request bodies are synthetic."""

import json
import math
import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from tallyrisk.models import external
from tallyrisk.models.external import ExternalModel
from tallyrisk.operators import scoring
from tallyrisk.operators.requests import get_valid_requests, validate_requests
from tallyrisk.plans.scoring import REJECTED, SCORES, score_requests
from tallyrisk.schemas import REQUEST_FIELDS
from tallyrisk.session import default_settings
from tallyrisk.sources.tables import create_literal_df
from tests.support import assert_same_rows, at, create_df, to_tuples

REQUIRED_FIELDS_JSON = (
    '"txn_count": 1, "total_debit": 2, "total_credit": 3, "avg_amount": 4'
)


def body(extra_fields: str = "") -> str:
    return f"{{{REQUIRED_FIELDS_JSON}{extra_fields and ', '}{extra_fields}}}"


def create_requests_df(spark, bodies, versions=None):
    model_versions = versions or ["v1"] * len(bodies)
    rows = [
        (n, at("2025-03-03"), *request)
        for n, request in enumerate(zip(model_versions, bodies))
    ]
    return create_df(spark, "score_requests", rows * 2)


def model(version="v1", intercept=0.0, weights=(0.0,) * 9, names=REQUEST_FIELDS):
    return scoring.LogisticModel(version, intercept, tuple(names), tuple(weights))


def create_model_versions_df(spark, *models):
    rows = [
        (m.version, date(2025, 1, 1), m.intercept, m.feature_names, m.weights)
        for m in models
    ]
    return create_df(spark, "model_versions", rows)


REJECTION_REASON_CASES = {
    f" \n{body()}\t\r\n": None,
    body('"KW_RENT": "x", "other": {"kw_rent": null, "kw_rent": []}'): None,
    body('"kw_rent": 0.5, "kw_rent": 1'): None,
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    f"[{body()}]": "bad_json",
    body() + " x": "bad_json",
    body() + "]": "bad_json",
    body() + "," + body(): "bad_json",
    body() + ',{"_end_of_text": 1}]': "bad_json",
    body() + ',{"end":1}]': "bad_json",
    body()[:-1] + ",}": "bad_json",
    body().replace('"', "'"): "bad_json",
    body('"other": NaN'): "bad_json",
    body('"other": 01'): "bad_json",
    "{}": "missing:txn_count",
    '{"txn_count": 1, "nested": {"total_debit": 2}, "kw_rent": null}': "missing:total_debit",
    body('"txn_count": null'): "invalid:txn_count",
    body('"total_debit": 1e999'): "invalid:total_debit",
    body('"total_credit": "true"'): "invalid:total_credit",
    body('"avg_amount": [4]'): "invalid:avg_amount",
    body('"kw_rent": null'): "invalid:kw_rent",
    body('"kw_netflix": 0.5, "kw_bonus": "yes"'): "invalid:kw_netflix",
    body('"kw_tesco": 2147483648'): "invalid:kw_tesco",
    body('"kw_payroll": {"a": 1, "a": 2}'): "invalid:kw_payroll",
    body('"kw_bonus": "Infinity"'): "invalid:kw_bonus",
}


def test_rejection_reason_is_first_validation_error(spark):
    validated_rows = sorted(
        to_tuples(
            validate_requests(create_requests_df(spark, list(REJECTION_REASON_CASES)))
        )
    )
    assert (
        dict(
            zip(REJECTION_REASON_CASES, (row[2] for row in validated_rows), strict=True)
        )
        == REJECTION_REASON_CASES
    )
    assert all(set(row[3:]) == {None} for row in validated_rows if not row[1])


def test_coerces_strings_and_booleans_to_numbers_and_applies_defaults(spark):
    mixed_type_body = body(
        '"txn_count": " 1e2 ", "avg_amount": true, "kw_rent": 1.0, "kw_netflix": "2", '
        '"kw_tesco": false, "kw_\\u0070ayroll": -2147483648'
    )
    assert to_tuples(
        get_valid_requests(create_requests_df(spark, [mixed_type_body]))
    ) == [(0, 100.0, 2.0, 3.0, 1.0, 1, 2, 0, -(2**31), 0)]


def test_extreme_inputs_saturate_and_threshold_probability_predicts_default(spark):
    bodies = [
        body('"txn_count": 1.5'),
        body('"txn_count": 3, "total_debit": 2'),
        body('"txn_count": 1e308'),
        body('"txn_count": 1e308, "total_debit": 1e308'),
    ]
    scored_df = model(weights=(2.0, -3.0, *[0.0] * 7)).score(
        get_valid_requests(create_requests_df(spark, bodies))
    )
    assert_same_rows(
        scored_df.select("request_id", "probability", "prediction"),
        [(0, 1 / (1 + math.exp(3)), 0), (1, 0.5, 1), (2, 1.0, 1), (3, 0.0, 0)],
    )


def test_explain_scores_returns_top_adverse_contributions_for_flagged_customers(spark):
    baseline_rows = [(customer_id, 10.0, 5.0, 1.0) for customer_id in "ABC"]
    rows = [*baseline_rows, ("risky", 12.0, 1.0, 0.0), ("unscored", 99.0, None, 1.0)]
    features_df = create_literal_df(
        spark, rows, "customer_id string, x double, y double, z double"
    )
    logistic_model = model(intercept=-7.0, weights=(1.0, -1.0, 1.0), names="xyz")
    assert_same_rows(
        scoring.explain_scores(features_df, logistic_model).drop("probability"),
        [("risky", 1, "y", 1.0, 4.0), ("risky", 2, "x", 12.0, 2.0)],
    )


def test_load_serving_model_rejects_unknown_version_and_wrong_feature_order(spark):
    models_df = create_model_versions_df(
        spark, model(), model("swapped", names=reversed(REQUEST_FIELDS))
    )
    assert scoring.load_serving_model(models_df, "v1") == model()
    for version in ("swapped", "V1"):
        with pytest.raises(scoring.ModelError):
            scoring.load_serving_model(models_df, version)


def test_routing_reports_why_a_request_was_not_scored(spark, either_join):
    models_df = create_model_versions_df(
        spark, model(), model("short", weights=[1.0], names=["txn_count"])
    )
    requests_df = create_requests_df(
        spark, ["{}", *[body()] * 4], ["v9", None, "v1 ", "short", "v1"]
    )
    scored_df = scoring.score_routed_requests(
        validate_requests(requests_df, ["model_version"]), models_df
    )
    assert [row[2:] for row in sorted(to_tuples(scored_df))] == [
        ("rejected", None, None),
        ("unknown_model", None, None),
        ("unknown_model", None, None),
        ("schema_mismatch", None, None),
        ("scored", 0.5, 1),
    ]


def test_compare_models_covers_all_pairs(spark):
    models = [model(f"v{n:02d}", intercept=n - 5.5) for n in range(12)]
    requests_df = get_valid_requests(
        create_requests_df(spark, [body(), body(), "broken"])
    )
    pairs = scoring.compare_models(requests_df, models).collect()
    assert len(pairs) == 66 and {pair.requests for pair in pairs} == {2}
    assert sum(pair.only_b_flags for pair in pairs) == 2 * 6 * 6
    assert sum(pair.both_flag for pair in pairs) == 2 * 15
    assert scoring.compare_models(requests_df, models[:1]).isEmpty()


def test_score_requests_reads_and_writes_json_lines(spark, tmp_path):
    input_path = tmp_path / "requests.jsonl"
    input_path.write_text(f"{body()}\n{{}}\n")
    store = score_requests(spark, str(input_path), model(), str(tmp_path / "out"))

    def read_output(table_name):
        files = Path(store.folders(table_name)[0]).glob("part-*")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    file_metadata = {"folder": f"file:{tmp_path}", "file_name": "requests.jsonl"}
    assert read_output(SCORES) == [
        {**file_metadata, "line_no": 1, "probability": 0.5, "prediction": 1}
    ]
    rejection = {"reason": "missing:txn_count", "body": "{}"}
    assert read_output(REJECTED) == [{**file_metadata, "line_no": 2, **rejection}]


@pytest.mark.parametrize("split_bytes", [700, 2**20])
def test_results_include_source_file_and_line_number(spark, tmp_path, split_bytes):
    input_dir = tmp_path / "requests.jsonl"
    expected = []
    input_dir.mkdir()
    for file_name in ("a+b %20.jsonl", "b.jsonl"):
        lines = [
            body(f'"request_id": "{file_name}:{n}"') if n % 7 else ""
            for n in range(1, 61)
        ]
        (input_dir / file_name).write_text("".join(f"{line}\r\n" for line in lines))
        expected += [
            (file_name, n, f"{file_name}:{n}" if n % 7 else None) for n in range(1, 61)
        ]
    with default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        store = score_requests(spark, str(input_dir), model(), str(tmp_path / "out"))
    lineage_columns = ["file_name", "line_no", "request_id"]
    results_df = (
        store.read(SCORES)
        .select(lineage_columns)
        .union(store.read(REJECTED).select(lineage_columns))
    )
    assert_same_rows(results_df, expected)
    assert to_tuples(store.read(REJECTED).groupBy("reason").count()) == [
        ("bad_json", 16)
    ]


def write_pickled_classifier(path: Path, weights: list[float]) -> str:
    class Classifier:
        def predict_proba(self, inputs):
            default_probability = 1 / (1 + np.exp(-inputs @ weights))
            return np.column_stack([1 - default_probability, default_probability])

    path.parent.mkdir(exist_ok=True)
    path.write_bytes(cloudpickle.dumps(Classifier()))
    return str(path)


def test_artifacts_with_same_file_name_score_independently(spark, tmp_path):
    validated_df = validate_requests(
        create_requests_df(spark, [body(), body('"kw_bonus": 3'), "broken"])
    )
    for version, weight in (("v1", 0.1), ("v2", -0.2)):
        weights = [weight * i for i in range(9)]
        artifact_path = write_pickled_classifier(
            tmp_path / version / "model.pkl", weights
        )
        scored_df = ExternalModel.load(spark, artifact_path).score(validated_df)
        assert_same_rows(scored_df, model(weights=weights).score(validated_df))


def test_missing_or_incompatible_artifact_fails_on_load(spark, tmp_path):
    for path in (
        str(tmp_path / "absent.onnx"),
        write_pickled_classifier(tmp_path / "few.pkl", [1.0]),
    ):
        with pytest.raises(scoring.ModelError):
            ExternalModel.load(spark, path)


def test_joblib_loader_requires_and_uses_joblib(tmp_path, monkeypatch):
    """Stub the optional joblib dependency, whose simplest files are plain pickles."""
    path = write_pickled_classifier(tmp_path / "model.joblib", [0.0] * 9)
    monkeypatch.setitem(sys.modules, "joblib", None)
    with pytest.raises(ImportError, match="needs the joblib package"):
        external._LOADERS["joblib"](path)
    joblib_stub = SimpleNamespace(
        load=lambda file: cloudpickle.loads(Path(file).read_bytes())
    )
    monkeypatch.setitem(sys.modules, "joblib", joblib_stub)
    assert external._LOADERS["joblib"](path)(np.ones((1, 9))).tolist() == [[0.5, 0.5]]
