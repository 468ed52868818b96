"""Verify that each query with a DuckDB reference statement returns the same rows as that SQL."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyrisk.queries.catalogue import QUERIES
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, data_dir, write_all_tables, run_sql

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), ""
        )
    )
}

# These queries return rows even on empty input: a summary, or one row per column or feature.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_csv_files": 80,
    "input_profile": 8,
    "ledger_summary": 1,
    "label_summary": 1,
    "ledger_bounds": 1,
    "duplicate_counts": 1,
    "target_correlation": 11,
    "feature_drift": 11,
    "compare_model_versions": 3,
    "full_run": 4,
}
QUERIES_REQUIRING_CUSTOMERS = {
    "train_random_forest",
    "train_boosted_trees",
    "train_neural_network",
    "tune_default_model",
    "retrain_serving_model",
    "feature_importance",
}


def run_selected(spark, request, test_func, input_dir: str) -> dict[str, Future]:
    """Run the queries for a test's selected cases concurrently, as small ones leave cores idle."""

    def run_query(name: str):
        return QUERIES[name](spark, input_dir).toArrow()

    selected_cases = [
        item for item in request.session.items if item.function is test_func
    ]
    query_names = [case.callspec.params["name"] for case in selected_cases]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def from_generated_tables(spark, request):
    return run_selected(
        spark, request, test_query_equals_its_statement, data_dir("sf0.01")
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_equals_its_statement(from_generated_tables, name):
    expected = run_sql(data_dir("sf0.01"), STATEMENTS[name])
    assert_same_rows(from_generated_tables[name].result(), expected)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def from_odd_tables(spark, request, odd_tables):
    return run_selected(
        spark, request, test_query_equals_its_statement_on_odd_tables, odd_tables
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_equals_its_statement_on_odd_tables(odd_tables, from_odd_tables, name):
    assert_same_rows(
        from_odd_tables[name].result(), run_sql(odd_tables, STATEMENTS[name])
    )


@pytest.fixture(scope="module")
def from_empty_tables(spark, request, tmp_path_factory):
    models = run_sql(data_dir("sf0.001"), "FROM model_versions").to_pylist()
    tables = {"model_versions": [tuple(model.values()) for model in models]}
    input_dir = write_all_tables(tmp_path_factory.mktemp("empty"), tables)
    return run_selected(spark, request, test_query_copes_with_empty_tables, input_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_copes_with_empty_tables(from_empty_tables, name):
    if name in QUERIES_REQUIRING_CUSTOMERS:
        with pytest.raises(ValueError, match="no labelled customers"):
            from_empty_tables[name].result()
    else:
        assert len(from_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
