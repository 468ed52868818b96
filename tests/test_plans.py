"""Tests for the physical plan properties that the jobs rely on to perform at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tallyrisk.operators.features import customer_features
from tallyrisk.operators.repair import repair_ledger
from tallyrisk.queries.catalogue import QUERIES
from tallyrisk.schemas import CUSTOMER_ID_COLUMN
from tallyrisk.sources.tables import read_table
from tests.support import data_dir, count_rows_read


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def query_plan(spark, name: str) -> str:
    return explain_plan(QUERIES[name](spark, data_dir("sf0.001")))


def shuffle_keys(plan: str) -> list[list[str]]:
    partition_specs = re.findall(r"Arguments: hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#", spec) for spec in partition_specs]


def scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_features_shuffle_partial_aggregates_without_text_columns(spark):
    plan = explain_plan(
        customer_features(read_table(spark, data_dir("sf0.001"), "ledger"))
    )
    assert shuffle_keys(plan) == [[CUSTOMER_ID_COLUMN, "block"], [CUSTOMER_ID_COLUMN]]
    assert (
        "Join" not in plan and "Sort" not in plan and "ObjectHashAggregate" not in plan
    )
    assert not re.search(r"Exchange\nInput.*(description|text)#", plan)
    assert scanned_columns(plan)[1] == ["txn_timestamp"]


def test_features_do_not_shuffle_when_ledger_is_bucketed_by_customer(spark):
    ledger_df = read_table(spark, data_dir("sf0.001"), "ledger")
    ledger_df.write.bucketBy(4, CUSTOMER_ID_COLUMN).saveAsTable("bucketed_ledger")
    assert (
        shuffle_keys(explain_plan(customer_features(spark.table("bucketed_ledger"))))
        == []
    )


def test_columns_of_unused_features_are_pruned(spark):
    columns = scanned_columns(query_plan(spark, "risk_bands"))
    assert columns[0] == [CUSTOMER_ID_COLUMN, "txn_timestamp", "amount"]


def test_risk_factors_use_single_scan_apart_from_latest_timestamp_lookup(spark):
    plan = query_plan(spark, "risk_factors")
    assert (
        "Join" not in plan
        and sum("amount" in scan for scan in scanned_columns(plan)) == 1
    )


def test_repair_scans_ledger_three_times_plus_once_when_salted(spark, either_join):
    input_dir = data_dir("sf0.001")
    rows_read = count_rows_read(
        spark, lambda: QUERIES["repair_ledger"](spark, input_dir)
    )
    assert rows_read / read_table(spark, input_dir, "ledger").count() == 3 + (
        either_join == "salted"
    )


def test_filters_are_pushed_down_to_file_scan(spark):
    assert "PushedFilters: [IsNull(txn_type)]" in query_plan(
        spark, "infer_transaction_types"
    )


@pytest.mark.parametrize(
    "name",
    [
        "parse_raw_ledger",
        "row_rule_violations",
        "clean_descriptions",
        "keyword_transactions",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, name):
    assert shuffle_keys(query_plan(spark, name)) == []


def test_repair_of_timestamped_rows_does_not_shuffle(spark):
    repaired_df = repair_ledger(read_table(spark, data_dir("sf0.001"), "ledger"))
    assert shuffle_keys(explain_plan(repaired_df)) == []


@pytest.mark.parametrize(
    "name", ["validate_requests", "compare_model_versions", "concept_drift"]
)
def test_json_bodies_are_parsed_once_without_python_udfs(spark, name):
    plan = query_plan(spark, name)
    assert plan.count("RLIKE(body") == 1 and "Python" not in plan
