"""Test the corpus queries on generated and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyrisk.llm import queries, queries_sql
from tallyrisk.sources.tables import table_path
from tests.llm.test_secret_scan import reference_spans
from tests.support import assert_same_rows, data_dir

TABLES = ("documents", "labels", "pages")
NAMES = (
    "toxicity_scores packed_pieces quality_scores quality_verdicts near_duplicates "
    "piece_round_trip url_verdicts exact_duplicates archive_round_trip secret_findings"
).split()


def read_generated_table(name: str):
    return pq.read_table(table_path(data_dir("sf0.01"), name))


def run_all(spark, input_dir: str) -> dict:
    def run_query(name: str):
        return getattr(queries, name)(spark, input_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in NAMES}


@pytest.fixture(scope="module")
def results(spark):
    return run_all(spark, data_dir("sf0.01"))


def test_empty_tables_produce_empty_results_with_same_columns(spark, results, tmp_path):
    for name in TABLES:
        pq.write_table(
            read_generated_table(name).slice(0, 0), table_path(str(tmp_path), name)
        )
    for name, future in run_all(spark, str(tmp_path)).items():
        assert len(future.result()) == 0
        assert future.result().schema.names == results[name].result().schema.names


@pytest.mark.parametrize(
    "name", ["url_verdicts", "exact_duplicates", "archive_round_trip"]
)
def test_query_matches_reference_sql(results, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, read_generated_table(table))
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    ("name", "label", "folds", "fold"),
    [("toxicity_scores", "toxic", 5, 0), ("quality_scores", "quality", 3, 1)],
)
def test_held_out_recall_exceeds_threshold_for_each_class(
    results, name, label, folds, fold
):
    scores = results[name].result().to_pandas()
    assert (
        len(scores) == len(read_generated_table("documents"))
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read_generated_table("labels").to_pandas())
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9


def test_quality_rules_agree_with_labels(results):
    result_df = (
        results["quality_verdicts"]
        .result()
        .to_pandas()
        .merge(read_generated_table("labels").to_pandas())
    )
    base_passed_df = result_df[~result_df.base_failed]
    assert (base_passed_df.kept == (base_passed_df.quality == 1)).mean() > 0.99


def test_encoding_round_trips_every_text(results):
    assert results["piece_round_trip"].result()["round_trip"].unique().to_pylist() == [
        True
    ]


def test_secret_digests_match_reference_spans(results):
    def hash_spans(text: str) -> str:
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        return hashlib.sha256(serialised_spans.encode()).hexdigest()

    expected = [
        (row["doc_id"], hash_spans(row["text"]))
        for row in read_generated_table("documents").to_pylist()
    ]
    findings = results["secret_findings"].result()
    assert_same_rows(findings.select(["doc_id", "base_sha256"]), expected)
