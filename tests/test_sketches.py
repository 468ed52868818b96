"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from tallyrisk.operators import sketches
from tallyrisk.queries import keywords, profiling, service
from tallyrisk.queries.shared_sql import words
from tallyrisk.session import default_settings
from tests.support import data_dir, create_df, run_sql, to_tuples, txn


def assert_ranks_are_close(estimates_df, exact_table, percents):
    values_by_group = {
        (key1, key2): sorted_values
        for key1, key2, sorted_values in to_tuples(exact_table)
    }
    estimates_by_group = defaultdict(list)
    for key1, key2, percentile, count, estimate in sorted(to_tuples(estimates_df)):
        sorted_values, tolerance = values_by_group[key1, key2], 0.001 * count + 1
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        estimates_by_group[key1, key2].append(estimate)
    assert estimates_by_group.keys() == values_by_group.keys()
    assert all(
        group == sorted(group) and len(group) == percents
        for group in estimates_by_group.values()
    )


def test_amount_quantiles(spark):
    input_dir = data_dir("sf0.1")
    exact_sql = """
        SELECT date_trunc('month', txn_timestamp)::DATE, if(amount > 0, 'credit', 'debit'),
            list(amount::DOUBLE ORDER BY amount)
        FROM ledger WHERE amount <> 0 AND txn_timestamp IS NOT NULL GROUP BY ALL"""
    estimates_df = profiling.approx_amount_quantiles(spark, input_dir)
    assert_ranks_are_close(estimates_df, run_sql(input_dir, exact_sql), percents=5)


def test_latency_percentiles(spark):
    input_dir = data_dir("sf0.1")
    exact_sql = """
        WITH calls AS (SELECT DISTINCT * FROM request_log WHERE latency_ms IS NOT NULL)
        SELECT grain, (CASE grain WHEN 'all' THEN (SELECT min(started_at) FROM calls)
            WHEN 'day' THEN started_at ELSE date_trunc('week', started_at) END)::DATE,
            list(latency_ms ORDER BY latency_ms)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM calls) GROUP BY 1, 2"""
    estimates_df = service.approx_latency_percentiles(spark, input_dir)
    assert_ranks_are_close(estimates_df, run_sql(input_dir, exact_sql), percents=3)


def test_distinct_counts(spark):
    input_dir = data_dir("sf0.1")
    exact_sql = """
        WITH cells AS (
            SELECT date_trunc('month', landed_on)::DATE AS month_start, name, value,
                month_start = min(month_start) OVER (PARTITION BY name, value) AS fresh
            FROM ledger UNPIVOT (value FOR name IN (transaction_id, customer_id, description)))
        SELECT month_start, name, count(*), count(DISTINCT value),
            (sum(count(DISTINCT value) FILTER (fresh))
                OVER (PARTITION BY name ORDER BY month_start))::BIGINT
        FROM cells GROUP BY month_start, name"""
    estimates = sorted(to_tuples(profiling.approx_distinct_counts(spark, input_dir)))
    for actual, expected in zip(
        estimates, sorted(to_tuples(run_sql(input_dir, exact_sql))), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(actual[n] - expected[n]) <= 0.05 * expected[n] + 2 for n in (3, 4)
        )


def test_distinct_counts_include_empty_string_and_exclude_null(spark):
    ledger_df = create_df(
        spark, "ledger", [txn(text=""), txn(text=None, landed="2025-03-01")]
    )
    counts = sorted(
        to_tuples(sketches.estimate_distinct_counts(ledger_df, ["description"]))
    )
    assert [row[2:] for row in counts] == [(1, 1, 1), (0, 0, 1)]


def assert_heavy_hitters_found(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    rows = to_tuples(estimates_df)
    assert {word for word, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[word] >= 0.004 * total
        assert abs(estimate - exact_counts[word]) <= 0.001 * total


def test_frequent_words(spark):
    input_dir = data_dir("sf0.1")
    exact_sql = f"SELECT word, count(*) FROM (SELECT unnest({words()}) AS word FROM ledger) GROUP BY 1"
    estimates_df = keywords.approx_frequent_words(spark, input_dir)
    assert_heavy_hitters_found(
        estimates_df, dict(to_tuples(run_sql(input_dir, exact_sql)))
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    unique_word_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    description_expr = f"CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 400 = 1 THEN 'seldom' ELSE {unique_word_expr} END"
    ledger_df = spark.range(0, 400_000, 1, 8).selectExpr(
        f"{description_expr} AS description"
    )
    exact_counts = dict(to_tuples(ledger_df.groupBy("description").count()))
    assert_heavy_hitters_found(
        sketches.estimate_frequent_words(ledger_df), exact_counts
    )


def test_frequent_words_when_most_shuffle_partitions_are_empty(spark):
    ledger_df = create_df(spark, "ledger", [txn(text="one two two")])
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(to_tuples(sketches.estimate_frequent_words(ledger_df))) == [
            ("one", 1, 3),
            ("two", 2, 3),
        ]
