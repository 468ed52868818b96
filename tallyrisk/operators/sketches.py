"""Approximate profiling with mergeable, fixed-size sketches: one scan, no shuffle of raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.dates import day_of, month_start, week_start
from tallyrisk.functions.text import words
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.service import deduplicate_calls
from tallyrisk.sources.tables import create_literal_df

# The rank error of a quantile is at most value_count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2**14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14
# Tracking this many words keeps each count's error below 0.05% of the total word count.
_MAX_TRACKED_WORDS = 10_000
_SKETCH_MERGE_GROUPS = 256


def estimate_amount_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate monthly percentiles of signed amounts, separately for credits and debits."""
    txn_timestamp = F.col("txn_timestamp")
    amount = F.col("amount")
    side = F.when(amount > 0, "credit").otherwise("debit")
    monthly_stats = (
        ledger.filter(txn_timestamp.isNotNull() & (amount != 0))
        .groupBy(*alias_columns(month_start=month_start(txn_timestamp), side=side))
        .agg(
            F.count("*").alias("value_count"),
            _approx_percentile_map(amount.cast("double"), percentiles),
        )
    )
    return _explode_percentiles(monthly_stats, "amount_estimate").select(
        "month_start", "side", "pct", "value_count", "amount_estimate"
    )


def estimate_latency_percentiles(
    call_log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles at the "day", "week" and "all" (entire log) grains."""
    day = day_of(F.col("started_at"))
    periods = {"day": day, "week": week_start(day), "all": F.lit(None).cast("date")}
    summaries = (
        deduplicate_calls(call_log, "started_at", "latency_ms")
        .filter(F.col("latency_ms").isNotNull())
        .withColumns(periods)
        .unpivot(["started_at", "latency_ms"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            *alias_columns(
                calls=F.count("*"), period_start=F.coalesce("period", F.min(day))
            ),
            _approx_percentile_map(F.col("latency_ms"), percentiles),
        )
    )
    return _explode_percentiles(summaries, "latency_estimate").select(
        "grain", "period_start", "pct", "calls", "latency_estimate"
    )


def _approx_percentile_map(column: Column, percentiles: Sequence[int]) -> Column:
    estimates = F.percentile_approx(
        column, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates")


def _explode_percentiles(summaries: DataFrame, output_col: str) -> DataFrame:
    return summaries.select("*", F.explode("estimates").alias("pct", output_col))


def estimate_distinct_counts(
    ledger: DataFrame,
    columns: Sequence[str] = ("transaction_id", "customer_id", "description"),
) -> DataFrame:
    """Estimate monthly and cumulative distinct counts for each column, by ingestion month.

    Values are hashed first because the sketch would skip the empty string.
    """
    sketch_exprs = [
        F.expr(
            f"struct(count({name}) AS non_null, hll_sketch_agg("
            f"nvl2({name}, xxhash64({name}), NULL), {_REGISTER_BITS}) AS sketch) AS {name}"
        )
        for name in columns
    ]
    cumulative_window = Window.partitionBy("column_name").orderBy("month_start")
    return (
        ledger.groupBy(month_start(F.col("landed_on")).alias("month_start"))
        .agg(*sketch_exprs)
        .unpivot(["month_start"], list(columns), "column_name", "month")
        .select(
            "month_start",
            "column_name",
            "month.non_null",
            F.hll_sketch_estimate("month.sketch").alias("distinct_estimate"),
            F.hll_sketch_estimate(
                F.hll_union_agg("month.sketch").over(cumulative_window)
            ).alias("distinct_to_date_estimate"),
        )
    )


def estimate_frequent_words(ledger: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate counts for words that make up at least `min_share` of all word occurrences.

    Words up to 10% below that threshold may also be returned. Sketches are merged in two stages
    so that no task receives one from every input partition.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(2 / threshold)
    max_tracked = max(_MAX_TRACKED_WORDS, 20 * top_k)
    occurrences = ledger.select(
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
        F.explode(words("description")).alias("word"),
    )
    # Spark fails if a task has no sketch to merge, so the few second-stage sketches go to a single
    # task. An empty-string placeholder, excluded from the counts, guarantees at least one sketch.
    placeholder = create_literal_df(ledger.sparkSession, [(0, "")], occurrences.schema)
    return (
        occurrences.union(placeholder)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            F.expr("count_if(word <> '') AS n"),
        )
        .repartition(1)
        .selectExpr(
            f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
            "sum(n) AS total_words",
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, count_estimate)",
            "total_words",
        )
        .filter(
            (F.col("word") != "")
            & (F.col("count_estimate") >= threshold * F.col("total_words"))
        )
    )
