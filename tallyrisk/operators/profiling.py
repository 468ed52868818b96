"""Input data profiling: previews, column profiles and summaries. All statistics are exact."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyrisk.functions.dates import elapsed_days
from tallyrisk.functions.money import from_cents, to_cents
from tallyrisk.functions.numbers import (
    fill_default,
    safe_divide,
    sample_stddev,
    sum_where,
)
from tallyrisk.operators.frames import alias_columns, as_scalar_subquery, union_all
from tallyrisk.operators.ranks import (
    compute_exact_quantiles,
    quantile,
    rank_distinct_values,
)
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN
from tallyrisk.session import run_concurrently
from tallyrisk.sources.tables import create_literal_df
from tallyrisk.sources.workspace import materialise

_PROFILE_SCHEMA = (
    "table_name string, column_name string, column_no int, data_type string, row_count bigint, "
    "non_null bigint, mean_value double, std_value double, min_value double, q25 double, "
    "q50 double, q75 double, max_value double, distinct_count bigint, top_value string, "
    "top_count bigint"
)


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 3) -> DataFrame:
    """Return the first rows by `order_by`, nulls last. Each task keeps only its local top N."""
    return df.orderBy(*map(F.asc_nulls_last, order_by)).limit(num_rows)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column, with moments and quartiles if numeric and the mode otherwise."""
    spark = next(iter(tables.values())).sparkSession
    profile_jobs = (
        partial(_profile_column, table_name, table, column_number)
        for table_name, table in tables.items()
        for column_number in range(1, len(table.columns) + 1)
    )
    return union_all(
        [
            create_literal_df(spark, [], _PROFILE_SCHEMA),
            *run_concurrently(spark, profile_jobs),
        ]
    )


def _profile_column(table_name: str, table: DataFrame, number: int) -> DataFrame:
    field = table.schema[number - 1]
    profiler = (
        _profile_numeric_column
        if isinstance(field.dataType, NumericType)
        else _profile_text_column
    )
    metadata_columns = {
        "table_name": F.lit(table_name),
        "column_name": F.lit(field.name),
        "column_no": F.lit(number),
        "data_type": F.lit(field.dataType.simpleString()),
    }
    values = table.select(table[number - 1].alias("value"))
    return materialise(profiler(values).withColumns(metadata_columns))


def _profile_numeric_column(values: DataFrame) -> DataFrame:
    numeric_value = F.col("value").cast("double")
    quartiles_df = compute_exact_quantiles(
        values, [], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    )
    stats_df = values.agg(
        *alias_columns(
            row_count=F.count("*"),
            non_null=F.count("value"),
            mean_value=safe_divide(F.sum("value"), F.count("value")),
            std_value=sample_stddev(numeric_value),
            min_value=F.min(numeric_value),
            max_value=F.max(numeric_value),
        )
    )
    return stats_df.withColumn("q", as_scalar_subquery(quartiles_df)).select(
        *stats_df.columns, "q.*"
    )


def _profile_text_column(values: DataFrame) -> DataFrame:
    """Compute counts and the mode, breaking ties by smallest value for deterministic results."""
    value, count = F.col("value"), F.col("count")
    mode = F.min(F.when(value.isNotNull(), F.struct(-count, value, count)))
    return (
        values.groupBy(value)
        .count()
        .agg(
            *alias_columns(
                row_count=fill_default(F.sum(count)),
                non_null=sum_where(value.isNotNull(), count),
                distinct_count=F.count(value),
                top_value=mode["value"].cast("string"),
                top_count=mode["count"],
            )
        )
    )


def ledger_summary(ledger_df: DataFrame) -> DataFrame:
    """Summarise counts and totals by `txn_type`, the date range, amounts and rows per customer."""
    amount = F.col("amount").cast("double")
    cents = to_cents()
    txn_timestamp = F.col("txn_timestamp")
    is_credit = F.col("txn_type") == "credit"
    is_debit = F.col("txn_type") == "debit"
    totals_df = ledger_df.agg(
        *alias_columns(
            total_transactions=F.count("*"),
            credit_transactions=F.count_if(is_credit),
            debit_transactions=F.count_if(is_debit),
            total_credit_amount=from_cents(sum_where(is_credit, cents)),
            total_debit_amount=from_cents(sum_where(is_debit, cents)),
            net_amount=from_cents(fill_default(F.sum(cents))),
            earliest=F.min(txn_timestamp),
            latest=F.max(txn_timestamp),
            span_days=elapsed_days(F.min(txn_timestamp), F.max(txn_timestamp)),
            min_amount=F.min(amount),
            max_amount=F.max(amount),
            mean_amount=safe_divide(from_cents(F.sum(cents)), F.count(amount)),
            median_amount=F.lit(None).cast("double"),
            std_amount=sample_stddev(amount),
        )
    )
    distribution_dfs = run_concurrently(
        ledger_df.sparkSession,
        [
            lambda: compute_exact_quantiles(
                ledger_df, [], "amount", {"median_amount": 0.5}
            ),
            lambda: summarise_rows_per_customer(ledger_df),
        ],
    )
    # Each summary is one row that populates its own columns; a union computes them in parallel.
    summaries_df = union_all([totals_df, *distribution_dfs])
    return summaries_df.selectExpr(
        *(f"max({name}) AS {name}" for name in summaries_df.columns)
    )


def summarise_rows_per_customer(ledger_df: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum, mean and median row count per customer."""
    counts_df = (
        ledger_df.filter(F.isnotnull(CUSTOMER_ID_COLUMN))
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(F.count("*").alias("rows"))
    )
    return rank_distinct_values(counts_df, [], "rows").agg(
        *alias_columns(
            min_per_customer=F.min("rows"),
            max_per_customer=F.max("rows"),
            mean_per_customer=F.sum(F.col("rows") * F.col("count")) / F.sum("count"),
            median_per_customer=quantile("rows", 0.5),
        )
    )


def label_summary(labels_df: DataFrame) -> DataFrame:
    """Summarise raw label counts and the default rate, including invalid and duplicate rows."""
    return labels_df.agg(
        *alias_columns(
            total_customers=F.count("*"),
            with_default=fill_default(F.sum(LABEL_COLUMN)),
            without_default=F.count_if(F.col(LABEL_COLUMN) == 0),
            default_rate=F.avg(LABEL_COLUMN),
        )
    )
