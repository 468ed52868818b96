"""Imputation of missing transaction timestamps.

Both strategies take usable transactions and return the undated ones with `imputed_timestamp`
and `method` added. If a timestamp cannot be imputed, the method is "dropped".
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.dates import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from tallyrisk.functions.numbers import floor_divide
from tallyrisk.operators.frames import alias_columns, as_scalar_subquery, with_computed
from tallyrisk.operators.joins import lookup_join
from tallyrisk.operators.ranks import rank_distinct_values, value_at, with_slices
from tallyrisk.schemas import CUSTOMER_ID_COLUMN
from tallyrisk.sources.workspace import materialise

_SEQUENTIAL_ID = r"\AT([0-9]{1,18})\z"


def from_neighbours(usable: DataFrame) -> DataFrame:
    """Impute missing timestamps from the same customer's nearest dated rows in id order.

    With both neighbours, use their midpoint ("between"). With one, offset it by the customer's
    mean gap ("after" or "before"). Only sequential ids such as T00042 can be ordered.
    """
    sequence_number = F.regexp_extract("transaction_id", _SEQUENTIAL_ID, 1).try_cast(
        "bigint"
    )
    prev_micros = epoch_micros(F.col("previous"))
    next_micros = epoch_micros(F.col("following"))
    gap = F.col("gap")
    imputed_micros = F.coalesce(
        _midpoint(prev_micros, next_micros), prev_micros + gap, next_micros - gap
    )
    method = (
        F.when(prev_micros.isNotNull() & next_micros.isNotNull(), "between")
        .when(prev_micros.isNotNull(), "after")
        .when(next_micros.isNotNull(), "before")
    )
    undated_df = _collect_undated_rows(usable)
    numbered_df = with_computed(
        _filter_to_undated_customers(usable, undated_df), "number", sequence_number
    )
    imputed_df = _find_neighbour_times(numbered_df).select(
        CUSTOMER_ID_COLUMN,
        "number",
        *alias_columns(
            imputed_timestamp=from_epoch_micros(imputed_micros), method=method
        ),
    )
    return (
        lookup_join(
            undated_df.withColumn("number", sequence_number),
            imputed_df,
            [CUSTOMER_ID_COLUMN, "number"],
            "left",
        )
        .fillna({"method": "dropped"})
        .drop("number")
    )


def _find_neighbour_times(df: DataFrame) -> DataFrame:
    """Return `previous` and `following` timestamps and the `gap` per customer and undated id number.

    A high-volume customer's sequence numbers span several slices. Neighbours are looked up within
    the slice first, falling back to the boundary timestamps of the other slices.
    """
    timestamp = F.col("txn_timestamp")
    sequence_df = (
        df.filter(F.isnotnull("number"))
        .groupBy(CUSTOMER_ID_COLUMN, "number")
        .agg(
            *alias_columns(
                time=F.min(timestamp),
                latest=F.max(timestamp),
                dated=F.count(timestamp),
                rows=F.count("*"),
            )
        )
    )
    sequence_df = with_slices(sequence_df, [CUSTOMER_ID_COLUMN], ["number"])
    return (
        sequence_df.withColumns(
            _nearest_non_null([CUSTOMER_ID_COLUMN, "slice"], "number", "time", "time")
        )
        .filter("dated < rows")
        .join(_slice_boundary_times(sequence_df), [CUSTOMER_ID_COLUMN, "slice"])
        .select(
            CUSTOMER_ID_COLUMN,
            "number",
            "gap",
            F.coalesce("previous", "before_slice").alias("previous"),
            F.coalesce("following", "after_slice").alias("following"),
        )
    )


def _slice_boundary_times(sequence_df: DataFrame) -> DataFrame:
    """Return the nearest timestamps outside each slice and the customer's mean gap.

    The gap is in microseconds, rounded down to a whole second.
    """
    dated_number = F.when(F.col("dated") > 0, F.col("number"))
    slices_df = sequence_df.groupBy(CUSTOMER_ID_COLUMN, "slice").agg(
        *alias_columns(
            opening=F.min_by("time", dated_number),
            closing=F.max_by("time", dated_number),
            earliest=epoch_micros(F.min("time")),
            latest=epoch_micros(F.max("latest")),
            dated=F.sum("dated"),
        )
    )
    customer_window = Window.partitionBy(CUSTOMER_ID_COLUMN)
    span_micros = F.max("latest").over(customer_window) - F.min("earliest").over(
        customer_window
    )
    num_intervals = F.greatest(F.sum("dated").over(customer_window) - 1, F.lit(1))
    neighbours = _nearest_non_null([CUSTOMER_ID_COLUMN], "slice", "closing", "opening")
    return slices_df.select(
        CUSTOMER_ID_COLUMN,
        "slice",
        neighbours["previous"].alias("before_slice"),
        neighbours["following"].alias("after_slice"),
        (
            floor_divide(span_micros, num_intervals * MICROS_PER_SECOND)
            * MICROS_PER_SECOND
        ).alias("gap"),
    )


def _nearest_non_null(
    keys: list[str], order_col: str, prev_col: str, next_col: str
) -> dict[str, Column]:
    """Return the nearest non-null `prev_col` before each row and `next_col` after it."""

    def last_non_null(value_col: str, sort_order: Column) -> Column:
        window = Window.partitionBy(*keys).orderBy(sort_order)
        return F.last(value_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Sort in reverse to avoid an unbounded following frame, which Spark rescans for every row.
    return {
        "previous": last_non_null(prev_col, F.asc(order_col)),
        "following": last_non_null(next_col, F.desc(order_col)),
    }


def from_median(usable: DataFrame) -> DataFrame:
    """Impute missing timestamps with the "customer" median, falling back to the "ledger" median."""
    undated_df = _collect_undated_rows(usable)
    customer_median = F.col("median")
    overall_median = F.col("overall")
    medians_df = _median_time(
        _filter_to_undated_customers(usable, undated_df), [CUSTOMER_ID_COLUMN]
    )
    joined_df = lookup_join(undated_df, medians_df, CUSTOMER_ID_COLUMN, "left")
    if joined_df.filter(customer_median.isNull()).isEmpty():
        fallback_median = F.lit(None).cast("bigint")
    else:
        fallback_median = as_scalar_subquery(_median_time(usable, []))["median"]
    method = F.when(customer_median.isNotNull(), "customer").when(
        overall_median.isNotNull(), "ledger"
    )
    return joined_df.withColumn("overall", fallback_median).select(
        *usable.columns,
        from_epoch_micros(F.coalesce(customer_median, overall_median)).alias(
            "imputed_timestamp"
        ),
        method.otherwise("dropped").alias("method"),
    )


def _median_time(df: DataFrame, keys: list[str]) -> DataFrame:
    low, high = (
        value_at("txn_timestamp", position) for position in ("(n - 1) div 2", "n div 2")
    )
    median = _midpoint(epoch_micros(low), epoch_micros(high))
    return (
        rank_distinct_values(df, keys, "txn_timestamp")
        .groupBy(*keys)
        .agg(median.alias("median"))
    )


def _midpoint(first: Column, second: Column) -> Column:
    """Return the midpoint of two times in epoch microseconds, rounded down to a whole second."""
    return floor_divide(first + second, 2 * MICROS_PER_SECOND) * MICROS_PER_SECOND


def _collect_undated_rows(usable: DataFrame) -> DataFrame:
    """Materialise the few rows with a null timestamp so they can be reused without rescanning."""
    return materialise(usable.filter(F.isnull("txn_timestamp")))


def _filter_to_undated_customers(usable: DataFrame, undated_df: DataFrame) -> DataFrame:
    """Keep all rows of customers with a missing timestamp; other customers need no sorting."""
    return lookup_join(
        usable,
        undated_df.select(CUSTOMER_ID_COLUMN).distinct(),
        CUSTOMER_ID_COLUMN,
        "left_semi",
    )
