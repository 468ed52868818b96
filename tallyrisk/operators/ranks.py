"""Exact ranks and quantiles for groups of any size.

Spark's `percentile` holds a whole group in one task's memory, and an ordered window sorts it in
one task. This module checks group sizes first. If any group is large, the rows are
range-partitioned, sorted and split into slices of bounded size, regardless of skew. Each slice is
then ranked independently and offset by the totals of the preceding slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.operators.frames import union_all
from tallyrisk.sources.workspace import materialise

# Maximum group size to process in a single window partition.
MAX_WINDOW_ROWS = 150_000
# Slices are this many times smaller than the limit, so hash partitioning balances them over tasks.
_SLICES_PER_WINDOW = 5


def with_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Materialise the rows and add a `slice` ID that splits large groups into consecutive ranges.

    Rows that tie on `keys` and `order_by` go to the same task, so aggregate them first.
    """
    rows = materialise(rows)
    if _has_large_group(rows, keys):
        return _range_partition(rows, keys, order_by)
    return rows.withColumn("slice", F.lit(0))


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Add running weight totals `before` (exclusive) and `upto` (inclusive), and group total `n`.

    As with `with_slices`, rows within a group must not tie on `order_by`.
    """
    rows = materialise(rows)
    if not _has_large_group(rows, keys):
        return rows.withColumns(_running_total_columns(keys, order_by, weight_column))
    sliced_df = _range_partition(rows, keys, order_by)
    # Prepend an offset row to each slice, holding the total weight of the group's earlier slices.
    slice_totals = _running_total_columns(keys, ["slice"], weight_column)
    offsets_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(F.sum(weight_column).alias(weight_column))
        .withColumns(
            {weight_column: slice_totals["before"], "group_weight": slice_totals["n"]}
        )
    )
    partition_keys = [*keys, "slice"]
    offset_first_order = [F.asc_nulls_last("group_weight"), *order_by]
    group_total = F.first("group_weight").over(
        Window.partitionBy(*partition_keys).orderBy(*offset_first_order)
    )
    return (
        union_all([sliced_df, offsets_df])
        .withColumns(
            _running_total_columns(partition_keys, offset_first_order, weight_column)
            | {"n": group_total}
        )
        .filter(F.isnull("group_weight"))
        .drop("slice", "group_weight")
    )


def value_at(value_column: str, position_sql: str) -> Column:
    """Return an aggregate for the value at a zero-based position in `with_running_totals` output.

    The position is a SQL expression, such as "n div 2".
    """
    return F.expr(
        f"max(if(before <= {position_sql} AND {position_sql} < upto, `{value_column}`, NULL))"
    )


def quantile(value_column: str, probability: float) -> Column:
    """Return an aggregate for a quantile over `with_running_totals` output.

    The value is linearly interpolated at position probability * (n - 1).
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies from 0 to 1, unlike {probability}")
    position_sql = f"{float(probability)!r}D * (n - 1)"
    low, high = (
        value_at(value_column, f"{round_fn}({position_sql})").cast("double")
        for round_fn in ("floor", "ceil")
    )
    return low + (high - low) * F.expr(f"max({position_sql} - floor({position_sql}))")


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Apply `with_running_totals` to each group's distinct non-null values, weighted by `count`."""
    counts_df = (
        rows.filter(F.isnotnull(value_column)).groupBy(*keys, value_column).count()
    )
    return with_running_totals(counts_df, keys, [value_column], "count")


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of a numeric column for each group with non-null values.

    Always returns one row when `keys` is empty.
    """
    quantiles = [
        quantile(value_column, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return rank_distinct_values(rows, keys, value_column).groupBy(*keys).agg(*quantiles)


def _has_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    group_sizes_df = rows.groupBy(*keys).agg(F.count("*").alias("size"))
    return not group_sizes_df.filter(F.col("size") > MAX_WINDOW_ROWS).isEmpty()


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, then assign slice IDs.

    Range boundaries are sampled, so the result is materialised to keep it consistent across reads.
    """
    sorted_df = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    slice_size = math.ceil(MAX_WINDOW_ROWS / _SLICES_PER_WINDOW)
    slice_id = F.expr(f"monotonically_increasing_id() div {slice_size}")
    return materialise(sorted_df.withColumn("slice", slice_id))


def _running_total_columns(
    keys: Sequence[str], order_by: Sequence[Column | str], weight_column: str
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    weight_sum = F.sum(weight_column)
    running_total = weight_sum.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = weight_sum.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return {
        "before": running_total - F.col(weight_column),
        "upto": running_total,
        "n": group_total,
    }
