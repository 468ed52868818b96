"""DataFrame utilities shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def as_scalar_subquery(summary: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct-valued scalar subquery, avoiding a join."""
    return summary.select(F.struct("*")).scalar()


def with_computed(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate the expression only once per row.

    Catalyst pushes a later filter below a projection by inlining the expression at every
    reference, which multiplies the cost of parsing. A generator blocks that predicate pushdown.
    The expression itself stays outside the generator, where it might miss code generation.
    """
    return rows.withColumn(name, column).withColumn(name, F.explode(F.array(name)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_features(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format, with the name in `feature` and the `value` as a double."""
    numeric_df = rows.selectExpr(
        *keep, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    return numeric_df.unpivot(list(keep), list(columns), "feature", "value")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Spark divides a small input into one split per core, but most contain no Parquet row group. A
    large input already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() < 2 * parallelism
    return df.repartition(parallelism, key) if is_small else df
