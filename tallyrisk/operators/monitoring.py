"""Alerts on incoming data: missing values, date ranges, repair workload and volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.dates import day_of
from tallyrisk.functions.numbers import fill_default, sum_where
from tallyrisk.operators.frames import alias_columns, union_all
from tallyrisk.operators.quality import CRITICAL_COLUMNS, missing_cells
from tallyrisk.operators.repair import is_usable
from tallyrisk.schemas import TRANSACTION_COLUMNS


def missing_value_alerts(raw_df: DataFrame, max_rate: float = 0.2) -> DataFrame:
    """Count missing values per landing date and column, flagging critical ones above `max_rate`."""
    is_critical = F.col("column_name").isin(*CRITICAL_COLUMNS)
    rates_df = missing_cells(raw_df, TRANSACTION_COLUMNS, keys=["landed_on"])
    return rates_df.withColumn(
        "alert", is_critical & (F.col("missing_rate") > max_rate)
    )


def compute_delivery_date_ranges(
    ledger_df: DataFrame, late_days: int = 7, max_rate: float = 0.05
) -> DataFrame:
    """Compute the transaction timestamp range and out-of-range row counts per landing date.

    A row is `postdated` if its transaction date is after its landing date, and `late` if it landed
    more than `late_days` days after its transaction date. `alert` is set when their combined
    fraction of the rows with a timestamp exceeds `max_rate`.
    """
    txn_timestamp = F.col("txn_timestamp")
    delay_days = F.date_diff("landed_on", day_of(txn_timestamp))
    postdated_count = F.count_if(delay_days < 0)
    late_count = F.count_if(delay_days > late_days)
    return ledger_df.groupBy("landed_on").agg(
        *alias_columns(
            dated_rows=F.count(txn_timestamp),
            earliest=F.min(txn_timestamp),
            latest=F.max(txn_timestamp),
            postdated=postdated_count,
            late=late_count,
            alert=fill_default(
                F.try_divide(postdated_count + late_count, F.count(txn_timestamp))
                > max_rate,
                False,
            ),
        )
    )


def count_rows_by_repair_status(ledger_df: DataFrame) -> DataFrame:
    """Count the rows per landing date that are intact, need imputation or must be dropped."""
    usable = is_usable()
    missing_timestamp, missing_type, missing_description = map(
        F.isnull, ("txn_timestamp", "txn_type", "description")
    )
    incomplete = missing_timestamp | missing_type | missing_description
    return (
        ledger_df.groupBy("landed_on")
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                unusable=F.count_if(~usable),
                needs_time=F.count_if(usable & missing_timestamp),
                needs_type=F.count_if(usable & missing_type),
                needs_description=F.count_if(usable & missing_description),
                needs_repair=F.count_if(usable & incomplete),
                intact=F.count_if(usable & ~incomplete),
            )
        )
        .withColumn("intact_rate", F.col("intact") / F.col("row_count"))
    )


def detect_volume_anomalies(
    ledger_df: DataFrame, days: int = 7, tolerance: float = 0.5
) -> DataFrame:
    """Compare each day's row count with the mean of the preceding days, including empty days.

    Each daily count is exploded to the dates whose baseline includes it, which avoids a sort.
    """
    daily_counts_df = (
        ledger_df.groupBy(day_of(F.col("txn_timestamp")).alias("day")).count().dropna()
    )
    lagged_counts_df = daily_counts_df.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(days)))
    ).select(F.date_add("day", "lag").alias("txn_date"), "lag", "count")
    calendar_df = daily_counts_df.agg(
        *alias_columns(first=F.min("day"), last=F.max("day"))
    ).select(F.posexplode(F.sequence("first", "last")).alias("day_no", "txn_date"))
    lag, count = F.col("lag"), F.col("count")
    baseline_total = F.when(F.col("day_no") >= days, F.col("past_rows"))
    is_anomaly = (
        F.abs(F.col("txn_rows") * days - baseline_total) > baseline_total * tolerance
    )
    return (
        union_all([lagged_counts_df, calendar_df])
        .groupBy("txn_date")
        .agg(
            *alias_columns(
                txn_rows=sum_where(lag == 0, count),
                past_rows=sum_where(lag > 0, count),
                day_no=F.max("day_no"),
            )
        )
        .filter(F.col("day_no").isNotNull())
        .select(
            "txn_date",
            "txn_rows",
            *alias_columns(
                baseline=baseline_total / days, alert=fill_default(is_anomaly, False)
            ),
        )
    )
