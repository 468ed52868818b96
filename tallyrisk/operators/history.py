"""Transaction version history (SCD Type 2) for point-in-time reads of the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.joins import lookup_join
from tallyrisk.operators.ranks import with_running_totals
from tallyrisk.operators.upserts import get_latest_updates
from tallyrisk.schemas import TRANSACTION_COLUMNS
from tallyrisk.sources.workspace import materialise


def ledger_history(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the history, with ledger rows as version 0 and updates as later versions.

    A version is valid from `from_update` and `valid_from` until `to_update` and `valid_to`, which
    come from the next version and are null for the latest. Updates without a transaction id are
    dropped. Only the updates are ranked; ledger rows are just joined to their next version.
    """
    keyed_updates = updates.dropna(subset="transaction_id").withColumn(
        "key", F.col("update_id")
    )
    deduped_updates = get_latest_updates(keyed_updates, "key").withColumn(
        "one", F.lit(1)
    )
    corrections = materialise(
        with_running_totals(
            deduped_updates, ["transaction_id"], ["update_id"], "one"
        ).selectExpr(
            *TRANSACTION_COLUMNS,
            "upto AS version_no",
            "update_id AS from_update",
            "issued_at AS valid_from",
        )
    )
    originals = ledger.selectExpr(
        *TRANSACTION_COLUMNS,
        "0L AS version_no",
        "bigint(NULL) AS from_update",
        "cast(landed_on AS timestamp_ntz) AS valid_from",
    )
    next_versions = corrections.selectExpr(
        "transaction_id",
        "version_no - 1 AS version_no",
        "from_update AS to_update",
        "valid_from AS valid_to",
    )
    versions = originals.unionByName(corrections)
    return lookup_join(
        versions, next_versions, ["transaction_id", "version_no"], "left"
    ).select(
        *TRANSACTION_COLUMNS,
        "version_no",
        "from_update",
        "to_update",
        "valid_from",
        "valid_to",
    )


def ledger_as_of(history: DataFrame, update_id: int) -> DataFrame:
    """Return the ledger snapshot after all updates up to and including `update_id`."""
    has_started = F.isnull("from_update") | (F.col("from_update") <= update_id)
    not_superseded = F.isnull("to_update") | (F.col("to_update") > update_id)
    return history.filter(has_started & not_superseded).select(*TRANSACTION_COLUMNS)
