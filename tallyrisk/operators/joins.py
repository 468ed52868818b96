"""Skew-resistant joins using broadcasting, key salting and Bloom filters."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.sources.workspace import materialise

MAX_BROADCAST_BYTES = 32 * 2**20
# Keys above this share of the rows are salted. Adaptive query execution handles milder skew.
HOT_KEY_SHARE = 0.01
_BYTES_PER_CELL = 16
# Each Bloom filter row has eight 64-bit words, and the false positive rate is under 1%. The size is
# capped at 16 million keys; beyond that the rate rises, increasing shuffle but not changing results.
MAX_FILTER_ROWS = 400_000
_KEYS_PER_FILTER_ROW = 40
_FILTER_WORDS = [f"_filter_word_{n}" for n in range(8)]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a table with one or a few rows per key. Null keys match.

    The lookup is materialised and its size estimated first. A small one is broadcast to avoid
    shuffling the rows; a large one is joined with the hot keys salted. `how` is "inner", "left",
    "left_semi" or "left_anti".
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = materialise(lookup)
    if _estimate_size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return _null_safe_join(rows, F.broadcast(lookup), keys, how)
    return _salted_join(rows, lookup, keys, how)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, optimised for stored rows with a low match rate.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled for the exact join. `rows` is scanned several times.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = materialise(lookup)
    if _estimate_size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return _null_safe_join(rows, F.broadcast(lookup), keys, how)
    for key in keys:
        # Align the join key types: equal values only hash the same if their types match.
        cast_key = F.col(key).try_cast(rows.schema[key].dataType)
        lookup = lookup.filter(cast_key.eqNullSafe(F.col(key))).withColumn(
            key, cast_key
        )
    bloom, might_contain = _bloom_filter(lookup.select(*keys))
    joined = _salted_join(
        rows.join(bloom, might_contain, "left_semi"), lookup, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom, might_contain, "left_anti"), allowMissingColumns=True
    )


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` join key to both sides: 0 for ordinary keys, positive for hot keys.

    A fixed-size sketch finds the hash of every key above `HOT_KEY_SHARE`, so at most 100 hashes
    are collected. Those keys' rows are salted by input partition, which distributes even exact
    duplicates. Only the lookup rows for hot keys are replicated, once per salt.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts + 1).otherwise(0)
    lookup_salts = F.when(is_hot, F.sequence(F.lit(1), F.lit(num_salts))).otherwise(
        F.array(F.lit(0))
    )
    return rows.withColumn("salt", row_salt), lookup.withColumn(
        "salt", F.explode(lookup_salts)
    )


def _bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Build a broadcast Bloom filter table and a join condition with no false negatives."""
    num_slots = min(keys.count() // _KEYS_PER_FILTER_ROW + 1, MAX_FILTER_ROWS)
    slot = F.pmod(F.hash(*keys.columns), F.lit(num_slots))
    key_hash = F.xxhash64(*keys.columns)
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(len(_FILTER_WORDS))
    )
    masks = {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for word, position in zip(_FILTER_WORDS, bit_positions, strict=True)
    }
    agg_exprs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom = materialise(keys.groupBy(slot.alias("_filter_slot")).agg(*agg_exprs))
    bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    return F.broadcast(bloom), reduce(and_, bit_checks, slot == F.col("_filter_slot"))


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    rows, lookup = salt_hot_keys(rows, lookup, *keys)
    return _null_safe_join(rows, lookup, [*keys, "salt"], how).drop("salt")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _estimate_size_in_bytes(table: DataFrame) -> int:
    """Estimate the table size, erring high. Strings and nested values use their string length."""
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "array", "struct", "map"))
    ]
    row_size = " + ".join(
        [str(_BYTES_PER_CELL * (len(table.columns) + 1)), *length_exprs]
    )
    return table.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
