"""Lookups, semi joins and anti joins that stay parallel when join keys are skewed.

Spark broadcasts a side that is small enough. Otherwise, adaptive query execution (AQE) splits the
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from lotmend.functions.columns import ColumnOrName, all_of
from lotmend.operators.aggregates import earliest_per_key
from lotmend.session import work_table

# Maximum number of keys to broadcast as a scan filter: tens of megabytes as a hash table.
MAX_BROADCAST_KEYS = 2_000_000

# Spark handles up to this many matching rows per join key well enough without salting.
MAX_FAN_OUT = 100

_BLOOM_NUM_HASHES = 3
# At this many keys per 64-bit row, the Bloom filter's false positive rate is about 50%.
_MAX_KEYS_PER_FILTER_ROW = 32


class DuplicateKey(ValueError):
    """Raised when a table that must have one row per key contains duplicates."""


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has been aggregated by the join keys.

    AQE splits a skewed partition only if both sides of the join read directly from a shuffle,
    which is not the case when one side was just aggregated by the join keys. A null-safe
    comparison hashes differently, forcing the small extra shuffle needed on the aggregated side.

    Null keys never match unless ``match_nulls`` is set. The columns of ``df`` come first.
    """
    if not match_nulls:
        lookup = lookup.filter(all_of(col(key).isNotNull() for key in keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``, preserving duplicates."""
    return join_lookup(
        df, other.select(*keys).distinct(), keys, "left_semi", match_nulls
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int | None = None
) -> DataFrame:
    """Filter out rows that a later join to ``keys_df`` would drop, when it is cheap to do so.

    If ``keys_df`` has at most ``max_keys`` rows, its keys are broadcast and applied as ``df`` is
    scanned. Above that, a Bloom filter with the same size limit is used. If there are so many keys
    that the filter would pass most rows, ``df`` is returned unchanged. This triggers a count of
    ``keys_df``, so checkpoint it if it is expensive to compute.
    """
    max_keys = MAX_BROADCAST_KEYS if max_keys is None else max_keys
    key_count = keys_df.count()
    if key_count <= max_keys:
        return df.join(broadcast(keys_df.select(key)), key, "left_semi")
    if key_count <= max_keys * _MAX_KEYS_PER_FILTER_ROW:
        return bloom_filter(df, keys_df, key, max_keys)
    return df


def bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, filter_rows: int, invert: bool = False
) -> DataFrame:
    """Return rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The filter is broadcast as at most ``filter_rows`` 64-bit rows, regardless of the number of
    keys. The key must have the same type on both sides. ``invert`` returns the exact complement.
    """
    key_hash, mask = xxhash64(key), lit(0)
    for probe in range(_BLOOM_NUM_HASHES):
        bit = shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    bucket = (shiftrightunsigned(key_hash, 6 * _BLOOM_NUM_HASHES) % filter_rows).alias(
        "_filter_row"
    )
    filter_df = keys_df.groupBy(bucket).agg(bit_or(mask).alias("_filter_bits"))
    might_contain = col("_filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        df.select("*", bucket)
        .join(broadcast(filter_df), "_filter_row", "left" if invert else "inner")
        .filter(~might_contain if invert else might_contain)
        .drop("_filter_row", "_filter_bits")
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``, preserving duplicates."""
    return join_lookup(
        df, other.select(*keys).distinct(), keys, "left_anti", match_nulls
    )


def skew_safe_left_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``other``, handling key skew on either side.

    AQE can split an outer join only on its outer side, so this unions an inner join, which can be
    split on both sides, with the unmatched rows. The two joins use the same hash partitioning, so
    they share one scan and one shuffle of ``df``. The columns of ``df`` come first.
    """
    unmatched = anti_join(df, other, keys)
    return join_lookup(df, other, keys, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def join_many_to_many(
    df: DataFrame, other: DataFrame, key: str, pairs_per_share: int = 1_000_000
) -> DataFrame:
    """Inner join on a key that may repeat on both sides, salting keys with large output.

    AQE detects skew by input size, so a key with a few thousand rows on each side would produce
    millions of pairs in a single task. If any key has more than ``MAX_FAN_OUT`` rows in ``other``,
    keys that produce more than ``pairs_per_share`` pairs are salted: their rows in ``df`` are
    spread across salt buckets, and their rows in ``other`` are replicated to every bucket.
    """

    def count_by_key(input_df: DataFrame, name: str) -> DataFrame:
        return (
            input_df.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(count("*").alias(name))
        )

    fan_outs = count_by_key(other, "partners")
    if fan_outs.filter(col("partners") > MAX_FAN_OUT).isEmpty():
        return df.join(other, key)
    required_salts = least(
        "rows", ceil(col("rows") / pairs_per_share * col("partners"))
    )
    hot_keys = (
        count_by_key(df, "rows")
        .join(fan_outs, key)
        .select(key, required_salts.alias("_shares"))
    )
    hot_keys = work_table(hot_keys.filter(col("_shares") > 1), "heavy-keys")
    num_salts = coalesce("_shares", lit(1))
    # An explicit partition count stops AQE from coalescing the small salted partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            input_df.join(hot_keys, key, "left")
            .withColumn("_share", salt)
            .drop("_shares")
        )
        return salted.repartition(num_partitions, key, "_share").hint("merge")

    row_salt = pmod(xxhash64(*df.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(other, all_salts), [key, "_share"])
        .drop("_share")
    )


def flag_existing(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    name: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row's key exists in ``other``."""
    existing_keys = other.select(*keys).distinct().withColumn(name, lit(True))
    return join_lookup(df, existing_keys, keys, "left", match_nulls).withColumn(
        name, col(name).isNotNull()
    )


def lookup_first(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join each row to the first lookup row for its key, preserving the row count."""
    return join_lookup(df, earliest_per_key(lookup, keys, order_by), keys)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKey` with an example key if any key occurs more than once."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in keys)
        raise DuplicateKey(f"{key} occurs {duplicate['count']} times")


def lookup_unique(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a dimension table, raising :class:`DuplicateKey` if its keys repeat."""
    require_unique(dimension, keys)
    return join_lookup(df, dimension, keys)
