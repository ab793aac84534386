"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bloom filter size in 64-bit words. With ten million keys it still rejects 90% of non-matching rows.
FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Adaptive query execution splits a skewed join key across tasks only if both sides come directly from a
    shuffle. A table just aggregated by the key is already partitioned on it, so a plain join would skip
    that shuffle and leave the hot key in one task. Null-safe equality partitions on different expressions,
    which preserves skew join optimization. Spark still broadcasts a side that it measures as small.
    """
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Both sides may contain duplicate keys."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys`` on all its columns, plus false positives, without shuffling ``rows``.

    The keys are aggregated into a Bloom filter of at most ``FILTER_WORDS`` rows, which is safe to broadcast
    for any number of keys. More keys only increase the false positive rate. Matching is null-safe.
    """
    return _bloom_filter_join(rows, keys, "left_semi")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (``prefilter_by_keys``) and definite non-matches, shuffling neither."""
    return prefilter_by_keys(rows, keys), _bloom_filter_join(rows, keys, "left_anti")


def _bloom_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    word_index = pmod(xxhash64(*keys.columns), lit(FILTER_WORDS))
    bit_positions = [
        shiftright(F.hash(*keys.columns), offset).bitwiseAND(63)
        for offset in (0, 6, 12)
    ]
    first, second, third = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), may_match, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
