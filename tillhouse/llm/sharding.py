"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

The splitter search scans only keys and sizes. The documents themselves are shuffled once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import unused_column_name, ship_package_to_executors
from tillhouse.session import materialize, short_lived_table

ROW_OVERHEAD_BYTES = 16
# Together these cap the data broadcast and collected in each pass. They do not limit the number of input rows.
MAX_RANGES = 1 << 17
MAX_PROBES = 1 << 19
_PROBES_PER_SPLITTER = 128
_ID_BITS = 24
_KEY_END = (1 << 62) - 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    range_bytes: int = 512 << 20,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (the row's position in its shard, consecutive from 0).

    A row's size is the UTF-8 byte length of its text (0 if null) plus ``ROW_OVERHEAD_BYTES``. Rows are ordered by
    text hash, then ID hash. This interleaves sources and keeps identical texts in the same shard unless they must
    be split for balance. Each boundary is within ``tolerance`` times the shard size of its ideal position, or as
    close as row boundaries allow. Each shard is sorted in range partitions of about ``range_bytes``, one per task,
    so a low shard count does not limit parallelism.

    Rows with the same ID and text get consecutive slots unless a boundary falls among them. In that case, all rows
    with that text are salted with a hash of their row ID and materialized so that they can be split too. Small
    inputs may leave some shards empty, and empty input returns an empty DataFrame.
    """
    if not 0 < n_shards <= MAX_RANGES:
        raise ValueError(f"shards must be from 1 to {MAX_RANGES}")
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    key_col, range_col, offset_col = (
        unused_column_name(docs, name) for name in ("key", "range", "offset")
    )
    row_size = zeroifnull(octet_length("text")).cast("bigint") + ROW_OVERHEAD_BYTES
    docs = docs.withColumns({key_col: _sort_key(col("doc_id")), "size": row_size})

    def compute_splitters(keyed_df: DataFrame) -> tuple[np.ndarray, ...]:
        with short_lived_table(
            keyed_df.select(col(key_col).alias("key"), "size")
        ) as sizes_df:
            total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
            n_ranges = n_shards * min(
                max(math.ceil(total_bytes / n_shards / range_bytes), 1),
                MAX_RANGES // n_shards,
            )
            return _find_splitters(sizes_df, total_bytes, n_ranges, tolerance)

    splitters, rows_below, hot_keys = compute_splitters(docs)
    if len(hot_keys):
        docs = _salt_hot_keys(docs, key_col, hot_keys)
        splitters, rows_below, _ = compute_splitters(docs)

    row_offsets = np.concatenate([[0], rows_below])
    ranges_per_shard = len(row_offsets) // n_shards
    slot_offsets = row_offsets - np.repeat(
        row_offsets[::ranges_per_shard], ranges_per_shard
    )
    assignment = _assign_bins(spark, col(key_col), splitters, slot_offsets)
    docs = docs.withColumns(
        {range_col: assignment["bin"], offset_col: assignment["value"]}
    )
    position = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id")) - 1
    )
    output_cols = {
        "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
        "slot": col(offset_col) + position,
    }
    return (
        docs.repartitionById(len(slot_offsets), col(range_col))
        .withColumns(output_cols)
        .drop(key_col, range_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output as Parquet to a new ``output_dir``, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _sort_key(row_id: Column) -> Column:
    text_hash_bits = shiftleft(
        shiftrightunsigned(xxhash64("text"), _ID_BITS + 2), _ID_BITS
    )
    return text_hash_bits + pmod(xxhash64(row_id), lit(1 << _ID_BITS))


def _salt_hot_keys(docs: DataFrame, key_col: str, hot_keys: np.ndarray) -> DataFrame:
    """Salt keys that share a text hash with ``hot_keys``, using a row ID materialized to stay stable across retries."""
    is_hot = shiftright(key_col, _ID_BITS).isin(
        np.unique(hot_keys >> _ID_BITS).tolist()
    )
    salted_df = docs.where(is_hot).withColumn(
        key_col, _sort_key(monotonically_increasing_id())
    )
    return docs.where(~is_hot).union(materialize(salted_df))


def _assign_bins(
    spark: SparkSession, key: Column, boundaries: np.ndarray, values: np.ndarray
) -> Column:
    """Return a struct of each key's ``bin`` (the number of boundaries at or below it) and that bin's ``value``."""
    lookup_broadcast = spark.sparkContext.broadcast((boundaries, values))

    @arrow_udf("bin int, value long")
    def find_bins(keys: pa.Array) -> pa.Array:
        bins = np.searchsorted(
            lookup_broadcast.value[0], keys.to_numpy(), "right"
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [bins, lookup_broadcast.value[1][bins]], ["bin", "value"]
        )

    return find_bins(key)


@dataclass(frozen=True)
class _Histogram:
    """Key histogram. Bin ``i`` covers ``[edges[i], edges[i + 1])``, with min ``least[i]`` and max ``greatest[i]``."""

    edges: np.ndarray
    rows_below: np.ndarray
    bytes_below: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def _build_histogram(sizes_df: DataFrame, probes: np.ndarray) -> _Histogram:
    edges = np.union1d(probes, [0, _KEY_END + 1])
    assignment = _assign_bins(
        sizes_df.sparkSession, col("key"), edges[1:-1], edges[:-1]
    )
    stats = (
        sizes_df.groupBy(assignment["bin"])
        .agg(F.count("*"), F.sum("size"), F.min("key"), F.max("key"))
        .toArrow()
    )
    bins, *aggregates = (column.to_numpy() for column in stats.columns)
    n_rows, n_bytes, min_keys, max_keys = dense_stats = np.zeros(
        (4, len(edges) - 1), np.int64
    )
    dense_stats[:, bins] = aggregates
    return _Histogram(
        edges,
        np.insert(n_rows.cumsum(), 0, 0),
        np.insert(n_bytes.cumsum(), 0, 0),
        min_keys,
        max_keys,
    )


def _find_splitters(
    sizes_df: DataFrame, total_bytes: int, n_ranges: int, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Return the splitters for ``n_ranges`` byte-balanced ranges, the exact row count below each, and the hot keys.

    A key is hot if multiple rows share it and a range boundary should fall between them.
    """
    targets = np.arange(1, n_ranges) * (total_bytes / n_ranges)
    fan_out = min(_PROBES_PER_SPLITTER, MAX_PROBES // n_ranges)
    probes = _interpolate_boundaries(
        np.array([0]), np.array([_KEY_END]), n_ranges * fan_out
    )
    while True:
        histogram = _build_histogram(sizes_df, probes)
        bins = np.searchsorted(histogram.bytes_below[1:-1], targets, "right")
        nearest = bins + (
            histogram.bytes_below[bins + 1] - targets
            < targets - histogram.bytes_below[bins]
        )
        exceeds_tolerance = (
            np.abs(histogram.bytes_below[nearest] - targets)
            > tolerance * total_bytes / n_ranges
        )
        bins_to_refine = np.unique(
            bins[exceeds_tolerance & (histogram.least[bins] < histogram.greatest[bins])]
        )
        if not len(bins_to_refine):
            hot_bins = bins[
                exceeds_tolerance & (np.diff(histogram.rows_below)[bins] > 1)
            ]
            return (
                histogram.edges[nearest],
                histogram.rows_below[nearest],
                histogram.least[hot_bins],
            )
        refined_probes = _interpolate_boundaries(
            histogram.least[bins_to_refine], histogram.greatest[bins_to_refine], fan_out
        )
        probes = np.concatenate(
            [histogram.edges[bins], histogram.edges[bins + 1], refined_probes]
        )


def _interpolate_boundaries(
    min_keys: np.ndarray, max_keys: np.ndarray, count: int
) -> np.ndarray:
    """Return evenly spaced boundaries per interval. They separate its min and max keys, so refinement terminates."""
    step = (max_keys - min_keys) // count + 1
    return np.minimum(
        min_keys[:, None] + step[:, None] * np.arange(1, count + 1), max_keys[:, None]
    ).ravel()
