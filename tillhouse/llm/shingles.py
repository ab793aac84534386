"""Per-document word shingle sets, ordered by ascending document frequency.

A corpus has about one shingle per word, so one row per shingle would shuffle several times the corpus size. Instead,
documents are packed into blocks that exchange arrays with aggregation shards: a block sends each shard its partial
counts for that shard's shingles and receives a one-byte frequency level per shingle. Block and shard sizes grow with
the square root of the corpus size, to about 60 and 240 MB of text at 100 TB, which keeps the arrays long and limits
each shard's fan-in.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.corpus import row_key, ship_package_to_executors
from tillhouse.llm.words import (
    Utf8Buffer,
    Runs,
    hash_sequences,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
    iter_chunk_slices,
)
from tillhouse.session import materialize, short_lived_table

PACKET_BYTES = 2 << 20
BLOCKS_PER_SHARD = 4
# Target minimum size of each block-to-shard array, measured in bytes of source text.
_BYTES_PER_ARRAY = 128

# A ranked shingle stores its frequency level above this many hash bits, so a numeric sort puts the rarest first.
_HASH_BITS = 57
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "anchor": pa.int64(),
    }
)


def build_ranked_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize each document's ranked shingle set with a unique ``row`` ID, its ``size`` and its ``fingerprint``.

    Shingles are ranked by frequency level, ``ceil(log2(document frequency))``, then by hash. Shingles unique to one
    document sort first and cannot match, so ``shared`` holds only the rest, as 64-bit integers. ``prefix`` holds the
    leading shared shingles; any set that meets the similarity ``threshold`` must have one of them in its own prefix.
    ``anchor`` is the first shingle at the prefix's highest frequency level, which near-duplicates tend to share.
    Most documents have so many unique shingles that their prefix is empty and their anchor is null.
    """
    ship_package_to_executors(docs.sparkSession)
    keyed_df = docs.select(row_key().alias("key"), "text").select("key.*", "text")
    serialized_df = keyed_df.mapInArrow(
        _serialize_batches, "content binary, text_bytes long"
    )
    with short_lived_table(
        serialized_df.withColumn("packet", monotonically_increasing_id())
    ) as packets_df:
        total_bytes = packets_df.agg(F.sum("text_bytes")).first()[0] or 1
        packets_per_block = math.ceil(
            math.sqrt(total_bytes * _BYTES_PER_ARRAY / BLOCKS_PER_SHARD) / PACKET_BYTES
        )
        n_shards = math.ceil(
            total_bytes / (BLOCKS_PER_SHARD * packets_per_block * PACKET_BYTES)
        )
        blocks_df = packets_df.selectExpr(
            f"packet DIV {packets_per_block} AS block", "content"
        )
        partial_counts_df = blocks_df.groupBy("block").applyInArrow(
            lambda block: _count_block_shingles(block, shingle_words, n_shards),
            "block long, shard long, keys binary, counts binary",
        )
        levels_df = partial_counts_df.groupBy("shard").applyInArrow(
            _compute_frequency_levels, "block long, shard long, levels binary"
        )
        cogrouped = blocks_df.groupBy("block").cogroup(levels_df.groupBy("block"))
        sets_df = cogrouped.applyInArrow(
            lambda block, levels: _rank(block, levels, shingle_words, threshold),
            from_arrow_schema(_SETS_SCHEMA),
        )
        return materialize(sets_df.withColumn("row", monotonically_increasing_id()))


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Runs:
    """Return each text's distinct shingles. A text under ``shingle_words`` words has one, or none without words."""
    words = Utf8Buffer(pc.ascii_lower(texts.fill_null(""))).words()
    shingles, is_valid = words.ngrams(shingle_words)
    for n_words in range(1, shingle_words):
        starts = words.offsets[:-1][words.counts == n_words]
        shingles.hashes[starts] = hash_sequences(
            words.hashes[starts + i] for i in range(n_words)
        )
        is_valid[starts] = True
    shingles = _sort_runs(shingles.where(is_valid))
    is_first_occurrence = np.diff(shingles.hashes, prepend=np.uint64(0)) != 0
    is_first_occurrence[shingles.offsets[:-1][shingles.counts > 0]] = True
    return shingles.where(is_first_occurrence)


def _sort_runs(runs: Runs) -> Runs:
    for start, end in pairwise(runs.offsets.tolist()):
        runs.hashes[start:end].sort()
    return runs


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], PACKET_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch[chunk])
            yield pa.record_batch(
                {
                    "content": [sink.getvalue().to_pybytes()],
                    "text_bytes": [batch[chunk].nbytes],
                }
            )


def _unpack(block: pa.Table) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = [
        pa.ipc.open_stream(content, options=options)
        for content in block["content"].to_pylist()
    ]
    return pa.concat_batches([reader.read_next_batch() for reader in readers])


def _count_block_shingles(
    block: pa.Table, shingle_words: int, n_shards: int
) -> pa.Table:
    """Pre-aggregate shingle counts so that even the most frequent shingle sends its shard only one entry per block.

    The upper 32 hash bits select the shard and the lower 32 are the key within it. The few shingles that collide on
    both are counted together, which overestimates their frequency but loses no matches.
    """
    hashes, counts = np.unique(
        build_shingle_sets(_unpack(block)["text"], shingle_words).hashes,
        return_counts=True,
    )
    shard_ids, starts = np.unique(
        (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32),
        return_index=True,
    )
    offsets = np.append(starts, len(hashes))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids.view(np.int64),
            "keys": _pack_arrays(hashes.astype(np.uint32), offsets),
            "counts": _pack_arrays(
                np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
            ),
        }
    )


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    """Merge the partial counts and return the frequency levels of each block's keys, preserving key order."""
    keys, lengths = unpack_arrays(tallies["keys"], np.uint32)
    _, inverse = np.unique(keys, return_inverse=True)
    doc_frequencies = np.bincount(
        inverse, unpack_arrays(tallies["counts"], np.uint16)[0]
    )
    levels = np.ceil(np.log2(doc_frequencies)).astype(np.uint8)[inverse]
    return tallies.select(["block", "shard"]).append_column(
        "levels", _pack_arrays(levels, lengths_to_offsets(lengths))
    )


def _rank(
    block: pa.Table, shard_levels: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    docs = _unpack(block)
    sets = build_shingle_sets(docs["text"], shingle_words)
    levels, _ = unpack_arrays(shard_levels.sort_by("shard")["levels"], np.uint8)
    levels = levels[np.unique(sets.hashes, return_inverse=True)[1]].astype(np.uint64)
    ranked = Runs(
        levels << np.uint64(_HASH_BITS) | sets.hashes >> np.uint64(64 - _HASH_BITS),
        sets.offsets,
    )

    min_overlap = -(-sets.counts * threshold.numerator // threshold.denominator)
    prefix_lengths = np.maximum(
        sets.sum(levels > 0) - np.maximum(min_overlap, 1) + 1, 0
    )
    is_candidate = prefix_lengths > 0
    shared = _sort_runs(
        ranked.where((levels > 0) & np.repeat(is_candidate, sets.counts))
    )
    prefixes = shared.where(
        positions_within_runs(shared.counts) < np.repeat(prefix_lengths, shared.counts)
    )

    anchors = np.zeros(len(docs), np.int64)
    for doc_index in np.flatnonzero(is_candidate):
        anchors[doc_index] = prefixes[doc_index][
            np.argmax(prefixes[doc_index] >> np.uint64(_HASH_BITS))
        ]
    fingerprints = np.column_stack(
        [sets.sum(sets.hashes), sets.sum(mix64(sets.hashes))]
    ).ravel()
    columns = [
        docs["doc_id"],
        docs["text_hash"],
        sets.counts,
        _pack_arrays(fingerprints, 2 * np.arange(len(docs) + 1)),
        _pack_arrays(shared.hashes, shared.offsets),
        pa.ListArray.from_arrays(prefixes.offsets, prefixes.hashes.view(np.int64)),
        pa.array(anchors, mask=~is_candidate),
    ]
    return pa.table(columns, schema=_SETS_SCHEMA)


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return an Arrow binary array with one element per slice."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of packed arrays into their concatenated values and the length of each array."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )
