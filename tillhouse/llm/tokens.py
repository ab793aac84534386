"""Exact token counting with a two-tier cache of pre-token lengths.

A pre-token is a text span whose boundaries no token crosses, so a text's token count is the sum over its pre-tokens.
A small set of pre-tokens makes up most of a corpus, and their lengths are broadcast. The rest are looked up in a cache
in each Python worker and encoded only on a miss. Counting is a single map over the texts, with no shuffle.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.corpus import (
    bounded_sample,
    apply_text_udf,
    ship_package_to_executors,
)
from tillhouse.llm.words import (
    WHITESPACE,
    Utf8Buffer,
    build_byte_mask_table,
    iter_chunk_slices,
)

FREQUENT_SLOTS = 1 << 20
CACHE_SLOTS = 1 << 22
_ENCODE_BATCH_SIZE = 4096

# Exclude ASCII whitespace and the UTF-8 bytes that start or end other spaces and SentencePiece's space marker.
_NON_SPACE_START_BYTES = build_byte_mask_table(
    set(range(256)) - {*WHITESPACE, 0xC2, 0xE1, 0xE2, 0xE3}
)
_NON_SPACE_END_BYTES = build_byte_mask_table(set(range(256)) - {*WHITESPACE, 0x81})


def count_tokens(
    docs: DataFrame, tokenizer_path: str, sample_rows: int = 5000
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding added special tokens.

    ``tokenizer_path`` is a ``tokenizers`` .json or SentencePiece .model file, either absolute or relative to
    ``$TOKENIZER_DIR``. Its tokens must not span words. The driver reads and broadcasts it, so executors need no copy.
    Frequent pre-tokens are selected from ``sample_rows`` documents; the sample affects speed but never the counts.

    Null and empty texts have 0 tokens. Each row is counted independently, including duplicates. Empty input returns
    an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    ship_package_to_executors(docs.sparkSession)
    with open(
        os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_path), "rb"
    ) as file:
        model = sc.broadcast((tokenizer_path.endswith(".model"), file.read()))

    sample_df = bounded_sample(docs.select("doc_id", "text"), sample_rows).select(
        "text"
    )
    entries = sample_df.mapInArrow(
        lambda batches: _find_frequent_pre_tokens(batches, _get_encoder(*model.value)),
        "key long, length int",
    ).toArrow()
    frequent_cache = TokenCountCache(FREQUENT_SLOTS)
    frequent_cache.put(
        entries["key"].to_numpy().view(np.uint64), entries["length"].to_numpy()
    )
    cache_broadcast = sc.broadcast(frequent_cache)

    counts = apply_text_udf(
        docs,
        lambda texts: _count_batch_tokens(
            texts, _get_encoder(*model.value), cache_broadcast.value
        ),
        "long",
    )
    return docs.withColumn("n_tokens", counts)


class TokenCountCache:
    """Direct-mapped cache of token counts by pre-token hash, at 12 bytes per slot. Collisions evict the older entry."""

    def __init__(self, n_slots: int):
        self._keys = np.zeros(n_slots, np.uint64)
        self._lengths = np.full(n_slots, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._keys) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 on a cache miss."""
        slots = self._slots(keys)
        return np.where(self._keys[slots] == keys, self._lengths[slots], -1)

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        """Cache the token count for each key."""
        slots = self._slots(keys)
        self._keys[slots] = keys
        self._lengths[slots] = lengths


class _Encoder:
    """Tokenizer wrapper with pre-tokenization rules and a per-worker token count cache."""

    def __init__(self, is_sentencepiece: bool, model: bytes):
        if is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=model)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        else:
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        self._drops_white_space = not len(self._encode([WHITESPACE.decode()])[0])
        self._supplies_leading_space = is_sentencepiece
        self.cache = TokenCountCache(CACHE_SLOTS)

    def cut(self, texts: Utf8Buffer) -> tuple[np.ndarray, np.ndarray]:
        """Return pre-token start and end offsets. If whitespace yields tokens, only single spaces are safe splits."""
        if self._drops_white_space:
            return texts.spans()
        is_space = np.frombuffer(texts.content, np.uint8) == ord(" ")
        split_points = 1 + np.flatnonzero(
            texts.mask(_NON_SPACE_END_BYTES)[:-2]
            & is_space[1:-1]
            & texts.mask(_NON_SPACE_START_BYTES)[2:]
        )
        starts = np.concatenate(
            [texts.offsets[:-1], split_points + self._supplies_leading_space]
        )
        return np.sort(starts), np.sort(
            np.concatenate([split_points, texts.offsets[1:] - 1])
        )

    def lengths(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Encode each pre-token and return its token count, bypassing the cache."""
        lengths = []
        for start in range(0, len(pre_tokens), _ENCODE_BATCH_SIZE):
            lengths += map(
                len,
                self._encode(
                    [
                        text.decode()
                        for text in pre_tokens[start : start + _ENCODE_BATCH_SIZE]
                    ]
                ),
            )
        return np.array(lengths, np.int32)


@lru_cache(maxsize=1)
def _get_encoder(is_sentencepiece: bool, model: bytes) -> _Encoder:
    """Return this worker's encoder. Spark reuses Python workers, so the encoder and its cache persist across tasks."""
    return _Encoder(is_sentencepiece, model)


def _extract_byte_spans(
    texts: Utf8Buffer, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return [
        texts.content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _find_frequent_pre_tokens(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder
) -> Iterator[pa.RecordBatch]:
    """Yield the pre-tokens that repeat within a sample chunk, most frequent last so they survive cache collisions."""
    keys, counts, pre_tokens = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], 4 << 20):
            texts = Utf8Buffer(batch["text"][chunk].fill_null(""))
            starts, ends = encoder.cut(texts)
            chunk_keys, first_indices, chunk_counts = np.unique(
                texts.hashed(starts, ends).hashes, return_index=True, return_counts=True
            )
            is_repeated = chunk_counts > 1
            keys.append(chunk_keys[is_repeated])
            counts.append(chunk_counts[is_repeated])
            pre_tokens += _extract_byte_spans(
                texts,
                starts[first_indices[is_repeated]],
                ends[first_indices[is_repeated]],
            )
    unique_keys, first_indices, inverse = np.unique(
        np.concatenate(keys), return_index=True, return_inverse=True
    )
    top_indices = np.argsort(np.bincount(inverse, np.concatenate(counts)))[
        -FREQUENT_SLOTS // 2 :
    ]
    lengths = encoder.lengths(
        [pre_tokens[index] for index in first_indices[top_indices]]
    )
    yield pa.record_batch(
        {"key": unique_keys[top_indices].view(np.int64), "length": lengths}
    )


def _count_batch_tokens(
    batch: pa.Array, encoder: _Encoder, frequent_cache: TokenCountCache
) -> np.ndarray:
    texts = Utf8Buffer(batch)
    starts, ends = encoder.cut(texts)
    pre_tokens = texts.hashed(starts, ends)
    lengths = frequent_cache.get(pre_tokens.hashes)

    broadcast_misses = np.flatnonzero(lengths < 0)
    lengths[broadcast_misses] = encoder.cache.get(pre_tokens.hashes[broadcast_misses])

    local_misses = broadcast_misses[lengths[broadcast_misses] < 0]
    keys, first_indices, inverse = np.unique(
        pre_tokens.hashes[local_misses], return_index=True, return_inverse=True
    )
    new_lengths = encoder.lengths(
        _extract_byte_spans(
            texts,
            starts[local_misses[first_indices]],
            ends[local_misses[first_indices]],
        )
    )
    encoder.cache.put(keys, new_lengths)
    lengths[local_misses] = new_lengths[inverse]
    return pre_tokens.sum(lengths)
