"""Tokenize batches of texts into arrays of 64-bit word and n-gram hashes. Runs inside executor tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 20x the size of the input text, so this bounds worker memory.
CHUNK_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask_table(byte_values: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``byte_values`` to 1 and all other bytes to 0."""
    byte_values = set(byte_values)
    return bytes(byte in byte_values for byte in range(256))


NON_WHITESPACE_TABLE = build_byte_mask_table(set(range(256)) - set(WHITESPACE))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into chunks of whole texts. A chunk may exceed ``chunk_bytes``, but by less than its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one order-sensitive hash per row."""
    first, *rest = columns
    combined = first.copy()
    for column in rest:
        combined *= _HASH_MULTIPLIER
        combined += column
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths [2, 3] give [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


@dataclass(frozen=True)
class Runs:
    """Ragged array of hashes per text. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by text. Expects one value per hash."""
        return np.diff(np.insert(np.cumsum(values), 0, 0)[self.offsets])

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the hashes by a boolean ``mask``, keeping an entry for every text."""
        return Runs(self.hashes[mask], lengths_to_offsets(self.sum(mask)))

    def ngrams(self, n: int) -> tuple["Runs", np.ndarray]:
        """Return the hash of the n-gram starting at each word, and a mask of those that stay within one text."""
        total = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(n - 1, np.uint64)])
        in_bounds = np.arange(n, total + n) <= np.repeat(self.offsets[1:], self.counts)
        return (
            Runs(
                hash_sequences(padded[shift : shift + total] for shift in range(n)),
                self.offsets,
            ),
            in_bounds,
        )


class Utf8Buffer:
    """UTF-8 bytes of a batch of non-null texts, each newline-terminated so that words cannot span texts."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.offsets = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        )
        self.content = terminated.buffers()[2][: self.offsets[-1]].to_pybytes()

    def mask(self, mask_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes matched by a table from ``build_byte_mask_table``."""
        return np.frombuffer(self.content.translate(mask_table), np.bool_)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text, including its trailing newline."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32).astype(np.int64)

    def spans(
        self, mask_table: bytes = NON_WHITESPACE_TABLE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal byte runs matched by ``mask_table``, which must exclude newline."""
        edges = np.flatnonzero(np.diff(self.mask(mask_table), prepend=False))
        return edges[0::2], edges[1::2]

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> Runs:
        """Hash each span in 8-byte blocks. The spans must be in ascending order."""
        blocks = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = (
            mix64(blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_block_counts)
        offsets = 8 * (positions_within_runs(tail_block_counts) + 1)
        tail_blocks = (
            blocks[starts[span_ids] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        np.add.at(
            hashes,
            span_ids,
            mix64(tail_blocks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return Runs(hashes, np.searchsorted(starts, self.offsets))

    def words(self, mask_table: bytes = NON_WHITESPACE_TABLE) -> Runs:
        """Return each text's word hashes, where a word is a maximal run of bytes matched by ``mask_table``."""
        return self.hashed(*self.spans(mask_table))
