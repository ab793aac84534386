"""Per-task logic for one tile of the Jaccard join: filter candidate pairs from two cells and verify those remaining.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillhouse.llm.shingles import unpack_arrays
from tillhouse.llm.words import Runs, lengths_to_offsets, positions_within_runs

LINKS_SCHEMA = "row long, n_links long, root long"

_SUFFIX_PARTS = 4
_WORDS_PER_CHUNK = 1 << 17


def join_tile(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Link similar sets across two cells, or within one, aggregating in the task so that no pairs are shuffled.

    Returns one ``LINKS_SCHEMA`` row per linked set, with the number of documents it links to in this tile and the
    minimum row ID in its local connected component.
    """
    sets = sets.sort_by("row")
    row_ids, sizes, copies, cells = (
        sets[name].to_numpy() for name in ("row", "size", "copies", "cell")
    )
    tile = _Tile(*unpack_arrays(sets["shared"], np.int64))
    a, b, first_match = tile.prefix_pairs(
        sets["prefix_length"].to_numpy(), cells == cells.min(), cells == cells.max()
    )

    length_mask = (
        np.minimum(sizes[a], sizes[b]) * threshold.denominator
        >= np.maximum(sizes[a], sizes[b]) * threshold.numerator
    )
    a, b, first_match = _filter_arrays(length_mask, a, b, first_match)
    min_overlap = -(
        -(sizes[a] + sizes[b])
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )

    start_a = tile.find(a, first_match)
    start_b = tile.find(b, first_match)
    positional_mask = (
        np.minimum(tile.offsets[a + 1] - start_a, tile.offsets[b + 1] - start_b)
        >= min_overlap
    )
    a, b, start_a, start_b, min_overlap = _filter_arrays(
        positional_mask, a, b, start_a, start_b, min_overlap
    )

    a, b, min_overlap = _filter_arrays(
        tile.suffix_bound(a, b, start_a, start_b) >= min_overlap, a, b, min_overlap
    )
    a, b = _filter_arrays(tile.overlap(a, b) >= min_overlap, a, b)

    n_links = (
        np.bincount(a, copies[b], len(row_ids))
        + np.bincount(b, copies[a], len(row_ids))
    ).astype(np.int64)
    return pa.table(
        _filter_arrays(
            n_links > 0,
            row_ids,
            n_links,
            row_ids[_find_component_roots(a, b, len(row_ids))],
        ),
        ["row", "n_links", "root"],
    )


def core_of(cell: pa.Table) -> pa.Table:
    """Return the shingles in more than half of a cell's sets. For near-duplicates, these represent the source text."""
    shingles, set_counts = np.unique(
        unpack_arrays(cell["shared"], np.int64)[0], return_counts=True
    )
    return pa.table(
        {
            "model": cell["cell"][:1],
            "core": [shingles[2 * set_counts > len(cell)].tobytes()],
        }
    )


def find_core_clique(
    cell: pa.Table, candidate_core: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the cell's sets that are close enough to the candidate core for any two to link, even across cells.

    Sets containing x and y of a core's n shingles overlap by at least (x - n/2) + (y - n/2). They link if that reaches
    t / (1 + t) of their combined size, for threshold t. Each set's half of this condition is checked independently.
    """
    shingles, counts = unpack_arrays(cell["shared"], np.int64)
    core, _ = unpack_arrays(candidate_core["core"], np.int64)
    core_overlap = Runs(shingles, lengths_to_offsets(counts)).sum(
        np.isin(shingles, core)
    )
    num = threshold.numerator
    denom = threshold.denominator
    clique = cell.select(["row"]).filter(
        (2 * core_overlap - len(core)) * (num + denom)
        >= 2 * num * cell["size"].to_numpy()
    )
    return clique.append_column(
        "model", pa.repeat(candidate_core["model"][0], len(clique))
    )


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [array[mask] for array in arrays]


class _Tile:
    """The concatenated shared shingles of a tile's sets, each encoded as its rank within the tile."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        _, self._ranks, self._holders = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._owners = np.repeat(np.arange(len(counts)), counts)
        self._keys = self._owners * len(self._holders) + self._ranks
        self._counts = counts
        self.offsets = lengths_to_offsets(counts)

    def find(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the offset of each set's first shingle with at least the given rank."""
        return np.searchsorted(self._keys, set_ids * len(self._holders) + ranks)

    def prefix_pairs(
        self, lengths: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (left, right) set pairs whose prefixes overlap, with their rarest common shingle."""
        prefix_indices = np.flatnonzero(
            positions_within_runs(self._counts) < lengths[self._owners]
        )
        postings = prefix_indices[
            np.argsort(self._ranks[prefix_indices], kind="stable")
        ]
        ranks, starts, counts = np.unique(
            self._ranks[postings], return_index=True, return_counts=True
        )
        set_ids = self._owners[postings]
        # Near-duplicates produce many shingles with identical posting lists, so keep only the rarest for each list.
        min_rank_by_postings = {}
        for rank, start, count in zip(
            *(
                values.tolist()
                for values in _filter_arrays(counts > 1, ranks, starts, counts)
            )
        ):
            min_rank_by_postings.setdefault(
                set_ids[start : start + count].tobytes(), rank
            )
        first_match = np.full((len(lengths), len(lengths)), -1, np.int32)
        for posting_list, rank in reversed(min_rank_by_postings.items()):
            posting_list = np.frombuffer(posting_list, set_ids.dtype)
            first_match[
                posting_list[is_left[posting_list], None],
                posting_list[is_right[posting_list]],
            ] = rank
        a, b = np.nonzero(
            np.triu(first_match >= 0, 1) if is_left.all() else first_match >= 0
        )
        return a, b, first_match[a, b]

    def suffix_bound(
        self, a: np.ndarray, b: np.ndarray, start_a: np.ndarray, start_b: np.ndarray
    ) -> np.ndarray:
        """Upper-bound the overlap by splitting both suffixes at the same pivots and summing the smaller part sizes."""
        end_a = self.offsets[a + 1]
        end_b = self.offsets[b + 1]
        pivots = [
            start_a + (end_a - start_a) * part // _SUFFIX_PARTS
            for part in range(1, _SUFFIX_PARTS)
        ]
        part_sizes_a = np.diff([start_a, *pivots, end_a], axis=0)
        part_sizes_b = np.diff(
            [start_b, *(self.find(b, self._ranks[pivot]) for pivot in pivots), end_b],
            axis=0,
        )
        return np.minimum(part_sizes_a, part_sizes_b).sum(axis=0)

    def overlap(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute each pair's exact intersection size using bitsets over the shingles that occur in multiple sets."""
        is_common = self._holders > 1
        set_ids, bit_indices = _filter_arrays(
            is_common[self._ranks],
            self._owners,
            (np.cumsum(is_common) - 1)[self._ranks],
        )
        bitsets = np.zeros((len(self._counts), is_common.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitsets.ravel(),
            set_ids * bitsets.shape[1] + bit_indices // 64,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        overlaps = np.empty(len(a), np.int64)
        chunk_size = _WORDS_PER_CHUNK // bitsets.shape[1] + 1
        for start in range(0, len(a), chunk_size):
            chunk = slice(start, start + chunk_size)
            overlaps[chunk] = np.bitwise_count(
                bitsets[a[chunk]] & bitsets[b[chunk]]
            ).sum(axis=1)
        return overlaps


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node ID in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = _filter_arrays(roots[src] != roots[dst], src, dst)
    return roots
