"""Fuzzy search over a batch of texts for passages within a small word-level edit distance of indexed items.

At each step, a CGK random walk (Chakraborty, Goldenberg and Koucky, 2016) emits the current word and advances if a
random bit derived from that word and step is set. Walks over similar passages resynchronize after each edit, so
their embeddings are close in Hamming distance, and a few sampled steps form a locality-sensitive hash (LSH) key
(Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import (
    Utf8Buffer,
    Runs,
    build_byte_mask_table,
    hash_sequences,
    lengths_to_offsets,
    positions_within_runs,
)

STEPS_PER_WORD = 2
KEYS_PER_WALK = 16
STEPS_PER_KEY = 4
MAX_WALKS = 256
# The cost per window grows with walk length, so longer items are embedded in pieces of at most this many words.
PIECE_WORDS = 128

_BAND_LENGTH_RATIO = 1.5
_RECALL_TRIALS = 500
# Also start walks from the words around a passage's start, for extra chances to synchronize with the item's walk.
_MARGIN = 2
_WORD_BYTES = build_byte_mask_table(
    byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum()
)
_OTHER_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}\x{3008}-\x{301f}\x{ff01}-\x{ff0f}\x{ff1a}-\x{ff20}]"
# Lead bytes of the three-byte UTF-8 sequences for kana and Han characters, which are written without spaces.
_IDEOGRAPH_LEAD_BYTES = build_byte_mask_table(range(0xE3, 0xEA))
_CONTINUATION_BYTES = build_byte_mask_table(range(0x80, 0xC0))

_NGrams = dict[int, tuple[Runs, np.ndarray]]


class PassageMatch(NamedTuple):
    """A text span from ``start`` to ``end`` (exclusive) and its edit distance, ``edits``, from an item."""

    edits: int
    start: int
    end: int


class NormalizedTexts:
    """Texts tokenized into ``words``, ignoring case, punctuation and spacing. Each kana or Han character is a word."""

    def __init__(self, texts: pa.Array):
        self._bytes = Utf8Buffer(
            pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " "))
        )
        self._starts, self._ends = self._bytes.spans(_WORD_BYTES)
        ideograph_starts = np.flatnonzero(self._bytes.mask(_IDEOGRAPH_LEAD_BYTES))
        if len(ideograph_starts):
            in_word = self._bytes.mask(_WORD_BYTES)
            boundaries = np.union1d(ideograph_starts, ideograph_starts + 3)
            splits = boundaries[in_word[boundaries - 1] & in_word[boundaries]]
            self._starts, self._ends = np.sort(
                np.append(self._starts, splits)
            ), np.sort(np.append(self._ends, splits))
        self.words = self._bytes.hashed(self._starts, self._ends)

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self._bytes.mask(_CONTINUATION_BYTES))

    def in_code_points(self, text: int, passage: PassageMatch) -> PassageMatch:
        """Convert a match from word offsets in the batch to code point offsets in its original text."""
        offsets = np.array(
            [
                self._bytes.offsets[text],
                self._starts[passage.start],
                self._ends[passage.end - 1],
            ]
        )
        text_start, start, end = (
            offsets - np.searchsorted(self._continuations, offsets)
        ).tolist()
        return PassageMatch(passage.edits, start - text_start, end - text_start)


def find_closest_passage(item: Sequence[int], text: Sequence[int]) -> PassageMatch:
    """Return the span of ``text`` closest to ``item`` in edit distance. Ties go to the earliest end, then shortest."""
    edits, end = _min_edit_distance(item, text)
    _, length = _min_edit_distance(
        item[::-1], text[max(end - len(item) - edits, 0) : end][::-1]
    )
    return PassageMatch(edits, end - length, end)


def _min_edit_distance(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match, using Myers's bit-vector algorithm (1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    v_pos, v_neg = full_mask, 0
    distance, best = len(item), (len(item), 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        if distance < best[0]:
            best = distance, end
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return best


class _HashFilter:
    """A fast approximate membership filter for hashes, with a false positive rate of about 2%."""

    def __init__(self, hashes: np.ndarray):
        self._mask = (1 << (32 * len(hashes)).bit_length()) - 1
        present = np.zeros(self._mask + 1, np.bool_)
        present[hashes.view(np.int64) & self._mask] = True
        self._bits = np.packbits(present, bitorder="little")

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.int64) & self._mask
        return (self._bits[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1).view(
            np.bool_
        )


class _WalkEmbedding:
    """A single CGK embedding, with its sampled steps and an index from LSH keys to items."""

    def __init__(
        self,
        items: Runs,
        item_ids: np.ndarray,
        n_steps: int,
        random: np.random.Generator,
    ):
        self._coins = random.integers(0, 1 << 64, n_steps, np.uint64) | np.uint64(1)
        self._samples = np.sort(
            random.integers(0, n_steps, (STEPS_PER_KEY, KEYS_PER_WALK)), axis=0
        )
        keys, positions = self._embed(items.hashes, items.offsets[item_ids])
        # Discard keys that sample past the end of the item, or cover too few words because the walk stalled.
        distinct_words = 1 + (np.diff(positions, axis=0) > 0).sum(axis=0)
        valid = (positions[-1] < items.offsets[item_ids + 1]) & (
            distinct_words >= np.minimum(3, n_steps // STEPS_PER_WORD)
        )
        order = np.argsort(keys[valid])
        self._keys = keys[valid][order]
        self._items = item_ids[np.nonzero(valid)[1]][order].astype(np.int32)
        self._present = _HashFilter(self._keys)

    def _embed(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH keys of the window at each start offset, and the positions of the sampled words."""
        paths = np.empty((len(self._coins) + 1, len(starts)), np.int64)
        paths[0] = starts
        for step, multiplier in enumerate(self._coins):
            advances = words.take(paths[step], mode="clip") * multiplier >> np.uint64(
                63
            )
            np.add(paths[step], advances.view(np.int64), out=paths[step + 1])
        positions = paths[self._samples]
        key_indices = np.arange(KEYS_PER_WALK, dtype=np.uint64)[:, None]
        return (
            hash_sequences(words.take(positions, mode="clip")) + key_indices,
            positions,
        )

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the (item, window) pairs that share an LSH key, packed as ``item << 32 | start``."""
        keys = self._embed(words, starts)[0].ravel()
        candidates = np.flatnonzero(self._present.may_have(keys))
        bucket_starts = np.searchsorted(self._keys, keys[candidates], "left")
        counts = np.searchsorted(self._keys, keys[candidates], "right") - bucket_starts
        item_ids = self._items[
            np.repeat(bucket_starts, counts) + positions_within_runs(counts)
        ].astype(np.int64)
        return item_ids << 32 | np.repeat(
            starts[candidates % max(len(starts), 1)], counts
        )


class _LengthBand:
    """A group of similar-length items that share candidate windows and embeddings."""

    def __init__(self, items: Runs, lengths: np.ndarray, max_edits: np.ndarray):
        self.reach = int((lengths + max_edits).max())
        self.walks: list[_WalkEmbedding] = []
        self._shortest = {
            edits: int(lengths[max_edits == edits].min())
            for edits in np.unique(max_edits).tolist()
        }
        self._intact_triples = int((lengths - 2 - 3 * max_edits).min())
        self._known = {
            n: _HashFilter(grams.hashes[complete])
            for n, (grams, complete) in _build_ngrams(items).items()
        }

    def possible_starts(self, ngrams: _NGrams) -> np.ndarray:
        """Return the offsets where a match could start, plus a margin. Other windows need not be embedded.

        An edit changes at most three word trigrams, so a match preserves a minimum number of the item's trigrams.
        Also, each non-overlapping n-gram that occurs in no item requires an edit. Neither filter has false negatives.
        """
        cum_hits = lengths_to_offsets(self._known[3].may_have(ngrams[3][0].hashes))
        total = len(cum_hits) - 1
        cum_hits_at_end = np.concatenate([cum_hits, np.full(self.reach, cum_hits[-1])])[
            self.reach : -1
        ]
        starts = np.flatnonzero(cum_hits_at_end - cum_hits[:-1] >= self._intact_triples)

        # For each position, find the end offset of the next n-gram that occurs in no item.
        next_edit = np.full(total + 2, total + 1)
        covered = _expand_positions(starts, 0, self.reach, total)
        for n in sorted(ngrams, reverse=True):
            unmatched = covered[~self._known[n].may_have(ngrams[n][0].hashes[covered])]
            next_edit[unmatched] = np.minimum(unmatched + n, total + 1)
        next_edit = np.minimum.accumulate(next_edit[::-1])[::-1]

        is_candidate = np.zeros(len(starts), np.bool_)
        end_bounds = starts
        for edits in range(max(self._shortest) + 1):
            end_bounds = next_edit[end_bounds]
            if min_length := self._shortest.get(edits):
                trigram_hits = (
                    cum_hits[np.maximum(end_bounds - 3, starts)] - cum_hits[starts]
                )
                is_candidate |= (end_bounds - starts > min_length - edits) & (
                    trigram_hits >= min_length - 2 - 3 * edits
                )
        return _expand_positions(starts[is_candidate], _MARGIN, _MARGIN, total)


def _build_ngrams(words: Runs) -> _NGrams:
    return {n: words.ngrams(n) for n in (2, 3, 4)}


def _expand_positions(
    positions: np.ndarray, before: int, after: int, total: int
) -> np.ndarray:
    """Pad sorted positions by ``before`` and ``after``, and return the distinct positions covered below ``total``."""
    ends = np.minimum(positions + after + 1, total)
    starts = np.maximum(positions - before, np.insert(ends, 0, 0)[:-1])
    return np.repeat(starts, ends - starts) + positions_within_runs(ends - starts)


class ItemIndex:
    """An LSH index over a bounded block of items.

    Embeddings are added to each length band until it reaches ``recall`` on synthetic passages with the maximum
    number of edits. A passage within the allowed edit ratio of a long item is also within that ratio for at least
    one of its pieces, so every piece is indexed and the full item is verified wherever a piece collides.
    """

    def __init__(
        self,
        texts: pa.Array,
        max_edit_share: float,
        min_words: int,
        recall: float,
        seed: int,
    ):
        self._items = NormalizedTexts(texts).words
        self.lengths = self._items.counts
        self._max_edit_share = max_edit_share
        self._allowed = self._allowed_in(self.lengths)
        self._pieces, self._item_of = _split_items(self._items)
        random = np.random.default_rng(seed)
        eligible_ids = np.flatnonzero(self.lengths[self._item_of] >= max(min_words, 1))
        bands = (
            np.log(self._pieces.counts[eligible_ids]) / np.log(_BAND_LENGTH_RATIO)
        ).astype(np.int64)
        self._bands = [
            self._fit_band(eligible_ids[bands == band], recall, random)
            for band in np.unique(bands)
        ]

    def _allowed_in(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self._max_edit_share + 1e-9).astype(np.int64)

    def _fit_band(
        self, piece_ids: np.ndarray, recall: float, random: np.random.Generator
    ) -> _LengthBand:
        lengths = self._pieces.counts[piece_ids]
        max_edits = self._allowed_in(lengths)
        band = _LengthBand(
            self._pieces.where(np.isin(self._pieces.owners, piece_ids)),
            lengths,
            max_edits,
        )
        sample = random.choice(len(piece_ids), _RECALL_TRIALS)
        expected_ids = piece_ids[sample]
        passages = [
            _generate_trial_passage(self._pieces[piece], edits, random)
            for piece, edits in zip(expected_ids, max_edits[sample])
        ]
        trials = Runs(
            np.concatenate(passages),
            lengths_to_offsets([len(passage) for passage in passages]),
        )
        trial_ids = trials.owners
        starts = band.possible_starts(_build_ngrams(trials))
        missed = np.ones(_RECALL_TRIALS, np.bool_)
        while missed.mean() > (1 - recall) / 2:
            if len(band.walks) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
                )
            band.walks.append(
                _WalkEmbedding(
                    self._pieces, piece_ids, STEPS_PER_WORD * int(lengths.min()), random
                )
            )
            hit_ids, hit_starts = np.divmod(
                band.walks[-1].collisions(
                    trials.hashes, starts[missed[trial_ids[starts]]]
                ),
                1 << 32,
            )
            missed[
                trial_ids[hit_starts][expected_ids[trial_ids[hit_starts]] == hit_ids]
            ] = False
        return band

    def search(self, texts: pa.Array) -> list[dict[int, PassageMatch]]:
        """For each text, map every matching item to its closest passage, with offsets in code points."""
        normalized = NormalizedTexts(texts)
        words = normalized.words
        ngrams = _build_ngrams(words)
        collisions = [np.empty(0, np.int64)]
        for band in self._bands:
            starts = band.possible_starts(ngrams)
            batch_size = (1 << 19) // band.reach + 1
            for offset in range(0, len(starts), batch_size):
                hits = [
                    walk.collisions(words.hashes, starts[offset : offset + batch_size])
                    for walk in band.walks
                ]
                collisions.append(np.unique(np.concatenate(hits)))
        piece_ids, starts = np.divmod(np.concatenate(collisions), 1 << 32)
        matches = self._verify(words, self._item_of[piece_ids] << 32 | starts)
        return [
            {
                item_id: normalized.in_code_points(text_id, passage)
                for item_id, passage in passages.items()
            }
            for text_id, passages in enumerate(matches)
        ]

    def _verify(
        self, words: Runs, collisions: np.ndarray
    ) -> list[dict[int, PassageMatch]]:
        """Verify candidates by computing the exact edit distance once per item and cluster of colliding windows."""
        item_ids, starts = np.divmod(np.sort(collisions), 1 << 32)
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        max_lengths = (self.lengths + self._allowed)[item_ids]
        is_new_cluster = np.ones(len(item_ids), np.bool_)
        is_new_cluster[1:] = (
            (np.diff(item_ids) != 0)
            | (np.diff(text_ids) != 0)
            | (np.diff(starts) > 3 * max_lengths[1:])
        )
        span_starts = np.maximum(starts - max_lengths, words.offsets[text_ids])[
            is_new_cluster
        ]
        span_ends = np.minimum(starts + 2 * max_lengths, words.offsets[text_ids + 1])[
            np.roll(is_new_cluster, -1)
        ]
        matches: list[dict[int, PassageMatch]] = [{} for _ in words.counts]
        for item_id, text_id, start, end in np.column_stack(
            [item_ids[is_new_cluster], text_ids[is_new_cluster], span_starts, span_ends]
        ).tolist():
            max_edits = (
                matches[text_id][item_id].edits - 1
                if item_id in matches[text_id]
                else self._allowed[item_id]
            )
            item_words = self._items[item_id].tolist()
            passage = words.hashes[start:end].tolist()
            # Each word missing from the passage costs an edit. This cheap lower bound prunes most false positives.
            if len(set(item_words).difference(passage)) > max_edits:
                continue
            closest = find_closest_passage(item_words, passage)
            if closest.edits <= max_edits:
                matches[text_id][item_id] = PassageMatch(
                    closest.edits, start + closest.start, start + closest.end
                )
        return matches


def _split_items(items: Runs) -> tuple[Runs, np.ndarray]:
    """Split items evenly into pieces of at most ``PIECE_WORDS`` words. Return the pieces and their item indices."""
    counts = np.maximum(-(-items.counts // PIECE_WORDS), 1)
    item_ids = np.repeat(np.arange(len(counts)), counts)
    starts = (
        items.offsets[item_ids]
        + positions_within_runs(counts) * items.counts[item_ids] // counts[item_ids]
    )
    return Runs(items.hashes, np.append(starts, len(items.hashes))), item_ids


def _generate_trial_passage(
    item: np.ndarray, edits: int, random: np.random.Generator
) -> np.ndarray:
    """Apply random word substitutions, insertions and deletions to an item, then pad both ends with random words."""
    words = item.tolist()
    for n_deleted, n_inserted in random.choice([(1, 1), (0, 1), (1, 0)], edits):
        position = random.integers(len(words))
        words[position : position + n_deleted] = random.integers(
            0, 1 << 63, n_inserted
        ).tolist()
    prefix, suffix = random.integers(0, 1 << 63, (2, 4)).tolist()
    return np.array(prefix + words + suffix, np.uint64)
