"""Approximate passage matching using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A passage of w characters that occurs with at most k edits shares at least w + 1 - q * (k + 1)
q-grams with the text, and they lie on k + 1 adjacent diagonals of the alignment matrix. Bands of
twice that width, overlapping by half, therefore cover every match. Only the bands that reach this
q-gram threshold are aligned.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Text chunks are split in half until they have at most this many characters and q-gram hits.
STRETCH_SIZE = 2**20

_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for benchmark contamination. Lengths refer to normalized text.

    Attributes:
        passage_chars: Length of the passages an item is split into. Shorter items are used whole.
        stride: Distance between passage starts. The last passage is aligned to the item's end.
        error_rate: Edits allowed per character. The total for a passage is rounded down.
        gram_chars: The q-gram length. It does not affect results: longer q-grams are faster on a
            large benchmark, but the lemma then allows fewer edits.
        min_item_chars: Shorter items are skipped because they would match almost everywhere.
    """

    passage_chars: int = 50
    stride: int = 5
    error_rate: float = 0.08
    gram_chars: int = 8
    min_item_chars: int = 20

    def __post_init__(self):
        lengths = np.arange(self.min_item_chars, self.passage_chars + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError("Every passage must keep a q-gram after all its edits")

    def max_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(np.round(lengths * self.error_rate, 9)).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.gram_chars * (self.max_edits(lengths) + 1)


class PassageIndex:
    """Inverted index from q-gram hashes to their positions in the items' passages."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self.rule = rule
        # Maximum edits plus one: half the band width, and a gap that no alignment can cross.
        self.reach = int(rule.max_edits(np.array(rule.passage_chars))) + 1
        self._folding = _build_normalization_table()
        normalized = [self.fold(item)[0] for item in items]
        sizes = np.array([len(codes) for codes in normalized], np.int64)
        self._codes = np.concatenate(
            [*normalized, np.zeros(rule.passage_chars, np.uint32)]
        )
        self._item_at = np.repeat(np.arange(len(items), dtype=np.int32), sizes)

        # Per item: passage length, passage count and the q-gram threshold for its passages.
        self.lengths = np.minimum(sizes, rule.passage_chars)
        self._starts, self._slack = np.cumsum(sizes) - sizes, sizes - self.lengths
        self.passage_counts = -(-self._slack // rule.stride) + 1
        self._bounds = rule.shared_grams(self.lengths)

        gram_counts = np.where(
            sizes >= rule.min_item_chars, sizes - rule.gram_chars + 1, 0
        )
        item, offset = _expand_counts(gram_counts)
        positions = self._starts[item] + offset
        hashes = _hash_qgrams(self._codes, rule.gram_chars)[positions]
        sort_order = np.argsort(hashes)
        self._hashes = hashes[sort_order]
        self._positions = positions[sort_order]
        slot_bits = min(len(hashes).bit_length() + 3, 24)
        self._shift = np.uint32(32 - slot_bits)
        slot_sizes = np.bincount(self._hashes >> self._shift, minlength=1 << slot_bits)
        self._is_used = slot_sizes > 0
        self._slot_starts = np.concatenate([[0], np.cumsum(slot_sizes)]).astype(
            np.int32
        )

    def fold(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Normalize text to lowercase alphanumeric tokens separated by single spaces.

        Returns the normalized code points and their offsets in the original text.
        """
        codes = self._folding.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= codes[:-1] != _SPACE
        offsets = np.flatnonzero(keep_mask)
        if len(offsets) and codes[offsets[-1]] == _SPACE:
            offsets = offsets[:-1]
        return codes[offsets], offsets

    def search(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays with one column per match and rows (item, passage index, end, edits).

        ``codes`` must be normalized text that begins and ends with a zero.
        """
        overlap = self.rule.passage_chars + self.reach
        chunks = [(0, len(codes))]
        while chunks:
            low, high = chunks.pop()
            hits = self._hits(codes[low:high], may_refuse=high - low > 4 * overlap)
            if hits is None:
                middle = (low + high) // 2
                chunks += [(low, middle + overlap), (middle, high)]
            else:
                item, passage, diagonal = self._regions(*hits)
                if len(item):
                    yield self._align(codes, item, passage, diagonal + low)

    def _hits(
        self, codes: np.ndarray, may_refuse: bool
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the positions of each shared q-gram in the text and in the items.

        Returns None if ``may_refuse`` is set and the length or hit count exceeds ``STRETCH_SIZE``.
        """
        if may_refuse and len(codes) > STRETCH_SIZE:
            return None
        hashes = _hash_qgrams(codes, self.rule.gram_chars)
        text_pos = np.flatnonzero(self._is_used.take(hashes >> self._shift))
        slots = hashes[text_pos] >> self._shift
        slot_starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - slot_starts
        if may_refuse and counts.sum() > STRETCH_SIZE:
            return None
        gram, offset = _expand_counts(counts)
        text_pos = text_pos[gram]
        entry = slot_starts[gram] + offset
        is_match = self._hashes[entry] == hashes[text_pos]
        return text_pos[is_match], self._positions[entry[is_match]]

    def _regions(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (item, passage, lowest diagonal) for bands that reach the q-gram threshold."""
        span = len(self._codes)
        item_count = len(self.lengths)
        q = self.rule.gram_chars
        # Each hit belongs to two bands. Sorting orders the hits by band, then by item position.
        keys = (text_pos - item_pos + span) // self.reach * span + item_pos
        keys = np.sort(np.concatenate([keys, keys + span]))
        item = self._item_at[keys % span]
        padded = np.concatenate(
            [keys, np.full(self.rule.passage_chars, np.iinfo(np.int64).max)]
        )
        spread = padded[np.arange(len(keys)) + self._bounds[item] - 1] - keys
        is_dense = spread <= self.rule.passage_chars - q
        pairs = np.unique(keys[is_dense] // span * item_count + item[is_dense])

        pair, passage = _expand_counts(self.passage_counts[pairs % item_count])
        band, item = np.divmod(pairs[pair], item_count)
        first_key = band * span + self._passage_starts(item, passage)
        last_key = first_key + self.lengths[item] - q
        hit_counts = np.searchsorted(keys, last_key, "right") - np.searchsorted(
            keys, first_key
        )
        is_candidate = hit_counts >= self._bounds[item]
        return (
            item[is_candidate],
            passage[is_candidate],
            (band[is_candidate] - 1) * self.reach - span,
        )

    def _align(
        self,
        codes: np.ndarray,
        item: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Run a vectorized banded alignment and keep the passages within the edit limit."""
        start = self._passage_starts(item, passage)
        length = self.lengths[item]
        band_offsets = np.arange(2 * self.reach, dtype=np.int32)[:, None]
        text_pos = start + diagonal + band_offsets
        cost = np.zeros(text_pos.shape, np.int32)
        for row in range(length.max()):
            next_cost = cost + (
                codes.take(text_pos + row, mode="clip") != self._codes[start + row]
            )
            np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
            next_cost = np.minimum.accumulate(next_cost - band_offsets) + band_offsets
            cost = np.where(row < length, next_cost, cost)
        edits = cost.min(0)
        end = start + diagonal + length + cost.argmin(0)
        return np.stack([item, passage, end, edits])[
            :, edits <= self.rule.max_edits(length)
        ]

    def _passage_starts(self, item: np.ndarray, passage: np.ndarray) -> np.ndarray:
        return self._starts[item] + np.minimum(
            passage * self.rule.stride, self._slack[item]
        )


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )
    uppercase = np.flatnonzero(np.strings.istitle(table.view("U1")))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def _hash_qgrams(codes: np.ndarray, gram_chars: int) -> np.ndarray:
    """Hash each q-gram. Collisions only add false-positive regions, which alignment rejects."""
    hashes = np.zeros(max(0, len(codes) - gram_chars + 1), np.uint32)
    for offset in range(gram_chars):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _HASH_FACTOR
    return hashes


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with ``0 <= j < counts[i]`` as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
