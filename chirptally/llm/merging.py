"""Vectorized BPE pair merging over batches of pre-tokens.

Each pre-token has a priority queue of candidate merges between its adjacent symbols. Merges are
applied lowest rank first, with ties going to the leftmost, until the queue is empty. All queues are
stored in one ragged array, and each step pops the next entry of every pre-token simultaneously.
"""

import heapq
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache

import numpy as np

from chirptally.llm.arrays import Ragged, iter_weighted_slices

# Tombstone for a symbol that was merged into the one before it.
DELETED_ID = -1

# Maps the start positions of merges' right symbols and the merged ids to a mask of merges to skip.
SkipFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A queue entry packs three bit fields into one integer: rank, position and merged id.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_NO_MERGE = 1 << (3 * _FIELD_BITS)

_SYMBOL_BATCH_SIZE = 1 << 17

# Vectorized merging rescans the pre-token at each step (quadratic time), so longer ones use a heap.
_MAX_VECTORIZED_LENGTH = 96
_SKIP_BATCH_SIZE = 128

_SLOT_BITS = 20
_SLOT_COLLISION = -1


class MergeRules:
    """BPE rules ``(left, right, merged, rank)``, each merging two adjacent ids into ``merged``."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        table = np.array(sorted(rules), np.int64).reshape(-1, 4)
        if table.max(initial=0) > _FIELD_MASK:
            raise ValueError(f"ids and ranks must be at most {_FIELD_MASK}")
        left, right, merged, rank = table.T
        self._pairs = np.append((left << _FIELD_BITS) | right, _NO_MERGE)
        self._entries = np.append((rank << (2 * _FIELD_BITS)) | merged, _NO_MERGE)

    def apply(self, pretokens: Ragged, skip: SkipFn | None = None) -> np.ndarray:
        """Merge within each row, leaving token ids at start positions and ``DELETED_ID`` elsewhere.

        A merge that ``skip`` rejects is dequeued; its symbols may still merge with others.
        """
        result = pretokens.values.astype(np.int32)
        for chunk in iter_weighted_slices(pretokens.lengths, _SYMBOL_BATCH_SIZE):
            offsets = pretokens.offsets[chunk.start : chunk.stop + 1]
            is_long = pretokens.lengths[chunk] > _MAX_VECTORIZED_LENGTH
            if not is_long.all():
                self._merge_in_step(result, offsets, is_long, skip)
            for row in np.flatnonzero(is_long):
                self._merge_by_heap(
                    result, int(offsets[row]), int(offsets[row + 1]), skip
                )
        return result

    def _merge_in_step(
        self,
        result: np.ndarray,
        offsets: np.ndarray,
        is_excluded: np.ndarray,
        skip: SkipFn | None,
    ) -> None:
        base_offset = offsets[0]
        offsets = offsets - offsets[0]
        size = offsets[-1]
        symbols = np.append(result[base_offset : base_offset + size], 0).astype(
            np.int64, copy=False
        )
        prev_pos = np.arange(-1, size)
        next_pos = np.arange(1, size + 2)
        # An entry is stored at its right symbol's position, so a pre-token's start never has one.
        position_bits = np.arange(size + 1) << _FIELD_BITS
        position_bits[offsets] = _NO_MERGE
        for row in np.flatnonzero(is_excluded):
            position_bits[offsets[row] : offsets[row + 1]] = _NO_MERGE
        queue = self._entries_for(np.roll(symbols, 1), symbols) | position_bits
        starts = offsets[:-1]
        while len(starts):
            # A segment may span finished pre-tokens, which is safe as they have no merges left.
            best = np.minimum.reduceat(queue, starts)
            active = np.flatnonzero(best < _NO_MERGE)
            starts, best = starts[active], best[active]
            right = (best >> _FIELD_BITS) & _FIELD_MASK
            merged = best & _FIELD_MASK
            queue[right] = _NO_MERGE
            if skip is not None:
                accepted = np.flatnonzero(~skip(right + base_offset, merged))
                right, merged = right[accepted], merged[accepted]
            left, successor = prev_pos[right], next_pos[right]
            symbols[left], symbols[right] = merged, DELETED_ID
            next_pos[left], prev_pos[successor] = successor, left
            queue[left] = (
                self._entries_for(symbols[prev_pos[left]], merged) | position_bits[left]
            )
            queue[successor] = (
                self._entries_for(merged, symbols[successor]) | position_bits[successor]
            )
        result[base_offset : base_offset + size] = symbols[:-1]

    def _merge_by_heap(
        self, result: np.ndarray, start: int, end: int, skip: SkipFn | None
    ) -> None:
        size, lookup = end - start, self._entry_by_pair
        symbols = array("i", result[start:end].tobytes())
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))

        def get_entry(right: int) -> int | None:
            if not 0 < right < size or symbols[right] == DELETED_ID:
                return None
            return lookup.get(
                (symbols[prev_pos[right]] << _FIELD_BITS) | symbols[right]
            )

        def push_merge(right: int) -> None:
            if (entry := get_entry(right)) is not None:
                priority = (entry >> (2 * _FIELD_BITS)) * size + right
                heapq.heappush(heap, (priority << _FIELD_BITS) | (entry & _FIELD_MASK))

        # Entries are popped by rank and position, so consecutive ones often share a batch and an id.
        @lru_cache(maxsize=8)
        def get_skip_mask(batch_index: int, merged: int) -> np.ndarray:
            batch_start = start + batch_index * _SKIP_BATCH_SIZE
            positions = np.arange(batch_start, min(batch_start + _SKIP_BATCH_SIZE, end))
            return skip(positions, np.full(len(positions), merged))

        heap: list[int] = []
        for right in range(1, size):
            push_merge(right)
        while heap:
            best = heapq.heappop(heap)
            right, merged = (best >> _FIELD_BITS) % size, best & _FIELD_MASK
            current = get_entry(right)
            if current is None or current & _FIELD_MASK != merged:
                continue
            if (
                skip
                and get_skip_mask(right // _SKIP_BATCH_SIZE, merged)[
                    right % _SKIP_BATCH_SIZE
                ]
            ):
                continue
            left, successor = prev_pos[right], next_pos[right]
            symbols[left], symbols[right] = merged, DELETED_ID
            next_pos[left], prev_pos[successor] = successor, left
            push_merge(left)
            push_merge(successor)
        result[start:end] = symbols

    def _entries_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << _FIELD_BITS) | right
        rule_indices = self._slots.take(_hash_to_slot(pairs)).astype(np.intp)
        collisions = np.flatnonzero(rule_indices == _SLOT_COLLISION)
        rule_indices[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return self._entries.take(rule_indices) | (
            (self._pairs.take(rule_indices) != pairs) * _NO_MERGE
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        """A hash table of rule indices. The few collisions fall back to binary search."""
        rule_slots = _hash_to_slot(self._pairs)
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        slots[rule_slots] = np.arange(len(rule_slots))
        slots[rule_slots[slots[rule_slots] != np.arange(len(rule_slots))]] = (
            _SLOT_COLLISION
        )
        return slots

    @cached_property
    def _entry_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._entries.tolist()))


def _hash_to_slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * 0x9E3779B97F4A7C15) >> (64 - _SLOT_BITS)).view(
        np.int64
    )
