"""Vectorized application of a vocabulary's ranked BPE merges to batches of fragments."""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

# Sentinel for a token that was merged into its left neighbour.
MERGED_AWAY = -1

# A batch applies one merge per fragment per iteration, so longer fragments are merged separately.
_LONG_FRAGMENT_THRESHOLD = 96
_NO_MERGE = np.iinfo(np.int64).max
_LOW_32_BITS_MASK = 2**32 - 1


class MergeRules:
    """BPE merge rules as (left id, right id, merged id); earlier rules take priority."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def apply(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge within each non-empty fragment until no rule applies, leftmost pair first.

        A merged token replaces its first part, and the other parts are set to `MERGED_AWAY`.
        """
        ids = ids.astype(np.int64)
        bounds = np.column_stack([offsets[:-1], offsets[1:]])
        lengths = np.diff(offsets)
        self._merge_together(ids, offsets, bounds[lengths <= _LONG_FRAGMENT_THRESHOLD])
        for start, end in bounds[lengths > _LONG_FRAGMENT_THRESHOLD]:
            ids[start:end] = self._merge_alone(ids[start:end].tolist())
        return ids.astype(np.int32)

    def _merge_together(
        self, ids: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
    ) -> None:
        positions = np.arange(len(ids) + 1)
        prev_pos, next_pos = positions - 1, positions + 1
        is_boundary = np.zeros(len(positions), bool)
        is_boundary[offsets] = True
        # Candidates are packed as (rank << 32 | position), so the minimum is the next merge.
        candidates = np.full(len(positions), _NO_MERGE)

        def update_candidates(left: np.ndarray) -> None:
            ranks = self._pairs.get_indexer(ids[left] << 32 | ids[next_pos[left]])
            candidates[left] = np.where(ranks < 0, _NO_MERGE, ranks << 32 | left)

        update_candidates(np.flatnonzero(~is_boundary[1:]))
        while len(bounds):
            best = np.minimum.reduceat(candidates, bounds.ravel())[::2]
            bounds = bounds[best != _NO_MERGE]
            best = best[best != _NO_MERGE]
            left = best & _LOW_32_BITS_MASK
            right = next_pos[left]
            successor = next_pos[right]
            ids[left], ids[right] = self._merged[best >> 32], MERGED_AWAY
            next_pos[left], prev_pos[successor] = successor, left
            candidates[left] = candidates[right] = _NO_MERGE
            update_candidates(
                np.concatenate(
                    [left[~is_boundary[successor]], prev_pos[left[~is_boundary[left]]]]
                )
            )

    def _merge_alone(self, ids: list[int]) -> list[int]:
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(left: int) -> int | None:
            has_pair = left >= 0 and next_pos[left] < len(ids)
            return (
                self._ranks.get(ids[left] << 32 | ids[next_pos[left]])
                if has_pair
                else None
            )

        heap = [
            (rank, left)
            for left in range(len(ids))
            if (rank := get_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank != get_rank(left):
                continue
            right = next_pos[left]
            ids[left], ids[right] = int(self._merged[rank]), MERGED_AWAY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (prev_pos[left], left):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return ids

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
