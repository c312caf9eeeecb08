"""Bounded top-k heaps of scored ids, stored as NumPy array rows for vectorized updates."""

import numpy as np

from askveil.llm.ragged import concat_ranges

_EMPTY_SCORE = np.iinfo(np.int64).min


class TopKHeaps:
    """Each of ``count`` heaps keeps its ``size`` highest scores, breaking ties by the smaller id.

    A heap is a row sorted from its lowest-ranked entry, the root, to its highest. Its contents
    depend only on the set of entries pushed, so heaps can be merged in any order and duplicates
    count once. The minimum int64 marks an empty slot and is not a valid score.
    """

    def __init__(self, count: int, size: int) -> None:
        self._scores = np.full((count, size), _EMPTY_SCORE)
        self._ids = np.zeros((count, size), np.int64)

    @property
    def roots(self) -> np.ndarray:
        """The root score of each heap. Entries with a lower score are rejected."""
        return self._scores[:, 0]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's heap index, score and id. Push these to another instance to merge."""
        heap_idx, slots = np.nonzero(self._scores != _EMPTY_SCORE)
        return heap_idx, self._scores[heap_idx, slots], self._ids[heap_idx, slots]

    def push(self, heap_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Push each entry onto its heap, keeping only the top ``size`` entries per heap."""
        root_score = self._scores[heap_idx, 0]
        root_id = self._ids[heap_idx, 0]
        candidates = np.stack([heap_idx, scores, ids])
        candidates = candidates[
            :, (scores > root_score) | ((scores == root_score) & (ids < root_id))
        ]
        affected_heaps = np.unique(candidates[0])
        rows, slots = np.nonzero(self._scores[affected_heaps] != _EMPTY_SCORE)
        rows = affected_heaps[rows]
        entries = np.hstack(
            [candidates, [rows, self._scores[rows, slots], self._ids[rows, slots]]]
        )

        entries = entries[:, np.lexsort([entries[2], -entries[1], entries[0]])]
        is_distinct = np.ones(entries.shape[1], bool)
        is_distinct[1:] = (entries[:, 1:] != entries[:, :-1]).any(axis=0)
        heap_idx, scores, ids = entries[:, is_distinct]
        sizes = np.unique(heap_idx, return_counts=True)[1]
        slots = self._scores.shape[1] - 1 - concat_ranges(np.zeros_like(sizes), sizes)
        in_top_k = slots >= 0
        self._scores[heap_idx[in_top_k], slots[in_top_k]] = scores[in_top_k]
        self._ids[heap_idx[in_top_k], slots[in_top_k]] = ids[in_top_k]
