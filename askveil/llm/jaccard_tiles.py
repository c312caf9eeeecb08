"""Verify the candidate pairs in one tile of a Jaccard join using their full n-gram sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from askveil.llm.ragged import lengths_to_offsets


class Tile:
    """One block of texts compared with itself, or two blocks compared with each other.

    Args:
        rows: Rows sorted by ``block``, with each text's ``node``, number of ``copies``,
            ``ngrams``, ``buckets``, and ``is_led``, a mask of the bands verified in this tile.
            Texts with the same ``clique`` (one of their node IDs) are already known to be similar.
    """

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.nodes = rows["node"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._cliques = rows["clique"].to_numpy()
        self._buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
        self._is_led = rows["is_led"].flatten().to_numpy().reshape(len(rows), -1) != 0
        self._sizes = np.diff(rows["ngrams"].offsets.to_numpy())
        self._bits = _build_shared_ngram_bitsets(
            rows["ngrams"].flatten().to_numpy(), self._sizes
        )
        blocks = rows["block"].to_numpy()
        self._lower_end = np.searchsorted(blocks, rows["low"][0].as_py(), "right")
        self._upper_start = np.searchsorted(blocks, rows["high"][0].as_py())

    def similar(self, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row index, indices of later matches, similarities) for each row with matches."""
        for row in range(min(self._lower_end, len(self.nodes) - 1)):
            start = max(row + 1, self._upper_start)
            band_matches = self._buckets[start:] == self._buckets[row]
            # Assign each pair to its first matching band so that it is verified exactly once.
            is_assigned = (
                band_matches.any(axis=1)
                & self._is_led[row, band_matches.argmax(axis=1)]
            )
            candidates = start + np.flatnonzero(
                is_assigned & (self._cliques[start:] != self._cliques[row])
            )
            overlap = np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
                axis=1, dtype=int
            )
            similarity = overlap / (
                self._sizes[row] + self._sizes[candidates] - overlap
            )
            if (is_match := similarity >= threshold).any():
                yield row, candidates[is_match], similarity[is_match]

    def summary(self, threshold: float) -> np.ndarray:
        """Return a (node, root, link count) row for each node with a match in this tile.

        The root is the minimum node reachable within the tile. The count includes exact duplicates.
        """
        roots = self._cliques.copy()
        link_counts = np.zeros_like(self.nodes)
        for row, matches, _ in self.similar(threshold):
            link_counts[row] += self._copies[matches].sum()
            link_counts[matches] += self._copies[row]
            roots_to_merge = np.append(roots[matches], roots[row])
            min_root = roots_to_merge.min()
            roots[np.isin(roots, roots_to_merge[roots_to_merge != min_root])] = min_root
        return np.column_stack([self.nodes, roots, link_counts])[link_counts > 0]


def _build_shared_ngram_bitsets(ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset, with one bit per n-gram that occurs in at least two sets."""
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.concatenate([[False], ngrams[1:] == ngrams[:-1], [False]])
    is_shared = is_repeat[1:] | is_repeat[:-1]
    bit_indices = lengths_to_offsets(~is_repeat[1:][is_shared])
    bitsets = np.zeros((len(sizes), bit_indices[-1] // 64 + 1), np.uint64)
    word_indices, shifts = divmod(bit_indices[:-1], 64)
    flat_indices = rows[is_shared] * bitsets.shape[1] + word_indices
    np.add.at(bitsets.ravel(), flat_indices, np.uint64(1) << shifts.astype(np.uint64))
    return bitsets
