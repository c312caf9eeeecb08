"""A bit-sliced index over equal-length words, for finding matches at edit distance one.

Each (position, letter) pair maps to a bitset of the words with that letter at that position. A
search scans the queries once and processes 64 indexed words per machine word, following Wu and
Manber, "Fast text searching allowing errors" (CACM 35, 1992).
"""

import numpy as np

_LETTER_BITS = 21
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class PositionIndex:
    """A bitset index over a block of words, given as the rows of a code point matrix."""

    def __init__(self, words: np.ndarray) -> None:
        num_words, self._length = words.shape
        self._pairs, pair_indices = np.unique(_pairs(words, 0), return_inverse=True)
        # The last bitset is an empty sentinel for pairs that do not occur in any word.
        self._sets = np.zeros((len(self._pairs) + 1, -(-num_words // 64)), np.uint64)
        word_ids = np.arange(num_words, dtype=np.uint64)[:, None]
        np.bitwise_or.at(
            self._sets, (pair_indices, word_ids >> 6), 1 << (word_ids & 63)
        )

    def one_edit_away(
        self,
        queries: np.ndarray,
        candidate_ranges: np.ndarray,
        edit_windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the indexed words obtained from each query by one substitution or deletion.

        Args:
            queries: Rows of code points, all as long as the indexed words or all one longer.
            candidate_ranges: For each query, the start and end of the indexed words to search.
            edit_windows: For each query, the range in which the first mismatch must occur.

        Returns:
            The query row and the indexed word row of each match.
        """
        shift = queries.shape[1] - self._length
        aligned = self._set_numbers(queries, 0)
        shifted = self._set_numbers(queries, shift)
        no_error = self._below(candidate_ranges[:, 1]) & ~self._below(
            candidate_ranges[:, 0]
        )
        one_error = np.zeros_like(no_error)
        for position in range(queries.shape[1]):
            matches = self._sets[aligned[:, position]]
            in_window = (edit_windows[:, :1] <= position) & (
                position < edit_windows[:, 1:]
            )
            one_error &= self._sets[shifted[:, position]]
            one_error |= (no_error & ~matches) * in_window
            no_error &= matches
        return _find_set_bits(one_error)

    def _set_numbers(self, queries: np.ndarray, shift: int) -> np.ndarray:
        """Return each letter's bitset index, looked up ``shift`` positions earlier."""
        pairs = _pairs(queries, shift)
        indices = np.searchsorted(self._pairs, pairs)
        is_indexed = np.append(self._pairs, -1)[indices] == pairs
        return np.where(is_indexed, indices, len(self._pairs))

    def _below(self, limits: np.ndarray) -> np.ndarray:
        """Return, for each limit, the bitset of all words with a lower index."""
        return _LOW_BIT_MASKS[
            (limits[:, None] - 64 * np.arange(self._sets.shape[1])).clip(0, 64)
        ]


def _pairs(words: np.ndarray, shift: int) -> np.ndarray:
    return (np.arange(words.shape[1]) - shift) << _LETTER_BITS | words


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.nonzero(bitsets)
    bits = np.unpackbits(
        bitsets[rows, columns].astype("<u8").view(np.uint8), bitorder="little"
    )
    block_indices, bit_offsets = divmod(np.flatnonzero(bits), 64)
    return rows[block_indices], 64 * columns[block_indices] + bit_offsets
