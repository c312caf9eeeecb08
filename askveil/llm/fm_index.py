"""An FM-index over an integer sequence, with vectorized search for many phrases at once.

See Ferragina and Manzini, "Opportunistic data structures with applications" (FOCS 2000). The
wavelet tree is stored level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix"
(Information Systems 47, 2015).
"""

import numpy as np

from askveil.llm.ragged import lengths_to_offsets

SAMPLE_STEP = 16

# Batch size for wavelet tree traversal, chosen so that the working set fits in the CPU cache.
_POSITIONS_PER_BATCH = 8_192


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied, prefix_length = np.arange(size), 1
    while len(tied):
        starts = order[tied]
        keys = ranks[starts] << 32 | ranks[np.minimum(starts + prefix_length, size - 1)]
        key_order = np.argsort(keys)
        starts, keys = starts[key_order], keys[key_order]
        order[tied] = starts
        is_first = np.append(True, keys[1:] != keys[:-1])
        ranks[starts] = np.maximum.accumulate(tied * is_first)
        is_unique = is_first & np.append(is_first[1:], True)
        tied = tied[~is_unique]
        prefix_length = 2 * prefix_length
    return order


class BitVector:
    """A bit vector with constant-time rank queries.

    Each cell stores 32 bits in its low half and the number of preceding set bits in its high half,
    so a rank query reads a single cell.
    """

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(packed, (0, 4 + -len(packed) % 4)).view("<u4")
        ones_before = lengths_to_offsets(np.bitwise_count(words))
        self._cells = ones_before[:-1] << 32 | words
        self.zeros = len(bits) - int(ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._cells.take(positions >> 5) >> (positions & 31) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        cells = self._cells.take(positions >> 5)
        return (cells >> 32) + np.bitwise_count(
            (cells & ~(-1 << (positions & 31))).view(np.uint64)
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position, given its bit, to the next level, where all zeros precede all ones."""
        ones_before = self.rank(positions)
        zeros_before = positions - ones_before
        return zeros_before + bits * (self.zeros + ones_before - zeros_before)


class WaveletTree:
    """Counts a symbol's occurrences before a position, with one bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        # Partitioning on the lowest bit first leaves the symbols sorted after the last level.
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's rank at its position plus the total count of smaller symbols.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        ranks = np.empty(len(positions), np.int64)
        for start in range(0, len(positions), _POSITIONS_PER_BATCH):
            batch = slice(start, start + _POSITIONS_PER_BATCH)
            cursors = positions[batch]
            for bit, level in enumerate(self._levels):
                bits = (
                    level.at(cursors) if symbols is None else symbols[batch] >> bit & 1
                )
                cursors = level.descend(cursors, bits)
            ranks[batch] = cursors
        return ranks


class FMIndex:
    """An index that stores a wavelet tree and sampled positions, not the text or its suffix array.

    Args:
        text: Positive integers; 0 is reserved for the end-of-text sentinel.
        sample_step: Every n-th text position is stored, which bounds the steps of ``locate``.
    """

    def __init__(self, text: np.ndarray, sample_step: int = SAMPLE_STEP) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._size = len(text)
        self._alphabet_size = int(text.max()) + 1
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1], self._alphabet_size)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase, given as a non-empty range of ``symbols``.

        Returns:
            For each phrase, the start of its suffix array range and its number of matches.
        """
        is_known = (symbols > 0) & (symbols < self._alphabet_size)
        unknown_before = lengths_to_offsets(~is_known)
        active = np.flatnonzero(
            unknown_before[starts + lengths] == unknown_before[starts]
        )
        (low, high), remaining = np.zeros((2, len(starts)), np.int64), lengths - 1
        last_symbols = symbols[starts[active] + remaining[active]]
        low[active], high[active] = (
            self._smaller[last_symbols],
            self._smaller[last_symbols + 1],
        )
        while len(
            active := active[(remaining[active] > 0) & (low[active] < high[active])]
        ):
            remaining[active] -= 1
            current_symbols = symbols[starts[active] + remaining[active]].astype(
                np.int64
            )
            low[active] = self._preceding.sorted_rank(low[active], current_symbols)
            high[active] = self._preceding.sorted_rank(high[active], current_symbols)
        return low, high - low

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array index by LF-mapping back to a sample.

        A traversal also stops at another requested suffix, and is then resolved relative to it, so
        the overlapping phrases of a long passage take one step each.
        """
        mask = np.zeros(self._size, bool)
        mask[suffixes] = True
        is_requested = BitVector(mask)
        cursors = np.flatnonzero(mask)
        positions = np.zeros(len(cursors), np.int64)
        parents = np.full(len(cursors), -1)
        active = np.arange(len(cursors))
        while len(active):
            is_done = self._is_sampled.at(cursors) == 1
            positions[active[is_done]] += self._samples[
                self._is_sampled.rank(cursors[is_done])
            ]
            active = active[~is_done]
            cursors = self._preceding.sorted_rank(cursors[~is_done])
            positions[active] += 1
            has_parent = is_requested.at(cursors) == 1
            parents[active[has_parent]] = is_requested.rank(cursors[has_parent])
            active = active[~has_parent]
            cursors = cursors[~has_parent]
        while len(unresolved := np.flatnonzero(parents >= 0)):
            positions[unresolved] += positions[parents[unresolved]]
            parents[unresolved] = parents[parents[unresolved]]
        return positions[is_requested.rank(suffixes)]
