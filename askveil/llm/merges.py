"""Apply BPE merge rules and compute the lookahead needed for windowed encoding.

Berglund and van der Merwe, "Formalizing BPE tokenization" (NCMA 2023), show that a fixed
lookahead is sufficient.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askveil.llm.ragged import matrix_to_list_array, get_string_buffers
from askveil.llm.vocabulary import ByteVocabulary

# Pieces up to this many bytes use vectorized merging; longer ones use a sliding window.
SHORT_PIECE_BYTES = 32

LOOKAHEADS_PER_WINDOW = 8


def sufficient_lookahead(vocabulary: ByteVocabulary) -> int:
    """Return the number of bytes that must follow a token before later input cannot change it.

    Later input can consume the last token as the left operand of a merge. That changes the right
    neighbor of the preceding token, which matters only for a later rule whose right operand starts
    with the consumed token. The effect cascades leftwards, so the lookahead is the byte length of
    the longest such chain of left operands.
    """
    tokens = vocabulary.tokens
    max_chain_by_prefix: dict[bytes, int] = defaultdict(int)
    later_merged_ids: set[int] = set()
    for left, right, merged in reversed(vocabulary.merges):
        if left in later_merged_ids or right in later_merged_ids:
            raise ValueError(
                "a merge uses a token that a later one makes; no lookahead is known"
            )
        later_merged_ids.add(merged)
        chain_length = len(tokens[left]) + max_chain_by_prefix[tokens[left]]
        for size in range(1, len(tokens[right]) + 1):
            prefix = tokens[right][:size]
            max_chain_by_prefix[prefix] = max(max_chain_by_prefix[prefix], chain_length)
    return max(max_chain_by_prefix.values(), default=0)


class MergeList:
    """BPE encoder that applies the lowest-rank matching rule first, at its leftmost position.

    Attributes:
        lookahead: The vocabulary's ``sufficient_lookahead``.
        token_bytes: Byte length of each token, indexed by id.
        special_ids: Ids of the special tokens, which always encode as a single token.
    """

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self.lookahead = sufficient_lookahead(vocabulary)
        self.token_bytes = np.array(
            [len(token) for token in vocabulary.tokens], np.int32
        )
        self.special_ids = vocabulary.special_ids
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._rules = {
            rule[:2]: (rank, rule[2]) for rank, rule in enumerate(vocabulary.merges)
        }

        left, right, merged = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._sorted_pairs = pairs[self._ranks]
        self._merged = merged.astype(np.int32)
        self._no_rule = np.int32(len(merged))

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        data, offsets = get_string_buffers(pieces)
        is_special = pc.is_in(pieces, pa.array(list(self.special_ids), pieces.type))
        needs_fallback = is_special.to_numpy(zero_copy_only=False) | (
            np.diff(offsets) > SHORT_PIECE_BYTES
        )
        fallback_rows = np.flatnonzero(needs_fallback)
        fallback_ids = [
            list(self._slide(piece)) for piece in pieces.take(fallback_rows).to_pylist()
        ]
        rows, ids = zip(
            (fallback_rows, pa.array(fallback_ids, pa.list_(pa.int32()))),
            *self._merge_short(data, offsets, np.flatnonzero(~needs_fallback)),
            strict=True,
        )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(rows)))

    def _slide(self, piece: bytes) -> Iterator[int]:
        """Encode a piece of any length with a fixed-size sliding window, yielding stable tokens."""
        if piece in self.special_ids:
            yield self.special_ids[piece]
            return
        window_size = LOOKAHEADS_PER_WINDOW * self.lookahead + int(
            self.token_bytes.max()
        )
        offset = 0
        while offset < len(piece):
            end = offset + window_size
            stable_end = end - self.lookahead if end < len(piece) else end
            ids = self._merge_window(piece[offset:end])
            for token, size in zip(ids, self.token_bytes[ids].tolist(), strict=True):
                if offset + size > stable_end:
                    break
                offset += size
                yield token

    def _merge_window(self, window: bytes) -> list[int]:
        tokens = [*self._byte_ids[np.frombuffer(window, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(window)))
        next_pos = list(range(1, len(window) + 2))
        heap: list[tuple[int, int]] = []

        def get_rule(pos: int) -> tuple[int, int] | None:
            left = tokens[pos]
            return (
                None if left is None else self._rules.get((left, tokens[next_pos[pos]]))
            )

        def push_candidate(pos: int) -> None:
            if rule := get_rule(pos):
                heapq.heappush(heap, (rule[0], pos))

        for pos in range(len(window)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if (rule := get_rule(pos)) and rule[0] == rank:
                tokens[pos], tokens[next_pos[pos]] = rule[1], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token is not None]

    def _merge_short(
        self, data: np.ndarray, offsets: np.ndarray, short_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Yield fully merged rows and their ids. Each merge moves a row to the next shorter batch."""
        lengths = np.diff(offsets)[short_rows]
        max_length = int(lengths.max(initial=0))
        rows = short_rows[:0]
        tokens = ranks = np.zeros((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_rows = short_rows[lengths == width]
            new_tokens = self._byte_ids[
                data[offsets[new_rows, None] + np.arange(width)]
            ]
            new_ranks = np.full_like(new_tokens, self._no_rule)
            new_ranks[:, :-1] = self._rank_of(new_tokens[:, :-1], new_tokens[:, 1:])
            rows = np.concatenate([rows, new_rows])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])

            positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(rows)), positions] != self._no_rule
            yield rows[~can_merge], matrix_to_list_array(tokens[~can_merge])
            rows = rows[can_merge]
            tokens, ranks = self._merge_at(
                tokens[can_merge], ranks[can_merge], positions[can_merge]
            )

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row. ``ranks`` holds the merge rank of each token with the next."""
        num_rows, width = tokens.shape
        tokens, ranks = tokens.ravel(), ranks.ravel()
        indices = np.arange(num_rows) * width + positions
        tokens[indices] = self._merged[ranks[indices]]
        ranks[indices] = self._no_rule
        with_next = indices[positions < width - 2]
        with_prev = indices[positions > 0]
        ranks[with_next] = self._rank_of(tokens[with_next], tokens[with_next + 2])
        ranks[with_prev - 1] = self._rank_of(tokens[with_prev - 1], tokens[with_prev])
        shape = (num_rows, width - 1)
        return np.delete(tokens, indices + 1).reshape(shape), np.delete(
            ranks, indices + 1
        ).reshape(shape)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs, self._ranks[indices], self._no_rule
        )
