"""Pre-tokenize text into the pieces that a byte-level BPE encodes independently.

A piece is a run of letters, digits or other symbols with an optional leading space; an English
contraction; or any remaining whitespace. Tokens never cross piece boundaries, so the encoding of
a repeated piece can be cached.
"""

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from askveil.llm.ragged import concat_ranges

# Suffixes that form a contraction after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A boundary depends on at most four characters on either side, each up to four bytes long.
_CONTEXT_BYTES = 16

_UNSEEN, _LETTER, _NUMBER, _SIGN, _BLANK = range(5)
_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}


class PreTokenizer:
    """Finds piece boundaries using only a few characters of context on each side.

    Attributes:
        reach: Maximum distance in bytes at which input can affect whether a position is a boundary.
    """

    def __init__(self, special_tokens: Collection[bytes]) -> None:
        self.reach = max(map(len, special_tokens), default=0) + _CONTEXT_BYTES
        self._specials = list(special_tokens)
        self._kinds = np.zeros(0x110000, np.uint8)

    def cuts(self, data: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Return the byte offsets of piece boundaries in concatenated UTF-8 texts."""
        special_spans = list(self._special_spans(data, text_ends))
        starts, ends = np.array(special_spans, np.int64).reshape(-1, 2).T
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate([[0, len(data)], text_ends, starts, ends])] = True

        is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        is_boundary[is_char_start] = self._character_cuts(
            code_points, is_boundary[is_char_start]
        )
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(
        self, data: bytes, text_ends: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of special tokens that lie entirely within one text."""
        for token in self._specials:
            start = data.find(token)
            while start >= 0:
                end = start + len(token)
                in_same_text = text_ends.searchsorted(
                    start, "right"
                ) == text_ends.searchsorted(end)
                if in_same_text:
                    yield start, end
                start = data.find(token, end if in_same_text else start + 1)

    def _character_cuts(
        self, code_points: np.ndarray, is_segment_end: np.ndarray
    ) -> np.ndarray:
        categories = self._kinds_of(code_points)
        is_whitespace = categories == _BLANK
        is_boundary = is_segment_end.copy()
        is_boundary[1:-1] |= (categories[1:] != categories[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_end[1:-1]
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_segment_end[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return is_boundary

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        categories = self._kinds[code_points]
        unseen = np.flatnonzero(categories == _UNSEEN)
        for code_point in np.unique(code_points[unseen]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        categories[unseen] = self._kinds[code_points[unseen]]
        return categories


def _classify_character(char: str) -> int:
    # Character categories vary by Unicode version, so defer to the tokenizers library's tables.
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        category
        for category, example in _EXAMPLES.items()
        if len(split(example + char)) == 1
    )
    return next(matches, _BLANK)


class PieceCache:
    """Caches the token ids of the most frequently used pieces, up to a fixed size in bytes."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], most_bytes: int
    ) -> None:
        self._encode = encode
        self._most_bytes = most_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, encoding each distinct uncached piece once."""
        num_cached = len(self._pieces)
        # Dictionary indices follow first occurrence, so cached pieces keep their indices.
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces, indices = dict_array.dictionary, dict_array.indices[num_cached:]
        if len(self._pieces) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._pieces[num_cached:])]
            )
        prev_counts, self._uses = self._uses, np.bincount(
            indices, minlength=len(self._pieces)
        )
        self._uses[:num_cached] += prev_counts

        ids = self._ids.take(indices)
        while self._pieces.nbytes + self._ids.nbytes > self._most_bytes and len(
            self._pieces
        ):
            self._forget_rarer_half()
        return ids

    def _forget_rarer_half(self) -> None:
        top_indices = np.argsort(-self._uses)[: len(self._uses) // 2]
        self._pieces, self._ids = self._pieces.take(top_indices), self._ids.take(
            top_indices
        )
        # Decay the usage counts so that the cache adapts to a change of language or topic.
        self._uses = self._uses[top_indices] - self._uses[top_indices] // 4
