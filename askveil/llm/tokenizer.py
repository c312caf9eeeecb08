"""Encode text with the ``tokenizers`` library, caching the token ids of repeated words."""

import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from askveil.llm.pieces import PieceCache, PreTokenizer
from askveil.llm.ragged import binary_array, get_list_buffers, get_string_buffers
from askveil.llm.vocabulary import ByteVocabulary, bytes_to_unicode, is_plain_byte_bpe

CACHE_BYTES = 16 << 20


class LibraryEncoder:
    """Encodes texts without adding special tokens, truncating or padding.

    Designed to be broadcast: each worker process loads the tokenizer lazily and reuses it across
    tasks. For a byte-level BPE, texts are pre-tokenized and only pieces that miss the cache are
    encoded. Any other tokenizer receives the texts unchanged.

    Args:
        definition: JSON contents of a tokenizer file.
        recognize_specials: Whether a special token that appears literally in a text is encoded as
            its special id. If false, input text cannot inject a document separator.

    Attributes:
        id_count: The tokenizer's maximum token id plus one.
    """

    def __init__(self, definition: str, recognize_specials: bool = True) -> None:
        self._definition = definition
        self._recognize_specials = recognize_specials
        self.id_count = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._has_pieces = is_plain_byte_bpe(definition)
        self._special_ids = {}
        if self._has_pieces and recognize_specials:
            self._special_ids = ByteVocabulary.parse(definition).special_ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self._recognize_specials
        return tokenizer

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self._special_ids)

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(self._encode_pieces, CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._has_pieces:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return get_list_buffers(
                pa.array([enc.ids for enc in encodings], pa.list_(pa.int32()))
            )
        data, text_offsets = get_string_buffers(texts)
        boundaries = self._splitter.cuts(data.tobytes(), text_offsets)
        ids, piece_offsets = get_list_buffers(
            self._memo.ids(binary_array(data, boundaries))
        )
        return ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def encode_terminated(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as ``encode`` does, appending ``end_id`` to each."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces directly with the tokenizer's model, as they are already pre-tokenized."""
        data, offsets = get_string_buffers(pieces)
        chars = bytes_to_unicode(data.tobytes())
        tokenize = self._tokenizer.model.tokenize
        special_ids = {
            bytes_to_unicode(token): [token_id]
            for token, token_id in self._special_ids.items()
        }
        piece_strings = (chars[start:end] for start, end in pairwise(offsets.tolist()))
        ids = [
            special_ids.get(piece) or [token.id for token in tokenize(piece)]
            for piece in piece_strings
        ]
        return pa.array(ids, pa.list_(pa.int32()))
