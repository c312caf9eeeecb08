"""Streaming byte-level BPE encoder and decoder that match the output of the tokenizers library.

Each task feeds its texts to the encoder in fixed-size chunks, regardless of text length, and the
encoder buffers only the bounded suffix whose tokens could still change. No shuffle is needed.

Each input row produces one output row, including duplicates. A null text is treated as empty and
has no ids. Other columns pass through, unless an output column of the same name overwrites them.
"""

import codecs
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from askveil.llm.merges import MergeList
from askveil.llm.pieces import PieceCache, PreTokenizer
from askveil.llm.ragged import (
    binary_array,
    list_array,
    get_list_buffers,
    lengths_to_offsets,
    get_string_buffers,
)
from askveil.llm.tasks import BATCH_BYTES, map_values, sanitize_text
from askveil.llm.vocabulary import ByteVocabulary, read_definition

CHUNK_BYTES = 2 * BATCH_BYTES
CHUNK_IDS = 1 << 16
CACHE_BYTES = 8 << 20


class StreamingEncoder:
    """Encodes a UTF-8 stream into token ids, emitting each id as soon as it is stable."""

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self._splitter = PreTokenizer(merges.special_ids)
        self._memo = PieceCache(merges.encode, CACHE_BYTES)
        self._held = b""
        self._held_ends = np.zeros(0, np.int64)
        # Number of already encoded bytes at the start of the buffer, kept as pre-tokenizer context.
        self._settled = 0

    @property
    def held_bytes(self) -> int:
        """The number of buffered input bytes, which is bounded regardless of input size."""
        return len(self._held)

    def feed(self, chunk: bytes, text_ends: Sequence[int] = ()) -> np.ndarray:
        """Consume a chunk of bytes and return the ids that later input cannot change.

        Args:
            chunk: UTF-8 bytes, which may end in the middle of a character.
            text_ends: Ascending offsets of the boundaries between texts within the chunk.
        """
        data = self._held + chunk
        ends = np.append(
            self._held_ends, np.asarray(text_ends, np.int64) + len(self._held)
        )
        _, valid_bytes = codecs.utf_8_decode(data, "strict", False)
        splits = self._splitter.cuts(data[:valid_bytes], ends)

        # Split points up to stable_end are final; the piece that crosses it may still change.
        stable_end = max(self._settled, valid_bytes - self._splitter.reach, *ends[-1:])
        splits = np.append(
            self._settled, splits[(splits > self._settled) & (splits <= stable_end)]
        )
        pending_bytes = stable_end - splits[-1]
        pieces = binary_array(
            data, np.append(splits, stable_end) if pending_bytes else splits
        )
        ids = self._memo.ids(pieces).flatten().to_numpy()

        count, encoded_end = len(ids), stable_end
        while stable_end - encoded_end < min(pending_bytes, self._merges.lookahead):
            count -= 1
            encoded_end -= self._merges.token_bytes[ids[count]]
        self._hold(data, ends, int(encoded_end))
        return ids[:count]

    def finish(self) -> np.ndarray:
        """End the current text and return its remaining ids."""
        return self.feed(b"", [0])

    def _hold(self, data: bytes, ends: np.ndarray, encoded_end: int) -> None:
        start = max(0, encoded_end - self._splitter.reach)
        while start and data[start] & 0xC0 == 0x80:
            start -= 1
        self._held, self._held_ends = (
            data[start:],
            np.unique(ends[ends >= start]) - start,
        )
        self._settled = encoded_end - start


class StreamingDecoder:
    """Decodes a stream of token ids into text, buffering only an incomplete trailing character.

    Invalid UTF-8 bytes are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = pa.array(tokens, pa.large_binary())
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume a chunk of ids and return the characters that they complete."""
        token_bytes, _ = get_string_buffers(
            self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        )
        return self._advance(token_bytes.tobytes(), is_last=False)

    def finish(self) -> str:
        """End the current text, replacing an incomplete trailing character with U+FFFD."""
        return self._advance(b"", is_last=True)

    def _advance(self, chunk: bytes, is_last: bool) -> str:
        data = self._unfinished + chunk
        text, consumed = codecs.utf_8_decode(data, "replace", is_last)
        self._unfinished = data[consumed:]
        return text


class Codec:
    """Encodes and decodes Arrow arrays. Each worker lazily creates its own encoder and decoder."""

    def __init__(
        self, vocabulary: ByteVocabulary, chunk_bytes: int = CHUNK_BYTES
    ) -> None:
        self._tokens = vocabulary.tokens
        self._merges = MergeList(vocabulary)
        self._chunk_bytes = chunk_bytes

    @cached_property
    def _encoder(self) -> StreamingEncoder:
        return StreamingEncoder(self._merges)

    @cached_property
    def _decoder(self) -> StreamingDecoder:
        return StreamingDecoder(self._tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids."""
        data, offsets = get_string_buffers(texts)
        id_chunks = [np.zeros(0, np.int32)]
        for start in range(0, len(data), self._chunk_bytes):
            end = start + self._chunk_bytes
            text_ends = offsets[(offsets > start) & (offsets <= end)] - start
            id_chunks.append(self._encoder.feed(data[start:end].tobytes(), text_ends))
        ids = np.concatenate(id_chunks)
        return list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._merges.token_bytes[ids]), offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        ids, offsets = get_list_buffers(id_lists)
        return pa.array(
            (self._text(ids[a:b]) for a, b in pairwise(offsets)), pa.string()
        )

    def _text(self, ids: np.ndarray) -> str:
        chunks = (
            ids[start : start + CHUNK_IDS] for start in range(0, len(ids), CHUNK_IDS)
        )
        return "".join(map(self._decoder.feed, chunks)) + self._decoder.finish()


def _broadcast_codec(rows: DataFrame, tokenizer_path: str | None) -> Broadcast:
    """Build and broadcast the codec. Its size depends on the tokenizer file, not on the corpus."""
    vocabulary = ByteVocabulary.parse(read_definition(tokenizer_path))
    return rows.sparkSession.sparkContext.broadcast(Codec(vocabulary))


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Special tokens are recognized but never added."""
    codec = _broadcast_codec(docs, tokenizer_path)
    ids = map_values(
        docs.sparkSession,
        sanitize_text(),
        lambda t: codec.value.encode(t),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode(rows: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Null and unknown ids are skipped."""
    codec = _broadcast_codec(rows, tokenizer_path)
    ids = array_compact(col("ids").try_cast("array<int>"))
    text = map_values(
        rows.sparkSession, ids, lambda id_lists: codec.value.decode(id_lists), "string"
    )
    return rows.withColumn("decoded", text)


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Run ``encode`` and then ``decode`` without sending the ids through the JVM in between."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_values(
        docs.sparkSession,
        sanitize_text(),
        encode_and_decode,
        "ids array<int>, decoded string",
    )
    return docs.withColumn("ids", result).withColumns(
        {"ids": col("ids")["ids"], "decoded": col("ids")["decoded"]}
    )
