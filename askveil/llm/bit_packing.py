"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian, and ids are packed least significant bit first::

    blocks      packed ids; each block is byte-aligned and holds up to BLOCK_IDS ids
    block table per block: byte offset, position of its first id, CRC-32; then a sentinel entry
    documents   per document: id, id validity flag, exclusive end position of its tokens
    trailer     number of blocks, number of documents, bits per id, magic bytes "AVTOK001"
"""

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from askveil.llm.ragged import list_array, positions_to_rows
from askveil.llm.words import byte_windows

BLOCK_IDS = 1 << 14
IDS_PER_READ = 1 << 20

_MAGIC = b"AVTOK001"
_TRAILER = struct.Struct("<qqq8s")
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("first", "<i8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])


def min_bit_width(id_count: int) -> int:
    """Return the minimum number of bits needed to represent every id below ``id_count``."""
    return max(1, (id_count - 1).bit_length())


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids contiguously, using ``bit_width`` bits (1 to 32) for each."""
    if (
        not 1 <= bit_width <= 32
        or ids.min(initial=0) < 0
        or int(ids.max(initial=0)) >> bit_width
    ):
        raise ValueError(f"the ids do not fit {bit_width} bits")
    # Eight ids fill exactly ``bit_width`` bytes, so each lane has a fixed offset within its group.
    groups = np.pad(ids.astype("<u8"), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = (groups[:, lane] << shift).view(np.uint8)
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte] |= shifted[byte::8]
    return packed.tobytes()[: (len(ids) * bit_width + 7) // 8]


def unpack(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Decode ``count`` ids from bytes produced by ``pack``."""
    windows = byte_windows(np.frombuffer(packed, np.uint8), 8)
    ids = np.empty(count, np.uint32)
    for lane in range(min(8, count)):
        byte_offset, shift = divmod(lane * bit_width, 8)
        ids[lane::8] = (
            windows[byte_offset::bit_width][: len(ids[lane::8])] >> shift
        ) & ((1 << bit_width) - 1)
    return ids


class PackedWriter:
    """Writes documents to an open stream, keeping only the block and document tables in memory.

    Attributes:
        n_documents: Number of documents written so far.
        n_tokens: Number of token ids written so far.
    """

    def __init__(self, stream: pa.NativeFile, bit_width: int) -> None:
        self._stream, self._bits = stream, bit_width
        self._blocks: list[tuple[int, int, int]] = []
        self._documents = bytearray()
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents whose token ids are delimited by consecutive ``offsets``."""
        for start in range(0, len(ids), BLOCK_IDS):
            block = pack(ids[start : start + BLOCK_IDS], self._bits)
            self._blocks.append(
                (self._stream.tell(), self.n_tokens + start, zlib.crc32(block))
            )
            self._stream.write(block)
        entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["end"] = self.n_tokens + offsets[1:]
        self._documents += entries.tobytes()
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the block table, document table and trailer."""
        block_table = np.array(
            [*self._blocks, (self._stream.tell(), self.n_tokens, 0)], _BLOCK_DTYPE
        )
        trailer = _TRAILER.pack(len(self._blocks), self.n_documents, self._bits, _MAGIC)
        self._stream.write(block_table.tobytes() + self._documents + trailer)


class PackedFile:
    """Random-access reader for an open token file. Training data loaders can use it without Spark.

    Attributes:
        bits: Bit width of each token id.
        n_documents: Number of documents in the file.
        n_tokens: Number of token ids in the file.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(0, trailer_offset))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed tokens")
        n_blocks, self.n_documents, self.bits, _ = _TRAILER.unpack(trailer)
        self._documents_at = (
            trailer_offset - self.n_documents * _DOCUMENT_DTYPE.itemsize
        )
        size = (n_blocks + 1) * _BLOCK_DTYPE.itemsize
        self._blocks = np.frombuffer(
            file.read_at(size, self._documents_at - size), _BLOCK_DTYPE
        )
        self.n_tokens = int(self._blocks["first"][-1])

    @cached_property
    def _documents(self) -> tuple[pa.Array, np.ndarray]:
        size = self.n_documents * _DOCUMENT_DTYPE.itemsize
        entries = np.frombuffer(
            self._file.read_at(size, self._documents_at), _DOCUMENT_DTYPE
        )
        doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
        return doc_ids, np.append(0, entries["end"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks needed."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"positions {start} to {end} are not in the file")
        if start == end:
            return np.zeros(0, np.uint32)
        first_block, last_block = positions_to_rows(
            self._blocks["first"], [start, end - 1]
        )
        blocks = self._blocks[first_block : last_block + 2].tolist()
        (base_offset, base_position, _), (end_offset, _, _) = blocks[0], blocks[-1]
        buffer = memoryview(self._file.read_at(end_offset - base_offset, base_offset))
        ids = []
        for (offset, position, crc32), (next_offset, next_position, _) in pairwise(
            blocks
        ):
            block = buffer[offset - base_offset : next_offset - base_offset]
            if zlib.crc32(block) != crc32:
                raise ValueError(f"the block at byte {offset} is damaged")
            ids.append(unpack(block, self.bits, next_position - position))
        return np.concatenate(ids)[start - base_position : end - base_position]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index``."""
        _, offsets = self._documents
        return self.tokens(offsets[index], offsets[index + 1])

    def scan(self) -> Iterator[pa.RecordBatch]:
        """Yield each document's ``doc_id``, ``start`` position and ``ids`` in bounded batches."""
        doc_ids, offsets = self._documents
        batch_boundaries = np.searchsorted(
            offsets, np.arange(0, self.n_tokens, IDS_PER_READ)
        )
        for start, end in pairwise(np.unique([0, *batch_boundaries, self.n_documents])):
            ids = self.tokens(offsets[start], offsets[end]).view(np.int32)
            id_lists = list_array(ids, offsets[start : end + 1] - offsets[start])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": offsets[start:end],
                    "ids": id_lists,
                }
            )
