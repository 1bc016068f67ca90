"""Bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

    blocks          fixed-width token ids, least significant bit first; byte-aligned, and all but the last are full
    block offsets   int64, the start byte offset of each block, then the end offset of the last
    doc ids         int64, ascending
    doc starts      int64, the start token offset of each document, then the total token count
    footer          magic bytes "OSTOKEN1", then as uint64: bits per id, ids per block, block count, document count

All numbers are little-endian. A trainer needs only this module, NumPy and a seekable file to read any range of ids.
"""

import struct
from typing import BinaryIO

import numpy as np

_MAGIC_BYTES = b"OSTOKEN1"
_FOOTER = "<8s4Q"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent any id below `vocabulary_size`."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids using `bits` bits each (1 to 32), padding the result to a byte boundary."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit {bits} bits")
    byte_width = 2 if bits <= 16 else 4
    bit_matrix = np.unpackbits(
        ids.astype(f"<u{byte_width}").view(np.uint8), bitorder="little"
    ).reshape(-1, 8 * byte_width)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token ids at positions [start, stop) from the output of `pack_bits`."""
    int64_windows = np.ndarray(len(packed) + 1, "<i8", packed + bytes(8), strides=1)
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (
        (int64_windows[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bits) - 1)
    ).astype(np.uint32)


class ShardWriter:
    """Streaming writer for a shard file. Only the index and a partial block are buffered in memory."""

    def __init__(self, file: BinaryIO, bits: int, block_tokens: int):
        self._file = file
        self._bits = bits
        self._block_tokens = block_tokens
        self._unwritten = np.empty(0, np.uint32)
        self._block_offsets = [0]
        self._doc_ids = []
        self._doc_starts = []
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given a flat array of token ids and the document boundary offsets into it."""
        self._doc_ids.append(doc_ids.copy())
        self._doc_starts.append(self.n_tokens + offsets[:-1])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._unwritten = np.concatenate([self._unwritten, token_ids])
        while len(self._unwritten) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        if len(self._unwritten):
            self._write_block()
        index = np.concatenate(
            [self._block_offsets, *self._doc_ids, *self._doc_starts, [self.n_tokens]]
        )
        n_blocks = len(self._block_offsets) - 1
        self._file.write(index.astype("<i8").tobytes())
        self._file.write(
            struct.pack(
                _FOOTER,
                _MAGIC_BYTES,
                self._bits,
                self._block_tokens,
                n_blocks,
                self.n_documents,
            )
        )

    def _write_block(self) -> None:
        block, self._unwritten = np.split(self._unwritten, [self._block_tokens])
        packed = pack_bits(block, self._bits)
        self._file.write(packed)
        self._block_offsets.append(self._block_offsets[-1] + len(packed))


class ShardReader:
    """Random-access reader for a shard file. Reads only the blocks that contain the requested tokens."""

    def __init__(self, file: BinaryIO):
        self._file = file
        index_end = file.seek(0, 2) - _FOOTER_BYTES
        footer = self._read(max(index_end, 0), _FOOTER_BYTES)
        if index_end < 0 or not footer.startswith(_MAGIC_BYTES):
            raise ValueError("This is not a finished token file")
        _, self.bits, self._block_tokens, n_blocks, n_documents = struct.unpack(
            _FOOTER, footer
        )
        index_bytes = 8 * (n_blocks + 2 * n_documents + 2)
        index = np.frombuffer(self._read(index_end - index_bytes, index_bytes), "<i8")
        self._block_offsets, self.doc_ids, self.doc_starts = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_documents]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [start, stop)."""
        if not 0 <= start <= stop <= self.doc_starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        block_size = self._block_tokens
        parts = [np.empty(0, np.uint32)]
        for block in range(start // block_size, -(-stop // block_size)):
            byte_start, byte_end = self._block_offsets[block : block + 2].tolist()
            token_range = max(start - block * block_size, 0), min(
                stop - block * block_size, block_size
            )
            parts.append(
                unpack_bits(
                    self._read(byte_start, byte_end - byte_start),
                    self.bits,
                    *token_range,
                )
            )
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given doc_id."""
        position = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[position : position + 1]:
            raise KeyError(doc_id)
        return self.tokens(*self.doc_starts[position : position + 2])

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)
