"""Bit-packed file format that stores token ids at the smallest possible fixed bit width.

All numbers are little-endian. File layout, in order:

    blocks            ``block_ids`` ids each; the last may be shorter, padded to a multiple of 64
    block offsets     int64: byte offset of each block, followed by the end offset of the last
    block checksums   uint32: CRC-32 of each block
    document offsets  int64: token offset of each document, followed by the end offset of the last
    document ids      int64, followed by a null mask with one byte per id (1 means null)
    footer            magic bytes, bits per id, ``block_ids``, block count and document count
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.shards import AtomicFileWriter

DEFAULT_BLOCK_IDS = 1 << 16
_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<8sIIQQ")
# A group of this many ids ends on a 64-bit word boundary at any bit width.
_LANES = 64


def required_bit_width(max_id: int) -> int:
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into a bitstream, least significant bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype(np.uint64, "C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack token ids from one or more blocks, including the last block's zero padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((_LANES, words.shape[1]), np.uint32)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


class TokenFileWriter:
    """Appends documents to a token file, buffering only the index and one partial block."""

    def __init__(
        self, file: AtomicFileWriter, bits: int, block_ids: int = DEFAULT_BLOCK_IDS
    ):
        if block_ids <= 0 or block_ids % _LANES:
            raise ValueError(f"block_ids must be a positive multiple of {_LANES}")
        self.n_tokens = 0
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._block_offsets, self._checksums = [0], []
        self._doc_ids, self._lengths = [], []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        # Copy the array, since a slice would keep its entire batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def commit(self) -> dict:
        if len(self._pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            np.array(self._block_offsets, "<i8"),
            np.array(self._checksums, "<u4"),
            lengths_to_offsets(np.concatenate(self._lengths)).astype("<i8"),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        ):
            self._file.write(section.tobytes())
        counts = len(self._checksums), len(doc_ids)
        self._file.write(_FOOTER.pack(_MAGIC, self._bits, self._block_ids, *counts))
        return self._file.commit() | {
            "documents": len(doc_ids),
            "tokens": self.n_tokens,
        }

    def _write_block(self) -> None:
        block = pack(self._pending[: self._block_ids], self._bits)
        self._pending = self._pending[self._block_ids :]
        self._file.write(block)
        self._block_offsets.append(self._file.size)
        self._checksums.append(zlib.crc32(block))


class TokenFile:
    """Random-access token file reader. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(0, index_end))
        if index_end < 0 or not footer.startswith(_MAGIC):
            raise ValueError("not a complete token file")
        _, self.bits, self._block_ids, n_blocks, n_documents = _FOOTER.unpack(footer)
        layout = np.dtype(
            [
                ("block_offsets", "<i8", (n_blocks + 1,)),
                ("checksums", "<u4", (n_blocks,)),
                ("offsets", "<i8", (n_documents + 1,)),
                ("doc_ids", "<i8", (n_documents,)),
                ("no_id", "?", (n_documents,)),
            ]
        )
        index = np.frombuffer(
            file.read_at(layout.itemsize, index_end - layout.itemsize), layout
        )[0]
        self._block_offsets = index["block_offsets"]
        self._checksums = index["checksums"]
        self.offsets = index["offsets"].copy()
        self.doc_ids = pa.array(index["doc_ids"].copy(), mask=index["no_id"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return a range of token ids, reading and verifying only the blocks that contain it."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"ids {start} to {stop} are outside the file")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return unpack(b"".join(blocks), self.bits)[offset : offset + stop - start]

    def document(self, index: int) -> np.ndarray:
        return self.ids(self.offsets[index], self.offsets[index + 1])

    def _block(self, index: int) -> bytes:
        start, stop = self._block_offsets[index : index + 2]
        block = self._file.read_at(stop - start, start)
        if zlib.crc32(block) != self._checksums[index]:
            raise ValueError(f"block {index} is damaged")
        return block
