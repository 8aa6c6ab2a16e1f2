"""A bit-packed file format that stores token ids at the minimum width for their vocabulary.

All numbers are little-endian. The file layout is:

1. The data blocks. Each is byte-aligned and holds ``block_tokens`` ids (the last may have fewer) of
   ``bits`` bits, least significant bit first.
2. The byte offset of each block, followed by the end offset of the last block (int64).
3. The token offset of each document, followed by the total token count (int64).
4. The document ids (int64), then a null mask of one byte per document (1 if its id is null).
5. The footer: ``MAGIC``, ``bits``, ``block_tokens``, the block count and the document count.

The index tables come last so that a file can be written in one pass. They allow any token range to
be fetched with a single range read of the blocks it overlaps.
"""

import struct

import numpy as np
import pyarrow as pa

from clickledger.llm.workers import lengths_to_offsets

MAGIC = b"BITPACK1"
BLOCK_TOKENS = 16384

_FOOTER = struct.Struct("<8sqqqq")


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that represents every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` at ``bits`` bits each (1 to 32), padded to a byte boundary."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} needs more than {bits} bits")
    # Eight ids occupy exactly `bits` bytes, so each of the eight positions has a fixed shift.
    rows = np.pad(ids.astype("<u8"), (0, -len(ids) % 8)).reshape(-1, 8)
    words = np.zeros((len(rows), 5), "<u8")
    for position in range(8):
        word_index, shift = divmod(position * bits, 64)
        words[:, word_index] |= rows[:, position] << shift
        if shift + bits > 64:
            words[:, word_index + 1] |= rows[:, position] >> 64 - shift
    return words.view(np.uint8)[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of ``pack_bits``."""
    rows = np.empty((-(-count // 8), 8), "<u4")
    padded = bytes(packed).ljust((len(rows) + 1) * bits + 8, b"\0")
    for position in range(8):
        byte_offset, shift = divmod(position * bits, 8)
        words = np.ndarray(len(rows), "<u8", padded, byte_offset, (bits,))
        rows[:, position] = words >> shift & (1 << bits) - 1
    return rows.ravel()[:count]


class TokenWriter:
    """Streaming token file writer that buffers only a partial block and the index tables."""

    def __init__(
        self, sink: pa.NativeFile, bits: int, block_tokens: int = BLOCK_TOKENS
    ):
        self.n_tokens = 0
        self._sink = sink
        self._bits = bits
        self._block_tokens = block_tokens
        self._unwritten = np.empty(0, np.uint32)
        self._block_bytes: list[int] = []
        self._lengths = [np.empty(0, np.int64)]
        self._doc_ids = [pa.array([], pa.int64())]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and boundary ``offsets``."""
        self.n_tokens += len(token_ids)
        self._doc_ids.append(doc_ids)
        self._lengths.append(np.diff(offsets))
        self._unwritten = np.concatenate([self._unwritten, token_ids])
        while len(self._unwritten) >= self._block_tokens:
            self._write_block()

    def finish(self) -> pa.Array:
        """Flush the last block, write the index tables and footer, and return the document ids."""
        if len(self._unwritten):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        for table in (
            lengths_to_offsets(self._block_bytes),
            lengths_to_offsets(lengths),
            doc_ids.fill_null(0),
        ):
            self._sink.write(np.asarray(table, "<i8").tobytes())
        self._sink.write(np.asarray(doc_ids.is_null(), np.uint8).tobytes())
        counts = len(self._block_bytes), len(doc_ids)
        self._sink.write(_FOOTER.pack(MAGIC, self._bits, self._block_tokens, *counts))
        return doc_ids

    def _write_block(self) -> None:
        block, self._unwritten = np.split(self._unwritten, [self._block_tokens])
        self._block_bytes.append(self._sink.write(pack_bits(block, self._bits)))


class TokenReader:
    """Random-access token file reader. ``starts[n]`` is the token offset of ``doc_ids[n]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        if footer_offset < 0 or source.read_at(len(MAGIC), footer_offset) != MAGIC:
            raise ValueError("not a complete token file")
        footer = _FOOTER.unpack(source.read_at(_FOOTER.size, footer_offset))
        _, self.bits, self._block_tokens, n_blocks, n_docs = footer
        n_entries = n_blocks + 1 + n_docs + 1 + n_docs
        index_bytes = source.read_at(
            8 * n_entries + n_docs, footer_offset - 8 * n_entries - n_docs
        )
        self._block_offsets, self.starts, doc_ids = np.split(
            np.frombuffer(index_bytes, "<i8", n_entries),
            [n_blocks + 1, n_blocks + n_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index_bytes, bool)[8 * n_entries :]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"tokens {start} to {stop} aren't all in the file")
        block_tokens = self._block_tokens
        offsets = self._block_offsets[
            start // block_tokens : -(-stop // block_tokens) + 1
        ].tolist()
        packed = memoryview(self._source.read_at(offsets[-1] - offsets[0], offsets[0]))
        blocks = [
            unpack_bits(
                packed[begin - offsets[0] : end - offsets[0]], self.bits, block_tokens
            )
            for begin, end in zip(offsets, offsets[1:])
        ]
        return np.concatenate(blocks or [np.empty(0, "<u4")])[start % block_tokens :][
            : stop - start
        ]
