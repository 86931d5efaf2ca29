"""Serialise token id sequences as checksummed records with TFRecord framing.

    record:  uint64 length | uint32 masked CRC of length | payload | uint32 masked CRC of payload
    payload: int64 doc_id | uint8 has_id flag | uint8 bytes per token id | token ids

All numbers are little-endian. The checksum is CRC-32C.
"""

import struct
from collections.abc import Callable
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import numpy as np

# The bit-reversed Castagnoli polynomial, and the constant added to a rotated CRC to mask it.
POLYNOMIAL, MASK_DELTA = 0x82F63B78, 0xA282EAD8
_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEAD = "<q?B"
_UINT32_MASK = 2**32 - 1
_BLOCK_BYTES = 1024


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


class TokenSequence(NamedTuple):
    """A document's token ids, packed as little-endian integers of `id_bytes` bytes each."""

    doc_id: int | None
    id_bytes: int
    packed: bytes

    def ids(self) -> np.ndarray:
        """Return the token ids as a NumPy array."""
        return np.frombuffer(self.packed, f"<u{self.id_bytes}")


def frame(sequence: TokenSequence) -> bytes:
    """Serialise a token sequence as a framed record."""
    doc_id, id_bytes, packed = sequence
    payload = (
        struct.pack(_PAYLOAD_HEAD, doc_id or 0, doc_id is not None, id_bytes) + packed
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return length + _length_checksum(length) + payload + masked_checksum(payload)


def read_record(stream: BinaryIO) -> TokenSequence:
    """Read the next record from the stream, validating its length before reading the payload."""
    length = int.from_bytes(
        _read_checked(stream, _LENGTH_BYTES, _length_checksum), "little"
    )
    payload = _read_checked(stream, length, masked_checksum)
    doc_id, has_id, id_bytes = struct.unpack_from(_PAYLOAD_HEAD, payload)
    packed = payload[struct.calcsize(_PAYLOAD_HEAD) :]
    return TokenSequence(doc_id if has_id else None, id_bytes, packed)


def masked_checksum(data: bytes) -> bytes:
    """Return the rotated and offset CRC, since a plain CRC is weak on data with embedded CRCs."""
    crc = crc32c(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & _UINT32_MASK).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def crc32c(data: bytes) -> int:
    """Compute the CRC-32C. CRCs are linear, so each block is an XOR of one table entry per byte."""
    crc = _UINT32_MASK
    for start in range(0, len(data), _BLOCK_BYTES):
        head = data[start : start + 4]
        xored_head = (int.from_bytes(head, "little") ^ crc).to_bytes(4, "little")[
            : len(head)
        ]
        block = np.frombuffer(
            xored_head + data[start + 4 : start + _BLOCK_BYTES], np.uint8
        )
        table_entries = _EFFECTS.take(_ROW_STARTS[-len(block) :] + block)
        crc = int(np.bitwise_xor.reduce(table_entries)) ^ crc >> 8 * len(block)
    return crc ^ _UINT32_MASK


@lru_cache(maxsize=2**14)
def _length_checksum(length: bytes) -> bytes:
    return masked_checksum(length)


def _read_checked(
    stream: BinaryIO, n_bytes: int, checksum_fn: Callable[[bytes], bytes]
) -> bytes:
    buffer = stream.read(n_bytes + _CHECKSUM_BYTES)
    if buffer[n_bytes:] != checksum_fn(buffer[:n_bytes]):
        raise CorruptRecordError("a record is cut short or fails its checksum")
    return buffer[:n_bytes]


def _crc_lookup_table() -> np.ndarray:
    """Precompute the contribution of each (position, byte value) pair to a block's final CRC."""
    base_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        base_table = base_table >> 1 ^ (base_table & 1) * np.uint32(POLYNOMIAL)
    rows = [base_table]
    while len(rows) < _BLOCK_BYTES:
        rows.append(base_table[rows[-1] & 0xFF] ^ rows[-1] >> 8)
    return np.concatenate(rows[::-1])


_EFFECTS = _crc_lookup_table()
_ROW_STARTS = np.arange(_BLOCK_BYTES) * 256
