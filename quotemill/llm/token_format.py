"""A compressed, random-access file format for token ids.

Ids are split into fixed-size chunks. Each chunk is transposed into byte planes or bit planes, and
each plane is compressed separately with zstandard. Frequent tokens have small ids, so the
high-order planes compress well once separated from the high-entropy low-order planes.

    magic | planes of chunk 0, lowest first | planes of chunk 1 | ... | chunk index | footer

The chunk index stores the start offset of every plane and the end offset of the last, as uint64
values. The footer stores the id count, the three `Layout` fields, and the magic bytes again.
All values are little-endian.
"""

import struct
from dataclasses import astuple, dataclass
from os import SEEK_END
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"QMTOKS01"
_FOOTER = struct.Struct(f"<QIBB{len(MAGIC)}s")


@dataclass(frozen=True)
class Layout:
    """Ids per chunk, bits per id, and bits per plane: 8 for byte planes or 1 for bit planes."""

    chunk_ids: int = 1 << 16
    id_bits: int = 32
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.chunk_ids < 1
            or not 1 <= self.id_bits <= 32
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"not a usable layout: {self}")

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for shift, plane in zip(self.shifts, planes):
            plane = plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            ids |= plane.astype(np.uint32) << shift
        return ids


class TokenWriter:
    """Writes token ids to a stream, buffering less than one chunk between appends."""

    def __init__(self, stream: BinaryIO, layout: Layout, level: int = 1):
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.zeros(0, np.uint32)
        self._index = [stream.write(MAGIC)]

    def append(self, ids: np.ndarray) -> None:
        if int(ids.max(initial=0)) >> self._layout.id_bits:
            raise ValueError(
                f"id {ids.max()} does not fit into {self._layout.id_bits} bits"
            )
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        self._stream.write(np.array(self._index, "<u8").tobytes())
        self._stream.write(_FOOTER.pack(self.n_ids, *astuple(self._layout), MAGIC))

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._index.append(self._index[-1] + bytes_written)


class TokenReader:
    """Reads ranges of token ids from a seekable stream, decompressing only the required chunks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        end = stream.seek(0, SEEK_END) - _FOOTER.size
        footer = self._bytes(max(end, 0), _FOOTER.size)
        if end < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a token file, or not a whole one")
        self.n_ids, *layout, _ = _FOOTER.unpack(footer)
        self.layout = Layout(*layout)
        index_bytes = 8 * (
            -(-self.n_ids // self.layout.chunk_ids) * len(self.layout.shifts) + 1
        )
        self._index = np.frombuffer(
            self._bytes(end - index_bytes, index_bytes), "<u8"
        ).tolist()
        self._last_number, self._last_chunk = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.n_ids:
            raise IndexError(
                f"{count} ids from {start} on are not among the {self.n_ids} stored"
            )
        chunk_size = self.layout.chunk_ids
        parts = [np.zeros(0, "<u4")]
        for chunk_idx in range(start // chunk_size, -(-(start + count) // chunk_size)):
            base = chunk_idx * chunk_size
            parts.append(
                self._chunk(chunk_idx)[max(start - base, 0) : start + count - base]
            )
        return np.concatenate(parts)

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if chunk_idx != self._last_number:
            n_planes = len(self.layout.shifts)
            chunk_size = self.layout.chunk_ids
            start, *ends = self._index[
                chunk_idx * n_planes : (chunk_idx + 1) * n_planes + 1
            ]
            compressed = self._bytes(start, ends[-1] - start)
            frames = [
                compressed[a - start : b - start] for a, b in zip([start, *ends], ends)
            ]
            planes = [
                np.frombuffer(self._decompressor.decompress(x), np.uint8)
                for x in frames
            ]
            count = min(chunk_size, self.n_ids - chunk_idx * chunk_size)
            self._last_chunk = self.layout.from_planes(planes, count)
            self._last_number = chunk_idx
        return self._last_chunk

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
