"""Compact binary encoding of integer arrays, for shuffles where one row per integer would exceed the corpus size."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with Zstandard, one byte plane at a time, omitting all-zero high-order planes."""
    values = values.astype("<i8")
    byte_width = max((int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8, 1)
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(values)
    )
    planes = values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode an integer array encoded by :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress integers. Works best on sorted input, where the deltas are small."""
    return pack(np.diff(values, prepend=0))


def unpack_deltas(packed: bytes) -> np.ndarray:
    """Decode an integer array encoded by :func:`pack_deltas`."""
    return np.cumsum(unpack(packed))
