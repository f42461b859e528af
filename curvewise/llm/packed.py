"""Arrays of whole numbers as short byte strings, for rows that are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Numbers from 0 on, byte plane by byte plane, so that small ones and frequent ones take little."""
    width = max(int(values.max()).bit_length() + 7 >> 3, 1) if len(values) else 1
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return np.array([len(values), width], "<u4").tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size, width = np.frombuffer(data, "<u4", 2).tolist()
    planes = pa.decompress(data[8:], size * width, codec="zstd", asbytes=True)
    out = np.zeros((size, 8), np.uint8)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, size).T
    return out.view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers, as the steps between them."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)
