"""Arrays packed into binary columns, for rows that each carry thousands of numbers through a shuffle."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray, kind: type) -> bytes:
    """Compressed bytes of an array, with the bytes of equal weight side by side."""
    flat = np.ascontiguousarray(values, kind)
    return zstandard.compress(flat.view(np.uint8).reshape(len(flat), -1).T.tobytes(), 3) if len(flat) else b""


def unpack(packed: bytes, kind: type) -> np.ndarray:
    if not packed:
        return np.zeros(0, kind)
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
