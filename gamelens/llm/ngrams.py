"""Character n-grams of a text as numpy arrays."""

from __future__ import annotations

import numpy as np

# Texts are turned into n-grams in stretches of so many characters, to bound memory.
STRETCH = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def distinct(values: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """The distinct members of small non-negative integers, in linear time.

    `scratch` is any int array longer than the greatest value; its content does not matter.
    """
    order = np.arange(len(values), dtype=scratch.dtype)
    scratch[values] = order
    return values[scratch[values] == order]


def hashed(points: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """The n-grams of the given sizes, hashed to `bits` bits (repeats included)."""
    points = points.astype(np.uint64)
    found = []
    for n in sizes:
        if len(points) >= n:
            gram = np.full(len(points) - n + 1, n, np.uint64)
            for i in range(n):
                gram = (gram ^ points[i:len(points) - n + 1 + i]) * _MIX
                gram ^= gram >> np.uint64(29)
            found.append((gram * _MIX >> np.uint64(64 - bits)).astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, np.int64)


def hashed_set(text: str, sizes: tuple[int, ...], bits: int, scratch: np.ndarray) -> np.ndarray:
    """Which hashed n-grams a text holds, each once; a long text is read in stretches."""
    overlap = max(sizes) - 1
    parts = [distinct(hashed(code_points(text[at:at + STRETCH + overlap]), sizes, bits), scratch)
             for at in range(0, max(len(text), 1), STRETCH)]
    return parts[0] if len(parts) == 1 else distinct(np.concatenate(parts), scratch)
