"""Scratch buffers for kernels that process many small batches."""

import math

import numpy as np

CACHE_LINE_BYTES = 64


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros. NumPy doesn't guarantee this, and SIMD loads spanning two lines are slow."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)
