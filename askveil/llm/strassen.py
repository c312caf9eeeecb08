"""Exact integer matrix multiplication using Strassen's algorithm.

The algorithm uses seven half-size products instead of eight. See Strassen, "Gaussian elimination is
not optimal" (Numerische Mathematik 13, 1969). Its extra additions lose no precision on integers.
Intermediate overflow is also harmless, since arithmetic modulo 2^64 is exact for any result that
fits in int64.
"""

import numpy as np

LEAF_SIZE = 16
INT64_MAX = np.iinfo(np.int64).max


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Return the pairwise inner products of the rows of two int64 matrices.

    The narrower matrix is zero-padded. Results are clipped to ``[-INT64_MAX, INT64_MAX]``.
    Tiles with any dimension of at most ``leaf_size`` are multiplied directly.
    """
    width = max(left.shape[1], right.shape[1])
    left = _zero_pad(left, len(left), width)
    right = _zero_pad(right, len(right), width)
    if width * _max_abs(left) * _max_abs(right) <= INT64_MAX:
        return _multiply(left, right, leaf_size)
    exact_product = _multiply(left.astype(object), right.astype(object), leaf_size)
    return exact_product.clip(-INT64_MAX, INT64_MAX).astype(np.int64)


def _max_abs(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _zero_pad(matrix: np.ndarray, height: int, width: int) -> np.ndarray:
    if matrix.shape == (height, width):
        return matrix
    padded = np.zeros((height, width), matrix.dtype)
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    return padded


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the four quadrants in row-major order, zero-padding any odd dimension."""
    height, width = ((dim + 1) // 2 for dim in matrix.shape)
    top, bottom = np.split(_zero_pad(matrix, 2 * height, 2 * width), 2)
    return top[:, :width], top[:, width:], bottom[:, :width], bottom[:, width:]


def _multiply(left: np.ndarray, right: np.ndarray, leaf_size: int) -> np.ndarray:
    """Compute ``left @ right.T`` recursively."""
    if min(*left.shape, len(right)) <= max(1, leaf_size):
        return left @ right.T
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = _multiply(a11 + a22, b11 + b22, leaf_size)
    m2 = _multiply(a21 + a22, b11, leaf_size)
    m3 = _multiply(a11, b12 - b22, leaf_size)
    m4 = _multiply(a22, b21 - b11, leaf_size)
    m5 = _multiply(a11 + a12, b22, leaf_size)
    m6 = _multiply(a21 - a11, b11 + b12, leaf_size)
    m7 = _multiply(a12 - a22, b21 + b22, leaf_size)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: len(left), : len(right)]
