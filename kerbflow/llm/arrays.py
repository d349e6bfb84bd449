"""Helpers for the Arrow batches and numpy arrays that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose ``sizes`` add up to ``limit`` at most; a larger item is alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(ends):
        fitting = int(
            np.searchsorted(ends, ends[first] - sizes[first] + limit, side="right")
        )
        yield slice(first, first := max(fitting, first + 1))


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when items of ``sizes`` are laid end to end."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + size)`` for each item, end to end."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``sizes`` consecutive ``values``; 0 for an empty one."""
    sums, filled = np.zeros(len(sizes)), sizes > 0
    sums[filled] = np.add.reduceat(
        values, start_offsets(sizes)[filled], dtype=np.float64
    )
    return sums


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The elements of ``lists``, which has no nulls, and the size of each list."""
    return lists.flatten(), lists.value_lengths().to_numpy()


def nest(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`unnest`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
