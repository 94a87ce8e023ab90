"""Helpers for ragged arrays stored as flat NumPy arrays. Sequence i is the slice bounds[i]:bounds[i + 1]."""

import numpy as np

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes. Runtime is independent of the window size."""
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return hashes[:0]
    prefix_sums = np.cumulative_sum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), include_initial=True
    )
    return mix64(
        (prefix_sums[window_size:] - prefix_sums[:num_windows])
        * np.cumprod(np.full(num_windows, _GOLDEN_RATIO_64_INVERSE))
    )


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to boundary offsets."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_bounds_by_weight(weights: np.ndarray, limit: int) -> np.ndarray:
    """Return the bounds of slices whose total weight, excluding the last element, is below `limit`."""
    return find_run_bounds(lengths_to_bounds(weights)[:-1] // limit)


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    bounds = find_run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(labels, new_labels[new_labels])
        if (new_labels == labels).all():
            return labels
        labels = new_labels
