"""NumPy helpers shared by executor-side code."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()
