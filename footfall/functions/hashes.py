"""Spark-compatible hash functions for NumPy code running on executors."""

from __future__ import annotations

import numpy as np

_P1, _P2, _P3 = np.uint64([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9])
_P4, _P5 = np.uint64([0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5])


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Compute the same hash as ``F.xxhash64`` for 32-bit or 64-bit integer columns."""
    state = np.uint64([42])
    for column in columns:
        state = state + _P5 + np.uint64(column.itemsize)
        if column.itemsize == 4:
            state = (
                _rotate_left(state ^ column.view(np.uint32).astype(np.uint64) * _P1, 23)
                * _P2
                + _P3
            )
        else:
            state = (
                _rotate_left(
                    state ^ _rotate_left(column.view(np.uint64) * _P2, 31) * _P1, 27
                )
                * _P1
                + _P4
            )
        state = (state ^ state >> 33) * _P2
        state = (state ^ state >> 29) * _P3
        state = state ^ state >> 32
    return state.view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
