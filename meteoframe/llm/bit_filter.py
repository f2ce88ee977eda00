"""A Bloom filter over 64-bit hashes whose segments are built by separate tasks."""

from __future__ import annotations

import numpy as np

SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def segment_of(hashes: np.ndarray, segment_bits: int) -> np.ndarray:
    """The segment of each hash, of ``2**segment_bits``."""
    return (hashes >> np.uint64(64 - segment_bits)).astype(np.int64)


def _places(hashes: np.ndarray, seed: int, size_bits: int) -> np.ndarray:
    return ((hashes * np.uint64(seed)) >> np.uint64(64 - size_bits)).astype(np.int64)


def segment_bytes(hashes: np.ndarray, size_bits: int) -> bytes:
    """One segment of ``2**size_bits`` bits that holds ``hashes``."""
    bits = np.zeros(1 << size_bits, bool)
    for seed in SEEDS:
        bits[_places(hashes, seed, size_bits)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def contains(bits: np.ndarray, hashes: np.ndarray, segment_bits: int, size_bits: int) -> np.ndarray:
    """Whether each hash may be in the filter: never false for one that is."""
    found = np.zeros(len(hashes), bool)
    left = np.arange(len(hashes))
    for seed in SEEDS:
        at = (segment_of(hashes, segment_bits) << size_bits) + _places(hashes, seed, size_bits)
        hit = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        left, hashes = left[hit], hashes[hit]
    found[left] = True
    return found
