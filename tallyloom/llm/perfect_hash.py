"""Minimal perfect hash function that maps n known keys to distinct slots 0 to n - 1.

Uses the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are
hashed into small buckets, and each bucket, largest first, is assigned the first seed that maps its
keys to free slots. Single-key buckets store one of the remaining slots directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import xxhash

_SEEDS_PER_BATCH = 32
_GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_seeds(keys: Sequence[bytes]) -> np.ndarray:
    """Build the displacement table: for each bucket, a seed or the bitwise complement of a slot."""
    hashes, num_keys = _hash_keys(keys), len(keys)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = (hashes % num_keys).astype(np.int64)
    sizes = np.bincount(buckets, minlength=num_keys)
    bucketed_hashes = hashes[np.argsort(buckets)]
    ends = sizes.cumsum()
    seeds = np.zeros(num_keys, np.int32)
    occupied = np.zeros(num_keys, bool)
    for bucket in np.argsort(-sizes)[: np.count_nonzero(sizes > 1)]:
        seeds[bucket] = _claim_free_slots(
            bucketed_hashes[ends[bucket] - sizes[bucket] : ends[bucket]], occupied
        )
    seeds[sizes == 1] = ~np.flatnonzero(~occupied)
    return seeds


def find_slots(keys: Sequence[bytes], seeds: np.ndarray) -> np.ndarray:
    """Return each key's slot. Unknown keys also get a slot, so callers must check the stored key."""
    hashes = _hash_keys(keys)
    key_seeds = seeds[hashes % len(seeds)]
    return np.where(
        key_seeds < 0,
        ~key_seeds,
        _compute_displaced_slots(hashes, key_seeds, len(seeds)),
    )


def _claim_free_slots(hashes: np.ndarray, occupied: np.ndarray) -> int:
    """Return the first seed that maps the hashes to distinct free slots, and mark them occupied."""
    for batch_start in count(0, _SEEDS_PER_BATCH):
        seeds = np.arange(batch_start, batch_start + _SEEDS_PER_BATCH)
        slots = _compute_displaced_slots(hashes, seeds[:, None], len(occupied))
        for candidate in np.flatnonzero(~occupied[slots].any(axis=1)):
            if len(set(slots[candidate])) == len(hashes):
                occupied[slots[candidate]] = True
                return seeds[candidate]


def _compute_displaced_slots(
    hashes: np.ndarray, seeds: np.ndarray, num_slots: int
) -> np.ndarray:
    mixed = (hashes ^ seeds.astype(np.uint64) * _GOLDEN_MULTIPLIER) * _GOLDEN_MULTIPLIER
    return ((mixed >> 32) % num_slots).astype(np.int64)


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
