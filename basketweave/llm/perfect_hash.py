"""A minimal perfect hash function over 64-bit fingerprints, built with the hash-and-displace algorithm.

Fingerprints are hashed into buckets with an average size of two. Each bucket has a pilot: a seed for a second hash
that maps its keys to collision-free slots. A negative pilot instead encodes the slot of the bucket's only key.
The n keys map to slots 0 to n-1 using two bytes per key, and each lookup reads a single pilot.
"""

import numpy as np

from basketweave.llm.words import mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each fingerprint's bucket (its index into the pilots) for a hash function over ``n_keys`` keys."""
    return (mix64(fingerprints) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its bucket's pilot. An unknown fingerprint maps to an arbitrary slot."""
    hashed = mix64(fingerprints ^ mix64(pilots.astype(np.int64) + 1)) % np.uint64(
        n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket. The fingerprints must be distinct.

    Large buckets are placed first, while most slots are free. All buckets of the same size try a seed together,
    and those with a collision retry with the next seed.
    """
    n_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < n_keys:
        raise ValueError("the fingerprints of a perfect hash function must be distinct")
    buckets = compute_buckets(fingerprints, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes[buckets] == size)
        while len(pending):
            slots = compute_slots(
                fingerprints[pending], pilots[buckets[pending]], n_keys
            )
            is_first_in_slot = np.zeros(len(slots), bool)
            is_first_in_slot[np.unique(slots, return_index=True)[1]] = True
            failed_buckets = np.unique(
                buckets[pending[occupied[slots] | ~is_first_in_slot]]
            )
            needs_retry = np.isin(buckets[pending], failed_buckets)
            occupied[slots[~needs_retry]] = True
            pilots[failed_buckets] += 1
            pending = pending[needs_retry]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
