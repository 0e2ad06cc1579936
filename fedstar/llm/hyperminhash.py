"""HyperMinHash sketches, based on Yu and Weber (2020), "HyperMinHash: MinHash in LogLog space".

A set's members are hashed into buckets, and each bucket stores its minimum hash as a 16-bit floating-point
number: six bits count its leading zeros and ten hold the mantissa. A set too small to fill every bucket is
rehashed in further rounds, with later rounds giving larger values (Dahlgaard, Knudsen and Thorup, 2017). As a result,
each register of two sets matches with probability equal to their Jaccard similarity, regardless of their sizes.
"""

import math

import numpy as np

from fedstar.llm.texts import splitmix64, offsets_to_parent_indices

MANTISSA_BITS = 10

_EMPTY_REGISTER = np.iinfo(np.uint64).max
_THROW_SHIFT = np.uint64(40)


def sketch(members: np.ndarray, offsets: np.ndarray, num_buckets: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. `offsets` marks the set boundaries in `members`."""
    min_hashes = np.full((len(offsets) - 1, num_buckets), _EMPTY_REGISTER, np.uint64)
    set_ids = offsets_to_parent_indices(offsets)
    rounds = np.arange(1, dtype=np.uint64)
    while len(members):
        hashes = splitmix64(members[:, None] ^ splitmix64(rounds))
        buckets = (
            (hashes & np.uint64(0xFFFFFF)) * np.uint64(num_buckets) >> np.uint64(24)
        ).view(np.int64)
        values = rounds << _THROW_SHIFT | hashes >> np.uint64(24)
        np.minimum.at(
            min_hashes.reshape(-1),
            (buckets + set_ids[:, None] * num_buckets).ravel(),
            values.ravel(),
        )
        needs_rehash = (min_hashes == _EMPTY_REGISTER).any(axis=1)[set_ids]
        members = members[needs_rehash]
        set_ids = set_ids[needs_rehash]
        rounds = np.arange(rounds[-1] + 1, 2 * rounds[-1] + 2, dtype=np.uint64)
    fraction, exponent = np.frexp(min_hashes.astype(np.float64))
    leading_zeros = np.clip(64 - exponent, 0, 63)
    mantissa = ((2 * fraction - 1).clip(0) * 2**MANTISSA_BITS).astype(np.int32)
    return (leading_zeros << MANTISSA_BITS | mantissa).astype("<u2")


def estimate_jaccard(
    match_rate: np.ndarray, size: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from the fraction of matching registers, corrected for random collisions.

    The minima of disjoint sets are exponentially distributed with rates proportional to the set sizes. They collide
    when they round to the same register, whose relative width averages 2^-r / (2 ln 2) for r mantissa bits.
    """
    size_fraction = size / (size + other_size)
    collision_prob = (
        size_fraction * (1 - size_fraction) / (2 * math.log(2) * 2**MANTISSA_BITS)
    )
    return (match_rate - collision_prob) / (1 - collision_prob)
