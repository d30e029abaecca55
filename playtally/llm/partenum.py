"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Two sets with Jaccard similarity ``t`` have a Hamming distance of at most ``(1 - t) / t`` times the
smaller set's size. Sizes are bucketed into bands between consecutive powers of two. Each band
partitions the hash range into groups and each group into three parts; every pair of parts yields a
signature. One difference in a group leaves one of its signatures intact, and at least two are
needed to change all three. A band's group count exceeds half the maximum Hamming distance, so
similar sets always share a signature in the smaller set's band.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    parent_indices,
    reduce_segments,
    places,
    run_starts,
)

PARTS = 3
MIN_THRESHOLD = 0.01

# A signature's lowest bits hold its band. The next (band + _MORE_GROUP_BITS) bits hold its group.
_BAND_BITS, _MORE_GROUP_BITS = 6, 6
BAND = f"signature & {2**_BAND_BITS - 1}"
GROUP = (
    f"signature & (shiftleft(1L, int({BAND}) + {_BAND_BITS + _MORE_GROUP_BITS}) - 1)"
)

# Extra groups beyond the minimum, so a chance match or boilerplate alone cannot qualify a pair.
_EXTRA_GROUP_RATIO = Fraction(1, 5)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    positions = places(words.bounds)
    remaining = np.diff(words.bounds)[parent_indices(words.bounds)] - positions
    shingles = hashes
    for shift in range(1, shingle_size):
        shingles = mix64(shingles) + np.roll(hashes, -shift) * (remaining > shift)
    is_valid = (remaining >= shingle_size) | (positions == 0)
    shingles = mix64(shingles[is_valid])
    offsets = sizes_to_offsets(reduce_segments(is_valid, words.bounds))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_starts(shingles) | (places(offsets) == 0)
    return shingles[is_first], sizes_to_offsets(reduce_segments(is_first, offsets))


def set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit digest of each shingle set."""
    return reduce_segments(shingles, offsets).view(np.int64)


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield matrices with rows ``signature, set_id, needed`` and one column per signature.

    A pair of sets scores 1 for a group if they share one of its signatures, and 2 if they share
    all. ``needed`` is the minimum total score in the band between this set and any similar set.
    """
    sizes = np.diff(offsets)
    ids = set_ids(shingles, offsets)
    min_match_size = -(-sizes * threshold.numerator // threshold.denominator)
    size_band = np.frexp(sizes)[1]
    min_band = np.frexp(min_match_size)[1]
    for band_offset in range(math.ceil(math.log2(1 / threshold)) + 1):
        is_active = (sizes > 0) & (size_band - band_offset >= min_band)
        band = size_band[is_active].astype(np.int64) - band_offset
        size = sizes[is_active]
        max_size = 2**band - 1
        n_groups = np.ceil(
            (_max_hamming_distance(max_size, threshold) + 1)
            * float(1 + _EXTRA_GROUP_RATIO)
            / 2
        )
        n_groups = n_groups.astype(np.int64)
        min_score = 2 * n_groups - _max_hamming_distance(
            np.minimum(size, max_size), threshold
        )

        hashes = shingles[np.repeat(is_active, sizes)]
        group_offsets = sizes_to_offsets(n_groups)
        part = (hashes >> 34).view(np.int64) * np.repeat(PARTS * n_groups, size) >> 30
        digests = np.zeros((group_offsets[-1], PARTS), np.uint64)
        np.add.at(
            digests.ravel(), np.repeat(PARTS * group_offsets[:-1], size) + part, hashes
        )
        pair_digests = mix64(digests.sum(axis=1, keepdims=True) - digests)
        set_index = parent_indices(PARTS * group_offsets)
        group = np.repeat(places(group_offsets), PARTS)
        # Encode the omitted part's index so a group's signatures differ even if hashes collide.
        sigs = (pair_digests.view(np.int64) << 2 | np.arange(PARTS)).ravel()
        sigs = (
            sigs << band[set_index] + _MORE_GROUP_BITS | group
        ) << _BAND_BITS | band[set_index]
        yield np.stack([sigs, ids[is_active][set_index], min_score[set_index]])


def _max_hamming_distance(smaller_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )
