"""64-bit SimHash fingerprints of sliding windows, and an index for searching them within a Hamming radius."""

from collections.abc import Sequence

import numpy as np

_N_BLOCKS = 4
_BLOCK_VALUES = 2**16

# Sized so that a chunk's bit counts fit in the CPU cache.
_WINDOWS_PER_CHUNK = 4096


def compute_window_fingerprints(
    features: np.ndarray, widths: Sequence[int]
) -> list[np.ndarray]:
    """For each width, fingerprint every sliding window of feature hashes by taking a majority vote on each bit.

    Bit counts are computed from prefix sums, so the cost per window is independent of its width.
    """
    counter_dtype = np.min_scalar_type(max(widths))
    fingerprints = [
        np.empty(max(len(features) - width + 1, 0), np.uint64) for width in widths
    ]
    for start in range(0, len(features), _WINDOWS_PER_CHUNK):
        bits = np.unpackbits(
            features[start : start + _WINDOWS_PER_CHUNK + max(widths) - 1].view(
                np.uint8
            )
        )
        # Pack several counters into a 64-bit word to add them at once. Carries between them cancel on subtraction.
        packed = bits.astype(counter_dtype, copy=False).reshape(-1, 64).view(np.uint64)
        prefix_sums = np.cumulative_sum(packed, axis=0, include_initial=True)
        for width, out in zip(widths, fingerprints):
            chunk = out[start : start + _WINDOWS_PER_CHUNK]
            bit_counts = (
                prefix_sums[width : width + len(chunk)] - prefix_sums[: len(chunk)]
            ).view(counter_dtype)
            chunk[:] = np.packbits(bit_counts > width // 2).view(np.uint64)
    return fingerprints


def _get_block(fingerprints: np.ndarray, block_index: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block_index::_N_BLOCKS]


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Two fingerprints within the Hamming radius differ by at most `radius // 4` bits in at least one of their four
    16-bit blocks. Each block has a lookup table that indexes a fingerprint under every value within that distance of
    its own block value, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        ).astype(np.uint16)
        for block_index in range(_N_BLOCKS):
            buckets = (
                _get_block(fingerprints, block_index)[:, None] ^ flip_masks
            ).ravel()
            counts = np.bincount(buckets, minlength=_BLOCK_VALUES)
            postings = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    counts > 0,
                    np.cumulative_sum(counts, dtype=np.int32, include_initial=True),
                    postings,
                )
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for block_index, (is_occupied, offsets, postings) in enumerate(self._tables):
            buckets = _get_block(queries, block_index)
            query_indices = np.flatnonzero(is_occupied.take(buckets))
            buckets = buckets[query_indices]
            cursors = offsets.take(buckets)
            ends = offsets[1:].take(buckets)
            while len(query_indices):
                candidates = postings.take(cursors)
                is_match = (
                    np.bitwise_count(
                        self._fingerprints.take(candidates)
                        ^ queries.take(query_indices)
                    )
                    <= self._radius
                )
                pairs.update(
                    zip(query_indices[is_match].tolist(), candidates[is_match].tolist())
                )
                active = np.flatnonzero(cursors + 1 < ends)
                query_indices = query_indices[active]
                cursors = cursors[active] + 1
                ends = ends[active]
        return pairs
