"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderlens.llm.workers import to_text_buffer

SHINGLE_WORDS = 5

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"

# Hashing is vectorized over eight-byte chunks. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The lower-case words of a batch of texts, as spans of `data`. Text i has words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def by_ascii_rules(cls, texts: pa.Array) -> "Words":
        """Split texts on non-alphanumeric ASCII characters, lower-casing only A to Z."""
        newline = pa.scalar("\n", texts.type)
        empty_string = pa.scalar("", texts.type)
        data, offsets = to_text_buffer(
            pc.binary_join_element_wise(newline, pc.ascii_lower(texts), empty_string)
        )
        data += b" " * 8
        in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        return cls(data, starts, ends - starts, np.searchsorted(starts, offsets))

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into lower-case runs of Unicode letters, marks and digits."""
        return cls.by_ascii_rules(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
        )

    def hashes(self, lengths: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `lengths` bytes if given."""
        lengths = self.lengths if lengths is None else lengths
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for idx in pending:
            hashes[idx] = xxh3_64_intdigest(
                self.data[self.starts[idx] : self.starts[idx] + lengths[idx]]
            )
        return hashes

    def spelling(self, position: int) -> str:
        """Return the word at `position` as a string."""
        return self.data[
            self.starts[position] : self.starts[position] + self.lengths[position]
        ].decode()

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def ranges(self) -> Iterator[tuple[int, int]]:
        """Iterate over the half-open `(start, end)` word range of each text."""
        return pairwise(self.bounds.tolist())


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Hash individual lower-case words, consistently with `Words.hashes`."""
    return Words.by_ascii_rules(pa.array([" ".join(words)])).hashes()


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of `shingle_size` consecutive words, in order."""
    n_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    combined = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        combined = combined * _GOLDEN + word_hashes[offset : offset + n_shingles]
    return mix64(combined)


class HashIndex:
    """An index from distinct hashes to their positions, optimized for bulk lookups that mostly miss."""

    _SIEVE_MASK = np.uint64(2**18 - 1)

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._sieve = np.zeros(int(self._SIEVE_MASK) + 1, bool)
        self._sieve[hashes & self._SIEVE_MASK] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the indexed array, or -1 if it is absent."""
        positions = np.full(len(hashes), -1, np.int32)
        candidates = np.flatnonzero(
            self._sieve[(hashes & self._SIEVE_MASK).view(np.int64)]
        )
        sorted_idx = np.minimum(
            np.searchsorted(self._sorted, hashes[candidates]), len(self._sorted) - 1
        )
        positions[candidates] = np.where(
            self._sorted[sorted_idx] == hashes[candidates], self._order[sorted_idx], -1
        )
        return positions


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is many times faster than `np.unique` when most values are distinct."""
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )
