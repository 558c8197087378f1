"""File-backed construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the LCP update of Cox, Garofalo, Rosone and Sciortino
(2016). Each iteration processes one byte of every string, right to left, inserting one longer suffix per string.
Insert positions come from byte counts in the previous iteration's BWT, so suffixes are never compared. Each iteration
reads the previous file and writes the next one sequentially.
"""

import uuid
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem

# Placeholder for a preceding byte that is not inserted yet or does not exist. It never occurs in valid UTF-8.
_SENTINEL_BYTE = 0xFF


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values` over each inclusive range [start, end]."""
    # Sort by descending start, otherwise `reduceat` also reduces the gaps between ranges.
    order = np.argsort(starts)[::-1]
    minima = np.empty(len(starts), values.dtype)
    minima[order] = np.minimum.reduceat(
        values, np.column_stack((starts[order], ends[order])).ravel()
    )[::2]
    return np.minimum(minima, values[ends])


def _insert_column(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, n_strings: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at `rows` by their bytes in `bwt`. Return the updated arrays and the new suffixes' rows."""
    # Suffixes with the same first byte are ordered by their tails, and all sort after the empty suffixes.
    tail_rows = np.argsort(bwt, kind="stable")
    is_extended = np.zeros(len(bwt), bool)
    is_extended[rows] = True
    inserted = np.flatnonzero(is_extended.take(tail_rows))
    new_rows = np.empty_like(rows)
    new_rows[np.lexsort((rows, bwt[rows]))] = n_strings + inserted

    is_old = np.ones(len(bwt) + len(rows), bool)
    is_old[n_strings + inserted] = False
    new_bwt = np.full(len(is_old), _SENTINEL_BYTE, np.uint8)
    new_lcp = np.zeros(len(is_old), lcp.dtype)
    new_bwt[is_old], new_lcp[is_old] = bwt, lcp

    # Each inserted suffix and its successor have a new predecessor. If a suffix starts with the same byte as its
    # predecessor, their LCP is 1 plus the minimum LCP between their tails.
    changed = np.concatenate((inserted, inserted + 1))
    changed = changed[(changed > 0) & (n_strings + changed < len(is_old))]
    new_lcp[n_strings + changed] = 0
    changed = changed[bwt[tail_rows[changed - 1]] == bwt[tail_rows[changed]]]
    tail_lcp = _range_minima(lcp, tail_rows[changed - 1] + 1, tail_rows[changed])
    new_lcp[n_strings + changed] = np.minimum(tail_lcp, depth - 1) + 1
    return new_bwt, new_lcp, new_rows


@dataclass(frozen=True)
class CollectionBwt:
    """BWT and longest common prefix (LCP) array of a string collection.

    For each suffix in sorted order, `bwt` holds the preceding byte and `lcp` the prefix length shared with the previous
    suffix. String i spans `offsets[i]` to `offsets[i + 1]`, and row i is its empty suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(
        cls, data: bytes, offsets: np.ndarray, depth: int, folder: str
    ) -> "CollectionBwt":
        """Build the BWT and LCP array, capping LCP values at `depth`. The strings must not contain the byte 0xFF.

        Intermediate files are written to a temporary directory under the URI `folder` and deleted afterwards.
        """
        text = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        lcp_dtype = np.min_scalar_type(depth)
        fs, path = FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}")

        def write(column: int, bwt: np.ndarray, lcp: np.ndarray) -> None:
            with fs.open_output_stream(f"{path}/{column}") as stream:
                stream.write(lcp)
                stream.write(bwt)

        def read_and_delete(column: int) -> tuple[np.ndarray, np.ndarray]:
            with fs.open_input_stream(f"{path}/{column}") as stream:
                content = stream.read()
            fs.delete_file(f"{path}/{column}")
            n_rows = len(content) // (lcp_dtype.itemsize + 1)
            return np.frombuffer(content, np.uint8)[-n_rows:].copy(), np.frombuffer(
                content, lcp_dtype, n_rows
            )

        fs.create_dir(path)
        try:
            rows = np.arange(len(lengths))
            write(
                lengths.max(),
                np.full(len(rows), _SENTINEL_BYTE, np.uint8),
                np.zeros(len(rows), lcp_dtype),
            )
            for column in reversed(range(lengths.max())):
                bwt, lcp = read_and_delete(column + 1)
                active = np.flatnonzero(lengths > column)
                bwt[rows[active]] = text[offsets[active] + column]
                bwt, lcp, rows[active] = _insert_column(
                    bwt, lcp, rows[active], len(rows), depth
                )
                write(column, bwt, lcp)
            return cls(*read_and_delete(0), offsets)
        finally:
            fs.delete_dir(path)

    def suffix_starts(self) -> np.ndarray:
        """Return each suffix's start offset in the data, by traversing all strings backwards with the LF mapping."""
        lengths = np.diff(self.offsets)
        lf_mapping = np.empty(len(self.bwt), np.int64)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = len(lengths) + np.arange(
            len(self.bwt)
        )
        starts = np.empty_like(lf_mapping)
        rows = np.arange(len(lengths))
        starts[rows] = self.offsets[1:]
        for column in reversed(range(lengths.max())):
            active = np.flatnonzero(lengths > column)
            rows[active] = lf_mapping[rows[active]]
            starts[rows[active]] = self.offsets[active] + column
        return starts
