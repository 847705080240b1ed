"""Compute the longest-previous-factor array of a bucket of suffixes (Crochemore and Ilie, 2008)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_byte_strings(rows: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to fixed-size binary values for Arrow to sort and hash."""
    data = pa.py_buffer(np.ascontiguousarray(rows).reshape(-1))
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, data])


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any at a smaller position.

    Row i of ``suffixes`` holds the first ``lengths[i]`` bytes of a suffix, padded with zeros. Among
    earlier suffixes, the best match is the nearest on either side in sorted order. Factors below
    ``min_length``, which must be positive, are returned as 0.
    """
    by_position = np.argsort(positions)
    keys = pa.table(
        {
            "bytes": to_byte_strings(suffixes[by_position]),
            "length": lengths[by_position],
        }
    )
    sort_keys = [(name, "ascending") for name in keys.column_names]
    order = by_position[pc.sort_indices(keys, sort_keys).to_numpy()]
    lcp = _adjacent_lcp_lengths(suffixes[order], lengths[order])
    left_lcp = _match_with_previous_smaller(positions[order], lcp, min_length)
    right_lcp = _match_with_previous_smaller(
        positions[order][::-1], lcp[::-1], min_length
    )[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _adjacent_lcp_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each pair of adjacent rows."""
    mismatches = rows[1:] != rows[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP along each path.
    """
    predecessors = np.arange(-1, len(positions) - 1)
    match_lengths = np.zeros(len(positions), np.int64)
    match_lengths[1:] = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[predecessors[active]] >= positions[active]]):
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[predecessors[active]]
        )
        predecessors[active] = predecessors[predecessors[active]]
        active = active[match_lengths[active] > 0]
    return match_lengths
