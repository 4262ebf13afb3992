"""Suffix array construction for a block of bytes, by two-stage sorting (Itoh and Tanaka, 1999).

S-type suffixes, which are smaller than their successor, are sorted directly. The remaining L-type
suffixes are placed by induced sorting: each is larger than its successor, so one left-to-right scan
of the buckets visits the successor first and can put the suffix in its own bucket's next free slot.
"""

import numpy as np

from offercast.llm.arrays import sliding_uint64, ranges, find_run_starts


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions of `data`, sorted by their first `depth` bytes (zero-padded)."""
    run_starts = find_run_starts(data)
    is_ascending = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)[
        : len(run_starts)
    ]
    is_s_type = np.repeat(is_ascending, np.diff(run_starts, append=len(data)))
    # Append a sentinel for index -1, since the first suffix has no predecessor.
    is_l_type = np.append(~is_s_type, False)

    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    next_free = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(data), np.int64)
    s_suffixes = _sort_suffixes_directly(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array[ranges(bucket_ends - s_counts, s_counts)] = s_suffixes

    def induce_from(successors: np.ndarray) -> None:
        positions = successors[is_l_type[successors - 1]] - 1
        first_bytes = data[positions]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[ranges(next_free, counts)] = positions[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        while scan_start < (scan_end := next_free[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[scan_start : bucket_ends[byte]])
    return suffix_array


def _sort_suffixes_directly(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, breaking ties by string comparison."""
    keys = sliding_uint64(data)[positions].byteswap()
    sort_order = np.argsort(keys)
    positions = positions[sort_order]
    keys = keys[sort_order]
    matches_previous = np.zeros(len(keys) + 1, bool)
    matches_previous[1:-1] = keys[1:] == keys[:-1]
    tied = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    prefixes = np.ndarray(len(data), f"S{depth}", padded, strides=(1,))
    positions[tied] = positions[tied][
        np.argsort(prefixes[positions[tied]], kind="stable")
    ]
    return positions


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at `depth` bytes.

    Every suffix in `suffix_array` must have at least `depth` bytes.
    """
    words = sliding_uint64(data)
    left = suffix_array[:-1]
    right = suffix_array[1:]
    lengths = np.empty(len(left), np.int64)
    pairs = np.arange(len(left))
    for offset in range(0, depth, 8):
        difference = words[offset:][left] ^ words[offset:][right]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        lengths[pairs] = equal_bytes.astype(np.int64) + offset
        still_equal = np.flatnonzero(difference == 0)
        left = left[still_equal]
        right = right[still_equal]
        pairs = pairs[still_equal]
    return np.minimum(lengths, depth)
