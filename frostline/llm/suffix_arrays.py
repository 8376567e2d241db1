"""Build the suffix array and longest-previous-factor (LPF) array of one block of text with NumPy."""

import numpy as np

from frostline.llm.batches import sliding_uint64_view

# A sort key packs a 21-bit id for the group of suffixes tied so far, their next five bytes, and the number of valid bytes.
_STEP_BYTES = 5
_LEADING_BYTE_MASKS = np.array(
    [
        ((1 << 8 * count) - 1) << 8 * (_STEP_BYTES - count)
        for count in range(_STEP_BYTES + 1)
    ],
    np.uint64,
)
_BYTE_UNITS = np.array(
    [1 << 8 * byte_index for byte_index in range(_STEP_BYTES)], np.uint64
)
MAX_SUFFIXES = 2**22


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start:end]``, refining only those that are still tied.

    Returns the suffix indices in sorted order, and the longest common prefix (LCP) length of each with its predecessor.
    """
    if len(starts) > MAX_SUFFIXES:
        raise ValueError(f"A block has room for {MAX_SUFFIXES} suffixes")
    chunks = sliding_uint64_view(data)
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    groups = np.zeros(len(starts), np.uint64)
    depth = 0
    while tied.size:
        suffixes = order[tied]
        positions = starts[suffixes] + depth
        counts = np.minimum(ends[suffixes] - positions, _STEP_BYTES)
        keys = (
            groups << 43
            | (chunks[positions].byteswap() >> 24 & _LEADING_BYTE_MASKS[counts]) << 3
            | counts.view(np.uint64)
        )
        # Skip the sort if the keys are already in order, as they usually are for duplicated text.
        if (keys[1:] < keys[:-1]).any():
            permutation = np.argsort(keys)
            order[tied], keys, counts = (
                suffixes[permutation],
                keys[permutation],
                counts[permutation],
            )

        key_diffs = keys[1:] ^ keys[:-1]
        is_pair_tied = (key_diffs == 0) & (counts[1:] == _STEP_BYTES)
        resolved = np.flatnonzero((key_diffs >> 43 == 0) & ~is_pair_tied)
        common_bytes = _STEP_BYTES - np.searchsorted(
            _BYTE_UNITS, key_diffs[resolved] >> 3, side="right"
        )
        lcp[tied[resolved + 1]] = depth + np.minimum(
            common_bytes, np.minimum(counts[resolved], counts[resolved + 1])
        )

        ties_previous = np.append(False, is_pair_tied)
        ties_next = np.append(is_pair_tied, False)
        still_tied = ties_previous | ties_next
        tied = tied[still_tied]
        groups = np.cumsum(~ties_previous[still_tied], dtype=np.uint64) - 1
        depth = depth + _STEP_BYTES
    return order, lcp


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the length of each suffix's longest match with one listed before it, or 0 if below ``min_length``.

    Among all earlier suffixes, the best match is one of two: the nearest on either side in suffix order
    (Crochemore and Ilie 2008, "Computing Longest Previous Factor in linear time and applications").
    """
    order, lcp = sort_suffixes(data, starts, ends)
    previous_smaller_lcp = _match_nearest_smaller(order, lcp, min_length)
    next_smaller_lcp = _match_nearest_smaller(
        order[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    lpf = np.empty_like(lcp)
    lpf[order] = np.maximum(previous_smaller_lcp, next_smaller_lcp)
    return lpf


def _match_nearest_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each rank's LCP with the nearest smaller position to its left, found by pointer jumping."""
    neighbours = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while active.size:
        active = active[positions[neighbours[active]] > positions[active]]
        skipped = neighbours[active]
        lengths[active], neighbours[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            neighbours[skipped],
        )
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)
