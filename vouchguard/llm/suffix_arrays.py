"""Suffix arrays and longest previous factors (LPF) over a task-local byte buffer."""

import numpy as np

from vouchguard.llm.arrays import group_start_mask

WORD_BYTES = 8


def words_at(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def sort_suffixes(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and suffix ranks, comparing the first ``depth`` bytes. Equal prefixes share a rank.

    Uses prefix doubling (Manber and Myers, 1993), packing as many ranks as fit into each 64-bit sort key.
    """
    keys, prefix_len = words, WORD_BYTES
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(keys), np.uint64)
        ranks[order] = np.cumsum(group_start_mask(keys[order]), dtype=np.uint64)
        if prefix_len >= depth:
            return order, ranks
        rank_bits = int(ranks[order[-1]]).bit_length()
        next_prefix_len = min(depth, prefix_len * (64 // rank_bits))
        keys = ranks.copy()
        for offset in [
            *range(prefix_len, next_prefix_len - prefix_len, prefix_len),
            next_prefix_len - prefix_len,
        ]:
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        prefix_len = next_prefix_len


def previous_smaller(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each of ``indices``, or -1 if there is none.

    All queries ascend a min segment tree together until their left neighbour holds a smaller value,
    then descend into that subtree. The cost of each query is logarithmic in the distance to its result.
    """
    result = np.full(len(indices), -1)
    query_ids = np.arange(len(indices))
    nodes = indices
    thresholds = values[indices]
    levels = [values]
    while len(query_ids) and len(levels[-1]):
        is_hit = (nodes > 0) & (levels[-1][nodes - 1] < thresholds)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        hit_nodes = nodes[hits] - 1
        hit_thresholds = thresholds[hits]
        for level in levels[-2::-1]:
            hit_nodes = 2 * hit_nodes + (level[2 * hit_nodes + 1] < hit_thresholds)
        result[query_ids[hits]] = hit_nodes
        query_ids = query_ids[misses]
        nodes = nodes[misses] >> 1
        thresholds = thresholds[misses]
        levels.append(np.minimum(levels[-1][:-1:2], levels[-1][1::2]))
    return result


def _common_prefix_lengths(
    words: np.ndarray,
    ranks: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at ``depth`` bytes."""
    lengths = np.full(len(left), depth)
    pending = np.flatnonzero(ranks[left] != ranks[right])
    for offset in range(0, depth, WORD_BYTES):
        difference = words[left[pending] + offset] ^ words[right[pending] + offset]
        differing_bytes = (
            difference.astype(">u8").view(np.uint8).reshape(-1, WORD_BYTES) != 0
        )
        lengths[pending] = offset + differing_bytes.argmax(axis=1)
        pending = pending[difference == 0]
    return lengths


def longest_previous_factors(
    data: np.ndarray, ordinals: np.ndarray, is_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return each start position's longest match length against any start with a lower ordinal, capped at ``depth``.

    The longest match is with the nearest such start on either side in suffix order (Crochemore and
    Ilie, 2008). Every start position must have at least ``depth`` bytes remaining in its own text.
    """
    words = words_at(data)
    order, ranks = sort_suffixes(words, depth)
    suffixes = order[is_start[order]]
    lpf = np.zeros(len(data), np.int32)
    for scan_order in (suffixes, suffixes[::-1]):
        indices = np.flatnonzero(lpf[scan_order] < depth)
        previous = previous_smaller(ordinals[scan_order], indices)
        current = scan_order[indices[previous >= 0]]
        previous = scan_order[previous[previous >= 0]]
        lpf[current] = np.maximum(
            lpf[current], _common_prefix_lengths(words, ranks, current, previous, depth)
        )
    return lpf
