"""Task-local word shingling, min-max hash signatures and exact set intersection sizes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from vouchguard.llm.arrays import (
    group_start_mask,
    offsets_from_sizes,
    range_indices,
    ranges,
    splitmix64_finalize,
    split_words,
)

_SHINGLES_PER_PRODUCT = 4096


class ShingleSets(NamedTuple):
    """Flattened shingle sets, where ``hashes[offsets[i]:offsets[i + 1]]`` holds the sorted 64-bit hashes of set ``i``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-shingle values to one value per set, returning 0 for empty sets."""
        is_non_empty = np.diff(self.offsets) > 0
        reduced = np.zeros(len(is_non_empty), values.dtype)
        reduced[is_non_empty] = ufunc.reduceat(values, self.offsets[:-1][is_non_empty])
        return reduced


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> ShingleSets:
    """Hash each text's distinct word n-grams after ASCII lowercasing. A short, non-empty text yields one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - words_per_shingle + 1, np.minimum(word_counts, 1)
    )

    # Zero-pad each text so that the single shingle of a short text needs no special handling.
    padded_starts = words.offsets[:-1] + words_per_shingle * np.arange(len(word_counts))
    padded = np.zeros(
        len(word_hashes) + words_per_shingle * len(word_counts), np.uint64
    )
    padded[ranges(padded_starts, word_counts)] = word_hashes
    starts = ranges(padded_starts, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for word_offset in range(words_per_shingle):
        hashes = splitmix64_finalize(hashes + padded[starts + word_offset])

    offsets = offsets_from_sizes(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_first = group_start_mask(range_indices(offsets), hashes)
    return ShingleSets(hashes[is_first], offsets_from_sizes(is_first)[offsets])


def min_max_signatures(
    sets: ShingleSets, num_permutations: int, seed: int = 0
) -> np.ndarray:
    """Return each set's minimum and maximum hash per permutation, with shape (sets, permutations, 2).

    The probability that two sets share a minimum, or likewise a maximum, equals their Jaccard similarity.
    Each permutation therefore gives two unbiased estimates. Because they cannot come from the same shingle,
    their mean has lower variance than that of two independent minima (Ji, Li, Yan, Tian and Zhang, 2013).
    """
    coefficients = (
        np.random.SeedSequence(seed)
        .generate_state(2 * num_permutations, np.uint64)
        .reshape(-1, 2)
    )
    signatures = np.empty((len(sets.offsets) - 1, num_permutations, 2), np.uint64)
    permuted = np.empty_like(sets.hashes)
    for i, (multiplier, increment) in enumerate(coefficients):
        np.multiply(sets.hashes, multiplier | 1, out=permuted)
        permuted += increment
        signatures[:, i, 0] = sets.fold(np.minimum, permuted)
        signatures[:, i, 1] = sets.fold(np.maximum, permuted)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split signatures into LSH bands of whole permutations and return their hashes, with shape (sets, bands)."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    return splitmix64_finalize(banded).sum(axis=2, dtype=np.uint64).view(np.int64)


def pairwise_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    sizes = np.diff(sets.offsets)
    order = np.argsort(sets.hashes)
    is_first = group_start_mask(sets.hashes[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = range_indices(sets.offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for start_col in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(columns, [start_col, start_col + _SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sizes), columns[block][-1] - start_col + 1), np.float32
        )
        incidence[rows[block], columns[block] - start_col] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes
