"""Document fingerprints and span comparisons from prefix polynomial hashes (Karp and Rabin, 1987).

All prefix hashes of a text are computed in one pass. The hash of any span is derived from two prefix
hashes, and the longest common extension of two texts at given positions is found by binary search.

Positions are zero-based, and positions and lengths are in code points. Null text is treated as empty.
All functions are row-level column expressions, so they are unaffected by duplicate rows or other columns
and require no shuffle. The 124-bit hashes resist accidental collisions but are not cryptographically secure.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchguard.llm.arrays import (
    as_binary,
    to_text_buffer,
    offsets_from_sizes,
    range_indices,
    ranges,
    slices,
)
from vouchguard.llm.columns import sanitize_text

# The four largest primes below 2**31, each with an arbitrary base. Stored fingerprints depend on them.
_MODULI = np.array([[2_147_483_647], [2_147_483_629], [2_147_483_587], [2_147_483_579]])
_BASES = (911_382_323, 972_663_749, 1_348_981_149, 1_597_334_677)

_DIGITS = 8
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)
_SLICE_BYTES = 1 << 17

# Prefix and suffix lengths sampled by a fingerprint: every length with at most three significant bits.
_CHECKPOINT_LENGTHS = sorted(
    {mantissa << shift for mantissa in range(1, 8) for shift in range(29)}
)


def _powers(bases: list[int], count: int) -> np.ndarray:
    powers = np.ones((len(bases), 1), np.int64)
    factors = np.array(bases)[:, None]
    while powers.shape[1] < count:
        powers = np.hstack(
            [powers, powers[:, : count - powers.shape[1]] * factors % _MODULI]
        )
        factors = factors * factors % _MODULI
    return powers


class _PowerTable:
    """Modular powers of the bases, split into two small lookup tables whose products cover any text position."""

    _LOW_BITS = 17

    def __init__(self, sign: int) -> None:
        pairs = list(zip(_BASES, _MODULI.ravel().tolist(), strict=True))
        self._low = _powers(
            [pow(base, sign, modulus) for base, modulus in pairs], 1 << self._LOW_BITS
        )
        self._high = _powers(
            [pow(base, sign << self._LOW_BITS, modulus) for base, modulus in pairs],
            1 << 15,
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._high[:, positions >> self._LOW_BITS]
            * self._low[:, positions % (1 << self._LOW_BITS)]
            % _MODULI
        )

    def first(self, row: int, count: int) -> np.ndarray:
        if count <= 1 << self._LOW_BITS:
            return self._low[row, :count]
        return (
            np.outer(
                self._high[row, : (count >> self._LOW_BITS) + 1], self._low[row]
            ).ravel()[:count]
            % _MODULI[row]
        )


class PrefixHashes:
    """Prefix hash arrays for a batch of concatenated texts, one array per modulus."""

    def __init__(
        self, texts: pa.Array, powers: _PowerTable, inverse_powers: _PowerTable
    ) -> None:
        symbols = np.frombuffer(
            to_text_buffer(texts).data.tobytes().decode().encode("utf-32-le"), "<u4"
        ) + np.int64(1)
        self.offsets = offsets_from_sizes(pc.utf8_length(texts).to_numpy())
        self._inverse_powers = inverse_powers
        self._sums = np.zeros((len(_MODULI), len(symbols) + 1), np.int64)
        for row, modulus in enumerate(_MODULI.ravel()):
            terms = symbols * powers.first(row, len(symbols))
            np.cumsum(terms - terms // modulus * modulus, out=self._sums[row, 1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return span hashes, one row per modulus. A hash depends on the span's content, not its position."""
        return (
            (self._sums[:, ends] - self._sums[:, starts])
            % _MODULI
            * self._inverse_powers.at(starts)
            % _MODULI
        )

    def locate(self, positions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's absolute offset, clamped to its text, and the end offset of that text."""
        text_indices = range_indices(_list_offsets(positions))
        starts = self.offsets[text_indices]
        ends = self.offsets[text_indices + 1]
        return (
            starts + positions.flatten().fill_null(0).to_numpy().clip(0, ends - starts),
            ends,
        )


Hasher = Callable[[pa.Array], PrefixHashes]


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return offsets_from_sizes(lists.value_lengths().fill_null(0).to_numpy())


def _map_slices(
    compute: Callable[..., pa.Array], sizing_texts: pa.Array, *columns: pa.Array
) -> pa.Array:
    """Call ``compute`` with a hasher on each batch of rows, batching by the byte size of ``sizing_texts``."""
    power_tables = _PowerTable(1), _PowerTable(-1)
    batches = (
        [column[row_slice] for column in columns]
        for row_slice in slices(sizing_texts, _SLICE_BYTES)
    )
    return pa.concat_arrays(
        [
            compute(lambda texts: PrefixHashes(texts, *power_tables), *batch)
            for batch in batches
        ]
    )


def _encode_hex(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digits = _HEX[hashes[:, None] >> np.arange(4 * _DIGITS - 4, -1, -4) & 15]
    return as_binary(digits.ravel(), offsets * _DIGITS).cast(pa.string())


def _encode_full_hex(hashes: np.ndarray) -> pa.Array:
    return _encode_hex(hashes.T.ravel(), len(hashes) * np.arange(hashes.shape[1] + 1))


def _compute_fingerprints(hasher: Hasher, texts: pa.Array) -> pa.Array:
    hashes = hasher(texts)
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    counts = np.searchsorted(_CHECKPOINT_LENGTHS, ends - starts, "right")
    offsets = offsets_from_sizes(counts)
    lengths = np.take(_CHECKPOINT_LENGTHS, ranges(np.zeros_like(counts), counts))
    prefix_starts = np.repeat(starts, counts)
    suffix_ends = np.repeat(ends, counts)
    return pc.binary_join_element_wise(
        pa.array(ends - starts).cast(pa.string()),
        _encode_full_hex(hashes.spans(starts, ends)),
        _encode_hex(hashes.spans(prefix_starts, prefix_starts + lengths)[0], offsets),
        _encode_hex(hashes.spans(suffix_ends - lengths, suffix_ends)[0], offsets),
        ":",
    )


def fingerprint(text: Column | str = "text") -> Column:
    """Return a colon-separated fingerprint: text length, full hash, short prefix hashes and short suffix hashes.

    Equal texts have equal fingerprints. Fingerprint size is logarithmic in the text length.
    """

    def compute(texts: pa.Array) -> pa.Array:
        return _map_slices(_compute_fingerprints, texts, texts)

    return F.arrow_udf(compute, "string")(sanitize_text(text))


def _last_common_checkpoint(left: Column, right: Column) -> Column:
    """Binary search for the largest checkpoint length at which two sequences of sampled hashes match."""

    def advance(acc: Column, step: Column) -> Column:
        left_hash, right_hash = (
            hashes.substr((acc + step - 1) * _DIGITS + 1, F.lit(_DIGITS))
            for hashes in (left, right)
        )
        return F.when(
            (left_hash == right_hash) & (left_hash != ""), acc + step
        ).otherwise(acc)

    steps = [1 << bit for bit in reversed(range(len(_CHECKPOINT_LENGTHS).bit_length()))]
    return F.expr(f"array(0, {', '.join(map(str, _CHECKPOINT_LENGTHS))})")[
        F.aggregate(F.lit(steps), F.lit(0), advance)
    ]


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity from two fingerprints: the common prefix and suffix as a fraction of the longer text.

    The score is 1 only for equal texts, and underestimates the true fraction by less than 20%. It detects
    copies that were truncated, extended or edited in one place; matching text between two edits is not counted.
    """

    def compute_similarity(pair: Column) -> Column:
        lhs, rhs = pair[0], pair[1]
        lengths = [parts[0].cast("long") for parts in (lhs, rhs)]
        overlap = _last_common_checkpoint(lhs[2], rhs[2]).cast(
            "long"
        ) + _last_common_checkpoint(lhs[3], rhs[3])
        return F.when(lhs == rhs, 1.0).otherwise(
            F.try_divide(F.least(overlap, *lengths), F.greatest(*lengths))
        )

    return F.transform(
        F.array(F.array(F.split(left, ":"), F.split(right, ":"))), compute_similarity
    )[0]


def _compute_span_hashes(
    hasher: Hasher, texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.Array:
    hashes = hasher(texts)
    lower = hashes.locate(starts)[0]
    upper = hashes.locate(ends)[0]
    return pa.ListArray.from_arrays(
        _list_offsets(starts),
        _encode_full_hex(hashes.spans(lower, np.maximum(lower, upper))),
    )


def span_hashes(text: Column | str, spans: Column) -> Column:
    """Hash each span in an array of (``start``, ``end``) structs. Equal hashes indicate equal spans, even across texts.

    Spans are clamped to the text bounds. A null position is treated as 0, and a null array as empty.
    """

    def compute(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return _map_slices(_compute_span_hashes, texts, texts, starts, ends)

    return F.arrow_udf(compute, "array<string>")(
        sanitize_text(text), spans["start"], spans["end"]
    )


def _compute_common_extensions(hasher: Hasher, *columns: pa.Array) -> pa.Array:
    left = hasher(columns[0])
    right = hasher(columns[1])
    (left_starts, left_ends), (right_starts, right_ends) = left.locate(
        columns[2]
    ), right.locate(columns[3])
    low = np.zeros_like(left_starts)
    high = np.minimum(left_ends - left_starts, right_ends - right_starts)
    while (low < high).any():
        mid = (low + high + 1) // 2
        left_hashes = left.spans(left_starts, left_starts + mid)
        right_hashes = right.spans(right_starts, right_starts + mid)
        is_match = (left_hashes == right_hashes).all(axis=0)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return pa.ListArray.from_arrays(_list_offsets(columns[2]), low)


def common_extensions(
    left: Column | str, right: Column | str, positions: Column
) -> Column:
    """Return the longest common extension length for each (``left``, ``right``) struct in an array of positions.

    Null and out-of-range positions are handled as in :func:`span_hashes`.
    """

    def compute(
        lhs: pa.Array, rhs: pa.Array, left_starts: pa.Array, right_starts: pa.Array
    ) -> pa.Array:
        longer_texts = pc.if_else(
            pc.greater(pc.binary_length(lhs), pc.binary_length(rhs)), lhs, rhs
        )
        return _map_slices(
            _compute_common_extensions,
            longer_texts,
            lhs,
            rhs,
            left_starts,
            right_starts,
        )

    return F.arrow_udf(compute, "array<long>")(
        sanitize_text(left), sanitize_text(right), positions["left"], positions["right"]
    )
