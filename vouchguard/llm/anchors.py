"""Route corpus windows for sorting, so identical windows are co-located and unique text is not shuffled.

A window is any ``length`` consecutive bytes of a text, and its anchor is the minimum hash of its shorter
substrings (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows share an anchor, and adjacent
ones usually do. Each document block sends its anchors to registries, which respond only for duplicates.
The response gives the anchor's ``home``: the text segment where it first occurs. The anchors of a duplicated
passage share a home segment, so the passage is shuffled as one range rather than window by window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchguard.llm.arrays import (
    TextBuffer,
    as_binary,
    to_text_buffer,
    group_start_mask,
    offsets_from_sizes,
    range_indices,
    ranges,
    splitmix64_finalize,
)
from vouchguard.llm.suffix_arrays import WORD_BYTES, words_at

# Records are batched into one row per sender/receiver pair.
MESSAGE_SCHEMA = "receiver long, sender long, records binary"

_REQUEST_DTYPE = np.dtype([("tag", "<u4"), ("stretch", "<u2"), ("copies", "u1")])
_RESPONSE_DTYPE = np.dtype([("tag", "<u4"), ("home", "<u4"), ("salt_bits", "u1")])

_SEGMENTS_PER_BLOCK = 4096
_HASH_BATCH_SIZE = 1 << 16


class Runs(NamedTuple):
    """Ranges of consecutive window starts, each with a key."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within its text."""
    tail_sizes = np.minimum(np.diff(offsets), length - 1)
    is_start = np.ones(offsets[-1], bool)
    is_start[ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return is_start


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of every window in a byte array."""
    width = max(WORD_BYTES, length // 2 - 1)
    words = words_at(data, "<") * 0x9E3779B97F4A7C15
    words ^= words >> 32
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in [*range(0, width - WORD_BYTES, WORD_BYTES), width - WORD_BYTES]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= 0xBF58476D1CE4E5B9
    span = 1
    while step := min(span, length - width + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _build_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    group_starts = np.flatnonzero(group_start_mask(receivers[order]))
    payloads = as_binary(records[order], np.append(group_starts, len(order))).cast(
        pa.binary()
    )
    receiver_ids = receivers[order[group_starts]].astype(np.int64)
    return pa.table(
        {
            "receiver": receiver_ids,
            "sender": np.full(len(group_starts), sender),
            "records": payloads,
        }
    )


def _open(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_text_buffer(messages["records"])
    return messages["sender"].to_numpy().astype(np.uint64)[
        range_indices(offsets // dtype.itemsize)
    ], data.view(dtype)


@dataclass(frozen=True)
class AnchorRouter:
    """Three-step anchor exchange between blocks and registries. The number of registries equals ``blocks``.

    Anchors with more than ``max_copies`` occurrences are salted to avoid skew.
    """

    length: int
    blocks: int
    max_copies: int

    def _runs(self, texts: TextBuffer) -> Runs:
        """Find runs of windows that share an anchor. Each key packs the registry ID above a 32-bit tag."""
        anchors = np.zeros(len(texts.data), np.uint64)
        for start in range(0, len(anchors) - self.length + 1, _HASH_BATCH_SIZE):
            batch = _compute_anchors(
                texts.data[start : start + _HASH_BATCH_SIZE + self.length - 1],
                self.length,
            )
            anchors[start : start + len(batch)] = batch
        is_start = window_start_mask(texts.offsets, self.length)
        bounds = np.append(
            np.flatnonzero(group_start_mask(anchors, is_start)), len(anchors)
        )
        starts = bounds[:-1][is_start[bounds[:-1]]]
        ends = bounds[1:][is_start[bounds[:-1]]]
        return Runs(
            starts, ends, splitmix64_finalize(anchors[starts]) % (self.blocks << 32)
        )

    def announce(self, block_id: int, texts: TextBuffer) -> pa.Table:
        """Build registry requests for a block's distinct anchors. A long run counts as multiple occurrences."""
        runs = self._runs(texts)
        keys, first_indices, inverse = np.unique(
            runs.keys, return_index=True, return_inverse=True
        )
        records = np.empty(len(keys), _REQUEST_DTYPE)
        records["tag"] = keys
        records["stretch"] = (
            runs.starts[first_indices] * _SEGMENTS_PER_BLOCK // max(len(texts.data), 1)
        )
        records["copies"] = np.bincount(
            inverse, 1 + (runs.ends - runs.starts) // self.length
        ).clip(max=255)
        return _build_messages(block_id, keys >> 32, records)

    def answer(self, registry_id: int, requests: pa.Table) -> pa.Table:
        """Build responses that give each block the home segment of its duplicated anchors."""
        block_ids, records = _open(requests, _REQUEST_DTYPE)
        order = np.argsort(records["tag"].astype(np.uint64) << 32 | block_ids)
        block_ids = block_ids[order]
        records = records[order]
        bounds = np.append(
            np.flatnonzero(group_start_mask(records["tag"])), len(records)
        )
        anchor_ids = range_indices(bounds)
        counts = np.diff(offsets_from_sizes(records["copies"])[bounds])[anchor_ids]
        duplicate_indices = np.flatnonzero(counts > 1)
        starts = bounds[anchor_ids[duplicate_indices]]
        responses = np.empty(len(duplicate_indices), _RESPONSE_DTYPE)
        responses["tag"] = records["tag"][duplicate_indices]
        responses["home"] = splitmix64_finalize(
            block_ids[starts] * _SEGMENTS_PER_BLOCK + records["stretch"][starts]
        )
        responses["salt_bits"] = np.ceil(
            np.log2(counts[duplicate_indices] / self.max_copies)
        ).clip(min=0)
        return _build_messages(registry_id, block_ids[duplicate_indices], responses)

    def destinations(
        self, block_id: int, texts: TextBuffer, messages: pa.Table
    ) -> Runs:
        """Return the maximal runs of a block's windows that share a destination key. Salted keys are odd."""
        registry_ids, responses = _open(messages, _RESPONSE_DTYPE)
        runs = self._runs(texts)
        indices = pc.index_in(
            runs.keys, pa.array(registry_ids << 32 | responses["tag"])
        )
        is_match = np.asarray(indices.is_valid())
        starts = runs.starts[is_match]
        ends = runs.ends[is_match]
        responses = responses[indices.drop_null().to_numpy()]
        salts = block_id % (1 << responses["salt_bits"].astype(np.uint64))
        keys = splitmix64_finalize(salts << 32 | responses["home"]) << 1 | (
            responses["salt_bits"] > 0
        )
        is_run_start = group_start_mask(keys)
        is_run_start[1:] |= starts[1:] != ends[:-1]
        return Runs(
            starts[is_run_start], ends[np.roll(is_run_start, -1)], keys[is_run_start]
        )
