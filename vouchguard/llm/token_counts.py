"""Exact token counts for a SentencePiece BPE vocabulary, without materializing the tokens.

A text starts as one symbol per character, or one per byte for out-of-vocabulary characters. Each
merge removes one symbol, so the token count is the initial symbol count minus the number of merges.
"""

from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vouchguard.llm.arrays import slices, split_between
from vouchguard.llm.columns import sanitize_text
from vouchguard.llm.vocabularies import CHUNKED_BYTES, build_byte_pair_table

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"

# Range of UTF-8 continuation bytes.
_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Input that a normalizer might change: repeated spaces, a tab, a ligature, an uppercase letter and a combining accent.
_NORMALISATION_PROBE = "  \t\ufb01  Ae\u0301 "


def read_merge_ranks(model_path: str) -> dict[str, int]:
    """Load the merge rank of each regular piece in a model file. Lower ranks are merged first.

    The model must be BPE with byte fallback, and its only normalization must be to prepend a space.
    SentencePiece doesn't expose the model type, so it is verified by encoding a sample of the pieces.
    """
    model = SentencePieceProcessor(model_file=model_path)
    piece_ids = range(model.get_piece_size())
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in piece_ids
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    sample = "".join(list(ranks)[::10])
    requirements = {
        "fall back on bytes": any(map(model.is_byte, piece_ids)),
        "leave texts as they are": model.normalize(_NORMALISATION_PROBE).replace(
            _SPACE_MARK, " "
        )
        == f" {_NORMALISATION_PROBE}",
        "have a piece for each character of its pieces": ranks.keys()
        >= set("".join(ranks)),
        "merge pairs by rank": len(sample) + 1 - count_merges(f" {sample}", ranks)
        == len(model.encode(sample)),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(
            f"Can't count tokens for {model_path}, which doesn't {' or '.join(unmet)}"
        )
    return ranks


def count_merges(text: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges for a text, merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols form a doubly linked list indexed by start position. Candidate pairs are kept in a heap with
    lazy deletion: entries invalidated by an earlier merge are skipped when popped.
    """
    size, get_rank = len(text), ranks.get
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(text[left : left + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    num_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        num_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, 0, left
        if left and (rank := get_rank(text[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(text[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, end, next_pos[end]))
    return num_merges


def _count_chunk_tokens(
    ranks: Mapping[str, int], alphabet: frozenset[str], chunk: str
) -> int:
    num_symbols = len(chunk)
    if not alphabet.issuperset(chunk):
        num_symbols = sum(
            1 if character in alphabet else len(character.encode())
            for character in chunk
        )
    return num_symbols - count_merges(chunk, ranks)


def token_count(model_path: str, text: Column | str = "text") -> Column:
    """Return a column with the token count of each full text, excluding BOS and EOS tokens.

    Null and empty texts count as 0, and special token strings are treated as plain text. Texts are split
    at boundaries that no piece can span, and each distinct chunk in a batch is processed only once.
    The model file is read on the driver, so executors need neither the file nor SentencePiece.
    """
    ranks = read_merge_ranks(model_path)
    count_chunk = partial(
        _count_chunk_tokens,
        ranks,
        frozenset(piece for piece in ranks if len(piece) == 1),
    )
    can_split = ~build_byte_pair_table(ranks)
    can_split[:, _CONTINUATION_BYTES] = False

    def count_slice(texts: pa.Array) -> np.ndarray:
        normalized = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        chunks = split_between(normalized, can_split)
        counts = np.fromiter(
            map(count_chunk, chunks.vocabulary.to_numpy(zero_copy_only=False)), np.int32
        )
        return np.where(
            pc.binary_length(texts).to_numpy() > 0, chunks.totals(counts), 0
        )

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    count_slice(texts[row_slice])
                    for row_slice in slices(texts, CHUNKED_BYTES)
                ]
            )
        )

    return F.arrow_udf(count, "long")(sanitize_text(text))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``n_tokens`` column using :func:`token_count`. Preserves duplicate rows and requires no shuffle."""
    return docs.withColumn("n_tokens", token_count(model_path))
