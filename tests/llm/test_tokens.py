"""Tests that compare token counts and token files with the reference tokenizer libraries."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    documents,
    with_conflicting_columns,
)
from tests.support import in_order, collect_records, rows_of
from vouchguard.llm.token_counts import count_merges, count_tokens
from vouchguard.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from vouchguard.llm.vocabularies import resolve_vocabulary_path


def tokenizer_fuzz_rows():
    """Generate synthetic documents from the characters that tokenizers are most likely to handle differently."""
    rng = random.Random(0)
    fragments = [*"  \n\r\t.,!?'#&*-sa1Zéà日🙂▁\u00a0\u2028\u0085\u3000\x1f"]
    fragments += ["the", "ing", "'ll", "    ", "<|endoftext|>", "<s>"]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(1000, 4000)
    ]


def test_count_merges_prefers_lowest_rank_then_leftmost_pair():
    assert count_merges("abcd", {"ab": 1, "cd": 2, "bc": 0}) == 1
    assert count_merges("abcd", {"ab": 0, "cd": 2, "bc": 1, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


def test_token_counts_match_sentencepiece(spark):
    path = resolve_vocabulary_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())]
    rows = (
        edge_case_rows()
        + tokenizer_fuzz_rows()
        + [(-start, "".join(pieces[start::400])) for start in range(400)]
    )
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), path
    )
    expected = in_order((key, len(model.encode(text or ""))) for key, text in rows)
    assert rows_of(counts_df.select("doc_id", "n_tokens")) == expected
    assert count_tokens(documents(spark, []), path).isEmpty()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_round_trip_reference_ids_in_order(
    spark_at_scale, tmp_path, vocabulary
):
    rows = edge_case_rows() + tokenizer_fuzz_rows()
    path = resolve_vocabulary_path(vocabulary)
    docs_df = with_conflicting_columns(
        documents(spark_at_scale, rows), "ids", "start", "part"
    )
    assert (
        write_token_files(
            docs_df, tmp_path.as_uri(), path, end_id=0, sequence_length=16
        ).count()
        > 1
    )
    actual = sorted(
        collect_records(read_token_files(spark_at_scale, str(tmp_path))),
        key=lambda row: row["start"],
    )

    tokenizer = Tokenizer.from_file(path)
    expected = in_order(
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for key, text in rows
    )
    token_ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in actual]
    assert [row["doc_id"] for row in actual] == [key for key, _ in expected]
    assert (
        in_order(zip((row["doc_id"] for row in actual), token_ids, strict=True))
        == expected
    )
    assert [row["n_tokens"] for row in actual] == list(map(len, token_ids))
    assert [row["start"] for row in actual] == list(
        accumulate(map(len, token_ids), initial=0)
    )[:-1]


def test_heavily_duplicated_row_does_not_skew_token_files(spark_at_scale, tmp_path):
    rows = [(key, f"text {key}") for key in range(500)] + [
        (250, "the same again")
    ] * 2000
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    manifest = write_token_files(
        documents(spark_at_scale, rows), str(tmp_path), path, end_id=0
    )
    assert max(row["n_documents"] for row in collect_records(manifest)) < 0.35 * len(
        rows
    )
    actual = rows_of(
        read_token_files(spark_at_scale, str(tmp_path)).select(
            "start", "doc_id", "n_tokens"
        )
    )
    assert [key for _, key, _ in actual] == sorted(key for key, _ in rows)
    assert [start for start, *_ in actual] == list(
        accumulate((n_tokens for *_, n_tokens in actual), initial=0)
    )[:-1]


def test_sequence_reads_are_zero_copy_and_use_only_manifest_files(
    spark_at_scale, tmp_path
):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    out_dir = str(tmp_path / "with space")
    write_token_files(
        documents(spark_at_scale, [(1, "an earlier edition")]), out_dir, path, 50256, 2
    )
    manifest = write_token_files(
        documents(spark_at_scale, enumerate(EDGE_CASE_TEXTS * 9)),
        out_dir,
        path,
        50256,
        2,
    )
    sequences = TokenSequences(out_dir)
    allocated_before = pa.total_allocated_bytes()
    actual = [sequences[i] for i in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.dtype.name) for ids, mask in actual} == {
        (2, 2, "uint16")
    }
    assert sum(mask.false_count > 0 for _, mask in actual) <= manifest.count()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS * 9]
    )
    expected = [token for encoding in encodings for token in [*encoding.ids, 50256]]
    assert [
        token for ids, mask in actual for token in ids[np.asarray(mask)]
    ] == expected
    with pytest.raises(IndexError):
        sequences[len(sequences)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_text_yields_only_end_tokens(spark, tmp_path, rows):
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=7,
    )
    assert rows_of(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 1, b"\7\0\0\0")
    ] * len(rows)
    assert len(TokenSequences(str(tmp_path))) == len(rows)
