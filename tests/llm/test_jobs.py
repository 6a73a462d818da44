"""Test each corpus job on the sample tables against independently computed results."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import words
from tests.llm.test_near_duplicates import STRICT, brute_force_groups
from tests.llm.test_quality import reference_metrics
from tests.llm.test_repeats import brute_force_removals
from tests.support import collect_records, rows_of
from vouchguard.llm import jobs
from vouchguard.llm.vocabularies import resolve_vocabulary_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def table(folder, name, *columns):
    arrow_table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return sorted(tuple(row.values()) for row in arrow_table.to_pylist())


@pytest.fixture(scope="module")
def texts(folder):
    return [
        (doc_id, text or "")
        for doc_id, text in table(folder, "documents", "doc_id", "text")
    ]


def test_document_shards(spark, folder, texts):
    actual = rows_of(jobs.document_shards(spark, folder))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts
    ]
    assert [row[:4] for row in actual] == expected
    assert sorted(slot * 24 + shard for *_, shard, slot, _ in actual) == list(
        range(len(texts))
    )


def test_document_quality_matches_labels(spark, folder, texts):
    actual = rows_of(jobs.evaluate_document_quality(spark, folder))
    assert [row[:6] for row in actual] == [
        (doc_id, *reference_metrics(text)) for doc_id, text in texts
    ]
    labels = dict(table(folder, "labels", "doc_id", "quality"))
    for doc_id, n_words, _, _, _, n_repeat_words, base_failed, is_kept, *_ in actual:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert labels.get(doc_id) is None or is_kept == (
            labels[doc_id] == 1 and not base_failed
        )


def test_page_texts_match_article_content(spark, folder):
    def extract_article(page):
        inner_html = "".join(
            re.findall(r"<article>(.*?)(?:</article>|\Z)", page or "", re.DOTALL)
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", inner_html)
                ),
            )
        )

    pages = table(folder, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article(page), len(text))
        for page_id, url, page in pages
    ]
    assert rows_of(jobs.page_texts(spark, folder)) == expected


def test_near_duplicates(spark, folder, texts):
    assert rows_of(jobs.near_duplicates(spark, folder)) == brute_force_groups(
        texts, STRICT
    )


def test_document_token_counts(spark, folder, texts):
    model = SentencePieceProcessor(
        model_file=resolve_vocabulary_path("piece_bpe_32k.model")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(model.encode(text)),
            n_tokens > 4096,
        )
        for doc_id, text in texts
    ]
    assert rows_of(jobs.document_token_counts(spark, folder)) == expected


def test_repeated_passages(spark, folder, texts):
    assert rows_of(jobs.repeated_passages(spark, folder)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_removals(texts, 50)
    ]


def test_packed_sequences(spark, folder, texts):
    packed_df = jobs.packed_sequences(spark, folder)
    assert rows_of(packed_df.groupBy("doc_id").sum("n_tokens")) == [
        (doc_id, len(words(text))) for doc_id, text in texts
    ]
    assert packed_df.filter("sequence_offset + n_tokens > sequence_length").isEmpty()


def test_token_file_index(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in texts
    ]
    index_entries = zip(
        texts, accumulate(map(len, encoded), initial=0), encoded, strict=False
    )
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), offset, token_ids in index_entries
    ]
    assert rows_of(jobs.token_file_index(spark, folder)) == expected


def test_source_mix(spark, folder, texts):
    actual = collect_records(jobs.source_mix(spark, folder))
    assert sorted((row["doc_id"], row["size"]) for row in actual) == [
        (doc_id, len(words(text))) for doc_id, text in texts
    ]
    sampled_by_source = Counter()
    targets = {row["source"]: row["target"] for row in actual}
    for row in actual:
        assert (
            0 <= row["taken"] <= 2 * row["size"]
            and row["target"] <= 2 * row["source_size"]
        )
        sampled_by_source[row["source"]] += row["taken"]
    assert dict(sampled_by_source) == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in actual)
    )
