"""Jobs that run each corpus operator on the full ``documents`` or ``pages`` table in an input directory.

The jobs set the production parameters and return one verifiable row per document, page or chunk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.llm.columns import byte_count
from vouchguard.llm.extraction import extract_main_text
from vouchguard.llm.fingerprints import common_extensions, fingerprint, likeness
from vouchguard.llm.mixing import (
    Recipe,
    cycling_weights,
    mix_sources,
    sampled_token_counts,
)
from vouchguard.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from vouchguard.llm.packing import pack_sequences, training_costs
from vouchguard.llm.quality import METRICS, MINIMAL, apply_policy, write_ledger
from vouchguard.llm.repeats import remove_repeats
from vouchguard.llm.sharding import assign_shards
from vouchguard.llm.token_counts import count_tokens
from vouchguard.llm.token_files import read_token_files, write_token_files
from vouchguard.llm.vocabularies import resolve_vocabulary_path
from vouchguard.workspace import generate_unique_path, resolve_output_path, store

TRAINING_MIX = Recipe(cycling_weights((5, 2, 1)), budget=1.5, max_epochs=2)
SEQUENCE_COSTS = training_costs((512, 1024, 2048, 4096, 8192))

# Per-record storage overhead in a shard, in addition to the text.
_RECORD_HEADER_BYTES = 8


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``input_dir``, leaving the text unmodified."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def document_shards(
    spark: SparkSession, input_dir: str, num_shards: int = 24, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    Shards are balanced by row count, as recorded in ``law``. Adding a shard would redistribute all rows,
    so ``grown_shard`` is always null.
    """
    records_df = read_documents(spark, input_dir).select(
        "doc_id",
        (byte_count() + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded_df = assign_shards(store(records_df), num_shards, seed)
    return sharded_df.selectExpr(
        *records_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def evaluate_document_quality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger to ``<output_dir>/quality_ledger`` and apply the standard policy to each document."""
    docs_df = read_documents(spark, input_dir).select("doc_id", "text")
    evaluated_df = apply_policy(
        write_ledger(docs_df, output_dir or generate_unique_path(spark))
    )
    base_failed = (~MINIMAL.keeps()).alias("base_failed")
    return evaluated_df.select(
        "doc_id", *METRICS[:5], base_failed, "kept", "failure_bits", "policy_version"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    pages_df = spark.read.parquet(f"{input_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity on three-word shingles, and flag the one to keep per group."""
    return near_duplicate_groups(
        read_documents(spark, input_dir),
        SimilarityConfig(words_per_shingle=3, percent=85),
    )


def document_token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length ``max_tokens``."""
    counts_df = count_tokens(
        read_documents(spark, input_dir),
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir),
    )
    over_limit = (F.col("n_tokens") > max_tokens).alias("over_limit")
    return counts_df.select(
        "doc_id", byte_count().alias("n_bytes"), "n_tokens", over_limit
    )


def repeated_passages(
    spark: SparkSession, input_dir: str, min_length: int = 50
) -> DataFrame:
    """Count the bytes and spans each document duplicates from earlier documents, and hash the remaining text."""
    return remove_repeats(
        read_documents(spark, input_dir).select("doc_id", "text"), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - nvl(length(kept), 0) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(nvl(kept, X''), 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return the position of each chunk."""
    return pack_sequences(read_documents(spark, input_dir), SEQUENCE_COSTS)


def compare_versions(versions_df: DataFrame) -> DataFrame:
    """Score the similarity of each document's ``text`` to its ``edited`` version and, as a baseline, to ``next_text``.

    Scores are estimated from fingerprints alone; ``first_change`` is the exact offset where the edit starts.
    """
    start_positions = F.expr("array(struct(0 AS left, 0 AS right))")
    hashes = F.struct(
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        fingerprint("next_text").alias("next_fingerprint"),
        common_extensions("text", "edited", start_positions)[0].alias("first_change"),
    )
    n_chars = F.zeroifnull(F.length("text")).cast("long").alias("n_chars")
    hashed_df = versions_df.select(
        "doc_id",
        n_chars,
        F.sha2("edited", 256).alias("edited_sha256"),
        F.inline(F.array(hashes)),
    )
    return hashed_df.select(
        *hashed_df.drop("next_fingerprint", "first_change").columns,
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
        "first_change",
    )


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ``<output_dir>/tokens``, and read back each document's offset, length and checksum."""
    output_path = resolve_output_path(spark, output_dir, "tokens")
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, input_dir), output_path, tokenizer_path, end_id=0
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    return sampled_token_counts(
        mix_sources(read_documents(spark, input_dir), TRAINING_MIX)
    )
