"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except
the last preserve the input columns. See each stage's underlying operator for how it handles nulls,
empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from vouchguard.llm.jobs import SEQUENCE_COSTS, TRAINING_MIX, read_documents
from vouchguard.llm.mixing import mixed_documents
from vouchguard.llm.near_duplicates import drop_near_duplicates
from vouchguard.llm.packing import pack_sequences
from vouchguard.llm.quality import drop_low_quality
from vouchguard.llm.repeats import strip_repeats
from vouchguard.sources.files import FileStore
from vouchguard.sources.tables import write_table
from vouchguard.workspace import resolve_output_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy. Null and empty texts fail its minimum length."""
    return drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document per near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100+ bytes that occur in an earlier document, dropping documents that lose all words."""
    return strip_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the training mix. Null is treated as a separate source."""
    return mixed_documents(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of every row into sequences; duplicate documents are packed once per occurrence."""
    return pack_sequences(docs, SEQUENCE_COSTS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents``, writing each output to ``<output_dir>/corpus/<stage>`` for the next stage.

    With ``resume``, an interrupted run restarts from the first incomplete stage.
    """
    corpus_dir = resolve_output_path(spark, output_dir, "corpus")
    file_store = FileStore(spark, corpus_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{corpus_dir}/{name}"
        resume = resume and file_store.exists(f"{path}/_SUCCESS")
        docs = (
            spark.read.parquet(path)
            if resume
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return docs
