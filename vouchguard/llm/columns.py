"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def byte_count(text: Column | str = "text") -> Column:
    """Return the number of UTF-8 bytes in a text, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct with the given ``field_names`` into columns, replacing any with the same names.

    The struct is expanded by a generator so downstream filters and projections can't re-evaluate it.
    """
    return df.drop(*field_names).select("*", F.inline(F.array(struct)))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(*(F.col(identifier(name)) for name in df.columns))


def locator(*extra_cols: str) -> Column:
    """Build a non-null document join key that sorts by ``doc_id``, nulls last.

    Rows share a key only if their ID, text and ``extra_cols`` match. The key is cast to the type it has when
    read back from storage; otherwise a join would add an implicit cast and shuffle the texts a second time.
    """
    join_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text", *extra_cols))
    return join_key.cast("struct<lacks_id: boolean, doc_id: long, content_hash: long>")
