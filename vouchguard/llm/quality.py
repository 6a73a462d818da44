"""Rule-based quality filtering that computes text metrics once and records the results in a ledger.

The ledger stores each document's metrics and one failure bit per rule. A policy is a versioned bitmask
over those bits, so comparing policies or running rule ablations never requires rescanning the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.llm.arrays import (
    Segments,
    group_start_mask,
    range_indices,
    range_sums,
    slices,
    split_lines,
    split_words,
)
from vouchguard.llm.columns import WORD, row_struct, sanitize_text, with_struct_fields
from vouchguard.sources.tables import write_table

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_lettered_words",
    "n_upper_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A failure condition, as a SQL predicate on the metrics. Stored ledgers depend on ``bit``: never reuse one."""

    bit: int
    name: str
    fails_if: str


# Based on the filters of Rae et al. (2021), excluding those that need language-specific word lists.
RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "few_letters", "100 * n_lettered_words < 70 * n_words"),
    Rule(4, "shouting", "100 * n_upper_words > 60 * n_words"),
    Rule(5, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable."""

    version: int
    rules: Sequence[Rule]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass the policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


MINIMAL = Policy(1, RULES[:2])
STANDARD = Policy(2, RULES[:6])
# Also rejects otherwise good text based on its formatting.
STRICT = Policy(3, RULES[:9])


def _count_repeated_words(words: Segments) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    text_ids = range_indices(words.offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts]
    for offset in range(3):
        extended_ids = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        ngram_ids = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return range_sums(is_covered, words.offsets)


def _count_duplicate_lines(lines: Segments, has_word: pa.Array) -> np.ndarray:
    """Count the lines in each text that contain a word and duplicate an earlier line."""
    text_ids = range_indices(lines.offsets)
    codes = lines.codes[np.lexsort((lines.codes, text_ids))]
    return range_sums(
        ~group_start_mask(text_ids, codes) & np.asarray(has_word)[codes], lines.offsets
    )


def _compute_slice_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    has_word = pc.match_substring_regex(lines.vocabulary, WORD)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": lines.totals(
            pc.count_substring_regex(lines.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": _count_duplicate_lines(lines, has_word),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.totals(has_word),
        "n_lettered_words": words.totals(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.totals(pc.utf8_is_upper(words.vocabulary)),
        "n_bullet_lines": lines.totals(
            pc.match_substring_regex(lines.vocabulary, r"^\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": lines.totals(
            pc.match_substring_regex(lines.vocabulary, r"(\.\.\.|…)\s*$")
        ),
    }
    return pa.StructArray.from_arrays([metrics[name] for name in METRICS], METRICS)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_slice_metrics(texts[chunk]) for chunk in slices(texts)]
    )


def quality_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each document's ``text`` with its :data:`METRICS` and ``failure_bits``.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are preserved. A null
    or empty text scores 0 on every metric and fails only ``too_few_words``. No shuffle is required.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    metrics_udf = F.arrow_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    failure_flags = (
        F.expr(f"if({rule.fails_if}, {1 << rule.bit}L, 0L)") for rule in rules
    )
    with_metrics = with_struct_fields(docs, metrics_udf(sanitize_text()), METRICS).drop(
        "text"
    )
    return with_metrics.withColumn(
        "failure_bits", reduce(Column.bitwiseOR, failure_flags, F.expr("0L"))
    )


def write_ledger(
    docs: DataFrame, output_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the documents' ledger to ``<output_dir>/quality_ledger`` and return the stored table."""
    return write_table(quality_ledger(docs, rules), f"{output_dir}/quality_ledger")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag and the applied ``policy_version`` to each ledger row."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def drop_low_quality(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    ledger = quality_ledger(
        docs.select(row_struct(docs).alias("row"), "text"), policy.rules
    )
    return ledger.filter(policy.keeps()).select("row.*")


def _count_by_failure_mask(ledger: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask, which is the only aggregate the reports need."""
    return ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def ablate_rules(
    ledger: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report the impact of individually removing each rule from a policy, or adding it.

    ``failing`` counts the documents that fail the rule. ``documents_at_stake`` and ``words_at_stake``
    count those whose outcome depends on that rule alone. ``always_with`` is the bitmask of other rules
    that fail whenever this one does, making it redundant. An empty ledger returns no rows.
    """
    rule_flags = F.array(
        *(
            F.struct(F.lit(r.name).alias("rule"), F.expr(f"{1 << r.bit}L AS flag"))
            for r in rules
        )
    )
    fails_rule = "failure_bits & flag != 0"
    is_only_failure = f"{fails_rule} AND failure_bits & {policy.mask}L & ~flag = 0"
    return (
        _count_by_failure_mask(ledger)
        .select("*", F.inline(rule_flags))
        .groupBy("rule", F.expr(f"flag & {policy.mask}L != 0 AS is_in_policy"))
        .agg(
            F.expr(f"sum(if({fails_rule}, documents, 0)) AS failing"),
            F.expr(f"sum(if({is_only_failure}, documents, 0)) AS documents_at_stake"),
            F.expr(f"sum(if({is_only_failure}, words, 0)) AS words_at_stake"),
            F.expr(
                f"bit_and(failure_bits & ~flag) FILTER (WHERE {fails_rule}) AS always_with"
            ),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by whether they pass the old policy and the new policy."""
    by_outcome = _count_by_failure_mask(ledger).groupBy(
        old.keeps().alias("was_kept"), new.keeps().alias("is_kept")
    )
    return by_outcome.agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")
    )
