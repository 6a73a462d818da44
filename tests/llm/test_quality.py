"""Test the quality ledger against per-document reference metrics, and the policies and ablations built on it."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import in_order, physical_plan, rows_of
from vouchguard.llm.quality import (
    METRICS,
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    Rule,
    ablate_rules,
    apply_policy,
    compare_policies,
    drop_low_quality,
    quality_ledger,
    write_ledger,
)

CLEAN = words(random_text(0, 60))

# For each rule, a synthetic text that fails only that rule.
FAILING = {
    "too_few_words": " ".join(CLEAN[:49]),
    "repeated_phrases": " ".join(CLEAN + CLEAN[:21]),
    "many_symbols": "# ".join(CLEAN),
    "few_letters": " ".join(f"{word} {index}" for index, word in enumerate(CLEAN)),
    "shouting": " ".join(CLEAN).upper(),
    "odd_word_length": " ".join(word * 4 for word in CLEAN),
    "repeated_lines": " ".join(CLEAN) + "\nagain" * 3,
    "bullet_list": "• " + " ".join(CLEAN),
    "teasers": " ".join(CLEAN) + "...",
}


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "a b c x a b c",
        "x\nx\n \n \nx \nx\r\n\n\nx",
        *FAILING.values(),
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    ledger_df = quality_ledger(documents(spark, rows, 1))
    assert rows_of(ledger_df.select("doc_id", *METRICS[:5])) == in_order(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(spark):
    passing_texts = [" ".join(CLEAN[:50]), " ".join(CLEAN + CLEAN[:20])]
    rows = (
        [(rule.bit, FAILING[rule.name]) for rule in RULES]
        + [(0, None)]
        + [(99, text) for text in passing_texts]
    )
    expected = [(bit, 0 if bit == 99 else 1 << bit) for bit, _ in rows]
    assert rows_of(
        quality_ledger(documents(spark, rows)).select("doc_id", "failure_bits")
    ) == sorted(expected)


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    texts = [
        " ".join(CLEAN),
        FAILING["shouting"],
        FAILING["teasers"],
        "TOO SHORT",
        "too short",
    ]
    ledger_df = write_ledger(documents(spark, enumerate(texts)), str(tmp_path))
    assert "text" not in ledger_df.columns
    filtered_dfs = (
        apply_policy(ledger_df, policy).filter("kept").select("doc_id")
        for policy in (MINIMAL, STANDARD, STRICT)
    )
    assert list(map(rows_of, filtered_dfs)) == [
        [(0,), (1,), (2,)],
        [(0,), (2,)],
        [(0,)],
    ]
    assert rows_of(ablate_rules(ledger_df).filter("failing > 0")) == [
        ("shouting", True, 2, 1, 60, 0),
        ("teasers", False, 1, 1, 60, 0),
        ("too_few_words", True, 2, 1, 2, 0),
    ]
    short_text_ablation_df = ablate_rules(ledger_df.filter("doc_id > 2"))
    assert rows_of(short_text_ablation_df.filter("rule = 'shouting'")) == [
        ("shouting", True, 1, 0, 0, 1)
    ]
    policy_diff = rows_of(compare_policies(ledger_df, MINIMAL, STRICT))
    assert policy_diff == [
        (False, False, 2, 4),
        (True, False, 2, 120),
        (True, True, 1, 60),
    ]


def test_filter_computes_metrics_once_and_leaves_passing_rows_unchanged(spark):
    clean_text = " ".join(CLEAN)
    docs = documents(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, None),
            (3, FAILING["many_symbols"]),
        ],
    )
    docs = with_conflicting_columns(docs, "n_words", "failure_bits", "kept")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert rows_of(filtered_df.select("doc_id", "n_words")) == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert quality_ledger(docs).filter("n_words = 60").count() == 4


def test_empty_input_produces_empty_ledger(spark):
    assert ablate_rules(quality_ledger(documents(spark, []))).isEmpty()


def test_rejects_rules_with_duplicate_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality_ledger(documents(spark, []), [*RULES, Rule(0, "again", "n_words = 0")])
