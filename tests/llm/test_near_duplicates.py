"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    replace_random_words,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import in_order, rows_of
from vouchguard.llm import near_duplicates
from vouchguard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from vouchguard.llm.shingles import min_max_signatures, shingle_sets
from vouchguard.workspace import store

STRICT = SimilarityConfig(words_per_shingle=3, percent=85)


def shingles(text, size):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def brute_force_groups(rows, config):
    """Return (ID, shingle count, group's lowest ID, whether the two IDs match) per row. IDs must be unique."""
    shingles_by_id = {
        doc_id: shingles(text, config.words_per_shingle) for doc_id, text in rows
    }
    adjacency = defaultdict(set)
    for left_id, left in shingles_by_id.items():
        for right_id, right in shingles_by_id.items():
            passes_size_filter = (
                len(right) * config.percent <= 100 * len(left) <= 100 * len(right)
            )
            if (
                left
                and passes_size_filter
                and 100 * len(left & right) >= config.percent * len(left | right)
            ):
                adjacency[left_id].add(right_id)
                adjacency[right_id].add(left_id)
    group_ids = {}
    for root_id in sorted(shingles_by_id):
        frontier = {root_id}
        while frontier := frontier - group_ids.keys():
            group_ids |= dict.fromkeys(frontier, root_id)
            frontier = set().union(*(adjacency[doc_id] for doc_id in frontier))
    return [
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles_by_id)
    ]


def near_duplicate_rows():
    """Return duplicates, near-threshold variants, a transitive chain with dissimilar ends, and shared-passage texts."""
    base = random_text(10, 200)
    passage = random_text(11, 90)
    chain_words = words(random_text(12, 400))
    texts = (
        [replace_random_words(base, seed, seed % 8) for seed in range(90)]
        + [random_text(13, 70)] * 70
        + [random_text(13, 70).swapcase()]
    )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{passage} {random_text(seed, 12 + seed % 9)}" for seed in range(100, 130)
    ]
    texts += [None, "", " ", "A b", "a  B", "b a", "É", "é"]
    return [(index * 37 % 251, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize("likeness", [STRICT, SimilarityConfig()])
def test_groups_match_brute_force(spark, likeness):
    rows = near_duplicate_rows()
    assert rows_of(
        near_duplicate_groups(documents(spark, rows), likeness)
    ) == brute_force_groups(rows, likeness)


def test_tiling_does_not_miss_matches(spark_at_scale):
    rows = near_duplicate_rows()
    groups_df = near_duplicate_groups(
        documents(spark_at_scale, rows), replace(STRICT, tile_size=24)
    )
    assert rows_of(groups_df) == brute_force_groups(rows, STRICT)


def page(subject_id, ending_id):
    sections = [
        ("template", 82),
        (f"subject{subject_id}", 5),
        (f"ending{ending_id}", 7 + ending_id % 2),
    ]
    return " ".join(
        f"{name}-{index}" for name, n_words in sections for index in range(n_words)
    )


def shared_template_rows():
    """Return templated pages; the last 40 form same-subject pairs sharing exactly 85 of 100 shingles."""
    return [
        (doc_id, page(doc_id if doc_id < 200 else doc_id - doc_id % 2, doc_id))
        for doc_id in range(240)
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct nodes in each cross-tile comparison."""

    def spy(tiled_df, *args):
        node_counts.append(tiled_df.select("node").distinct().count())
        return original(tiled_df, *args)

    original = near_duplicates._links_between_tiles
    node_counts = []
    monkeypatch.setattr(near_duplicates, "_links_between_tiles", spy)
    return node_counts


def test_texts_sharing_only_a_template_skip_cross_tile_comparison(spark, compared):
    rows = shared_template_rows()
    actual = rows_of(
        near_duplicate_groups(documents(spark, rows), replace(STRICT, tile_size=24))
    )
    assert actual == brute_force_groups(rows, STRICT)
    assert sum(is_kept for *_, is_kept in actual) == 220
    # Only matching pairs that never shared a tile still need a cross-tile comparison.
    assert compared in ([0], [2], [4])


def test_revisions_of_templated_pages_skip_cross_tile_comparison(spark, compared):
    rows = [
        (doc_id, page(doc_id // 2, doc_id // 2) + " revised" * (doc_id % 2))
        for doc_id in range(240)
    ]
    actual = rows_of(
        near_duplicate_groups(documents(spark, rows), replace(STRICT, tile_size=24))
    )
    assert actual == brute_force_groups(rows, STRICT)
    assert sum(is_kept for *_, is_kept in actual) == 120
    assert compared == [0]


def test_pruning_keeps_unlinked_pairs_exactly_at_threshold(spark_at_scale):
    rows = [
        (0, doc_id, doc_id, len(shingles(text, 3)), text)
        for doc_id, text in shared_template_rows()
    ]
    nodes_df = spark_at_scale.createDataFrame(
        rows, "leader long, node long, component long, n_shingles long, text string"
    )
    candidates_df = near_duplicates._prune_unlinkable_members(
        nodes_df.drop("text"), nodes_df.select("node", "text"), STRICT, store
    )
    assert rows_of(candidates_df.select("node")) == [
        (doc_id,) for doc_id in range(200, 240)
    ]


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 85), ("a", 100), ("b", 84), ("b", 100)]
    texts = [
        " ".join(f"{prefix}{index}" for index in range(size + 2))
        for prefix, size in sizes
    ]
    actual = rows_of(near_duplicate_groups(documents(spark, enumerate(texts)), STRICT))
    assert actual == [
        (0, 85, 0, True),
        (1, 100, 0, False),
        (2, 84, 2, True),
        (3, 100, 3, True),
    ]


def test_min_max_signatures_estimate_jaccard_with_lower_variance_than_independent_hashes():
    signatures = min_max_signatures(
        shingle_sets(pa.array(["a b c d e", "c d e f"]), 1), 20_000
    )
    matches = signatures[0] == signatures[1]
    assert matches.mean(axis=0) == pytest.approx([0.5, 0.5], abs=0.015)
    assert np.var(matches.mean(axis=1)) < 0.9 * 0.5 * 0.5 / 2


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "node", "first", "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    dropped_rows = {(None, random_text(2, 80)), (2**63 - 2, random_text(4, 60))}
    assert rows_of(
        deduplicated_df.filter("node = 'extra'").select("doc_id", "text")
    ) == in_order(set(rows) - dropped_rows)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
