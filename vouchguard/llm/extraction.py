"""Extract the main text of web pages using a minimum cut on each page's block graph.

A classifier scores each block with its log-odds of being content, which set the capacities of its source
and sink edges. Edges between blocks that are adjacent, or close in the DOM tree, penalise giving them
different labels. As a result, a short line inside an article is kept and a sentence inside a menu is dropped.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.llm.arrays import offsets_from_sizes, slices
from vouchguard.llm.columns import row_struct, sanitize_text
from vouchguard.llm.html_blocks import Features, read_blocks
from vouchguard.llm.min_cut import min_cut_source_side

_FEATURES = ", ".join(f"{name}: float" for name in Features._fields)
_BLOCKS_SCHEMA = f"array<struct<text: string, features: struct<{_FEATURES}>, distance: int, sibling: int>>"

# Log-odds are scaled and rounded to integer capacities so that flow arithmetic is exact.
_CAPACITY_SCALE = 100


@dataclass(frozen=True)
class Classifier:
    """A logistic model over the :class:`~vouchguard.llm.html_blocks.Features` of a block."""

    intercept: float
    weights: Mapping[str, float]

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a block is content, based only on its own features."""
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


# Weights set by hand from markup semantics: semantic markup, where present, outweighs text features.
MARKUP_PRIOR = Classifier(
    -2.0,
    {
        "in_boilerplate": -18.0,
        "in_article_header": -9.0,
        "in_article": 3.5,
        "outside_article": -4.5,
        "in_content": 2.5,
        "outside_content": -3.5,
        "link_share": -7.0,
        "length": 3.5,
        "text_share": 2.5,
        "is_paragraph": 1.0,
        "is_title": 2.0,
        "ends_sentence": 0.5,
        "is_notice": -4.0,
    },
)


@dataclass(frozen=True)
class SmoothnessPenalty:
    """Penalties, in log-odds, for labelling a block differently from the previous block or previous sibling.

    The ``adjacent`` penalty halves for each step of tree distance beyond 2, the distance between siblings.
    """

    adjacent: float = 1.0
    siblings: float = 0.5


def parse_page_blocks(html: Column | str = "html") -> Column:
    """Parse a page into an array of blocks using :func:`~vouchguard.llm.html_blocks.read_blocks`."""
    features = pa.struct(dict.fromkeys(Features._fields, pa.float32()))
    block = pa.struct(
        {
            "text": pa.string(),
            "features": features,
            "distance": pa.int32(),
            "sibling": pa.int32(),
        }
    )
    dtype = pa.list_(block)

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(read_blocks, pages[rows].to_pylist()), dtype)
                for rows in slices(pages)
            ]
        )

    return F.arrow_udf(parse_batch, _BLOCKS_SCHEMA)(sanitize_text(html))


def fit_classifier(labelled_df: DataFrame, reg_param: float = 1e-3) -> Classifier:
    """Fit a classifier on block ``features`` and a boolean ``is_content`` label, skipping null labels."""
    train_df = labelled_df.select(
        "features.*", F.col("is_content").cast("double").alias("label")
    ).dropna()
    assembled_df = VectorAssembler(
        inputCols=list(Features._fields), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=reg_param).fit(assembled_df)
    return Classifier(
        model.intercept,
        dict(zip(Features._fields, model.coefficients.toArray().tolist(), strict=True)),
    )


def _capacities(
    blocks: Column, classifier: Classifier, smoothness: SmoothnessPenalty
) -> Column:
    def build_node(block: Column) -> Column:
        decay = F.pow(0.5, F.greatest(block["distance"] - 2, F.lit(0)))
        costs = (
            classifier.log_odds(block["features"]),
            smoothness.adjacent * decay,
            F.lit(smoothness.siblings),
        )
        return F.struct(
            *(F.rint(cost * _CAPACITY_SCALE).cast("long") for cost in costs),
            block["sibling"],
        )

    return F.transform(blocks, build_node)


def _label(graphs: pa.Array) -> pa.Array:
    terminal, to_previous, to_sibling, siblings = (
        field.to_numpy().tolist() for field in graphs.flatten().flatten()
    )
    offsets = offsets_from_sizes(graphs.value_lengths().to_numpy())
    labels = []
    for start, end in pairwise(offsets.tolist()):
        edges = [
            (node - 1, node, to_previous[start + node])
            for node in range(1, end - start)
        ]
        sibling_pairs = enumerate(siblings[start:end])
        edges += [
            (sibling, node, to_sibling[start + node])
            for node, sibling in sibling_pairs
            if sibling >= 0
        ]
        labels += min_cut_source_side(terminal[start:end], edges)
    return pa.ListArray.from_arrays(offsets, pa.array(labels, pa.bool_()))


def extract_main_text(
    pages_df: DataFrame,
    classifier: Classifier = MARKUP_PRIOR,
    smoothness: SmoothnessPenalty = SmoothnessPenalty(),
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``: the content blocks in order, separated by blank lines.

    Null, empty or boilerplate-only pages produce empty text. Each row is processed in full and independently,
    so duplicate rows are preserved and no shuffle is needed.
    """
    passthrough = row_struct(pages_df.drop("html", "text")).alias("row")
    parsed = pages_df.select(
        passthrough, F.explode(F.array(parse_page_blocks())).alias("blocks")
    )
    labels = F.arrow_udf(_label, "array<boolean>")(
        _capacities(F.col("blocks"), classifier, smoothness)
    )
    labelled = parsed.select(
        "row",
        F.col("blocks.text").alias("texts"),
        F.explode(F.array(labels)).alias("is_content"),
    )
    content = F.filter("texts", lambda _, index: F.col("is_content")[index])
    return labelled.select("row", F.array_join(content, "\n\n").alias("text")).select(
        "row.*", "text"
    )
