"""Small synthetic corpora for tests."""

import random
import re
from itertools import product

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

_VOCABULARY = [
    "".join(parts)
    for parts in product(
        *[["ka", "Lo", "mi", "né", "ru", "sß", "to", "ve", "x", "ñ"]] * 3
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  leading and  trailing   ",
    "no\u00a0break\u2003em \u3000 wide \u0085 next \x1c sep \x00 nul",
    "日本語の文章には空白がありません。" * 9,
    "👩\u200d👩\u200d👧 🙂🙂 e\u0301 ﬁ İ ΑΒΓ ▁ ▁▁x a▁b \ufffd \U0010ffff",
    "<s> </s> <unk> <0x41> <|endoftext|> a  <|endoftext|>b it's!  !! 12.5% we'll\n\n\nthere;\r\n  }\r\n",
    "a" * 700,
    " " * 70 + "x" + "-" * 90,
]


def random_text(seed, n_words):
    """Generate a text of ``n_words`` random words with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        rng.choice(_VOCABULARY) + rng.choice([" "] * 9 + [".\n"])
        for _ in range(n_words)
    ).strip()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), words(text)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row, and duplicate, null and boundary IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, random_text(1, 120_000)),
        (51, random_text(2, 80)),
        (51, random_text(2, 80)),
        (51, random_text(3, 80)),
    ]
    return [
        *rows,
        (None, random_text(2, 80)),
        (None, None),
        (-(2**63), random_text(4, 60)),
        (2**63 - 2, random_text(4, 60)),
    ]


def with_conflicting_columns(docs, *extra_names):
    """Add columns whose names collide with operators' internal columns, plus a dotted name and a map column."""
    default_names = [
        "row",
        "key",
        "number",
        "block",
        "size",
        "locator",
        "_place",
        "`dotted.name`",
    ]
    return docs.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in [*default_names, *extra_names]),
        "map('a', 1) AS a_map",
    )
