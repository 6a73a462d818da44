"""Test the minimum cut against brute-force labelling, and main text extraction on synthetic pages."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import random_text, with_conflicting_columns, words
from tests.support import physical_plan, rows_of
from vouchguard.llm.extraction import (
    SmoothnessPenalty,
    extract_main_text,
    fit_classifier,
    parse_page_blocks,
)
from vouchguard.llm.min_cut import min_cut_source_side

ONE, TWO, NOISE = (" ".join(words(random_text(seed, 45))) + "." for seed in range(3))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n\n{ONE}\n\n{TWO}"
MENU = "<ul><li><a href=/a>Home</a><li><a href='/b'>News</a><li><a href=\"/c?x=>\">About</a></ul>"

PAGES = {
    "landmarks": (
        f"<!DOCTYPE html><html><head><title>a < b</title><style>p{{}}</style><script>var t='</p><p>x';</script></head>"
        f"<body><header><h1>Site</h1><p>{NOISE}</p></header><nav>{MENU}</nav><!-- <p>note</p> -->"
        f"<article>{BODY}</article><aside><article><p>{NOISE}</p></article></aside><p>{NOISE}</p>"
        f"<footer>{NOISE}</footer></body></html>",
        TEXT,
    ),
    "named parts": (
        f"<div id=cookieNotice><p>{NOISE}</p></div><div class='page has-sidebar'><div class=post>{BODY}</div>"
        f"<div class=side_bar><div class=widget><p>{NOISE}</p></div></div></div><div class=site-footer>&copy; Us</div>",
        TEXT,
    ),
    "no names": (
        f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>All rights reserved.</div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td><h1>Title</h1>{ONE}<br> <br>{TWO}<tr><td><a href=/>Top</a>",
        TEXT,
    ),
    "a form around all": (f"<form><nav>{MENU}</nav><div>{BODY}</div></form>", TEXT),
    "unclosed menu": (f"<nav>{MENU}<main>{BODY}</main>", TEXT),
    "clutter within": (
        f"<article><header><h1>Title</h1><p>By Someone</p></header><p>{ONE}</p><div class=ad><p>{NOISE}</p></div>"
        f"<form><p>{NOISE}</p><button>Go</button></form><p hidden>no</p>"
        f"<p>{TWO}<span style='display: none'>no</span></p><footer>Filed under things</footer></article>",
        TEXT,
    ),
    "long comments": (
        f"<main><article>{BODY}</article><section id=comments><h2>Comments</h2>"
        f"{f'<article><div class=content><p>{NOISE}</p></div></article>' * 9}</section></main>",
        TEXT,
    ),
    "tagged article": (
        f"<article class='post tag-social category-search'><p>{ONE}</p></article><p>x</p>",
        ONE,
    ),
    "inline and broken markup": (
        "<ARTICLE><P>a<B>b</P><p>c &amp;amp; &lt;d&gt; &#233;&#x1F642; &amp <i>e<br>f</b>\n\t g < h</i><![x[y]]>"
        "<p>See <a href=/x>this</a>, which is a link.</div><h2>End</h2><p>cut <a hre",
        "ab\n\nc &amp; <d> é🙂 & e f g < h\n\nSee this, which is a link.\n\nEnd\n\ncut",
    ),
    "very long": (
        "<div>" * 3000 + "<article>" + f"<p>{ONE}" * 8000,
        "\n\n".join([ONE] * 8000),
    ),
    "only boilerplate": (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
    "a few words": (f"<nav>{MENU}</nav><div>Back soon</div>", "Back soon"),
    "anchored heading": (
        f"<article><h2 id=social-life>Social life</h2>{ONE}",
        f"Social life\n\n{ONE}",
    ),
    "plain text": (ONE, ONE),
    "empty": ("", ""),
    "null": (None, ""),
}


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id string, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    return dict(
        rows_of(
            extract_main_text(
                pages(spark, ((name, html) for name, (html, _) in PAGES.items()))
            )
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_matches_brute_force_optimum(scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(scores, labels, strict=True)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(min_cut_source_side(scores, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


def test_smoothness_penalty_keeps_heading_between_content_blocks(spark):
    page_df = pages(spark, [("a", f"<div><p>{ONE}</p><h2>Next</h2><p>{TWO}</p></div>")])
    assert rows_of(extract_main_text(page_df, smoothness=SmoothnessPenalty(0, 0))) == [
        ("a", f"{ONE}\n\n{TWO}")
    ]
    assert rows_of(extract_main_text(page_df)) == [("a", f"{ONE}\n\nNext\n\n{TWO}")]


def test_fitted_classifier_extracts_held_out_pages_with_site_specific_layout(spark):
    def make_page(seed):
        paragraphs = [
            " ".join(words(random_text(seed * size, size)))
            for size in random.Random(seed).sample(range(3, 70), 4)
        ]
        teaser = f"<article><div>{random_text(-seed, 30)}</div></article>"
        return (
            f"{MENU}{teaser}<form><p>{'<p>'.join(paragraphs)}</form>{teaser}",
            "\n\n".join(paragraphs),
        )

    train_df, held_out_df = (
        spark.createDataFrame(map(make_page, seeds), "html string, story string")
        for seeds in (range(1, 31), range(31, 61))
    )
    labelled_df = train_df.select("story", F.inline(parse_page_blocks())).withColumn(
        "is_content", F.contains("story", "text")
    )
    assert (
        extract_main_text(held_out_df, fit_classifier(labelled_df))
        .filter("text = story")
        .count()
        == 30
    )


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        pages(spark, [(None, PAGES["landmarks"][0])] * 2),
        "text",
        "blocks",
        "is_content",
    )
    result_df = extract_main_text(pages_df)
    assert "Exchange" not in physical_plan(result_df)
    assert (
        rows_of(result_df.select("page_id", "blocks", "text"))
        == [(None, "extra", TEXT)] * 2
    )
    assert extract_main_text(pages(spark, [])).isEmpty()
