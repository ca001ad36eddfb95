"""Test main text extraction on synthetic page layouts, malformed HTML and the sample pages."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm import decision_tree, extraction, queries
from settlebook.llm.html_blocks import extract_text_blocks
from settlebook.llm.page_layouts import generate_labelled_pages
from tests.llm import corpus
from tests.llm.corpus import prose

FIRST = prose(1, 70)
SECOND = prose(2, 45)
OTHER = prose(3, 25, "xb")
ARTICLE = f"<h1>Big news</h1><p>{FIRST}</p><h2>Then</h2><p>See <a href='/x'>this</a> {SECOND}</p>"
MAIN_TEXT = f"Big news {FIRST} Then See this {SECOND}"
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 4 + "</ul>"
TAGS = "<p>|</p>|<li>|<td>|<tr>|<div>|</div>|<a>|</a>|<nav>|<b hidden>|<br>|<main>|<h1>".split(
    "|"
)
LAYOUTS = {
    "tags": f"<header>{OTHER}</header><nav>{MENU}</nav><article>{ARTICLE}</article><aside>{OTHER}</aside>",
    "comments": f"<main><article>{ARTICLE}</article><section id=comments><article><p>{OTHER * 9}</section></main>",
    "furniture": f"<article>{ARTICLE}<div class='shareBar'>{OTHER}</div><form>{OTHER}</form><p hidden>x</article>",
    "byline": "<article>"
    + ARTICLE.replace("<h1>", "<header><h1>").replace("</h1>", "</h1>By me</header>"),
    "names": f"<div class='has-sidebar'><div class=post-body>{ARTICLE}</div><div class=sidebar><p>{OTHER}</div></div>",
    "named title": "<main><div class=post-title>"
    + ARTICLE.replace("</h1>", "</h1></div>")
    + f"</main>{MENU}",
    "page in a form": f"<form><div id=menu>{MENU}</div><div id=content>{ARTICLE}</div><p>{OTHER}</p></form>",
    "no names": f"<div>{MENU}</div><div>{OTHER}</div><div>{ARTICLE}</div><div>{MENU}</div><div><p>{OTHER}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{OTHER}</table>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return extraction.train_block_classifier(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> \n c<br>d&nbsp; &amp;lt; &#x41;<p>e", ["ab c d &lt; A", "e"]),
        (
            '<title>t</title><SCRIPT>if (a<b) x="</p>"</script><!-- <p>no --><style>p{}</style>yes',
            ["yes"],
        ),
        ('<p title="a > b" class=\'"\'>1 < 2 > 0</p></div></b>', ["1 < 2 > 0"]),
        ("<svg/>a<svg><text>x</text></svg><div/>b<script>never closed", ["a", "b"]),
        ("a <span class=ad>buy</span> b <!-- never closed", ["a", "buy", "b"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "white space",
        "not text",
        "stray brackets",
        "empty elements",
        "inline advert",
        "long reference",
    ],
)
def test_extracts_blocks_from_edge_case_markup(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_link_density_counts_characters_inside_links():
    assert [block[1:3] for block in extract_text_blocks("<p>abc <a>d</p><p>free")] == [
        (2, 0.25),
        (1, 0),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*TAGS, "x"])))
def test_text_is_preserved_for_any_tag_order(fragments):
    assert sum(
        block.text.count("x") for block in extract_text_blocks("".join(fragments))
    ) == fragments.count("x")


def test_decision_tree_learns_two_feature_rule():
    features = {"a": np.arange(100) % 10, "b": np.arange(100) // 10}
    tree = decision_tree.fit_tree(
        features, (features["a"] > 6) & (features["b"] > 2), max_depth=5, min_leaf=1
    )
    assert tree == decision_tree.Split(
        "a", 6.5, False, decision_tree.Split("b", 2.5, False, True)
    )


def test_extracts_article_from_every_layout(spark, tree):
    pages_df = corpus.arrow_to_df(
        spark, pa.table({"name": list(LAYOUTS), "html": list(LAYOUTS.values())})
    )
    actual = dict(
        extraction.extract_main_text(pages_df, tree).select("name", "text").collect()
    )
    assert actual == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_holdout_pages_have_high_word_precision_and_recall(spark, tree):
    rows = extraction.extract_main_text(
        generate_labelled_pages(spark, seed=1), tree
    ).collect()
    true_positives = sum(row.text.count("story") for row in rows)
    assert true_positives > 0.97 * sum(len(row.text.split()) for row in rows)
    assert true_positives > 0.97 * sum(len(row.main_text.split()) for row in rows)


def test_handles_edge_case_pages(spark, tree):
    long_page = "<article>" + f"<p>{SECOND}" * 5_000
    nested_page = "<div>" * 50_000 + LAYOUTS["tags"]
    table = pa.table(
        {
            "html": [None, "", f"<nav>{MENU}", long_page, nested_page, nested_page],
            "text": ["old"] * 6,
        }
    )
    pages_df = corpus.with_conflicting_columns(spark, table)
    rows = extraction.extract_main_text(pages_df, tree).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        " ".join([SECOND] * 5_000),
        MAIN_TEXT,
        MAIN_TEXT,
    ]
    assert corpus.conflicting_columns_preserved(rows)
    assert extraction.extract_main_text(pages_df.limit(0), tree).collect() == []
    assert (
        extraction.train_block_classifier(generate_labelled_pages(spark).limit(0))
        is False
    )


def test_sample_page_text_matches_article_element(spark, large_sample_dir):
    def extract_article_text(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_table(spark, large_sample_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert sorted(queries.main_texts(spark, large_sample_dir).collect()) == sorted(
        expected
    )
