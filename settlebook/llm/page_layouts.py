"""Generate a small labelled dataset of synthetic pages in common web layouts to bootstrap HTML extraction.

The block classifier uses only word counts, links and markup, never the words themselves. Each page is therefore built
from typical sections of typical sizes, with one placeholder word for the article and another for the boilerplate.
"""

import random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class _BoilerplateSpec(NamedTuple):
    """A boilerplate type: its optional semantic tag, class name, and block count, word count and link density ranges."""

    tag: str
    name: str
    blocks: tuple[int, int]
    words: tuple[int, int]
    linked: tuple[float, float]


_MASTHEAD = _BoilerplateSpec("header", "masthead", (1, 2), (1, 8), (0.0, 1.0))
_MENU = _BoilerplateSpec("nav", "menu", (3, 8), (1, 3), (1.0, 1.0))
_COOKIE_NOTICE = _BoilerplateSpec("", "cookie-notice", (1, 1), (8, 40), (0.0, 0.2))
_ADVERT = _BoilerplateSpec("", "ad", (1, 1), (2, 25), (0.0, 0.6))
_RELATED_LINKS = _BoilerplateSpec("", "related", (1, 5), (2, 12), (0.8, 1.0))
_SIDEBAR = _BoilerplateSpec("aside", "sidebar", (1, 3), (3, 70), (0.0, 0.8))
_COMMENTS = _BoilerplateSpec("", "comments", (1, 4), (3, 50), (0.0, 0.1))
_FORM = _BoilerplateSpec("form", "newsletter", (1, 2), (2, 15), (0.0, 0.0))
_FOOTER = _BoilerplateSpec("footer", "footer", (1, 3), (3, 25), (0.0, 0.7))

_PARTS_BEFORE_ARTICLE = (_COOKIE_NOTICE, _MASTHEAD, _MENU, _ADVERT)
_PARTS_INSIDE_ARTICLE = (_ADVERT, _RELATED_LINKS, _SIDEBAR, _FORM, _COMMENTS)
_PARTS_AFTER_ARTICLE = (_RELATED_LINKS, _COMMENTS, _SIDEBAR, _ADVERT, _FORM, _FOOTER)
# Article wrapper for each page style: semantic tag, class name, main content area, plain div, or none.
_ARTICLE_MARKUP = {
    "tagged": "<article>{}</article>",
    "named": '<div class="post">{}</div>',
    "main": '<div id="content">{}</div>',
    "boxed": "<div>{}</div>",
    "flat": "{}",
}
_STYLES_WITH_CLASS_NAMES = ("tagged", "named", "main")
_MAIN_WORD, _OTHER_WORD = "story", "other"


def generate_labelled_pages(
    spark: SparkSession, count: int = 300, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic pages with `html` and `main_text` columns."""
    rng = random.Random(seed)
    styles = list(_ARTICLE_MARKUP)
    pages = [_generate_page(rng, styles[index % len(styles)]) for index in range(count)]
    main_texts = [" ".join([_MAIN_WORD] * page.count(_MAIN_WORD)) for page in pages]
    return spark.createDataFrame(pa.table({"html": pages, "main_text": main_texts}))


def _generate_page(rng: random.Random, style: str) -> str:
    has_class_names = style in _STYLES_WITH_CLASS_NAMES

    def sample_boilerplate(specs: tuple[_BoilerplateSpec, ...]) -> str:
        selected = [spec for spec in specs if rng.random() < 0.6]
        return "".join(
            _generate_boilerplate(
                rng, spec, style, has_class_names and rng.random() < 0.7
            )
            for spec in selected
        )

    article = (
        [_render_block("h1", _MAIN_WORD, rng.randint(1, 14), 0.0)]
        if rng.random() < 0.9
        else []
    )
    for _ in range(rng.randint(1, 9)):
        article.append(_generate_passage(rng))
        if rng.random() < 0.15:
            spec = (
                rng.choice(_PARTS_INSIDE_ARTICLE) if has_class_names else _RELATED_LINKS
            )
            article.append(
                _generate_boilerplate(
                    rng,
                    spec,
                    style,
                    has_class_names and (spec != _RELATED_LINKS or rng.random() < 0.5),
                )
            )
    if has_class_names and rng.random() < 0.3:
        article = [f"<section>{fragment}</section>" for fragment in article]
    content = _ARTICLE_MARKUP[style].format("".join(article))
    if style in ("tagged", "named") and rng.random() < 0.4:
        content = f"<main>{content}{sample_boilerplate(_PARTS_INSIDE_ARTICLE)}</main>"
    return f"<body>{sample_boilerplate(_PARTS_BEFORE_ARTICLE)}{content}{sample_boilerplate(_PARTS_AFTER_ARTICLE)}</body>"


def _generate_passage(rng: random.Random) -> str:
    """Generate an article paragraph, sometimes followed by a short paragraph, heading, list item or table cell."""
    link_density = rng.choice(
        [0.0, 0.0, 0.0, rng.uniform(0, 0.15), rng.uniform(0, 0.5)]
    )
    passage = _render_block(
        rng.choice(["p"] * 5 + ["div"]), _MAIN_WORD, rng.randint(12, 140), link_density
    )
    if rng.random() < 0.4:
        tag = rng.choice(["p", "p", "h2", "li", "td"])
        passage += _render_block(
            tag, _MAIN_WORD, rng.randint(1, 11), rng.choice([0.0, 0.0, 0.0, 0.4])
        )
    return passage


def _generate_boilerplate(
    rng: random.Random, spec: _BoilerplateSpec, style: str, is_marked: bool
) -> str:
    tag = "li" if spec.linked[0] else rng.choice(["p", "div"])
    # On pages with class names, sometimes make boilerplate article-length so the classifier learns to rely on the names.
    length_multiplier = (
        rng.choice([1, 1, 4]) if style in _STYLES_WITH_CLASS_NAMES else 1
    )
    word_counts = [
        rng.randint(*spec.words) * length_multiplier
        for _ in range(rng.randint(*spec.blocks))
    ]
    inner_html = "".join(
        _render_block(tag, _OTHER_WORD, n_words, rng.choice(spec.linked))
        for n_words in word_counts
    )
    if not is_marked:
        return inner_html if style == "flat" else f"<div>{inner_html}</div>"
    if spec.tag and style == "tagged":
        return f"<{spec.tag}>{inner_html}</{spec.tag}>"
    return f'<div class="{spec.name}">{inner_html}</div>'


def _render_block(tag: str, word: str, n_words: int, link_density: float) -> str:
    n_link_words = round(n_words * link_density)
    return f'<{tag}>{f"{word} " * (n_words - n_link_words)}<a href="/">{f"{word} " * n_link_words}</a></{tag}>'
