"""Extract the main text of web pages by removing boilerplate.

A page is flattened into text blocks. Long blocks with low link density and similar neighbours are nearly always main
content (Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", WSDM 2010). A
decision tree is trained on labelled pages using these features plus features of the page's markup, which are needed
to classify blocks such as a one-word paragraph or a long reader comment. Pages are never shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from settlebook.llm import decision_tree
from settlebook.llm.batches import Columns, apply_text_udf
from settlebook.llm.columns import ROW_COLUMN, pack_rows, sanitize_text, unpack_rows
from settlebook.llm.html_blocks import BLOCK_TYPE, extract_text_blocks

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "content_level",
    "levels_below_best",
    "is_headline",
    "is_prose",
    "in_densest",
)


def train_block_classifier(
    labelled_df: DataFrame,
    max_depth: int = 9,
    min_leaf: int = 12,
    max_blocks: int = 200_000,
) -> decision_tree.Tree:
    """Train a decision tree on pages (`html`) labelled with their expected output (`main_text`).

    A block is a positive example if `main_text` contains its text. Rows with a null `main_text` are skipped, and
    duplicate rows each count. At most `max_blocks` blocks, sampled by page hash, are collected to the driver.
    With no training examples, the tree rejects every block.
    """
    expected_text = concat(
        lit(" "), regexp_replace(sanitize_text("main_text"), r"(?U)\s+", " "), lit(" ")
    )
    pages = labelled_df.filter(col("main_text").isNotNull())
    pages = pages.select(
        xxhash64("html").alias("draw"),
        expected_text.alias("wanted"),
        _blocks("html").alias("blocks"),
    )
    blocks = pages.select(
        "draw",
        "wanted",
        posexplode(_add_context_features(col("blocks"))).alias("position", "block"),
    )
    is_main = col("wanted").contains(concat(lit(" "), "block.text", lit(" ")))
    examples = blocks.select(
        "draw",
        "position",
        is_main.alias("is_main"),
        *(f"block.{name}" for name in FEATURES),
    )
    table = examples.orderBy("draw", "position").limit(max_blocks).toArrow()
    features = {name: table[name].to_numpy() for name in FEATURES}
    return decision_tree.fit_tree(
        features, np.array(table["is_main"], bool), max_depth, min_leaf
    )


def extract_main_text(
    pages: DataFrame, tree: decision_tree.Tree, separator: str = " ", html: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks `tree` classifies as main content, in page order, joined by `separator`.

    Scripts, styles, comments and tags are dropped, character references are decoded, and Unicode whitespace inside
    a block is collapsed to one space. `n_blocks` counts all blocks with text and `n_kept` those kept. There is no
    limit on page length or nesting depth, and malformed markup is parsed on a best-effort basis. A null or empty
    page, or one with no main content, yields an empty string. All rows are returned, including duplicates; existing
    columns with the same names are overwritten.
    """
    parsed_df = pack_rows(pages, blocks=_blocks(html))
    main_blocks = F.filter(
        _add_context_features(col("blocks")),
        lambda block: decision_tree.predict(tree, block),
    )
    return unpack_rows(
        parsed_df.select(ROW_COLUMN, "blocks", main_blocks.alias("kept")),
        text=array_join(col("kept.text"), separator),
        n_blocks=array_size("blocks"),
        n_kept=array_size("kept"),
    )


def _blocks(html: str) -> Column:
    return apply_text_udf(html, _parse_blocks, f"blocks array<{BLOCK_TYPE}>")["blocks"]


def _parse_blocks(pages: list[str]) -> Columns:
    return {"blocks": [extract_text_blocks(page) for page in pages]}


def _add_context_features(blocks: Column) -> Column:
    """Add to each block its neighbours' features and its content level relative to the page's highest paragraph."""

    def add_features(block: Column, position: Column, max_level: Column) -> Column:
        for side, neighbour in (
            ("previous", get(blocks, position - 1)),
            ("next", get(blocks, position + 1)),
        ):
            for feature in ("words", "link_density"):
                block = block.withField(
                    f"{side}_{feature}", coalesce(neighbour[feature], lit(0))
                )
        return block.withField(
            "levels_below_best", max_level - get(blocks, position)["content_level"]
        )

    def get_paragraph_level(block: Column) -> Column:
        # Only count paragraphs: a container marked up as the article may hold just its title or date, not its body.
        is_paragraph = (
            (block["is_prose"] == 1)
            & (block["is_headline"] == 0)
            & (block["in_furniture"] == 0)
        )
        return when(is_paragraph, block["content_level"])

    return aggregate(
        blocks,
        lit(0),
        lambda acc, block: greatest(acc, get_paragraph_level(block)),
        lambda max_level: transform(
            blocks, lambda block, position: add_features(block, position, max_level)
        ),
    )
