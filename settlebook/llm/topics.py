"""Keyword-based topic tagging and token counting, using only built-in Spark SQL functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    element_at,
    lit,
    lower,
    split,
    transform,
)

from settlebook.llm.columns import ROW_COLUMN, pack_rows, sanitize_text, unpack_rows

DEFAULT_TOPIC = "general"

# A starter set of topics, each mapped to its lower-case English keywords.
TOPIC_KEYWORDS = {
    "business": (
        "company",
        "customer",
        "invoice",
        "market",
        "payment",
        "price",
        "profit",
        "shares",
    ),
    "health": (
        "clinical",
        "disease",
        "doctor",
        "health",
        "medicine",
        "patient",
        "symptoms",
        "treatment",
    ),
    "law": (
        "contract",
        "copyright",
        "court",
        "law",
        "liability",
        "license",
        "licensed",
        "rights",
    ),
    "science": (
        "energy",
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "research",
        "species",
        "theorem",
    ),
    "software": (
        "api",
        "code",
        "database",
        "key",
        "password",
        "server",
        "software",
        "token",
    ),
    "sport": (
        "coach",
        "football",
        "league",
        "match",
        "player",
        "season",
        "team",
        "tournament",
    ),
}

_SEPARATOR_PATTERN = r"[\x00-/:-@\[-`{-~]+"


def tag_topics(
    documents: DataFrame,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    text: str = "text",
) -> DataFrame:
    """Add `topic`, the topic with the most distinct `keywords` in the text, and the token count `n_tokens`.

    Text is tokenised on ASCII whitespace and punctuation. Keywords match in lower, title or upper case. Ties go to
    the first topic listed. A text without keywords is tagged `general`, and a null or empty text has no tokens.
    All rows are preserved; existing columns with the same names are overwritten.
    """
    all_keywords = {word for words in keywords.values() for word in words}
    case_variants = sorted(
        {
            variant
            for word in all_keywords
            for variant in (word, word.title(), word.upper())
        }
    )
    tokenized = pack_rows(
        documents,
        tokens=split(
            concat(lit(" "), sanitize_text(text), lit(" ")), _SEPARATOR_PATTERN
        ),
    )
    matched_keywords = transform(
        array_intersect("tokens", lit(case_variants)), lambda word: lower(word)
    )
    # Padding adds exactly one empty token at each end, so subtract two from the count.
    with_counts = tokenized.select(
        ROW_COLUMN,
        matched_keywords.alias("present"),
        (array_size("tokens") - 2).cast("long").alias("n_tokens"),
    )

    match_counts = [
        array_size(array_intersect("present", lit(list(words))))
        for words in keywords.values()
    ]
    match_counts = array(lit(0), *match_counts)
    topic = element_at(
        lit([DEFAULT_TOPIC, *keywords]),
        array_position(match_counts, array_max(match_counts)).cast("int"),
    )
    return unpack_rows(with_counts, topic=topic, n_tokens=col("n_tokens"))
