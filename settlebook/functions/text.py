"""Normalization of manually entered text and column headers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, lower, nullif, translate

# All characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving nulls."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(text, lit(""))


def or_null(text: Column | str) -> Column:
    """Replace empty strings with nulls."""
    return nullif(text, lit(""))


def header_name(title: Column) -> Column:
    """Normalize a header value to a column name: `order-id` and ` Order ID` both become `order_id`."""
    return translate(lower(strip(title)), " -", "__")


def column_name(title: str) -> str:
    """Apply the `header_name` normalization to a Python string known at planning time."""
    return title.strip(WHITE_SPACE).lower().replace(" ", "_").replace("-", "_")


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_column_names(
    titles: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map each title to a unique column name, ignoring case: `order` becomes `order_` if `Order` is in use."""
    used_names = {name.casefold() for name in taken}
    names = {}
    for title in titles:
        name = title
        while not name or name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        names[title] = name
    return names
