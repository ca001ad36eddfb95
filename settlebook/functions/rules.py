"""Marketplace profile rules as column expressions, so that all countries are processed in a single pass."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, substring_index, upper, when

from settlebook.functions.dates import parse_date
from settlebook.functions.text import null_to_empty
from settlebook.profiles import Measures, Profile
from settlebook.validation import InputError

SHIPPING_SKU = "Shipping"


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or null if none matches."""
    result = None
    for condition, value in cases:
        result = (
            when(condition, value) if result is None else result.when(condition, value)
        )
    return lit(None) if result is None else result


def by_country(
    profiles: Sequence[Profile], rule: Callable[[Profile], Column]
) -> Column:
    """Evaluate `rule` with the profile for each row's country, returning null if the country has no profile."""
    countries = [profile.country for profile in profiles]
    if not countries or len(set(countries)) < len(countries):
        raise InputError(
            f"a run takes exactly one profile per country, not {countries}"
        )
    return first_match(
        (col("country") == profile.country, rule(profile)) for profile in profiles
    )


def country_predicate(
    profiles: Sequence[Profile], rule: Callable[[Profile], Column]
) -> Column:
    """Build a per-country filter like `by_country`, using AND and OR to allow predicate pushdown to file scans."""
    return reduce(
        or_,
        ((col("country") == profile.country) & rule(profile) for profile in profiles),
    )


def parse_country_date(text: Column, profiles: Sequence[Profile]) -> Column:
    """Parse `text` using the date format of the row's country."""
    return by_country(profiles, lambda profile: parse_date(text, profile.date_form))


def parse_leading_date(text: Column | str, profiles: Sequence[Profile]) -> Column:
    """Parse the date part of a timestamp string such as `30.01.2025 14:03:11 UTC`."""
    return parse_country_date(substring_index(text, " ", 1), profiles)


def measure_name(component: Column, measures: Measures) -> Column:
    """Return the name of the measure that includes `component`, or null if there is none."""
    return first_match(
        (component.isin(*members), name)
        for name, members in measures.by_name().items()
        if members
    )


def tax_code(location: Column, codes: Mapping[str, str]) -> Column:
    """Look up the tax code for a location, ignoring case. Unknown locations map to an empty string."""
    upper_location = upper(location)
    return null_to_empty(
        first_match(
            (upper_location.isin([name for name in codes if codes[name] == code]), code)
            for code in dict.fromkeys(codes.values())
        )
    )


def is_shipping_sku(master_sku: Column | str) -> Column:
    """Match the master SKU used to book shipping, ignoring case. This SKU has no cost."""
    return lower(master_sku) == SHIPPING_SKU.lower()
