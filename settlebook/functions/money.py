"""Exact decimal arithmetic for money, units and rates."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    replace,
    substring,
    try_divide,
    when,
)

from settlebook.schemas import TOTAL_TYPE, UNIT_COST_TYPE

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUMBER_PART_PATTERNS = ("([0-9.]+)", r"\.([0-9]+)", "[eE](.+)")
# Unit costs have 12 integer digits and 6 decimal places. Parsing keeps one extra digit for rounding.
_COST_DIGITS, _COST_PLACES = 12, 6


def total(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are no non-null values."""
    return _sum_or_zero(amount, where).cast(TOTAL_TYPE)


def total_units(
    quantity: Column | str = "quantity_purchased", where: Column | None = None
) -> Column:
    """Sum an integer `quantity` with the same filtering and null handling as `total`."""
    return _sum_or_zero(quantity, where)


def sum_non_key_columns(df: DataFrame, key_columns: Collection[str]) -> list[Column]:
    """Return a sum aggregate for each column not in `key_columns`, preserving its name and type."""
    return [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in key_columns
    ]


def _sum_or_zero(value: Column | str, where: Column | None) -> Column:
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def divide_half_even(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide and round half to even at `places` decimals. The caller must ensure that `divisor` is non-zero.

    Spark's decimal division already rounds its result, so applying `bround` would round twice and could treat
    a near tie as a tie. Instead, the quotient is truncated to an even last digit, which is exact, and the
    remainder determines whether to add zero, one or two units in the last place.
    """
    step = lit(Decimal(1).scaleb(-places))
    abs_dividend = F.abs(dividend)
    abs_divisor = F.abs(divisor)
    remainder = abs_dividend % (abs_divisor * step * 2)
    steps = (
        when(remainder * 2 <= abs_divisor * step, 0)
        .when(remainder * 2 < abs_divisor * step * 3, 1)
        .otherwise(2)
    )
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    result_type = f"decimal(28,{places})"
    return (
        (((abs_dividend - remainder) / abs_divisor).cast(result_type) + steps * step)
        * sign
    ).cast(result_type)


def whole_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an integer percentage, rounded half to even. `denominator` must be non-zero."""
    return divide_half_even(numerator * 100, denominator, places=0)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format `whole_percent` as a string such as `13%` or `-7%`, or `0%` if `denominator` is 0."""
    return when((numerator == 0) | (denominator == 0), "0%").otherwise(
        concat(whole_percent(numerator, denominator).cast("string"), lit("%"))
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if `denominator` is 0 or null. Adding 0.0 normalizes negative zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def parse_cost(text: Column) -> Column:
    """Parse decimal or scientific notation as a unit cost. Invalid values (`1,234.5`, `nan`, `1e12`) become null.

    The magnitude is checked before the cast, which rejects `0e50` and could take minutes to expand a long exponent.
    """
    mantissa, fraction, exponent = (
        regexp_extract(text, pattern, 1) for pattern in _NUMBER_PART_PATTERNS
    )
    digits = ltrim(replace(mantissa, lit(".")), lit("0"))
    magnitude = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    prefix = when(text.startswith("-"), "-0.").otherwise("0.")
    leading_digits = substring(digits, 1, _COST_DIGITS + _COST_PLACES + 1)
    normalized = concat(prefix, leading_digits, lit("e"), magnitude.try_cast("int"))
    cost = when((digits == "") | (magnitude < -_COST_PLACES), "0").when(
        magnitude <= _COST_DIGITS, normalized
    )
    return when(text.rlike(_NUMBER_PATTERN), cost.try_cast(UNIT_COST_TYPE))
