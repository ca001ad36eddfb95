"""Date expressions that are independent of the session time zone and time parser policy."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    greatest,
    least,
    lit,
    lpad,
    make_date,
    sequence,
    substring,
    substring_index,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from settlebook.profiles import YEAR_FIRST, DateForm

_DATE_PART_PATTERNS = {"y": "(?!0000)[0-9]{4}", "m": "[0-9]{1,2}", "d": "[0-9]{1,2}"}
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, date_form: DateForm) -> Column:
    """Parse `text` as a date, returning null unless it fully matches `date_form` and is a valid date."""
    pattern = re.escape(date_form.separator).join(
        _DATE_PART_PATTERNS[part] for part in date_form.order
    )
    iso_text = text
    if date_form != YEAR_FIRST:
        first = substring_index(text, date_form.separator, 1)
        middle = substring_index(
            substring_index(text, date_form.separator, 2), date_form.separator, -1
        )
        last = substring_index(text, date_form.separator, -1)
        parts = dict(zip(date_form.order, (first, middle, last), strict=True))
        iso_text = concat_ws("-", parts["y"], parts["m"], parts["d"])
    # Casting is cheaper than a date formatter, but needs the regex check to reject padding and trailing text.
    return when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def month_key(day: Column | str) -> Column:
    """Format the month of `day` as a `YYYYMM` string."""
    return lpad((year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def month_start(key: Column | str) -> Column:
    """Return the first day of the month for a `YYYYMM` key."""
    return make_date(
        substring(key, 1, 4).cast("int"), substring(key, 5, 2).cast("int"), lit(1)
    )


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, negative if `end` is in an earlier month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(first_day: Column | str, last_day: Column | str) -> Column:
    """Return an array of month start dates from `first_day` to `last_day`, or null if the months are reversed."""
    month_diff = calendar_months_between(first_day, last_day)
    offsets = when(month_diff >= 0, sequence(lit(0), month_diff))
    return transform(
        offsets, lambda offset: add_months(trunc(first_day, "month"), offset)
    )


def clip_month_to_period(
    month: Column, first_day: Column, last_day: Column
) -> dict[str, Column]:
    """Return `period_start` and `period_end` for the month starting on `month`, clipped to any non-null bounds."""
    return {
        "period_start": greatest(month, first_day),
        "period_end": least(F.last_day(month), last_day),
    }


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def date_range_aggregates(
    start_col: str = "posting_day", end_col: str = "posting_day"
) -> list[Column]:
    """Return aggregates for the minimum `start_col` as `first_day` and the maximum `end_col` as `last_day`."""
    return [F.min(start_col).alias("first_day"), F.max(end_col).alias("last_day")]
