"""The posting date range that a job covers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit

from settlebook.validation import InputError


@dataclass(frozen=True)
class Period:
    """An inclusive date range. If `start` or `end` is None, the range is unbounded on that side."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise InputError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def contains(self, day: Column) -> Column:
        """Match rows where `day` is non-null and within the period."""
        in_range = day.isNotNull()
        if self.start:
            in_range &= day >= lit(self.start)
        if self.end:
            in_range &= day <= lit(self.end)
        return in_range

    def month_range(self) -> tuple[str, str]:
        """Return the keys (`YYYYMM`) of the first and last months that overlap the period."""
        first_day = self.start or date.min
        last_day = self.end or date.max
        return (
            f"{first_day.year:04}{first_day.month:02}",
            f"{last_day.year:04}{last_day.month:02}",
        )

    def touches_month(self, month_key: str) -> bool:
        """Return whether the month overlaps the period."""
        first_month, last_month = self.month_range()
        return first_month <= month_key <= last_month


ALL_TIME = Period()
