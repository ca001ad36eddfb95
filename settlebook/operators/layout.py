"""Report presentation: column selection and sort order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from settlebook.profiles import Profile

ITEM_SORT_KEY = ("shipment_id", "order_id", "sku")
MONTH_ITEM_SORT_KEY = ("month_key", *ITEM_SORT_KEY)

# Each report type is identified by a marker column that the other types do not have.
_SORT_KEYS_BY_MARKER = {
    "is_total": ("country", "month_key", "is_total", "amount_type"),
    "is_shipping_line": (
        "country",
        "month_key",
        "is_shipping_line",
        "master_sku",
        "tax_code",
    ),
    "shipment_id": (*MONTH_ITEM_SORT_KEY, "country", "file_id", "line_no"),
}


def drop_unused_profile_columns(report: DataFrame, profile: Profile) -> DataFrame:
    """Drop `country` from a single-marketplace report, and the tax location and code if the profile has no tax codes."""
    return report.drop(
        "country", *(() if profile.tax_codes else ("tax_location", "tax_code"))
    )


def sort_report(report: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Sort a report by its type: summaries with grand totals last, imports with shipping lines last, items by shipment.

    Any other DataFrame is returned unchanged.
    """
    for marker_col, sort_cols in _SORT_KEYS_BY_MARKER.items():
        if marker_col in report.columns:
            return report.orderBy(
                *(name for name in sort_cols if name in report.columns), *tie_breakers
            )
    return report


def preview(report: DataFrame, rows_per_month: int = 5) -> DataFrame:
    """Return the first `rows_per_month` rows of each month in an item report, numbered by `row_no`.

    Spark applies the per-month limit in each task before the shuffle, which avoids sorting an entire month.
    """
    row_no = row_number().over(Window.partitionBy("month_key").orderBy(*ITEM_SORT_KEY))
    ranked = report.select(
        "month_key", row_no.alias("row_no"), *report.drop("month_key").columns
    )
    return ranked.filter(col("row_no") <= rows_per_month)
