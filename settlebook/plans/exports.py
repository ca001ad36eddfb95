"""Export ad hoc reports as plain, sorted datasets. Each function returns the table it wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from settlebook.operators import details, estimates, items, summary
from settlebook.operators.layout import sort_report
from settlebook.operators.postings import postings_of
from settlebook.periods import ALL_TIME, Period
from settlebook.plans import ingest
from settlebook.profiles import PROFILES, US, Profile
from settlebook.schemas import ITEM_KEY
from settlebook.storage.exports import export_csv, export_parquet
from settlebook.storage.scratch import materialize, new_scratch_path
from settlebook.storage.store import Store


def export_quantities(
    ledger: DataFrame, path: str, profile: Profile = US, period: Period = ALL_TIME
) -> DataFrame:
    """Export the total quantity of each order item over `period`, sorted by shipment."""
    quantities = items.aggregate_item_quantities(
        postings_of(ledger, profile), period, key=ITEM_KEY
    )
    return export_parquet(sort_report(quantities), path)


def export_flat_rate_estimate(
    ledger: DataFrame, path: str, profile: Profile = US
) -> DataFrame:
    """Export the output of `estimates.estimate_flat_rate_tax`, sorted by shipment."""
    estimate = estimates.estimate_flat_rate_tax(postings_of(ledger, profile))
    # Rows with equal sort keys go to one task, so break ties between duplicate lines by input partition to avoid skew.
    return export_parquet(sort_report(estimate, spark_partition_id()), path)


def export_net_item_amounts(
    rows: DataFrame, path: str, profile: Profile = US
) -> DataFrame:
    """Export the output of `estimates.compute_net_item_amounts`, sorted by shipment.

    `rows` is either a ledger or a wide item table with one column per component.
    """
    return export_parquet(
        sort_report(estimates.compute_net_item_amounts(rows, profile)), path
    )


def export_summary(
    ledger: DataFrame,
    path: str,
    profiles: Sequence[Profile] = PROFILES,
    period: Period = ALL_TIME,
) -> tuple[DataFrame, DataFrame]:
    """Export all months as one sorted pivot table, with each month's grand total last. Also returns the summary cells."""
    cells = materialize(
        summary.aggregate_summary_cells(ledger, profiles, period), "cells"
    )
    return export_parquet(sort_report(summary.pivot_summary(cells)), path), cells


def export_order_details(
    ledger: DataFrame,
    sku_map: DataFrame,
    tax_locations: DataFrame | None,
    path: str,
    profiles: Sequence[Profile] = PROFILES,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Export order details for all months and countries as CSV that round-trips, sorted by month and shipment."""
    report = details.order_details(ledger, sku_map, profiles, tax_locations, period)
    return export_csv(sort_report(report), path)


def export_tax_report(
    raw_lines: DataFrame, path: str
) -> tuple[DataFrame, dict[str, str]]:
    """Export the province-level rows of raw tax files as one flat CSV table with the union of the files' columns.

    `raw_lines` comes from a table or `tax_files.read_lines`. Also returns the mapping to exported column names.
    """
    spark = raw_lines.sparkSession
    tax_load = ingest.stage_tax_files(
        Store(spark, new_scratch_path(spark, "tax")), raw_lines
    )
    return (
        export_csv(tax_load.state_rows.drop("row_seq"), path),
        tax_load.notes["tax_columns"],
    )
