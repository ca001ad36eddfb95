"""Clean and deduplicate the manually maintained sheets and the tax report into lookup tables with unique keys.

Users correct a sheet by re-entering a key further down, so deduplication keeps the row with the highest `row_seq`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from settlebook.functions.money import parse_cost
from settlebook.functions.rules import is_shipping_sku, tax_code
from settlebook.functions.text import column_name, quoted_col, null_to_empty, strip
from settlebook.profiles import CA, Profile
from settlebook.schemas import REQUIRED_TAX_COLUMNS, UNIT_COST_TYPE
from settlebook.validation import InputError, require_columns

logger = logging.getLogger(__name__)

# Cost sheet headers are not stable, so the SKU and cost columns are selected by their fixed 1-based positions.
COST_SKU_POSITION, COST_POSITION = 1, 11


@dataclass(frozen=True)
class Lookups:
    """Cleaned lookup tables used by a close.

    Attributes:
        sku_map: Output of `clean_sku_mapping`.
        costs: Output of `resolve_unit_costs`.
        tax_states: Output of `state_rows` for the tax report. If None, all locations and tax codes are empty.
        sheets: The raw mapping and cost sheets, if the lookups were built from them, for data quality reporting.
    """

    sku_map: DataFrame
    costs: DataFrame
    tax_states: DataFrame | None = None
    sheets: tuple[DataFrame, ...] = ()

    @property
    def tax_locations(self) -> DataFrame | None:
        """The output of `resolve_order_locations`, or None if there is no tax report."""
        return (
            None
            if self.tax_states is None
            else resolve_order_locations(self.tax_states)
        )

    @classmethod
    def from_sheets(
        cls,
        sku_mapping: DataFrame,
        landed_costs: DataFrame,
        fallback_costs: DataFrame,
        tax_report: DataFrame | None = None,
    ) -> "Lookups":
        """Validate and clean the raw sheets. An invalid sheet fails the job; an invalid tax report only logs a warning."""
        sku_map = clean_sku_mapping(sku_mapping)
        validate_cost_sheets(landed_costs, fallback_costs)
        tax_states = None
        if tax_report is not None:
            try:
                tax_states = state_rows(tax_report)
            except InputError as error:
                logger.warning("going on with empty tax locations and codes: %s", error)
        sheets = (sku_mapping, landed_costs, fallback_costs)
        return cls(
            sku_map,
            resolve_unit_costs(landed_costs, fallback_costs),
            tax_states,
            sheets,
        )


def select_by_header(
    sheet: DataFrame, names: Sequence[str], source_name: str
) -> DataFrame:
    """Select the columns in `names`, ignoring case, padding and word separators in the sheet's headers."""
    headers = [column_name(header) for header in sheet.columns]
    unique_headers = [
        name if headers.index(name) == index else f"_repeat_{index}"
        for index, name in enumerate(headers)
    ]
    renamed = sheet.toDF(*unique_headers)
    require_columns(renamed, names, source_name)
    return renamed.select([quoted_col(name) for name in names])


def parse_mapping_entries(sku_mapping: DataFrame) -> DataFrame:
    """Parse every mapping sheet row into `sku`, `master_sku` and `row_seq`. Values are trimmed; nulls become ''."""
    sheet = select_by_header(
        sku_mapping, ["channel_sku", "sku_backup", "row_seq"], "the SKU mapping"
    )
    return sheet.select(
        _clean_cell("channel_sku").alias("sku"),
        _clean_cell("sku_backup").alias("master_sku"),
        "row_seq",
    )


def get_keyed_mapping_entries(sku_mapping: DataFrame) -> DataFrame:
    """Return the rows of `parse_mapping_entries` that have a non-blank channel SKU."""
    return parse_mapping_entries(sku_mapping).filter(col("sku") != "")


def clean_sku_mapping(sku_mapping: DataFrame) -> DataFrame:
    """Deduplicate the mapping to the latest `master_sku` and `row_seq` per channel `sku`, even if that entry is blank."""
    return get_latest_entries(
        get_keyed_mapping_entries(sku_mapping), "sku", "master_sku"
    )


def filter_product_mappings(sku_map: DataFrame) -> DataFrame:
    """Keep only mappings to actual products, excluding blank master SKUs and the shipping SKU."""
    return sku_map.filter((col("master_sku") != "") & ~is_shipping_sku("master_sku"))


def get_latest_entries(entries: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return `value_col` and `row_seq` from the row with the highest `row_seq` for each `key_col`."""
    return entries.groupBy(key_col).agg(
        max_by(value_col, "row_seq").alias(value_col), F.max("row_seq").alias("row_seq")
    )


def parse_cost_entries(
    sheet: DataFrame, source_name: str = "the cost sheet"
) -> DataFrame:
    """Parse every cost sheet row into `master_sku`, `cell` and `row_seq`. Values are trimmed; nulls become ''."""
    require_columns(sheet, ["row_seq"], source_name)
    num_cols = len(sheet.columns) - 1
    if num_cols < COST_POSITION:
        raise InputError(
            f"{source_name} has {num_cols} columns, but the cost must be in column {COST_POSITION}"
        )
    positions = iter(range(1, num_cols + 1))
    renamed = sheet.toDF(
        *(
            header if header == "row_seq" else f"c{next(positions)}"
            for header in sheet.columns
        )
    )
    return renamed.select(
        _clean_cell(f"c{COST_SKU_POSITION}").alias("master_sku"),
        _clean_cell(f"c{COST_POSITION}").alias("cell"),
        "row_seq",
    )


def validate_cost_sheets(landed_costs: DataFrame, fallback_costs: DataFrame) -> None:
    """Raise `InputError` if a cost sheet has too few columns or no SKUs, since the import would be missing its costs."""
    for sheet, source_name in (
        (landed_costs, "the landed cost sheet"),
        (fallback_costs, "the fallback cost sheet"),
    ):
        if (
            parse_cost_entries(sheet, source_name)
            .filter(col("master_sku") != "")
            .isEmpty()
        ):
            raise InputError(f"{source_name} lists no SKU")


def resolve_unit_costs(landed_costs: DataFrame, fallback_costs: DataFrame) -> DataFrame:
    """Return both costs, the `product_cost` to book, its `cost_source` and `row_seq` per `master_sku` in either sheet.

    Blank or invalid costs are treated as 0. A landed cost takes precedence over the fallback even in that case,
    and the shipping SKU always costs 0.
    """
    landed = _parse_costs(landed_costs).toDF("master_sku", "landed_cost", "landed_row")
    fallback = _parse_costs(fallback_costs).toDF(
        "master_sku", "fallback_cost", "fallback_row"
    )
    latest_costs = (
        landed.unionByName(fallback, allowMissingColumns=True)
        .groupBy("master_sku")
        .agg(
            max_by("landed_cost", "landed_row").alias("landed_cost"),
            max_by("fallback_cost", "fallback_row").alias("fallback_cost"),
            coalesce(F.max("landed_row"), F.max("fallback_row")).alias("row_seq"),
        )
    )
    is_shipping = is_shipping_sku("master_sku")
    cost = when(is_shipping, 0).otherwise(coalesce("landed_cost", "fallback_cost"))
    source = (
        when(is_shipping, "shipping")
        .when(col("landed_cost").isNotNull(), "landed")
        .otherwise("fallback")
    )
    return latest_costs.withColumns(
        {"product_cost": cost.cast(UNIT_COST_TYPE), "cost_source": source}
    )


def _parse_costs(sheet: DataFrame) -> DataFrame:
    cost = coalesce(parse_cost(col("cell")), lit(0)).cast(UNIT_COST_TYPE)
    return (
        parse_cost_entries(sheet)
        .filter(col("master_sku") != "")
        .select("master_sku", cost, "row_seq")
    )


def is_state_row() -> Column:
    """Match tax report rows at the province or territory level."""
    return col("jurisdiction_level") == "State"


def state_rows(tax_report: DataFrame) -> DataFrame:
    """Return the province-level rows of a tax report, keeping all columns and normalising their names."""
    names = dict.fromkeys(
        [*map(column_name, tax_report.columns), *REQUIRED_TAX_COLUMNS, "row_seq"]
    )
    return select_by_header(tax_report, list(names), "the tax report").filter(
        is_state_row()
    )


def parse_location_entries(tax_states: DataFrame) -> DataFrame:
    """Parse `state_rows` into trimmed `order_id` and `tax_location` plus `row_seq`, dropping rows where either is blank."""
    order_id = _clean_cell("order_id").alias("order_id")
    location = _clean_cell("jurisdiction_name").alias("tax_location")
    entries = tax_states.select(order_id, location, "row_seq")
    return entries.filter((col("order_id") != "") & (col("tax_location") != ""))


def resolve_order_locations(tax_states: DataFrame) -> DataFrame:
    """Return the `tax_location` from the latest state row for each `order_id`."""
    return get_latest_entries(
        parse_location_entries(tax_states), "order_id", "tax_location"
    ).drop("row_seq")


def resolve_order_tax_codes(tax_report: DataFrame, profile: Profile = CA) -> DataFrame:
    """Return each order's `tax_location` and the `tax_code` that the profile maps it to."""
    locations = resolve_order_locations(state_rows(tax_report))
    return locations.withColumn(
        "tax_code", tax_code(col("tax_location"), profile.tax_codes)
    )


def _clean_cell(name: str) -> Column:
    return null_to_empty(strip(col(name).cast("string")))
