"""Input tables and the derived DataFrames shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from settlebook.operators.lookups import (
    Lookups,
    clean_sku_mapping,
    resolve_order_locations,
    state_rows,
    resolve_unit_costs,
)
from settlebook.operators.postings import classify, postings_of
from settlebook.profiles import Profile
from settlebook.sources.sheets import read_tax_report
from settlebook.sources.tables import Tables


class QueryInputs(Tables):
    """Extends `Tables` with classified and cleaned DataFrames. Tables are loaded lazily on first access."""

    @cached_property
    def postings(self) -> DataFrame:
        """The full ledger, classified using the built-in profiles."""
        return classify(self.ledger)

    def postings_of(self, profile: Profile) -> DataFrame:
        """Return the classified ledger rows for the profile's country."""
        return postings_of(self.ledger, profile)

    @cached_property
    def sku_map(self) -> DataFrame:
        """The SKU mapping, deduplicated to one master SKU per channel SKU."""
        return clean_sku_mapping(self.sku_mapping)

    @cached_property
    def costs(self) -> DataFrame:
        """One unit cost per master SKU. Empty sheets are allowed and mean that no costs are known."""
        return resolve_unit_costs(self.landed_costs, self.fallback_costs)

    @cached_property
    def tax_locations(self) -> DataFrame:
        """One tax location per order."""
        return resolve_order_locations(state_rows(self.tax_report))

    def lookups(self, *, with_tax_report: bool = False) -> Lookups:
        """Return the validated lookup tables for an import. Raises `InputError` if a sheet is invalid."""
        tax_report = (
            read_tax_report(self.spark, self.path("tax_report"))
            if with_tax_report
            else None
        )
        return Lookups.from_sheets(
            self.sku_mapping, self.landed_costs, self.fallback_costs, tax_report
        )
