"""Marketplace profiles: the per-marketplace configuration for a monthly close.

A settlement report labels each amount with a description and a type. Together they form its
*component*, written `description:type`. A profile defines which components are summed into each measure.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from decimal import Decimal, InvalidOperation
from typing import Any

from settlebook.validation import InputError

# Amount types, spelled as in the settlement reports.
ITEM_PRICE = "ItemPrice"
WITHHELD_TAX = "ItemWithheldTax"
PROMOTION = "Promotion"
TAX = "Tax"
ITEM_FEES = "ItemFees"

# Amount types that make up the buyer's payment. All others are seller expenses or credits.
BUYER_AMOUNT_TYPES = (ITEM_PRICE, WITHHELD_TAX, PROMOTION, TAX)

# Components for tax charged to the buyer, before marketplace withholding.
COLLECTED_TAX = (
    "Tax:ItemPrice",
    "ShippingTax:ItemPrice",
    "GiftWrapTax:ItemPrice",
    "Shipping:Tax",
)

# Components that sum to shipping tax net of all withholding.
NET_SHIPPING_TAX = (
    "ShippingTax:ItemPrice",
    "MarketplaceFacilitatorTax-Shipping:ItemWithheldTax",
    "MarketplaceFacilitatorVATTax-Shipping:ItemWithheldTax",
    "MarketplaceFacilitatorVAT-Shipping:ItemWithheldTax",
    "LowValueGoodsTax-Shipping:ItemWithheldTax",
)

# The accounting system's tax code for each Canadian province and territory.
CANADIAN_TAX_CODES = {
    "ALBERTA": "GST",
    "BRITISH COLUMBIA": "GST",
    "MANITOBA": "GST",
    "NEW BRUNSWICK": "HST NB 2016",
    "NEWFOUNDLAND AND LABRADOR": "HST NL 2016",
    "NORTHWEST TERRITORIES": "GST",
    "NOVA SCOTIA": "HST NS 2025",
    "NUNAVUT": "GST",
    "ONTARIO": "HST ON",
    "PRINCE EDWARD ISLAND": "HST PEI",
    "QUEBEC": "GST",
    "SASKATCHEWAN": "GST",
    "YUKON TERRITORY": "GST",
}


@dataclass(frozen=True)
class DateForm:
    """A report date format: the order of year (`y`), month (`m`) and day (`d`), and the separator."""

    order: str
    separator: str

    def __post_init__(self) -> None:
        if sorted(self.order) != ["d", "m", "y"] or not self.separator:
            raise InputError(
                f"a date form needs an order of y, m and d and a separator, not {self}"
            )


YEAR_FIRST = DateForm("ymd", "-")
DAY_FIRST = DateForm("dmy", ".")


@dataclass(frozen=True)
class Measures:
    """The components summed into each monetary measure of an item. Amounts are signed, so discounts reduce the total."""

    product_amount: tuple[str, ...] = ("Principal:ItemPrice", "Principal:Promotion")
    product_tax: tuple[str, ...] = (
        "Tax:ItemPrice",
        "MarketplaceFacilitatorTax-Principal:ItemWithheldTax",
        "MarketplaceFacilitatorVAT-Principal:ItemWithheldTax",
        "LowValueGoodsTax-Principal:ItemWithheldTax",
    )
    shipping: tuple[str, ...] = ("Shipping:ItemPrice", "Shipping:Promotion")
    shipping_tax: tuple[str, ...] = ()
    giftwrap: tuple[str, ...] = ("GiftWrap:ItemPrice", "GiftWrap:Promotion")
    giftwrap_tax: tuple[str, ...] = (
        "GiftWrapTax:ItemPrice",
        "MarketplaceFacilitatorTax-Other:ItemWithheldTax",
    )

    def __post_init__(self) -> None:
        all_components = [
            component
            for components in self.by_name().values()
            for component in components
        ]
        duplicates = sorted(
            {
                component
                for component in all_components
                if all_components.count(component) > 1
            }
        )
        if duplicates:
            raise InputError(
                f"components listed twice would be booked twice: {', '.join(duplicates)}"
            )

    def by_name(self) -> dict[str, tuple[str, ...]]:
        """Return each measure's components, keyed by column name."""
        return {measure.name: getattr(self, measure.name) for measure in fields(self)}


MEASURE_NAMES = tuple(measure.name for measure in fields(Measures))


@dataclass(frozen=True)
class Profile:
    """Configuration for one marketplace's close.

    Attributes:
        country: The country whose ledger rows the profile applies to.
        marketplace: The `marketplace_name` whose orders are booked (the *home* marketplace).
        date_form: The date format used in the country's reports.
        order_amount_types: The amount types that qualify an item for the order report.
        measures: The components of each measure.
        default_cost: The unit cost for a master SKU missing from both cost sheets; None leaves it unknown.
        tax_codes: Tax codes keyed by uppercase location. If empty, the import is not split by tax code.
    """

    country: str
    marketplace: str
    date_form: DateForm = YEAR_FIRST
    order_amount_types: tuple[str, ...] = (ITEM_PRICE, WITHHELD_TAX, PROMOTION)
    measures: Measures = field(default_factory=Measures)
    default_cost: Decimal | None = None
    tax_codes: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, Any]) -> "Profile":
        """Return a copy with attributes overridden by `settings`, such as a parsed JSON file.

        Within `measures`, only the specified measures are overridden.
        """
        parsers = {
            "country": str,
            "marketplace": str,
            "date_form": lambda options: DateForm(**options),
            "order_amount_types": _to_string_tuple,
            "measures": lambda measures: replace(
                self.measures,
                **{name: _to_string_tuple(v) for name, v in measures.items()},
            ),
            "default_cost": lambda cost: None if cost is None else Decimal(str(cost)),
            "tax_codes": lambda codes: {
                location.upper(): code for location, code in codes.items()
            },
        }
        overrides = {}
        for name, value in settings.items():
            if name not in parsers:
                raise InputError(
                    f"unknown profile setting {name!r}; known are {', '.join(parsers)}"
                )
            try:
                overrides[name] = parsers[name](value)
            except (TypeError, AttributeError, InvalidOperation) as error:
                raise InputError(
                    f"profile setting {name!r} cannot be {value!r}"
                ) from error
        return replace(self, **overrides)


def _to_string_tuple(values: Any) -> tuple[str, ...]:
    if not isinstance(values, list | tuple) or not all(
        isinstance(value, str) for value in values
    ):
        raise TypeError("expected a list of texts")
    return tuple(values)


US = Profile(country="US", marketplace="Market-US")

CA = Profile(
    country="CA",
    marketplace="Market-CA",
    date_form=DAY_FIRST,
    order_amount_types=BUYER_AMOUNT_TYPES,
    measures=Measures(
        shipping_tax=(
            "ShippingTax:ItemPrice",
            "Shipping:Tax",
            "MarketplaceFacilitatorTax-Shipping:ItemWithheldTax",
        )
    ),
    default_cost=Decimal(0),
    tax_codes=CANADIAN_TAX_CODES,
)

PROFILES = (US, CA)
