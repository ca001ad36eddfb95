"""Column names and data types shared across tables."""

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
UNIT_COST_TYPE = "decimal(18,6)"
TOTAL_COST_TYPE = "decimal(38,6)"

ITEM_KEY = ("order_id", "shipment_id", "sku")

# Lineage columns of a ledger row: source file, line number and account.
ORIGIN_COLUMNS = ("file_id", "line_no", "store_code", "country")

# Schema of a marketplace settlement report: 24 columns, in source file order.
REPORT_COLUMNS = {
    "settlement_id": "bigint",
    "settlement_start_date": "string",
    "settlement_end_date": "string",
    "deposit_date": "string",
    "total_amount": AMOUNT_TYPE,
    "currency": "string",
    "transaction_type": "string",
    "order_id": "string",
    "merchant_order_id": "string",
    "adjustment_id": "string",
    "shipment_id": "string",
    "marketplace_name": "string",
    "amount_type": "string",
    "amount_description": "string",
    "amount": AMOUNT_TYPE,
    "fulfillment_id": "string",
    "posted_date": "string",
    "posted_date_time": "string",
    "order_item_code": "bigint",
    "merchant_order_item_id": "string",
    "merchant_adjustment_item_id": "string",
    "sku": "string",
    "quantity_purchased": "bigint",
    "promotion_id": "string",
}

# Marketplace tax report columns that the library recognizes.
TAX_REPORT_COLUMNS = (
    "order_id",
    "order_date",
    "transaction_type",
    "shipment_id",
    "sku",
    "ship_to_city",
    "jurisdiction_level",
    "jurisdiction_name",
    "taxable_amount",
    "tax_amount",
)
REQUIRED_TAX_COLUMNS = ("order_id", "jurisdiction_level", "jurisdiction_name")
