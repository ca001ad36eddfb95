"""Data quality and reconciliation queries for the inputs and outputs of a close."""

from pyspark.sql import DataFrame, SparkSession

from settlebook.controls import audit, catalog, diagnostics, payouts, settlements, tax
from settlebook.profiles import CA
from settlebook.queries.inputs import QueryInputs
from settlebook.sources import settlement_files


def posting_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest posting date for each country."""
    return settlements.posting_date_bounds(QueryInputs(spark, data_dir).ledger)


def settlement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loaded file's control total with its declared payout and report its posting dates."""
    return settlements.check_settlement_totals(QueryInputs(spark, data_dir).ledger)


def settlement_file_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw settlement file is readable, dated and balanced before ingestion."""
    return settlements.run_file_preflight(
        settlement_files.parse_lines(QueryInputs(spark, data_dir).settlement_file_lines)
    )


def redelivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivery of a settlement against the previous delivery."""
    return settlements.diff_redeliveries(QueryInputs(spark, data_dir).ledger)


def settlement_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and overlapping settlement periods per store."""
    return settlements.find_period_gaps(QueryInputs(spark, data_dir).ledger)


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postings per store and month that arrived after the close on the 21st of the next month."""
    return settlements.find_late_restatements(QueryInputs(spark, data_dir).postings)


def linked_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group settlements that share order items and must be processed together."""
    return settlements.linked_settlements(QueryInputs(spark, data_dir).ledger)


def bank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared payouts with bank deposits, including unmatched deposits."""
    inputs = QueryInputs(spark, data_dir)
    return payouts.reconcile_bank_deposits(inputs.ledger, inputs.bank_statement)


def payout_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one journal entry per settlement, balancing its sales, refunds, fees and tax against the deposit."""
    inputs = QueryInputs(spark, data_dir)
    reconciliation = payouts.reconcile_bank_deposits(
        inputs.ledger, inputs.bank_statement
    )
    return payouts.payout_journal(inputs.ledger, reconciliation, inputs.sku_map)


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15 diagnostic counts of the records a close reads, drops and repairs, with their amounts."""
    inputs = QueryInputs(spark, data_dir)
    return diagnostics.run_diagnostics(
        inputs.postings,
        inputs.tax_report,
        inputs.sku_mapping,
        inputs.landed_costs,
        inputs.fallback_costs,
    )


def ledger_to_import_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between the control total and the accounting import by country and month."""
    inputs = QueryInputs(spark, data_dir)
    return diagnostics.build_ledger_to_import_bridge(inputs.postings, inputs.sku_map)


def ignored_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price, tax and promotion components that are excluded from the order reports."""
    return diagnostics.find_ignored_components(QueryInputs(spark, data_dir).postings)


def lookup_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with blank keys, duplicate keys or invalid values in the three manually maintained sheets."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.find_lookup_issues(
        inputs.sku_mapping, inputs.landed_costs, inputs.fallback_costs
    )


def unmapped_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold SKUs without a valid master SKU and report the affected sales."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.find_unmapped_skus(inputs.postings, inputs.sku_map)


def suggest_sku_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a master SKU for each unmapped ledger SKU, based on the most similar mapped SKU."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.suggest_mappings(inputs.ledger, inputs.sku_map)


def cost_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold master SKUs whose cost is missing, non-positive or shadowed by an invalid landed cost."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.find_missing_costs(inputs.postings, inputs.sku_map, inputs.costs)


def sku_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mapped SKU's rename chain to its final name, flagging cycles."""
    return catalog.resolve_mapping_chains(QueryInputs(spark, data_dir).sku_map)


def sku_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs linked by any current or past mapping entry into families (connected components)."""
    return catalog.group_sku_families(QueryInputs(spark, data_dir).sku_mapping)


def tax_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Canadian order's tax in the ledger with the tax report."""
    inputs = QueryInputs(spark, data_dir)
    return tax.reconcile_tax_report(inputs.postings_of(CA), inputs.tax_report)


def tax_rate_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Canadian order items that were not taxed at the typical rate for their province and month."""
    inputs = QueryInputs(spark, data_dir)
    return tax.find_tax_rate_exceptions(inputs.postings_of(CA), inputs.tax_locations)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines priced above three times or below one third of their SKU's median unit price."""
    return audit.find_unit_price_outliers(QueryInputs(spark, data_dir).postings)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary-unit sample of 200 points per country for auditors to trace to source."""
    return audit.draw_monetary_unit_sample(QueryInputs(spark, data_dir).ledger)
