"""Check ledger tax against the tax report and against each province's most common rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, upper, when

from settlebook.distributed.joins import lookup_join
from settlebook.functions.money import whole_percent
from settlebook.functions.rows import is_order
from settlebook.functions.text import strip
from settlebook.operators.items import COMPONENT_COLUMNS, pivot_item_components
from settlebook.profiles import COLLECTED_TAX
from settlebook.schemas import ITEM_KEY, TOTAL_TYPE
from settlebook.storage.scratch import materialize

_TAXED_COLUMNS = {
    "base": (
        *COMPONENT_COLUMNS["principal"],
        *COMPONENT_COLUMNS["principal_promotion"],
    ),
    "tax": COMPONENT_COLUMNS["tax"],
}


def reconcile_tax_report(postings: DataFrame, tax_report: DataFrame) -> DataFrame:
    """Compare the tax collected in `postings` with the reported shipment tax, for every order in either source.

    The two sides are unioned and aggregated together, which takes one shuffle and no join.
    """
    collected_tax = when(col("component").isin(*COLLECTED_TAX), col("amount"))
    ledger_side = postings.filter(
        is_order() & col("is_home") & col("order_id").isNotNull()
    ).select("order_id", coalesce(collected_tax, lit(0)).alias("ledger_tax"))
    report_side = (
        tax_report.filter(col("transaction_type") == "SHIPMENT")
        .select(
            strip("order_id").alias("order_id"),
            coalesce("tax_amount", lit(0)).alias("report_tax"),
        )
        .filter(col("order_id") != "")
    )
    order_totals = (
        ledger_side.unionByName(report_side, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *(
                F.sum(name).cast(TOTAL_TYPE).alias(name)
                for name in ("ledger_tax", "report_tax")
            )
        )
    )
    difference = (col("ledger_tax") - col("report_tax")).cast(TOTAL_TYPE)
    status = (
        when(col("report_tax").isNull(), "ledger_only")
        .when(col("ledger_tax").isNull(), "report_only")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return order_totals.withColumns({"difference": difference, "status": status})


def find_tax_rate_exceptions(
    postings: DataFrame, tax_locations: DataFrame
) -> DataFrame:
    """Find order items whose tax rate differs from the most common rate for their province and month.

    Rates are whole percentages of the discounted price, before withholding. Ties resolve to the lowest rate.
    """
    component_rows = postings.filter(
        col("component").isin(
            [name for names in _TAXED_COLUMNS.values() for name in names]
        )
    )
    items = pivot_item_components(component_rows, _TAXED_COLUMNS).filter(
        col("base") > 0
    )
    item_rates = lookup_join(
        items, tax_locations, ["order_id"], "inner", keys_from=component_rows
    ).select(
        "month_key",
        *ITEM_KEY,
        upper("tax_location").alias("province"),
        *_TAXED_COLUMNS,
        whole_percent(col("tax"), col("base"))
        .try_cast("bigint")
        .alias("charged_percent"),
    )
    item_rates = materialize(item_rates, "rates")

    group_key = ["month_key", "province"]
    modal_rates = (
        item_rates.groupBy(*group_key, "charged_percent")
        .agg((-count("*")).alias("rarity"))
        .groupBy(group_key)
        .agg(
            F.min(struct("rarity", "charged_percent"))["charged_percent"].alias(
                "usual_percent"
            )
        )
    )
    return lookup_join(item_rates, modal_rates, group_key).filter(
        col("charged_percent") != col("usual_percent")
    )
