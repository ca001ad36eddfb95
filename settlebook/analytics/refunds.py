"""Match refunds to purchases. Purchases are keyed by order and SKU, since many refunds have no shipment ID.

Rows are pre-aggregated by day or month, so each window partition holds at most one row per calendar period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    last,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from settlebook.functions.dates import month_key, calendar_months_between
from settlebook.functions.money import safe_ratio, total
from settlebook.functions.rows import (
    has_purchase_key,
    has_posting_date,
    is_order,
    is_principal,
    is_refund,
)
from settlebook.schemas import TOTAL_TYPE

PURCHASE_KEY = ("country", "order_id", "sku")


def filter_purchase_rows(postings: DataFrame) -> DataFrame:
    """Return home-marketplace order and refund principal rows that have a purchase key, including undated rows."""
    return postings.filter(
        (is_order() | is_refund())
        & is_principal()
        & col("is_home")
        & has_purchase_key()
    )


def _aggregate_sales_and_refunds(postings: DataFrame, period_col: Column) -> DataFrame:
    """Sum `sale_amount` and signed `refund_amount` per purchase and period; each is null if it has no matching rows."""
    amount = coalesce("amount", lit(0))
    return (
        filter_purchase_rows(postings)
        .filter(has_posting_date())
        .groupBy(*PURCHASE_KEY, period_col)
        .agg(
            F.sum(when(is_order(), amount)).cast(TOTAL_TYPE).alias("sale_amount"),
            F.sum(when(is_refund(), amount)).cast(TOTAL_TYPE).alias("refund_amount"),
        )
    )


def match_refunds_to_sales(postings: DataFrame) -> DataFrame:
    """Match each purchase's daily refund total to its latest sale on or before that day, or to nulls if there is none."""
    daily_totals = _aggregate_sales_and_refunds(postings, col("posting_day"))
    as_of_window = (
        Window.partitionBy(*PURCHASE_KEY)
        .orderBy("posting_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sale_day = when(col("sale_amount").isNotNull(), col("posting_day"))
    matched = daily_totals.select(
        *PURCHASE_KEY,
        col("posting_day").alias("refund_day"),
        "refund_amount",
        F.max(sale_day).over(as_of_window).alias("sale_day"),
        last("sale_amount", ignorenulls=True).over(as_of_window).alias("sale_amount"),
    )
    return matched.filter(col("refund_amount").isNotNull()).withColumns(
        {
            "days_since_sale": datediff("refund_day", "sale_day"),
            "crosses_month": calendar_months_between("sale_day", "refund_day") != 0,
        }
    )


def compute_refund_cohorts(postings: DataFrame) -> DataFrame:
    """Compute the refunded amount and `cumulative_rate` for each monthly cohort at 0, 1, 2 ... `months_after`.

    A purchase's cohort is the month of its first sale. Refunds without a matching sale are ignored.
    """
    monthly_totals = _aggregate_sales_and_refunds(
        postings, trunc("posting_day", "month").alias("month")
    )
    first_sale_month = F.min(when(col("sale_amount").isNotNull(), col("month"))).over(
        Window.partitionBy(*PURCHASE_KEY)
    )
    cohort_keys = ["country", "cohort_month"]
    totals_by_age = (
        monthly_totals.withColumn("first_sale", first_sale_month)
        .filter(col("first_sale").isNotNull())
        .withColumn("cohort_month", month_key("first_sale"))
        .withColumn(
            "age", greatest(calendar_months_between("first_sale", "month"), lit(0))
        )
        .groupBy(*cohort_keys, "age")
        .agg(
            total("sale_amount").alias("sales"),
            (-F.sum("refund_amount")).alias("refunded"),
        )
    )
    # The collected map stays small: at most one entry per calendar month.
    cohorts = totals_by_age.groupBy(cohort_keys).agg(
        total("sales").alias("cohort_sales"),
        F.max(when(col("refunded").isNotNull(), col("age")).otherwise(0)).alias(
            "last_age"
        ),
        map_from_entries(collect_list(struct("age", "refunded"))).alias("by_age"),
    )
    refunded = coalesce(try_element_at("by_age", "months_after"), lit(0)).cast(
        TOTAL_TYPE
    )
    cumulative_refunded = F.sum("refunded").over(
        Window.partitionBy(cohort_keys).orderBy("months_after")
    )
    return (
        cohorts.withColumn("months_after", explode(sequence(lit(0), "last_age")))
        .select(
            *cohort_keys, "months_after", "cohort_sales", refunded.alias("refunded")
        )
        .withColumn(
            "cumulative_rate", safe_ratio(cumulative_refunded, col("cohort_sales"))
        )
    )
