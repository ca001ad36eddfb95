"""Product reports: SKU profitability, price-volume variance, ABC classification and promotion costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, when

from settlebook.distributed.running import with_running_totals
from settlebook.functions.dates import (
    date_range_aggregates,
    month_start,
    calendar_months_between,
)
from settlebook.functions.money import divide_half_even, safe_ratio, total, total_units
from settlebook.functions.rows import (
    is_booked,
    is_order,
    is_principal,
    is_refund,
    has_amount_type,
)
from settlebook.functions.text import null_to_empty
from settlebook.operators.imports import booked_cost
from settlebook.operators.sales import aggregate_master_sku_sales, roll_up_to_master
from settlebook.profiles import ITEM_FEES, PROMOTION
from settlebook.schemas import TOTAL_TYPE, TOTAL_COST_TYPE


def compute_sku_profitability(
    postings: DataFrame, sku_map: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute monthly `profit` per master SKU, net of discounts, refunds, fees and cost; null if the cost is unknown."""
    month_group_cols = ["country", "month_key"]
    is_product_amount = col("measure") == "product_amount"
    sku_totals = (
        postings.filter((is_order() | is_refund()) & is_booked())
        .groupBy(*month_group_cols, "sku")
        .agg(
            total_units(where=is_order() & is_principal()).alias("units"),
            total(where=is_order() & is_product_amount).alias("net_sales"),
            total(where=is_refund() & is_product_amount).alias("refunds"),
            total(where=has_amount_type(ITEM_FEES)).alias("fees"),
        )
    )
    product_totals = roll_up_to_master(sku_totals, sku_map, month_group_cols)
    total_cost = (booked_cost(default_cost=lit(None)) * col("units")).cast(
        TOTAL_COST_TYPE
    )
    profit = (col("net_sales") + col("refunds") + col("fees") - total_cost).cast(
        TOTAL_COST_TYPE
    )
    return product_totals.join(costs, "master_sku", "left").select(
        *product_totals.columns, total_cost.alias("total_cost"), profit.alias("profit")
    )


def compute_price_volume_variance(postings: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Decompose each master SKU's month-over-month sales change into volume and price effects that sum to it exactly.

    `volume_effect` is the change in units valued at the previous month's price; `price_effect` is the residual.
    Both months must have positive units.
    """
    sku_window = Window.partitionBy("country", "master_sku").orderBy("month_key")
    monthly_sales = aggregate_master_sku_sales(postings, sku_map).filter(
        col("units") > 0
    )
    month_over_month = (
        monthly_sales.withColumns(
            {
                f"previous_{name}": lag(name).over(sku_window)
                for name in ("units", "sales", "month_key")
            }
        )
        .filter(
            calendar_months_between(
                month_start("previous_month_key"), month_start("month_key")
            )
            == 1
        )
        .drop("previous_month_key")
    )
    previous_units = col("previous_units")
    previous_sales = col("previous_sales")
    volume_effect = divide_half_even(
        (col("units") - previous_units) * previous_sales, previous_units
    )
    price_effect = (col("sales") - previous_sales - col("volume_effect")).cast(
        TOTAL_TYPE
    )
    return month_over_month.withColumn("volume_effect", volume_effect).withColumn(
        "price_effect", price_effect
    )


def rank_skus_by_revenue(
    postings: DataFrame, sku_map: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank master SKUs by sales per country and assign ABC classes by the cumulative share of higher-ranked SKUs."""
    sales = col("sales")
    product_sales = aggregate_master_sku_sales(
        postings, sku_map.filter(col("master_sku") != ""), by=["country"]
    ).filter(sales > 0)
    ranked = with_running_totals(
        product_sales.drop("units"),
        ["country"],
        [desc("sales"), "master_sku"],
        {"rank": lit(1), "sales": sales},
    )
    preceding_sales_x100 = (col("running_sales") - sales) * 100
    country_sales = col("group_sales")
    return ranked.select(
        "country",
        "master_sku",
        "sales",
        col("running_rank").alias("sales_rank"),
        safe_ratio(col("running_sales"), country_sales).alias("cumulative_share"),
        when(preceding_sales_x100 < country_sales * a_percent, "A")
        .when(preceding_sales_x100 < country_sales * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_promotion_costs(postings: DataFrame) -> DataFrame:
    """Return each promotion's total discount and the sales of the orders that used it.

    An order is counted once, with its full sales, under each promotion it used.
    """
    is_promotion = has_amount_type(PROMOTION)
    order_postings = postings.filter(
        is_order()
        & (is_promotion | is_principal())
        & col("order_id").isNotNull()
        & is_booked()
    )
    # Aggregate each order to one row per promotion, plus a row with a null promotion that holds its sales.
    promotion_id = when(is_promotion, null_to_empty("promotion_id")).alias(
        "promotion_id"
    )
    order_promotions = order_postings.groupBy("country", "order_id", promotion_id).agg(
        total().alias("amount"),
        total(where=col("amount_description") == "Shipping").alias("shipping"),
        *date_range_aggregates(),
    )
    is_sales_row = col("promotion_id").isNull()
    order_sales = F.sum(when(is_sales_row, col("amount"))).over(
        Window.partitionBy("country", "order_id")
    )
    return (
        order_promotions.withColumn("order_sales", order_sales)
        .filter(~is_sales_row)
        .groupBy("country", "promotion_id")
        .agg(
            count("*").alias("order_count"),
            (-total()).alias("discount"),
            (-total("shipping")).alias("shipping_discount"),
            total("order_sales").alias("order_sales"),
            *date_range_aggregates("first_day", "last_day"),
        )
    )
