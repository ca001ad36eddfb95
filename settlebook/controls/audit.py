"""Select individual ledger lines for manual audit. Lines that were loaded more than once are deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, shiftright, when

from settlebook.distributed.joins import lookup_join
from settlebook.distributed.running import exact_quantiles, with_running_totals
from settlebook.functions.money import divide_half_even, total
from settlebook.functions.rows import is_sale
from settlebook.operators.deliveries import deduplicate_lines
from settlebook.schemas import AMOUNT_TYPE, TOTAL_TYPE


def find_unit_price_outliers(
    postings: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return sale lines whose unit price is more than `factor` times above or below their SKU's exact lower median.

    The median is computed from line counts per price, so no single task has to hold all lines of a SKU.
    """
    amount = col("amount")
    quantity = col("quantity_purchased")
    unit_price = (
        when(quantity == 1, amount)
        .otherwise(divide_half_even(amount, quantity))
        .cast(AMOUNT_TYPE)
    )
    product_keys = ["country", "sku"]
    sale_lines = postings.filter(
        is_sale() & col("sku").isNotNull() & (amount > 0) & (quantity > 0)
    ).select("file_id", "line_no", *product_keys, unit_price.alias("unit_price"))

    price_stats = exact_quantiles(
        sale_lines.distinct(), product_keys, "unit_price", {"median_price": 50}
    )
    medians = price_stats.filter(col("row_count") >= min_lines).drop("row_count")

    price = col("unit_price")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    return (
        lookup_join(sale_lines, medians, product_keys, "inner")
        .filter(is_outlier)
        .distinct()
    )


def draw_monetary_unit_sample(
    ledger: DataFrame, sample_size: int = 200, block_bits: int = 12
) -> DataFrame:
    """Draw a deterministic sample of lines per country in which every monetary unit has equal selection probability.

    `sample_size` evenly spaced points on the cumulative absolute amount, in file order, select the lines;
    `hits` is the number of points that fall in a line. The points are first located using totals per block
    of `2 ** block_bits` line numbers, so only blocks that contain a point need a line-level sort.
    """
    lines = ledger.filter(col("amount") != 0).select(
        "country",
        "file_id",
        shiftright("line_no", block_bits).alias("block"),
        "line_no",
        "amount",
    )
    block_keys = ["country", "file_id", "block"]
    block_totals = (
        deduplicate_lines(lines)
        .groupBy(block_keys)
        .agg(total(F.abs("amount")).alias("money"))
    )
    block_totals = with_running_totals(
        block_totals, ["country"], ["file_id", "block"], {"money": col("money")}
    )

    def count_points_between(start: Column, end: Column) -> Column:
        return _count_sample_points(end, sample_size) - _count_sample_points(
            start, sample_size
        )

    block_start = (col("running_money") - col("money")).cast(TOTAL_TYPE)
    sampled_blocks = block_totals.filter(
        count_points_between(block_start, col("running_money")) > 0
    ).select(*block_keys, block_start.alias("block_start"), "group_money")

    running_window = (
        Window.partitionBy(block_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("running_total")
    return (
        lookup_join(lines, sampled_blocks, block_keys, "inner")
        .distinct()
        .withColumn(
            "running_total",
            (col("block_start") + F.sum(F.abs("amount")).over(running_window)).cast(
                TOTAL_TYPE
            ),
        )
        .withColumn(
            "hits",
            count_points_between(running_total - F.abs("amount"), running_total).cast(
                "int"
            ),
        )
        .filter(col("hits") > 0)
        .select("country", "file_id", "line_no", "amount", "running_total", "hits")
    )


def _count_sample_points(cumulative_amount: Column, sample_size: int) -> Column:
    """Count sample points at or below `cumulative_amount`. Point k is at (k - 1/2) / `sample_size` of the country total."""
    country_total = col("group_money").cast(TOTAL_TYPE)
    return call_function(
        "div",
        cumulative_amount.cast(TOTAL_TYPE) * (2 * sample_size) + country_total,
        country_total * 2,
    )
