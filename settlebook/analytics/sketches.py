"""Order statistics from mergeable sketches: each task shuffles a few kilobytes per group instead of raw rows.

A large scan produces too many sketches for a single task to merge, so they are pre-merged by shard.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from settlebook.distributed.running import exact_quantiles
from settlebook.functions.money import total
from settlebook.functions.rows import is_sale

ROLLUP_LABEL = "all"

_MONTH_GROUP_COLUMNS = ["country", "month_key"]
_NUM_SHARDS = 1_024
_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def estimate_distinct_orders(
    postings: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct orders and SKUs sold per country and month with HyperLogLog. Rollup rows are labeled `all`.

    The default precision gives a standard error of about 0.8%. Rollup rows merge the monthly
    sketches, so an order that spans months is counted once and the ledger is scanned once.
    """
    source_col_by_alias = {"order_estimate": "order_id", "sku_estimate": "sku"}
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision_bits
        ).alias(name)
        for name, column in source_col_by_alias.items()
    ]
    shard_sketches = (
        postings.filter(is_sale())
        .groupBy(*_MONTH_GROUP_COLUMNS, _shard_id())
        .agg(count("*").alias("row_count"), *sketches)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in source_col_by_alias
    ]
    return (
        shard_sketches.rollup(_MONTH_GROUP_COLUMNS)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .fillna(ROLLUP_LABEL, _MONTH_GROUP_COLUMNS)
    )


def compute_order_value_quantiles(postings: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of order value per country and month.

    No sketch is used: prices repeat, so the counts per distinct value are already compact, and quantile
    sketches store doubles, which lose cent precision on large amounts.
    """
    sales = postings.filter(is_sale() & col("order_id").isNotNull())
    order_values = sales.groupBy(*_MONTH_GROUP_COLUMNS, "order_id").agg(
        total().alias("value")
    )
    return exact_quantiles(
        order_values, _MONTH_GROUP_COLUMNS, "value", _PERCENTILES
    ).withColumnRenamed("row_count", "order_count")


def find_frequent_skus(
    postings: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all SKUs with at least `min_share` of a country's sale lines, and none below `min_share - tolerance`.

    The error in `row_estimate` is at most `tolerance / 2 * country_rows`.
    """
    # The error of a frequent-items sketch that tracks n items is less than 3.5 / n of the total row count.
    min_items_tracked = math.ceil(7 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    capacity = lit(max(min_items_tracked, top_k))
    sketch = call_function("approx_top_k_accumulate", col("sku"), capacity)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    country_sketches = (
        postings.filter(is_sale() & col("sku").isNotNull())
        .groupBy("country", _shard_id())
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("country")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("country_rows"))
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    sku_estimates = country_sketches.select(
        "country", inline(top_items).alias("sku", "row_estimate"), "country_rows"
    )
    return sku_estimates.filter(
        col("row_estimate") >= col("country_rows") * (min_share - tolerance / 2)
    )


def _shard_id() -> Column:
    return (spark_partition_id() % _NUM_SHARDS).alias("shard")
