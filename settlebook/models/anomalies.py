"""Rank settlements by how far their amount breakdown deviates from their store's full history.

Scores use the median and median absolute deviation (MAD), so an outlier cannot mask itself or other outliers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.distributed.running import exact_quantiles, with_running_totals
from settlebook.functions.files import get_source_file_columns
from settlebook.functions.money import safe_ratio, total
from settlebook.functions.rows import is_order, is_refund, is_summary, has_amount_type
from settlebook.operators.deliveries import get_latest_delivery
from settlebook.profiles import BUYER_AMOUNT_TYPES, COLLECTED_TAX, TAX, WITHHELD_TAX
from settlebook.storage.scratch import materialize

AMOUNT_CATEGORIES = ("sales", "refunds", "fees", "tax", "other")

# Converts the MAD of normally distributed data to its standard deviation.
_MAD_TO_SIGMA = 1.4826
# Floor on the standard deviation, so small changes in a previously constant share are not flagged.
_MIN_SIGMA = 0.01
_SETTLEMENT_KEY = ["store_code", "settlement_id"]


def rank_settlement_anomalies(postings: DataFrame, min_history: int = 4) -> DataFrame:
    """Rank the latest delivery of each store's settlements, with `review_rank` 1 for the most anomalous.

    Each of the `AMOUNT_CATEGORIES` has a signed share of the sum of the absolute category totals. `score`
    is the distance of those shares from the store's medians, in standard deviations, and `main_cause` is
    the category that deviates most. Settlements with fewer lines than the median are noisier, so their
    scores are scaled down. If the store has fewer than `min_history` other settlements, the score is null
    and the settlement ranks last.
    """
    settlements = materialize(_compute_amount_shares(postings), "mixes")
    metric_columns = [
        col("line_count").cast("double"),
        *(col(f"{category}_share").alias(category) for category in AMOUNT_CATEGORIES),
    ]
    metrics = _with_median(
        settlements.unpivot(_SETTLEMENT_KEY, metric_columns, "figure", "value"),
        "value",
        "usual",
    )
    metrics = _with_median(
        metrics.withColumn("offset", F.abs(col("value") - col("usual"))),
        "offset",
        "spread",
    )

    is_share = col("figure").isin(*AMOUNT_CATEGORIES)
    z_score = col("offset") / greatest(col("spread") * _MAD_TO_SIGMA, lit(_MIN_SIGMA))
    line_count_weight = least(
        F.max(when(~is_share, try_divide("value", "usual"))), lit(1.0)
    )
    scores = (
        metrics.filter(col("row_count") > min_history)
        .groupBy(_SETTLEMENT_KEY)
        .agg(
            sqrt(F.sum(when(is_share, z_score * z_score)) * line_count_weight).alias(
                "score"
            ),
            F.max(when(is_share, struct(z_score, "figure")))["figure"].alias(
                "main_cause"
            ),
        )
    )
    scored = settlements.join(scores, _SETTLEMENT_KEY, "left")
    ranked = with_running_totals(
        scored, [], [desc("score"), *_SETTLEMENT_KEY], {"rank": lit(1)}
    )
    return ranked.select(col("running_rank").alias("review_rank"), *scored.columns)


def _with_median(metrics: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the median of `input_col` per store and metric as `output_col`, along with the group's `row_count`."""
    key = ["store_code", "figure"]
    return lookup_join(
        metrics.drop("row_count"),
        exact_quantiles(metrics, key, input_col, {output_col: 50}),
        key,
    )


def _compute_amount_shares(postings: DataFrame) -> DataFrame:
    category = (
        when(~has_amount_type(*BUYER_AMOUNT_TYPES), "fees")
        .when(
            has_amount_type(WITHHELD_TAX, TAX) | col("component").isin(*COLLECTED_TAX),
            "tax",
        )
        .when(is_order(), "sales")
        .when(is_refund(), "refunds")
        .otherwise("other")
    )
    deliveries = (
        postings.filter(col("settlement_id").isNotNull() & ~is_summary())
        .withColumn("part", category)
        .groupBy(*_SETTLEMENT_KEY, "file_id", *get_source_file_columns(postings))
        .agg(
            F.max("posting_day").alias("last_day"),
            count("*").alias("line_count"),
            *(
                total(where=col("part") == name).alias(name)
                for name in AMOUNT_CATEGORIES
            ),
        )
    )
    absolute_total = sum(F.abs(name) for name in AMOUNT_CATEGORIES)
    return get_latest_delivery(deliveries, _SETTLEMENT_KEY).select(
        *_SETTLEMENT_KEY,
        "file_id",
        "last_day",
        "line_count",
        *(
            coalesce(safe_ratio(col(name), absolute_total), lit(0.0)).alias(
                f"{name}_share"
            )
            for name in AMOUNT_CATEGORIES
        ),
    )
