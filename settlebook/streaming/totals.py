"""Running totals and alerts over a stream of ledger rows.

Spark keeps the aggregates in streaming state. After each micro-batch, only the updated keys are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, date_add, date_sub, explode
from pyspark.sql.streaming import StreamingQuery

from settlebook.analytics.refunds import PURCHASE_KEY, filter_purchase_rows
from settlebook.functions.money import total, total_units
from settlebook.functions.rows import is_booked, is_order, is_principal, is_refund
from settlebook.operators.postings import classify
from settlebook.operators.summary import CELL_KEY, aggregate_summary_cells
from settlebook.profiles import PROFILES, Profile
from settlebook.schemas import TOTAL_TYPE
from settlebook.storage.keyed import KeyedTable
from settlebook.storage.scratch import materialize
from settlebook.storage.store import StagedWrite, Store
from settlebook.streaming import sink

MONTHLY_TOTALS = KeyedTable("monthly_totals", CELL_KEY, bucket_by="month_key")
ROLLING_SALES = KeyedTable(
    "rolling_sales", ("store_code", "period_start"), bucket_by="store_code"
)
OVER_REFUNDS = KeyedTable("over_refunds", PURCHASE_KEY, bucket_by="order_id")


def track_monthly_totals(
    ledger: DataFrame,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
    *,
    once: bool = False
) -> StreamingQuery:
    """Upsert the monthly summary cells into `MONTHLY_TOTALS`. Late-arriving rows update their posting month."""
    cells = aggregate_summary_cells(ledger, profiles)
    return sink.start(
        cells,
        output,
        lambda store, updates: [MONTHLY_TOTALS.stage(store, updates)],
        once=once,
    )


def track_rolling_sales(
    ledger: DataFrame,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
    *,
    days: int = 7,
    once: bool = False
) -> StreamingQuery:
    """Upsert each store's sales, units and refunds per rolling window of `days` calendar days into `ROLLING_SALES`."""
    principal_rows = classify(ledger, profiles).filter(
        (is_order() | is_refund()) & is_principal() & is_booked()
    )
    # Use date arithmetic because a sliding time window would depend on the session time zone.
    period_starts = array(*(date_sub("posting_day", offset) for offset in range(days)))
    period_totals = (
        principal_rows.withColumn("period_start", explode(period_starts))
        .groupBy("store_code", "period_start")
        .agg(
            date_add("period_start", days - 1).alias("period_end"),
            total(where=is_order()).alias("sales"),
            total_units(where=is_order()).alias("units"),
            total(where=is_refund()).alias("refunds"),
        )
    )
    return sink.start(
        period_totals,
        output,
        lambda store, updates: [ROLLING_SALES.stage(store, updates)],
        once=once,
    )


def track_over_refunds(
    ledger: DataFrame,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
    *,
    once: bool = False
) -> StreamingQuery:
    """Maintain an alert in `OVER_REFUNDS` for each purchase whose refunds currently exceed its sales."""
    sold = total(where=is_order())
    refunded = -total(where=is_refund())
    purchases = (
        filter_purchase_rows(classify(ledger, profiles))
        .groupBy(*PURCHASE_KEY)
        .agg(
            sold.alias("sold"),
            refunded.alias("refunded"),
            (refunded - sold).cast(TOTAL_TYPE).alias("excess"),
            count_if(is_refund()).alias("refund_rows"),
        )
    )

    def update_alerts(store: Store, updates: DataFrame) -> list[StagedWrite]:
        with_refunds = materialize(updates.filter(col("refund_rows") > 0), "refunds")
        alerts = with_refunds.filter(col("excess") > 0)
        return [
            OVER_REFUNDS.stage_replacement(
                store, alerts, matching=with_refunds.select(*PURCHASE_KEY)
            )
        ]

    return sink.start(purchases, output, update_alerts, once=once, large_state=True)
