"""Lookups that arrive as streams. The highest `row_seq` wins, in whatever order the rows come."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from settlebook.functions.money import total
from settlebook.functions.rows import is_sale
from settlebook.functions.rules import tax_code
from settlebook.functions.text import null_to_empty
from settlebook.operators.lookups import (
    get_keyed_mapping_entries,
    parse_location_entries,
    state_rows,
)
from settlebook.operators.postings import classify
from settlebook.profiles import CA, Profile
from settlebook.storage.keyed import KeyedTable
from settlebook.storage.store import StagedWrite, Store
from settlebook.streaming import sink

CURRENT_MAPPING = KeyedTable("current_mapping", ("sku",), bucket_by="sku")
ORDER_LOCATIONS = KeyedTable("order_locations", ("order_id",), bucket_by="order_id")


def track_mapping(
    sku_mapping: DataFrame, output: str, *, once: bool = False
) -> StreamingQuery:
    """Keep each SKU's newest entry, the entry that it replaced and the number of `entries` in `CURRENT_MAPPING`."""
    return sink.start(
        get_keyed_mapping_entries(sku_mapping),
        output,
        _merge_mapping_entries,
        once=once,
    )


def _merge_mapping_entries(store: Store, batch: DataFrame) -> list[StagedWrite]:
    """A stored row stands in for all earlier entries of its SKU: their number and the newest two."""
    entries = batch.withColumn("entries", lit(1))
    if CURRENT_MAPPING.name in store:
        stored = CURRENT_MAPPING.read(store, matching=batch.select("sku").distinct())
        newest_two = stack(
            lit(2),
            "master_sku",
            "row_seq",
            "entries",
            "previous_master_sku",
            "previous_row_seq",
        )
        earlier = stored.select(
            "sku", newest_two.alias("master_sku", "row_seq", "entries")
        )
        entries = entries.unionByName(earlier.filter(col("row_seq").isNotNull()))

    # The limit on the place is applied in each task before the shuffle, so a SKU may have any number of entries.
    place = row_number().over(Window.partitionBy("sku").orderBy(desc("row_seq")))
    newest = entries.select(
        "sku", struct("row_seq", "master_sku").alias("entry"), place.alias("place")
    )
    counts = entries.groupBy("sku").agg(F.sum("entries").alias("entries"))
    current, previous = (
        F.max(when(col("place") == number, col("entry"))) for number in (1, 2)
    )
    merged = (
        newest.filter(col("place") <= 2)
        .groupBy("sku")
        .agg(
            current["master_sku"].alias("master_sku"),
            previous["master_sku"].alias("previous_master_sku"),
            current["row_seq"].alias("row_seq"),
            previous["row_seq"].alias("previous_row_seq"),
        )
    )
    return [CURRENT_MAPPING.stage(store, merged.join(counts, "sku"))]


def track_order_locations(
    ledger: DataFrame,
    tax_report: DataFrame,
    output: str,
    profile: Profile = CA,
    *,
    once: bool = False
) -> StreamingQuery:
    """Keep each order's sales and its tax location and code, '' while unknown, in `ORDER_LOCATIONS`.

    Both streams feed one aggregation by order. Unlike a stream-stream join, it keeps one state row per
    order, needs no watermark and revises an order whenever either side brings news.
    """
    sales = classify(ledger, [profile]).filter(is_sale() & col("order_id").isNotNull())
    news = sales.select("order_id", "posting_day", "amount").unionByName(
        parse_location_entries(state_rows(tax_report)), allowMissingColumns=True
    )
    orders = news.groupBy("order_id").agg(
        F.min("posting_day").alias("first_day"),
        total().alias("sales"),
        null_to_empty(max_by("tax_location", "row_seq")).alias("tax_location"),
    )

    def update_orders(store: Store, changed: DataFrame) -> list[StagedWrite]:
        sold = changed.filter(col("first_day").isNotNull())
        coded = sold.withColumn(
            "tax_code", tax_code(col("tax_location"), profile.tax_codes)
        )
        return [ORDER_LOCATIONS.stage(store, coded)]

    return sink.start(orders, output, update_orders, once=once, large_state=True)
