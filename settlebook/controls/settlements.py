"""Check that settlement files are complete, balanced, on time and not duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lit,
    sha2,
    stack,
    struct,
    to_json,
    trunc,
    unhex,
    when,
)

from settlebook.distributed.graphs import connected_components
from settlebook.distributed.joins import lookup_join
from settlebook.distributed.running import with_preceding_max
from settlebook.functions.dates import utc_midnight
from settlebook.functions.files import file_sort_key, get_source_file_columns
from settlebook.functions.money import total, total_units
from settlebook.functions.rows import (
    has_item_key,
    has_posting_date,
    is_order,
    is_summary,
)
from settlebook.functions.rules import parse_leading_date
from settlebook.operators.deliveries import DELIVERY_KEY, find_redeliveries
from settlebook.operators.postings import with_posting_day
from settlebook.profiles import PROFILES, Profile
from settlebook.schemas import ITEM_KEY, REPORT_COLUMNS, TOTAL_TYPE
from settlebook.sources.text_files import is_file_rejected
from settlebook.storage.scratch import materialize

OK, REFUSED, NO_DATES, NO_TOTAL, UNBALANCED = FILE_STATUSES = (
    "ok",
    "refused",
    "no_dates",
    "no_total",
    "unbalanced",
)


def control_total_aggregates() -> list[Column]:
    """Return aggregates for the payout declared in the summary rows and the unfiltered sum of all amounts."""
    return [
        F.max(when(is_summary(), col("total_amount"))).alias("declared_total"),
        total().alias("computed_total"),
    ]


def _date_bound_aggregates() -> list[Column]:
    return [
        F.min("posting_day").alias("min_date"),
        F.max("posting_day").alias("max_date"),
    ]


def posting_date_bounds(
    ledger: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return each country's first and last posting date, the default range of a close. Reads only two columns."""
    return (
        with_posting_day(ledger, profiles)
        .groupBy("country")
        .agg(*_date_bound_aggregates())
    )


def check_settlement_totals(
    ledger: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Compare each file's computed total with its declared payout. A line loaded twice shows up as a difference."""
    file_totals = (
        with_posting_day(ledger, profiles)
        .groupBy("file_id")
        .agg(
            F.min("settlement_id").alias("settlement_id"),
            count("*").alias("row_count"),
            *control_total_aggregates(),
            *_date_bound_aggregates(),
        )
    )
    difference = (col("computed_total") - col("declared_total")).cast(TOTAL_TYPE)
    return file_totals.select(
        *file_totals.drop("min_date", "max_date").columns,
        difference.alias("difference"),
        difference.eqNullSafe(0).alias("is_balanced"),
        "min_date",
        "max_date",
    )


def run_file_preflight(parsed_lines: DataFrame) -> DataFrame:
    """Return line counts, totals, date range and first failed check per file from `settlement_files.parse_lines`."""
    is_valid = col("reason").isNull()
    files = parsed_lines.groupBy("file_id", *get_source_file_columns(parsed_lines)).agg(
        bool_or(is_file_rejected()).alias("is_refused"),
        count_if(col("is_data_line") & is_valid).alias("good_lines"),
        count_if(col("is_data_line") & ~is_valid).alias("bad_lines"),
        *control_total_aggregates(),
        *_date_bound_aggregates(),
    )
    status = when(col("is_refused"), REFUSED).otherwise(_preflight_status())
    return files.select(
        "file_id", status.alias("status"), *files.drop("file_id", "is_refused").columns
    )


def run_ledger_preflight(
    ledger: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Run the checks of `run_file_preflight` on the files of a loaded ledger, where every line is valid."""
    files = with_posting_day(ledger, profiles).groupBy(
        "file_id", *get_source_file_columns(ledger)
    )
    zero_count = lit(0).cast("bigint")
    files = files.agg(
        count("*").alias("good_lines"),
        zero_count.alias("bad_lines"),
        *control_total_aggregates(),
        *_date_bound_aggregates(),
    )
    return files.select(
        "file_id", _preflight_status().alias("status"), *files.drop("file_id").columns
    )


def _preflight_status() -> Column:
    return (
        when(col("min_date").isNull(), NO_DATES)
        .when(col("declared_total").isNull(), NO_TOTAL)
        .when(col("declared_total") != col("computed_total"), UNBALANCED)
        .otherwise(OK)
    )


def diff_redeliveries(ledger: DataFrame) -> DataFrame:
    """Diff each delivery of a settlement against the previous one, comparing their lines as multisets.

    Only the lines of redelivered settlements are shuffled, each as a SHA-256 digest.
    """
    digest = unhex(sha2(to_json(struct(*REPORT_COLUMNS)), 256))
    lines = (
        lookup_join(ledger, find_redeliveries(ledger), DELIVERY_KEY, "inner")
        .select(
            *DELIVERY_KEY,
            "line_no",
            "before",
            "after",
            "amount",
            digest.alias("digest"),
        )
        .distinct()
    )

    # Each line counts +1 in the diff with the previous delivery and -1 in the diff with the next one.
    signed_pairs = stack(
        lit(2), "file_id", "before", lit(1), "after", "file_id", lit(-1)
    )
    diff_key = [*DELIVERY_KEY, "previous_file_id"]
    count_delta = col("surplus")
    return (
        lines.select(
            "settlement_id",
            "digest",
            "amount",
            signed_pairs.alias("file_id", "previous_file_id", "sign"),
        )
        .dropna(subset=diff_key)
        .groupBy(*diff_key, "digest")
        .agg(
            F.sum("sign").alias("surplus"),
            total(col("amount") * col("sign")).alias("amount"),
        )
        .groupBy(diff_key)
        .agg(
            total_units(count_delta, where=count_delta > 0).alias("rows_added"),
            total_units(-count_delta, where=count_delta < 0).alias("rows_removed"),
            total().alias("amount_change"),
            bool_and(count_delta == 0).alias("is_copy"),
        )
    )


def find_period_gaps(
    ledger: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Find gaps and overlaps between a settlement's start and the latest end of its store's earlier settlements."""
    period_bounds = {
        "start_day": parse_leading_date("settlement_start_date", profiles),
        "end_day": parse_leading_date("settlement_end_date", profiles),
    }
    latest_summary = F.max(struct(file_sort_key(ledger), "line_no", *period_bounds))
    periods = (
        ledger.filter(is_summary() & col("settlement_id").isNotNull())
        .withColumns(period_bounds)
        .dropna(subset=list(period_bounds))
        .groupBy("store_code", "settlement_id")
        .agg(*(latest_summary[name].alias(name) for name in period_bounds))
    )
    coverage = with_preceding_max(
        periods,
        ["store_code"],
        ["start_day", "settlement_id"],
        "end_day",
        "covered_until",
    )
    gap_days = datediff("start_day", "covered_until")
    return (
        coverage.select("store_code", "settlement_id", "start_day", "covered_until")
        .filter(gap_days != 0)
        .withColumns(
            {
                "finding": when(gap_days > 0, "gap").otherwise("overlap"),
                "day_count": F.abs(gap_days),
            }
        )
    )


def find_late_restatements(postings: DataFrame, closing_day: int = 21) -> DataFrame:
    """Find store months with late-arriving rows. The cutoff is 00:00 UTC on `closing_day` of the following month."""
    next_month = add_months(trunc("posting_day", "month"), 1)
    is_late = col("is_late")
    return (
        postings.filter(has_posting_date())
        .withColumn(
            "is_late",
            col("received_at") >= utc_midnight(date_add(next_month, closing_day - 1)),
        )
        .groupBy("store_code", "month_key")
        .agg(
            total(where=~is_late).alias("closed_amount"),
            total(where=is_late).alias("late_amount"),
            total().alias("restated_amount"),
            count_if(is_late).alias("late_rows"),
            count_distinct(when(is_late, col("file_id"))).alias("late_files"),
            F.max(when(is_late, col("received_at"))).alias("last_received_at"),
        )
        .filter(col("late_rows") > 0)
    )


def linked_settlements(ledger: DataFrame) -> DataFrame:
    """Group settlements that share order items and therefore must be closed together.

    Each settlement of a shared item gets an edge to the item's lowest settlement ID. This gives the same
    connected components as linking all pairs, with only one edge per settlement.
    """
    settlement_rows = ledger.filter(col("settlement_id").isNotNull())
    order_rows = settlement_rows.filter(is_order() & has_item_key()).select(
        *ITEM_KEY, "settlement_id"
    )
    shared_items = (
        order_rows.groupBy(*ITEM_KEY)
        .agg(
            F.min("settlement_id").alias("first_id"),
            F.max("settlement_id").alias("last_id"),
        )
        .filter(col("first_id") != col("last_id"))
    )
    item_settlements = lookup_join(
        order_rows, shared_items, ITEM_KEY, "inner"
    ).distinct()
    edges = item_settlements.groupBy("settlement_id", "first_id").agg(
        count("*").alias("items")
    )
    self_loops = (
        settlement_rows.select("settlement_id")
        .distinct()
        .withColumn("first_id", col("settlement_id"))
    )
    edges = materialize(
        edges.unionByName(self_loops, allowMissingColumns=True), "links"
    )

    components = connected_components(
        edges.select("settlement_id", "first_id").toDF("left", "right")
    )
    members = (
        edges.groupBy("settlement_id")
        .agg(total_units("items").alias("shared_items"))
        .join(
            components.withColumnRenamed("node", "settlement_id"),
            "settlement_id",
            "left",
        )
        .withColumn("component", coalesce("component", "settlement_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("settlement_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        "settlement_id", "group_id", "group_size", "shared_items"
    )
