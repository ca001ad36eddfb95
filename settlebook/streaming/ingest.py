"""Streaming ingestion of settlement files. The output store is read the same way as in `plans.ingest`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from settlebook.functions.money import total, total_units
from settlebook.functions.text import null_to_empty
from settlebook.plans.ingest import stage_settlement_files, read_ledger
from settlebook.profiles import PROFILES, Profile
from settlebook.sources import settlement_files, text_files
from settlebook.storage.store import StagedWrite, Store
from settlebook.streaming import sink


def watch_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
    *,
    files_per_batch: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Append each new settlement file under `folder` to the stored ledger or the quarantine table.

    Files must be created atomically, for example by moving them into place. Unless there is a single profile,
    they must be in partition directories such as `country=CA`. Small output directories are compacted per
    country and month as they accumulate.
    """

    def stage_batch(store: Store, batch: DataFrame) -> list[StagedWrite]:
        lines = settlement_files.label_lines(text_files.number_lines(batch), profiles)
        return [store.appended(stage_settlement_files(store, lines, profiles))]

    return sink.start(
        text_files.stream_text(spark, folder, files_per_batch),
        output,
        stage_batch,
        once=once,
    )


def load_lines(
    lines: DataFrame,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
    *,
    once: bool = False,
) -> StreamingQuery:
    """Ingest a stream of numbered lines like `watch_folder`. Each file must arrive within a single micro-batch."""

    def stage_batch(store: Store, batch: DataFrame) -> list[StagedWrite]:
        return [store.appended(stage_settlement_files(store, batch, profiles))]

    return sink.start(lines, output, stage_batch, once=once)


def read_loaded_totals(store: Store) -> DataFrame:
    """Return the stored ledger's row count, amount and units per file and month. Undated rows use the month ''."""
    return (
        read_ledger(store)
        .groupBy("file_id", null_to_empty("month_key").alias("month_key"))
        .agg(
            count("*").alias("row_count"),
            total().alias("amount"),
            total_units().alias("units"),
        )
    )
