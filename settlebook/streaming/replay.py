"""Replay stored tables through a streaming job, for backfills or for comparison with the batch result."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from settlebook.distributed.sizing import estimate_size_bytes, get_shuffle_partitions
from settlebook.session import session_settings
from settlebook.storage.filesystem import Folder
from settlebook.storage.scratch import new_scratch_path

_BYTES_PER_STATE_PARTITION = 32 * 2**20


@dataclass(frozen=True)
class ReplaySource:
    """A table exposed as a `stream`. Each callback in `later_deliveries` releases another batch of its rows."""

    stream: DataFrame
    size_in_bytes: int
    later_deliveries: Sequence[Callable[[], None]] = field(default_factory=list)


def create_table_source(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> ReplaySource:
    """Create a source that streams `columns` of a Parquet table, split arbitrarily into micro-batches.

    A table with at least `num_batches` files is streamed in place. One with fewer must be copied to be split.
    """
    df = spark.read.parquet(path)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        return create_grouped_source(df, df.columns[:1], columns, num_batches)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    )
    return ReplaySource(reader.parquet(path).select(*columns), estimate_size_bytes(df))


def create_grouped_source(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> ReplaySource:
    """Create a source from a copy of `columns`, where rows with the same `group_by` key share a micro-batch."""
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "feed"))
    batch_index = pmod(xxhash64(*group_by), lit(num_batches)).alias("batch")
    df.select(*columns, batch_index).write.partitionBy("batch").parquet(
        folder.path("waiting")
    )

    release_callbacks = [
        partial(folder.rename, pending_dir, f"landed/{index}")
        for index, pending_dir in enumerate(folder.subfolders("waiting"))
    ]
    if release_callbacks:
        folder.make("landed")
        release_callbacks[0]()
    else:
        # An empty file still triggers one micro-batch, so the job publishes its empty tables.
        df.select(*columns).limit(0).write.parquet(folder.path("landed"))
    reader = spark.readStream.schema(df.select(*columns).schema).option(
        "recursiveFileLookup", True
    )
    return ReplaySource(
        reader.parquet(folder.path("landed")),
        estimate_size_bytes(df),
        release_callbacks[1:],
    )


def replay(start_job: Callable[..., StreamingQuery], *sources: ReplaySource) -> None:
    """Call `start_job` with the sources' streams and run the query until it has processed every row."""
    spark = sources[0].stream.sparkSession
    # Spark never coalesces state partitions, and each costs a commit per micro-batch, so use few for small inputs.
    partitions_by_size = (
        sum(source.size_in_bytes for source in sources) // _BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        query = start_job(*(source.stream for source in sources))
    try:
        query.processAllAvailable()
        for release_callbacks in zip_longest(
            *(source.later_deliveries for source in sources)
        ):
            for release_batch in filter(None, release_callbacks):
                release_batch()
            query.processAllAvailable()
    finally:
        query.stop()
