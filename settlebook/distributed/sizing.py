"""DataFrame size estimation for choosing join and storage strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from settlebook.storage.scratch import materialize

# The broadcast threshold applies to compressed file size. Uncompressed rows may be up to this many times larger.
_MAX_EXPANSION = 16
_BYTES_PER_FIELD = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size statistic: the file size for a plain scan, otherwise a conservative estimate."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `table` is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Parquet can pack a hundred million regular rows into a few megabytes. Unless the table is far below the
    limit, its rows are therefore measured as well.
    """
    size = estimate_size_bytes(df)
    threshold = _get_broadcast_threshold(df.sparkSession)
    return size <= threshold and (
        size * _MAX_EXPANSION <= threshold
        or _measure_size_bytes(df) <= threshold * _MAX_EXPANSION
    )


def materialize_for_size_stats(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` to get accurate size statistics, unless its estimate is within the broadcast threshold.

    Spark greatly overestimates sizes after a filter or aggregation, so the materialized copy can often be
    broadcast. If not, it still lets adaptive query execution split skewed join partitions, which it does not
    do when one side comes directly from an aggregation on the join key.
    """
    is_small = estimate_size_bytes(lookup) <= _get_broadcast_threshold(
        lookup.sparkSession
    )
    return lookup if is_small else materialize(lookup, "lookup")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _measure_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        df.agg(
            F.sum(sum(string_sizes, lit(_BYTES_PER_FIELD * len(df.columns))))
        ).first()[0]
        or 0
    )
