"""Ordered window functions for groups that are too large for a single task.

Rows are range-partitioned into evenly sized slices, so a large group spans many tasks. Each slice computes
the window over its own rows and combines the result with the aggregates of the preceding slices, which takes
only one row per slice. `order_by` must be unique within a group, and group columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from settlebook.storage.scratch import checkpoint

Ordering = Sequence[Column | str]

_ALL, _SLICE = "_all", "_slice"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<name>` and the group total `group_<name>` for each named value.

    Values must not be null. Summing the constant 1 gives a rank.
    """
    if not group_by:
        return with_running_totals(
            df.withColumn(_ALL, lit(0)), [_ALL], order_by, values
        ).drop(_ALL)

    partitioned = _range_partition(df, group_by, order_by)
    slice_key = [*group_by, _SLICE]
    subtotals = partitioned.groupBy(slice_key).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding_slices = _preceding_rows_window(group_by, [_SLICE])
    offsets = subtotals.select(
        *slice_key,
        *(
            coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                f"running_{name}"
            )
            for name in values
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_by)).alias(f"group_{name}")
            for name in values
        ),
    )

    running_window = (
        Window.partitionBy(slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return partitioned.join(offsets, slice_key).withColumns(running_totals).drop(_SLICE)


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the maximum of `value_col` over the group's preceding rows, or null for the first row."""
    partitioned = _range_partition(df, group_by, order_by)
    slice_key = [*group_by, _SLICE]
    slice_maxima = partitioned.groupBy(slice_key).agg(
        F.max(value_col).alias(output_col)
    )
    preceding_maxima = slice_maxima.withColumn(
        output_col, F.max(output_col).over(_preceding_rows_window(group_by, [_SLICE]))
    )
    local_max = F.max(value_col).over(_preceding_rows_window(slice_key, order_by))
    return (
        partitioned.join(preceding_maxima, slice_key)
        .withColumn(output_col, greatest(output_col, local_max))
        .drop(_SLICE)
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `row_count` and the named `percentiles` of `value_col`, using the nearest-rank method."""
    counts = df.groupBy(*group_by, value_col).agg(count("*").alias("rows"))
    cumulative_count = col("running_rows")
    group_count = col("group_rows")
    quantiles = [
        F.min(
            when(cumulative_count * 100 >= group_count * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    running_counts = with_running_totals(
        counts, group_by, [value_col], {"rows": col("rows")}
    )
    return running_counts.groupBy(*group_by).agg(
        F.sum("rows").alias("row_count"), *quantiles
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Range-partition `df` into slices, checkpointing to fix the sampled boundaries before it is read twice."""
    return checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Ordering
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
