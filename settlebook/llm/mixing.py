"""Sample a corpus to match target token proportions by source, language, topic or any other columns.

Targets for multiple columns cannot be met independently, since upweighting a source also upweights its languages.
Iterative proportional fitting (Deming and Stephan, 1940) rescales the sampling rates to each column's targets in turn
until they converge. It runs on token totals aggregated per combination of values, so the corpus itself is scanned
twice and never collected. Everything is Spark SQL; no Python runs on the executors.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from settlebook.distributed.joins import lookup_join
from settlebook.llm.columns import pack_rows, unpack_rows
from settlebook.storage.scratch import materialize
from settlebook.validation import InputError

logger = logging.getLogger(__name__)

_CELLS_PER_TASK = 1_000_000
_RANDOM_BITS = 53


@dataclass(frozen=True)
class TemperedTarget:
    """Weights each value by its token count raised to `exponent`: 1 preserves the proportions and 0 is uniform."""

    exponent: float


Target = TemperedTarget | Mapping[str | None, float]


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    fraction: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
    key: str = "doc_id",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Sample approximately `fraction` of the tokens, matching the per-column proportions in `targets`.

    A target is a `TemperedTarget` or a mapping from column values, as strings, to relative weights. Values without a
    weight are excluded, and the weight of a value with no tokens is redistributed to the others. Null is treated as
    a regular value, keyed by None.

    Sampling is without replacement, so a value with fewer tokens than its target is included in full and misses the
    target, with a warning. Fitting stops when a sweep changes the expected counts by less than `tolerance` of the
    token budget, or after `max_sweeps`.

    Returns the sampled rows with their `probability`, overwriting any existing column with that name. Sampling uses a
    hash of `key` and `seed`, so it is deterministic across runs and partitionings, and rows with the same key,
    including null, get the same random draw. Null or negative `tokens` count as 0; such rows are sampled at the same
    rate as others with the same values. Input with no rows or no tokens gives an empty result.
    """
    if not targets or not 0 < fraction <= 1:
        raise InputError(
            "mixing needs a target for at least one column, and a fraction above 0 and at most 1"
        )
    join_keys = {
        f"level_{index}": _null_safe_key(col(column))
        for index, column in enumerate(targets)
    }
    token_count = greatest(col(tokens).cast("double"), lit(0.0))
    cells = documents.groupBy(
        *(expr.alias(name) for name, expr in join_keys.items())
    ).agg(F.sum(token_count).alias("tokens"))
    rates = _rake(
        cells,
        dict(zip(join_keys, targets.values(), strict=True)),
        fraction,
        tolerance,
        max_sweeps,
    )

    draw = (
        shiftrightunsigned(xxhash64(lit(seed), key), 64 - _RANDOM_BITS)
        / 2.0**_RANDOM_BITS
    )
    joined = lookup_join(
        pack_rows(documents, draw=draw, **join_keys), rates, list(join_keys), "inner"
    )
    return unpack_rows(
        joined.filter(col("draw") < col("probability")), probability=col("probability")
    )


def _null_safe_key(value: Column) -> Column:
    """Hash a value of any type into a null-safe join key."""
    return xxhash64(value.cast("string"))


def _rake(
    cells: DataFrame,
    targets: dict[str, Target],
    fraction: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit each cell's sampling `probability` as the product of one scale factor per target column, capped at 1."""
    cells = materialize(cells, "cells")
    n_cells, total_tokens = cells.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0.0))
    ).first()
    budget = fraction * total_tokens
    n_partitions = math.ceil((n_cells + 1) / _CELLS_PER_TASK)

    def materialize_cells(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(n_partitions), "cells")

    cells = fitted = materialize_cells(cells)
    for column, target in targets.items():
        fitted = lookup_join(
            fitted, _compute_target_tokens(cells, column, target, budget), [column]
        )
    fitted = materialize_cells(fitted.withColumn("rate", lit(float(fraction))))

    probability = least("rate", lit(1.0))
    expected_tokens = col("tokens") * probability
    for _ in range(max_sweeps):
        fitted = fitted.withColumn("before", expected_tokens)
        for column in targets:
            factor = coalesce(
                try_divide(F.max(f"wanted_{column}"), F.sum(expected_tokens)), lit(0.0)
            )
            with_factors = lookup_join(
                fitted, fitted.groupBy(column).agg(factor.alias("factor")), [column]
            )
            fitted = materialize_cells(
                with_factors.withColumn("rate", col("rate") * col("factor")).drop(
                    "factor"
                )
            )
        if (
            fitted.agg(F.sum(F.abs(expected_tokens - col("before")))).first()[0] or 0
        ) <= tolerance * budget:
            break

    for target_number, column in enumerate(targets, 1):
        gaps = fitted.groupBy(column).agg(
            F.abs(F.max(f"wanted_{column}") - F.sum(expected_tokens)).alias("gap")
        )
        if (total_gap := gaps.agg(F.sum("gap")).first()[0] or 0) > 0.01 * budget:
            logger.warning(
                "target %d of the mix is missed by %.1f%% of the tokens",
                target_number,
                100 * total_gap / budget,
            )
    return fitted.select(*targets, probability.alias("probability"))


def _compute_target_tokens(
    cells: DataFrame, column: str, target: Target, budget: float
) -> DataFrame:
    """Allocate the token `budget` across the values of `column` according to `target`."""
    if isinstance(target, TemperedTarget):
        weight = F.pow("tokens", lit(float(target.exponent)))
    elif not target or not all(0 <= share < math.inf for share in target.values()):
        raise InputError(
            "a target needs at least one weight, and weights must be finite and not negative"
        )
    else:
        map_keys = array(*(_null_safe_key(lit(value)) for value in target))
        weight = try_element_at(
            map_from_arrays(map_keys, lit([*map(float, target.values())])), col(column)
        )
    weight = coalesce(when(col("tokens") > 0, weight), lit(0.0))
    weights = (
        cells.groupBy(column)
        .agg(F.sum("tokens").alias("tokens"))
        .select(column, weight.alias("weight"))
    )
    total_weight = weights.agg(F.sum("weight")).first()[0] or 1.0
    return weights.select(
        column, (col("weight") * (budget / total_weight)).alias(f"wanted_{column}")
    )
