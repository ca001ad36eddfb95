"""Forecast next month's units per product.

A product's share of its country's sale lines is exponentially smoothed over past months and applied to the
country's latest volume. Using shares removes seasonality, and counting lines keeps one bulk order from
inflating the forecast. Most products have intermittent demand, with median monthly sales below the mean,
so an offset is subtracted from the forecast. The decay and offset are tuned by backtesting on the last
known month.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    try_divide,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.functions.dates import calendar_months_between
from settlebook.functions.money import total_units
from settlebook.functions.rows import is_sale
from settlebook.operators.sales import roll_up_to_master
from settlebook.storage.scratch import materialize

_DECAYS = (0.85, 0.7, 0.95)
_FORECAST_OFFSETS = (0.75, 0.5, 1.0, 0.25, 0.0)

# Values of `age`, the number of months before the forecast month.
_TARGET, _LAST_KNOWN = 0, 1


def forecast_demand(postings: DataFrame, sku_map: DataFrame, month: date) -> DataFrame:
    """Return `forecast_units` in `month` for each country and previously sold master SKU, using only earlier rows.

    `previous_units` and `actual_units` are the units recorded in the ledger for the prior month and for `month`.
    """
    sku_totals = (
        postings.filter(is_sale())
        .groupBy(
            "country",
            calendar_months_between("posting_day", lit(month)).alias("age"),
            "sku",
        )
        .agg(
            total_units().alias("units"),
            count_if(col("quantity_purchased") > 0).alias("lines"),
        )
    )
    valid_mappings = sku_map.filter(col("master_sku") != "")
    monthly_sales = materialize(
        roll_up_to_master(sku_totals, valid_mappings, ["country", "age"]), "demand"
    )

    age = col("age")
    weights = _compute_line_weights(monthly_sales)
    levels = [
        F.sum(col("lines") * col(name)).alias(name)
        for name in weights.drop("country", "age").columns
    ]
    products = (
        lookup_join(monthly_sales, weights, ["country", "age"])
        .groupBy("country", "master_sku")
        .agg(
            total_units("units", age == _LAST_KNOWN).alias("previous_units"),
            total_units("units", age == _TARGET).alias("actual_units"),
            F.max(age).alias("oldest"),
            *levels,
        )
        .filter(col("oldest") > _TARGET)
    )
    forecast = _forecast(_TARGET, *_tune_hyperparameters(products))
    return products.select(
        "country",
        "master_sku",
        "previous_units",
        "actual_units",
        forecast.alias("forecast_units"),
    )


def _tune_hyperparameters(products: DataFrame) -> tuple[float, float]:
    """Return the decay and offset with the lowest absolute error on the last known month; ties go to the first."""
    param_grid = list(product(_DECAYS, _FORECAST_OFFSETS))
    abs_errors = (
        F.abs(_forecast(_LAST_KNOWN, *params) - col("previous_units"))
        for params in param_grid
    )
    total_errors = products.agg(
        *(F.round(coalesce(F.sum(error), lit(0)), 3) for error in abs_errors)
    ).first()
    return param_grid[total_errors.index(min(total_errors))]


def _compute_line_weights(monthly_sales: DataFrame) -> DataFrame:
    """Compute the units that one sale line contributes to each candidate forecast, per country and age."""
    country_totals = monthly_sales.groupBy("country", "age").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )
    country_window = Window.partitionBy("country")
    age = col("age")

    def line_weight(target_age: int, decay: float) -> Column:
        recency_weight = when(age > target_age, F.pow(decay, age - target_age))
        latest_units = max_by("units", when(age > target_age, -age)).over(
            country_window
        )
        return try_divide(
            recency_weight * latest_units,
            F.sum(recency_weight * col("lines")).over(country_window),
        )

    candidates = product((_TARGET, _LAST_KNOWN), _DECAYS)
    return country_totals.select(
        "country",
        "age",
        *(
            line_weight(*params).alias(_level_column_name(*params))
            for params in candidates
        ),
    )


def _forecast(target_age: int, decay: float, offset: float) -> Column:
    return greatest(col(_level_column_name(target_age, decay)) - offset, lit(0.0))


def _level_column_name(target_age: int, decay: float) -> str:
    return f"level_{target_age}_{_DECAYS.index(decay)}"
