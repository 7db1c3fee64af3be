"""Weekly demand forecasting per item.

An item's forecast is its exponentially weighted share of past sales, multiplied by the median weekly
volume. Using the median prevents a single demand spike from inflating every forecast.
"""

from __future__ import annotations

from collections.abc import Mapping
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    floor,
    lit,
    to_date,
    try_element_at,
)

from shelfledger.functions.numbers import total
from shelfledger.schemas import QTY_TOTAL

# Candidate weekly decay factors. The best is selected using the latest historical week as a holdout.
DECAYS = (1.0, 0.9, 0.75, 0.5, 0.25)

Weights = Mapping[int, float]


def weekly_demand(sales: DataFrame, forecast_week: str) -> DataFrame:
    """Sum quantity by item and `age` in weeks, where age 0 is the seven days starting on the date `forecast_week`."""
    age = -floor(datediff("day", to_date(lit(forecast_week))) / 7)
    with_age = sales.filter("qty > 0").withColumn("age", age).filter("age >= 0")
    return with_age.groupBy("item_code", "age").agg(expr("sum(qty) as qty"))


def _compute_decay_weights(volumes: Mapping[int, float], decay: float) -> Weights:
    """Return the forecast contribution of one unit sold at each age."""
    raw_weights = {age: decay ** (age - min(volumes)) for age in volumes}
    scale = median(volumes.values()) / sum(
        raw_weights[age] * volume for age, volume in volumes.items()
    )
    return {age: raw_weight * scale for age, raw_weight in raw_weights.items()}


def weight_by_age(weights: Weights) -> Column:
    """Return the weights as a map column keyed by age, with zero weight for the forecast week."""
    entries = ", ".join(
        f"{age}L, {weight!r}D" for age, weight in {0: 0.0, **weights}.items()
    )
    return expr(f"map({entries})")


def _forecast_expr(weights: Weights) -> Column:
    # Sum as decimals so the result does not depend on row order.
    weighted_qty = col("qty") * try_element_at(weight_by_age(weights), "age")
    return total(weighted_qty.cast("decimal(28,6)"), "double")


def fit(weekly_sales: DataFrame) -> Weights:
    """Fit a weight for each historical week, excluding the forecast week from training."""
    history = weekly_sales.filter("age > 0")
    # Safe to collect: there is only one row per week.
    volumes = dict(
        sorted(history.groupBy("age").agg(expr("double(sum(qty))")).collect())
    )
    training_volumes = {age: volume for age, volume in volumes.items() if age > 1}
    if not training_volumes:
        return dict.fromkeys(volumes, 1.0)
    holdout_qty = expr("sum(if(age = 1, qty, 0))")
    error_exprs = [
        F.abs(
            _forecast_expr(_compute_decay_weights(training_volumes, decay))
            - holdout_qty
        ).alias(f"miss_{i}")
        for i, decay in enumerate(DECAYS)
    ]
    errors = history.groupBy("item_code").agg(*error_exprs).groupBy().sum().first()
    return _compute_decay_weights(volumes, DECAYS[errors.index(min(errors))])


def forecast(weekly_sales: DataFrame, weights: Weights) -> DataFrame:
    """Return the previous week's, forecast and actual quantities for each item with sales history."""
    items = weekly_sales.groupBy("item_code").agg(
        total("if(age = 1, qty, null)", QTY_TOTAL).alias("last_week_qty"),
        total("if(age = 0, qty, null)", QTY_TOTAL).alias("actual_qty"),
        _forecast_expr(weights).alias("forecast_qty"),
        expr("max(age) as oldest"),
    )
    return items.filter("oldest > 0").drop("oldest")


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of a naive baseline that repeats the previous week."""
    return forecasts.selectExpr(
        "count(*) as items",
        "sum(abs(forecast_qty - actual_qty)) as model_error",
        "double(sum(abs(last_week_qty - actual_qty))) as baseline_error",
        "sum(forecast_qty) as forecast_total",
        "double(sum(actual_qty)) as actual_total",
    )
