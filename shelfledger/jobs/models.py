"""Model training jobs. Each publishes its fitted `model`, its `predictions`, and a `report` of
evaluation metrics on held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from shelfledger import defaults
from shelfledger.plans import (
    demand_model,
    distances,
    invoices,
    road_model,
    short_pick_model,
)
from shelfledger.sources.inputs import DataLocation, InputReader
from shelfledger.sources.outputs import OutputPath, Run


def forecast_item_demand(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    week: str = "2023-04-10",
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Forecast each item's demand for the seven days starting at `week`, using its sales before that date."""
    inputs = InputReader(spark, data)
    run = Run(spark, out, "forecast_item_demand", inputs=inputs, week=week, zone=zone)
    if not run.published:
        sales = invoices.sales_lines_with_date(
            inputs.table("invoices"), inputs.table("invoice_lines"), zone
        )
        weekly_demand = run.save(
            "weekly_demand", demand_model.weekly_demand(sales, week)
        )
        weights = demand_model.fit(weekly_demand)
        predictions = run.save(
            "predictions", demand_model.forecast(weekly_demand, weights)
        )
        model = spark.range(0, 1, 1, 1).select(
            explode(demand_model.weight_by_age(weights)).alias("age", "weight")
        )
        run.publish(
            model=model, report=demand_model.compute_forecast_errors(predictions)
        )
    return run.read("predictions")


def estimate_road_distances(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Fit a road distance model on coordinates and add a prediction to every cell of the distance matrix."""
    inputs = InputReader(spark, data)
    run = Run(spark, out, "estimate_road_distances", inputs=inputs)
    if not run.published:
        locations = inputs.records("store_locations")
        road_distances = inputs.records("road_distances")
        model = road_model.fit(
            road_model.build_labelled_pairs(
                distances.populated_matrix_cells(locations, road_distances)
            )
        )
        pairs = road_model.build_labelled_pairs(
            distances.distance_matrix(locations, road_distances)
        )
        predictions = run.save(
            "predictions", road_model.predict_distances(pairs, model)
        )
        coefficients = [
            lit(value).alias(name) for name, value in model._asdict().items()
        ]
        run.publish(
            model=spark.range(0, 1, 1, 1).select(*coefficients),
            report=road_model.evaluate_predictions(predictions),
        )
    return run.read("predictions")


def short_pick_risk(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    split: str = "2023-04-11",
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Train on the picks before `split` and predict the probability that each later one is a short pick."""
    inputs = InputReader(spark, data)
    run = Run(spark, out, "short_pick_risk", inputs=inputs, split=split, zone=zone)
    if not run.published:
        picks = short_pick_model.build_labelled_picks(
            inputs.table("picks"), split, zone
        )
        model = run.save("model", short_pick_model.fit(picks.filter("not is_later")))
        predictions = run.save(
            "predictions", short_pick_model.score(picks.filter("is_later"), model)
        )
        run.publish(report=short_pick_model.quality(predictions))
    return run.read("predictions")
