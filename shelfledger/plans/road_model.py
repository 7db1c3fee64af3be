"""Estimate road distance from great-circle distance.

    road_km = per_km * great_circle_km + detour * sqrt(great_circle_km)

The second term gives short trips a proportionally larger detour, and still predicts 0 for identical locations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, sqrt

# One in this many labelled pairs is held out as the test set.
TEST_SPLIT_MODULUS = 5


class RoadModel(NamedTuple):
    per_km: float = 1.0
    detour: float = 0.0


def build_labelled_pairs(matrix: DataFrame) -> DataFrame:
    """Assign each pair with coordinates to 'train' or 'test', or to 'unknown' if it has no road distance."""
    split_expr = f"""case when road_km is null then 'unknown'
                       when (source_seq + destination_seq) % {TEST_SPLIT_MODULUS} = 0 then 'test'
                       else 'train' end as row_use"""
    geocoded = matrix.filter("great_circle_km is not null")
    return geocoded.selectExpr(
        "source_seq", "destination_seq", split_expr, "road_km", "great_circle_km"
    )


def fit(pairs: DataFrame) -> RoadModel:
    """Fit the model by weighted least squares in a single pass over the training pairs.

    Residuals are scaled by the longer of the two distances, which limits the influence of data entry errors.
    """
    scaled = pairs.filter(
        "row_use = 'train' and great_circle_km > 0 and road_km >= 0"
    ).selectExpr(
        "1 + greatest(great_circle_km, double(road_km)) as scale",
        "great_circle_km / scale as a",
        "sqrt(great_circle_km) / scale as b",
        "double(road_km) / scale as y",
    )
    aa, ab, bb, ay, by = scaled.selectExpr(
        "sum(a * a)", "sum(a * b)", "sum(b * b)", "sum(a * y)", "sum(b * y)"
    ).first()
    if aa is None:
        return RoadModel()
    coefficients = np.linalg.lstsq([[aa, ab], [ab, bb]], [ay, by], rcond=1e-10)[0]
    return RoadModel(*coefficients.round(9).tolist())


def predict_distances(pairs: DataFrame, model: RoadModel) -> DataFrame:
    predicted_km = (
        col("great_circle_km") * model.per_km + sqrt("great_circle_km") * model.detour
    )
    return pairs.withColumn("estimated_km", greatest(predicted_km, lit(0.0)))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error on the test set for the model and for the great-circle baseline."""
    return predictions.filter("row_use = 'test'").selectExpr(
        "count(*) as test_pairs",
        "avg(abs(estimated_km - road_km)) as model_error",
        "avg(abs(great_circle_km - road_km)) as baseline_error",
    )
