"""Test approximate aggregations against exact results and evaluate models on holdout data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelfledger import Locations
from shelfledger.jobs import invoices, models, uploads
from shelfledger.sources.inputs import InputReader
from tests.support import connect_duckdb, make_file_lines, read_output, rows


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark):
    count = 50_000
    response_expr = (
        "to_json(named_struct('started_ms', id, 'finished_ms', id + id * id))"
    )
    lines_df = spark.range(1, count + 1, numPartitions=7).selectExpr(
        "id as seq", f"{response_expr} as line_text"
    )
    [(job, request_count, *quantiles)] = rows(
        uploads.approx_request_latency(spark, Locations(responses_files=lines_df))
    )
    assert (job, request_count) == (None, count)
    for probability, latency_ms in zip((0.5, 0.95, 0.99), quantiles):
        rank = latency_ms**0.5
        assert (
            rank.is_integer() and abs(rank - probability * count) <= 0.002 * count + 1
        )


def test_item_reach_is_within_five_percent(spark, test_data):
    data = str(test_data / "sf0.1")
    exact_counts = connect_duckdb(data).execute(
        """SELECT item_code, count(*), count(DISTINCT parent), count(DISTINCT customer_name)
           FROM invoice_lines JOIN invoices ON doc_name = parent
           WHERE docstatus = 1 AND is_return = 0 AND item_code IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    for estimate, expected in zip(
        rows(invoices.approx_item_reach(spark, data)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_forecast_outperforms_naive_baseline(spark, sample, tmp_path):
    forecasts = rows(models.forecast_item_demand(spark, sample, tmp_path))
    expected = connect_duckdb(sample).execute(
        """SELECT item_code, coalesce(sum(qty) FILTER (day BETWEEN '2023-04-03' AND '2023-04-09'), 0),
                  coalesce(sum(qty) FILTER (day BETWEEN '2023-04-10' AND '2023-04-16'), 0)
           FROM invoice_lines JOIN (SELECT *, (creation + INTERVAL 330 MINUTE)::DATE AS day FROM invoices)
                ON doc_name = parent
           WHERE docstatus = 1 AND is_return = 0 AND item_code IS NOT NULL AND qty > 0
           GROUP BY ALL HAVING min(day) < '2023-04-10' ORDER BY ALL"""
    )
    assert [row[:3] for row in forecasts] == expected.fetchall()
    last_week, actual, forecast = np.array(
        [row[1:] for row in forecasts], dtype=float
    ).T
    assert abs(forecast - actual).sum() <= 0.95 * abs(last_week - actual).sum()
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.3
    )
    output_dir = tmp_path / "forecast_item_demand"
    [errors] = read_output(
        spark, output_dir / "report", "model_error", "baseline_error"
    )
    assert errors == pytest.approx(
        (abs(forecast - actual).sum(), abs(last_week - actual).sum())
    )
    assert read_output(spark, output_dir / "model", "age") == [
        (age,) for age in range(8)
    ]


def test_forecast_has_no_leakage_from_target_week(spark, small):
    history_df = (
        InputReader(spark, small)
        .table("invoices")
        .filter("creation < timestamp_ntz '2023-04-09 18:30:00'")
    )
    forecast_df = models.forecast_item_demand(
        spark, Locations(small, invoices=history_df)
    )
    assert rows(forecast_df.drop("actual_qty")) == rows(
        models.forecast_item_demand(spark, small).drop("actual_qty")
    )


def test_holdout_road_distances_are_excluded_from_training(spark, tables):
    # The stores have seq 2, 3 and 4, which puts the (a, b) pair in the holdout set.
    stores = make_file_lines("store_locations", "header", "a,0,0", "b,0,1", "c,0,3")

    def estimate_distances(holdout_km):
        roads = make_file_lines(
            "road_distances",
            "header",
            f"a,b,OK,{holdout_km}",
            "a,c,OK,420",
            "b,c,OK,290",
        )
        return rows(
            models.estimate_road_distances(
                spark, tables(input_files=stores + roads)
            ).drop("road_km")
        )

    assert estimate_distances(150) == estimate_distances(9000)


def test_short_picks_score_higher_than_full_picks(spark, sample, tmp_path):
    predictions = rows(models.short_pick_risk(spark, sample, tmp_path))
    holdout_labels = connect_duckdb(sample).execute(
        """SELECT DISTINCT seq, picked < qty FROM picks
           WHERE qty + picked IS NOT NULL AND picked_at >= '2023-04-10 18:30:00' ORDER BY ALL"""
    )
    assert [row[:2] for row in predictions] == holdout_labels.fetchall()
    short_scores, full_scores = (
        np.array([risk for _, is_short, risk in predictions if is_short == label])
        for label in (True, False)
    )
    auc = (np.sign(short_scores[:, None] - full_scores).mean() + 1) / 2
    assert auc >= 0.62 and all(0 <= risk <= 1 for *_, risk in predictions)
    assert read_output(spark, tmp_path / "short_pick_risk/report", "roc_auc") == [
        (pytest.approx(auc, abs=0.005),)
    ]


def test_short_pick_risk_has_no_label_leakage(spark, small):
    picks_df = InputReader(spark, small).table("picks")
    masked_df = picks_df.withColumn(
        "picked", expr("if(picked_at < '2023-04-10 18:30:00', picked, picked * 0)")
    )
    scored_df = models.short_pick_risk(spark, Locations(small, picks=masked_df))
    assert rows(scored_df, "seq", "round(risk, 9)") == rows(
        models.short_pick_risk(spark, small), "seq", "round(risk, 9)"
    )
