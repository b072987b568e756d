"""Tests for the ML models on holdout trips and with insufficient training data."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.functions.times import elapsed_minutes, timestamp_ntz_literal
from farelake.learning import (
    anomalies,
    cash,
    duration,
    forecast,
    queries,
    tariff,
    zones,
)
from farelake.learning.linear import LinearModel
from farelake.learning.queries import HELD_OUT_FROM, SERVICE_AREA
from farelake.models.queries import trips_repaired
from farelake.models.repair import repair_trips
from farelake.schemas import CLEAN_TRIP, DROPOFF, PICKUP, PICKUP_POINT
from farelake.sources.catalog import CORE
from farelake.sources.exports import read_export
from tests.builders import PICKUP_TIME, clean_trip, read_exported_rows, create_df
from tests.comparison import assert_same_rows, values


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_duration_model_beats_fixed_speed_baseline_on_holdout(spark, sample_dir):
    result_pdf = queries.learn_trip_duration(spark, sample_dir).toPandas()
    mae = (result_pdf.predicted_minutes - result_pdf.actual_minutes).abs().mean()
    assert len(result_pdf) >= 1000
    assert (
        mae
        <= 0.7 * (5 * result_pdf.trip_distance - result_pdf.actual_minutes).abs().mean()
    )


def test_model_imputes_null_timestamps_better_than_fixed_speed_baseline(
    spark, sample_dir
):
    def compute_mae(repaired_df):
        return repaired_df.agg(
            F.avg(F.abs(elapsed_minutes() - F.col("minutes")))
        ).first()[0]

    trips_df = read_export(spark, sample_dir, CORE)
    is_holdout = F.col(PICKUP) >= timestamp_ntz_literal(HELD_OUT_FROM)
    model = duration.fit_duration_model(trips_df.where(~is_holdout), SERVICE_AREA)
    assert LinearModel.from_table(model.to_table(spark)) == model
    for column in (PICKUP, DROPOFF):
        holdout_df = duration.filter_plausible_trips(trips_df.where(is_holdout))
        masked_df = holdout_df.withColumn(column, F.lit(None).cast("timestamp_ntz"))
        imputed_df = duration.repair_with_model(masked_df, model)
        baseline_df = repair_trips(masked_df)
        assert compute_mae(imputed_df) < 0.7 * compute_mae(baseline_df)


def test_cash_model_meets_auc_and_calibration_thresholds_on_holdout(spark, sample_dir):
    result_pdf = queries.learn_cash_payment(spark, sample_dir).toPandas()
    holdout_pdf = result_pdf[result_pdf.payment_type.isin([1, 2])]
    is_cash = holdout_pdf.payment_type == 2
    mean_rank = holdout_pdf.cash_probability.rank()[is_cash].mean()
    area_under_roc = (mean_rank - (is_cash.sum() + 1) / 2) / (~is_cash).sum()
    assert area_under_roc >= 0.58
    assert holdout_pdf.cash_probability.mean() == pytest.approx(
        is_cash.mean(), abs=0.05
    )


def test_predictions_stay_in_range_with_missing_features(spark, messy_dir):
    probabilities = values(
        queries.learn_cash_payment(spark, str(messy_dir)), "cash_probability"
    )
    minutes = values(
        queries.learn_trip_duration(spark, str(messy_dir)), "predicted_minutes"
    )
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)
    assert minutes and all(1 <= predicted <= 180 for predicted in minutes)


@pytest.mark.parametrize(
    ("history", "minutes", "chance"), [([], 15, 0.5), ([clean_trip()], 20, 0)]
)
def test_models_predict_with_zero_or_one_training_row(spark, history, minutes, chance):
    train_df = create_df(spark, CLEAN_TRIP, history)
    test_df = create_df(spark, CLEAN_TRIP, [clean_trip()])
    test_df = duration.with_predicted_minutes(
        test_df, duration.fit_duration_model(train_df, SERVICE_AREA)
    )
    prediction = cash.with_cash_probability(
        test_df, cash.fit_cash_model(train_df, SERVICE_AREA)
    ).first()
    assert prediction.predicted_minutes == pytest.approx(minutes)
    assert prediction.cash_probability == pytest.approx(chance, abs=0.01)


def test_tariff_is_recovered_unless_duration_and_distance_are_collinear(spark):
    def make_metered_trip(vendor, miles, minutes):
        fare = f"{2.5 + 2 * miles + 0.25 * minutes:.2f}"
        end = PICKUP_TIME + timedelta(minutes=minutes)
        return clean_trip(
            dropoff=end, vendor_id=vendor, trip_distance=miles, fare_amount=fare
        )

    trips = [
        *(make_metered_trip(1, n / 10, 1 + n * n % 17) for n in range(1, 31)),
        *(make_metered_trip(2, n / 10, 3 * n) for n in range(1, 31)),
        *(make_metered_trip(3, 0.7, n) for n in range(1, 31)),
        *(make_metered_trip(4, n / 10, 1 + n * n % 17) for n in range(1, 30)),
    ]
    actual = sorted(
        tariff.fit_tariffs(create_df(spark, CLEAN_TRIP, trips).repartition(4)).collect()
    )
    assert tuple(actual[0]) == pytest.approx((1, 30, 2.5, 2, 0.25, 0), abs=1e-6)
    assert actual[1:] == [(vendor, 30, None, None, None, None) for vendor in (2, 3)]


def test_forecast_error_is_within_tolerance(spark, data_root):
    days = queries.forecast_daily_trips(spark, str(data_root / "sf0.1")).collect()
    error = sum(abs(day.predicted_trips - day.actual_trips) for day in days)
    assert len(days) == 14
    assert error <= sum(
        0.06 * day.actual_trips + 1.5 * math.sqrt(day.actual_trips) for day in days
    )


def test_forecast_ignores_outages_and_future_data(spark):
    monday_counts = {
        datetime(2016, 2, 1): 4,
        datetime(2016, 2, 15): 4,
        datetime(2016, 2, 22): 90,
    }
    trips_df = create_df(
        spark, CLEAN_TRIP, map(clean_trip, Counter(monday_counts).elements())
    )
    result_df = forecast.forecast_daily_trips(trips_df, start=date(2016, 2, 22), days=2)
    assert sorted(result_df.collect()) == [
        (date(2016, 2, 22), 90, 4),
        (date(2016, 2, 23), 0, 0),
    ]


def test_zones_have_low_inertia_and_assign_trips_to_nearest_centroid(
    spark, data_root, sample_dir
):
    trips = read_exported_rows(data_root / "sf0.01", CORE)
    points = np.array(
        [[trip[axis] or 0 for axis in PICKUP_POINT] for trip in trips], dtype=float
    )
    points = points[(np.abs(points - [-68.5, 38.5]) <= 0.5).all(axis=1)]

    actual = sorted(queries.learn_pickup_zones(spark, sample_dir).collect())
    centroids = [zone[1:3] for zone in actual]
    sq_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert [zone.zone_id for zone in actual] == list(range(1, 13))
    assert centroids == sorted(set(centroids))
    assert [zone.trips for zone in actual] == np.bincount(
        sq_distances.argmin(axis=1)
    ).tolist()
    inertia = sum(zone.squared_distance for zone in actual)
    assert inertia == pytest.approx(sq_distances.min(axis=1).sum())
    assert inertia <= 0.05 * points.var(axis=0).sum() * len(points)


def test_small_input_gets_one_zone_per_distinct_point_and_correct_flows(spark):
    latitudes = ["38.6", "38.6", "38.600001", "38.63", "0", None]
    trips_df = create_df(
        spark, CLEAN_TRIP, (clean_trip(pickup_latitude=lat) for lat in latitudes)
    )
    zones_df = zones.fit_zones(trips_df, SERVICE_AREA)
    expected = [
        (1, -68.4, 38.6, 2, 0),
        (2, -68.4, 38.600001, 1, 0),
        (3, -68.4, 38.63, 1, 0),
    ]
    assert sorted(zones_df.collect()) == expected
    flows_df = zones.zone_flows(trips_df, zones_df, SERVICE_AREA).drop("revenue")
    assert_same_rows(
        flows_df.collect(), [(1, 3, 2), (2, 3, 1), (3, 3, 1), (None, 3, 2)]
    )


def test_injected_anomalies_score_high_on_expected_signal(spark, sample_dir):
    # These anomalies are synthetic. None of them fails a declared data quality check.
    cases = {
        "fare": {"fare_amount": "90", "total_amount": "93.3"},
        "duration": {"dropoff": PICKUP_TIME + timedelta(hours=2)},
        "total": {"total_amount": "133"},
        "tip": {"payment_type": 2, "tip_amount": "30", "total_amount": "41.3"},
    }
    trips_df = read_export(spark, sample_dir, CORE)
    model = anomalies.fit_anomaly_model(trips_df, SERVICE_AREA)
    baseline_scores = values(
        anomalies.score_trips(trips_df, model, SERVICE_AREA), "anomaly_score"
    )
    anomalous_df = create_df(
        spark, CLEAN_TRIP, (clean_trip(**overrides) for overrides in cases.values())
    )
    scored = anomalies.score_trips(anomalous_df, model, SERVICE_AREA).collect()
    assert len(baseline_scores) == trips_df.count()
    assert [trip.main_signal for trip in scored] == list(cases)
    assert min(trip.anomaly_score for trip in scored) > np.percentile(
        baseline_scores, 90
    )


def test_model_and_rule_based_repairs_differ_only_in_timestamps(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    model_based_df = queries.trips_repaired_by_model(spark, data_dir)
    rule_based_df = trips_repaired(spark, data_dir)
    assert_same_rows(
        *(df.drop(PICKUP, DROPOFF).collect() for df in (model_based_df, rule_based_df))
    )
    assert (
        0
        < model_based_df.exceptAll(rule_based_df).count()
        < 0.1 * rule_based_df.count()
    )


def test_zone_flows_account_for_every_trip(spark, data_root):
    trips = read_exported_rows(data_root / "sf0.001", CORE)
    flows = queries.pickup_zone_flows(spark, str(data_root / "sf0.001")).collect()
    assert {flow.from_zone for flow in flows} - {None} == set(range(1, 13))
    assert sum(flow.trips for flow in flows) == len(trips)
    assert sum(flow.revenue for flow in flows) == sum(
        trip["total_amount"] or 0 for trip in trips
    )


def test_all_exported_trips_are_scored_and_reversed_timestamps_score_higher(
    spark, data_root
):
    trips = read_exported_rows(data_root / "sf0.001", CORE)
    scored = queries.trip_anomaly_scores(spark, str(data_root / "sf0.001")).collect()
    reversed_pickups = {trip[PICKUP] for trip in trips if trip[PICKUP] > trip[DROPOFF]}
    reversed_scores = [
        trip.anomaly_score for trip in scored if trip[PICKUP] in reversed_pickups
    ]
    assert len(scored) == len(trips)
    assert np.median(reversed_scores) > np.median(
        [trip.anomaly_score for trip in scored]
    )
