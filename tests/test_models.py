"""Check statistical fits against brute force and evaluate trained models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stationflow import schemas
from stationflow.functions.times import HOUR, instant
from stationflow.models import calibration, faults, fits, forecast, regimes, surface
from stationflow.operators.climate import hourly_temperature
from stationflow.plans import learning_sql
from stationflow.plans.defaults import TRAINING_CUTOFF
from stationflow.sources.inputs import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    column,
    pairwise_distances,
    readings,
    collect_records,
    run_sql,
    table,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def fleet(request, spark, data_root):
    return tuple(
        read_table(spark, str(data_root / request.param), name)
        for name in ("readings", "devices")
    )


@pytest.fixture(scope="module")
def small_fleet(spark, data_root):
    return tuple(
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("readings", "devices")
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_calibration_matches_reference_sql_for_dense_cells(small_fleet, data_root):
    expected = run_sql(data_root / "sf0.01", learning_sql.TEMPERATURE_BIAS_CALIBRATION)
    assert_same_rows(
        calibration.temperature_bias_calibration(*small_fleet, max_per_task=150),
        expected,
    )


def test_weibull_fit_solves_likelihood_equation(spark):
    rng = np.random.default_rng(0)
    fittable = {
        1: 6 * rng.weibull(2, 500),
        2: 1e6 * rng.weibull(0.3, 100),
        3: np.array([5.0] * 999 + [5.0001]),
        4: np.array([5.0] * 999 + [0.1]),
        5: np.array([0.1] * 999 + [1e9]),
    }
    unfittable = {6: [3.0] * 50, 7: [*range(1, 30), 0, -1, None]}
    rows = [
        {"ts": NOON, "device_id": device_id, "wind_speed_avg_ms": speed}
        for device_id, speeds in (fittable | unfittable).items()
        for speed in speeds
    ]
    actual = collect_records(fits.wind_weibull_fit(readings(spark, rows)), "device_id")
    assert [row["device_id"] for row in actual] == list(fittable)
    for row, speeds in zip(actual, fittable.values()):
        normalized = speeds / speeds.max()
        low = 1e-3
        high = 1e9
        for _ in range(200):
            k = np.sqrt(low * high)
            too_small = (
                np.average(np.log(normalized), weights=normalized**k) - 1 / k
                < np.log(normalized).mean()
            )
            low, high = (k, high) if too_small else (low, k)
        assert row["shape_k"] == pytest.approx(k, rel=1e-9)
        assert row["scale_ms"] == pytest.approx(
            speeds.max() * np.mean(normalized**k) ** (1 / k), rel=1e-9
        )


def test_temperature_forecast_beats_persistence_baseline(fleet):
    result = to_pandas(forecast.temperature_forecast(*fleet, TRAINING_CUTOFF))
    assert np.isfinite(result.forecast_c).all()
    assert (result.forecast_c - result.actual_c).abs().mean() <= 0.8 * (
        result.current_c - result.actual_c
    ).abs().mean()


def test_rain_nowcast_beats_base_rate(fleet):
    result = to_pandas(forecast.rain_nowcast(fleet[0], TRAINING_CUTOFF))
    assert result.probability.between(0, 1).all()
    labels = result.wet_next.dropna().astype(float)
    assert ((result.probability - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)


def test_forecasts_do_not_leak_future_data(small_fleet):
    history_df, devices_df = small_fleet
    now = instant(TRAINING_CUTOFF + 2 * HOUR)
    perturbed_df = history_df.withColumns(
        {
            name: when(col("ts") < now, col(name)).otherwise(50.0)
            for name in ("temperature_c", "rainfall_mm")
        }
    )
    for predict in (
        lambda df: forecast.temperature_forecast(df, devices_df, TRAINING_CUTOFF).drop(
            "actual_c"
        ),
        lambda df: forecast.rain_nowcast(df, TRAINING_CUTOFF).drop("wet_next"),
    ):
        assert_same_rows(
            *(
                predict(df).where(col("hour_start") < now)
                for df in (history_df, perturbed_df)
            )
        )


def test_forecasts_fall_back_to_persistence_without_history(spark):
    df = readings(spark, [{"ts": at(5), "temperature_c": 7}])
    assert column(
        forecast.temperature_forecast(df, table(spark, schemas.DEVICES, []), NOON),
        "forecast_c",
    ) == [7]
    assert column(forecast.rain_nowcast(df, NOON), "probability")[0] < 0.5


def test_regime_clusters_are_compact_and_converged(fleet):
    result = to_pandas(regimes.weather_regimes(fleet[0]))
    features = result[list(regimes.MEASURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result.regime).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.regime).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(result)), result.regime].sum()
        <= 0.5 * (standardized**2).sum().sum()
    )


@pytest.mark.parametrize(
    "temperatures", [[5], [5, 6, 7], [5, 5.01, 5.02, 5.03, 5.04, 9000]]
)
def test_low_cardinality_input_gets_one_regime_per_distinct_point(spark, temperatures):
    rows = [
        {
            "ts": at(hours=hour),
            "temperature_c": value,
            "humidity": 50,
            "wind_speed_avg_ms": 1,
        }
        for hour, value in enumerate(temperatures * 3)
    ]
    regimes_df = regimes.weather_regimes(readings(spark, rows))
    assert column(regimes_df, "regime", "hour_start") == [*range(len(temperatures))] * 3


def test_injected_faults_rank_first_with_correct_symptom(spark):
    rng = np.random.default_rng(0)
    injected_faults = {
        3: "neighbour_offset_c",
        11: "stuck_share",
        20: "missing_share",
        33: "out_of_range_share",
    }

    def make_reading(device_id: int, minute: int) -> dict:
        temperature = 10 + rng.normal(0, 0.3)
        return {
            "device_id": device_id,
            "ts": at(minute),
            "temperature_c": {3: temperature + 8, 11: 10.0}.get(device_id, temperature),
            "humidity": {20: None, 33: 180}.get(device_id, 60),
            "wind_speed_avg_ms": 3,
            "wind_direction_degrees": 90,
            "device_snr": device_id % 10 + rng.normal(10),
            "device_rssi": device_id % 10 + rng.normal(-15),
        }

    rows = [
        make_reading(device_id, minute)
        for device_id in range(40)
        for minute in range(0, 360, 6)
    ]
    devices_df = table(
        spark,
        schemas.DEVICES,
        [{"device_id": n, "lon": 5 + n / 1000, "lat": 52} for n in range(40)],
    )
    ranked = collect_records(
        faults.sensor_fault_scores(readings(spark, rows), devices_df), "ranking"
    )
    assert [row["ranking"] for row in ranked] == list(range(1, 41))
    assert {
        row["device_id"]: row["main_symptom"] for row in ranked[:4]
    } == injected_faults


def test_kriging_predicts_held_out_stations_with_calibrated_uncertainty(spark):
    rng = np.random.default_rng(0)
    lon_offset, lat = rng.uniform(-0.4, 0.4, (2, 200))
    lon = (lon_offset + 360) % 360 - 180
    distances_m = 111_195 * np.hypot(
        lon_offset[:, None] - lon_offset, lat[:, None] - lat
    )
    ground_truth = rng.multivariate_normal(
        np.full(200, 15.0), 4 * np.exp(-distances_m / 30_000), size=24
    )
    measured = ground_truth + rng.normal(0, 0.3, ground_truth.shape)

    devices_df = table(
        spark,
        schemas.DEVICES,
        [{"device_id": n, "lon": lon[n], "lat": lat[n]} for n in range(200)],
    )
    rows = [
        {"device_id": n, "ts": at(hours=hour), "temperature_c": value}
        for (hour, n), value in np.ndenumerate(measured)
    ]
    train_df = devices_df.where("device_id >= 40")
    held_out_df = devices_df.where("device_id < 40")
    temperatures_df = hourly_temperature(readings(spark, rows).where("device_id >= 40"))
    sites_df = held_out_df.join(hourly_temperature(readings(spark, rows)), "device_id")
    estimates_df = surface.krige(
        sites_df,
        temperatures_df,
        train_df,
        surface.fit_variogram(temperatures_df, train_df),
    )

    result = to_pandas(estimates_df.join(held_out_df, ["lon", "lat"])).sort_values(
        ["hour_start", "device_id"]
    )
    errors = result.temperature_c.to_numpy() - ground_truth[:, :40].ravel()
    nearest_neighbour_errors = (
        measured[:, 40 + distances_m[:40, 40:].argmin(axis=1)] - ground_truth[:, :40]
    )
    assert errors.std() < 0.9 * nearest_neighbour_errors.std()
    assert 0.8 < (errors / result.uncertainty_c).std() < 1.25


def test_surface_covers_grid_nodes_within_radius_of_reporting_stations_per_hour(spark):
    rng = np.random.default_rng(0)
    lon = (rng.uniform(179.6, 180.4, 40) + 180) % 360 - 180
    lat = rng.uniform(69.8, 70.2, 40)
    devices_by_hour = {at(): range(40), at(hours=1): range(0, 40, 3), at(hours=2): [7]}
    rows = [
        {"device_id": n, "ts": hour, "temperature_c": n}
        for hour, ids in devices_by_hour.items()
        for n in ids
    ]
    devices_df = table(
        spark,
        schemas.DEVICES,
        [{"device_id": n, "lon": lon[n], "lat": lat[n]} for n in range(40)],
    )

    nodes = [
        (((x + 1800) % 3600 - 1800) / 10, y / 10)
        for x in range(1770, 1830)
        for y in range(690, 710)
    ]
    in_range = (
        pairwise_distances([*zip(lon, lat), *nodes])[40:, :40] <= surface.RADIUS_M
    )
    expected = {
        (*node, hour): min(count, surface.NEIGHBOURS)
        for hour, ids in devices_by_hour.items()
        for node, count in zip(nodes, in_range[:, ids].sum(axis=1))
        if count
    }
    actual = collect_records(
        surface.temperature_surface(readings(spark, rows), devices_df)
    )
    assert {
        (row["lon"], row["lat"], row["hour_start"]): row["n_stations"] for row in actual
    } == expected


def test_neighbour_search_runs_only_for_dense_tiles_and_matches_tiled_result(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    report_counts = []
    original_nearest_to = surface.nearest_to
    positions = [
        *rng.normal((5, 52), 0.05, (60, 2)),
        *rng.normal((20, 45), 0.2, (10, 2)),
        *[(20.0, 45.0)] * 15,
    ]
    rows = [
        {"device_id": n, "lon": lon, "lat": lat}
        for n, (lon, lat) in enumerate(positions)
    ]
    devices_df = table(spark, schemas.DEVICES, rows)
    readings_df = readings(
        spark,
        [
            {"device_id": n, "ts": at(), "temperature_c": n}
            for n in range(len(positions))
        ],
    )
    temperatures_df = hourly_temperature(readings_df)
    nodes_df = surface.grid_nodes(temperatures_df, devices_df)

    def spy_nearest_to(sites_df, reports_df, *args):
        report_counts.append(reports_df.count())
        return original_nearest_to(sites_df, reports_df, *args)

    monkeypatch.setattr(surface, "nearest_to", spy_nearest_to)
    tiled_result = surface.krige(
        nodes_df, temperatures_df, devices_df, surface.Variogram()
    ).toArrow()
    assert report_counts == []
    for max_stations in (30, 0):
        monkeypatch.setattr(surface, "STATIONS_PER_TILE", max_stations)
        assert_same_rows(
            surface.krige(nodes_df, temperatures_df, devices_df, surface.Variogram()),
            tiled_result,
        )
    assert report_counts == [60, 85]
