"""Test models against brute-force pandas reference implementations or held-out data."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from hazemill.analytics import districts, sensors, statistics
from hazemill.errors import ConvergenceError
from hazemill.models import (
    by_type,
    network_level,
    shapes,
    sources,
    station_types,
    weather,
)
from hazemill.models.forecast import HourlyForecast, UnhealthyDayWarning
from hazemill.models.gaps import GapModel
from hazemill.models.linear import LinearModel
from hazemill.operators.readings import parse_valid_readings
from hazemill.plans.coverage import CoverageSketches
from hazemill.queries import HOLD_OUT_START, analysis, models
from hazemill.queries.sql import build_statement
from hazemill.rules import STANDARD_RULES
from hazemill.schema import STATIONS_SCHEMA
from hazemill.sources.datasets import Network
from hazemill.storage.files import Location
from tests.compare import assert_same_rows, run_sql
from tests.networks import make_dataframe, make_reading

CUTOFF = pd.Timestamp(HOLD_OUT_START)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def network(spark, request) -> Network:
    return Network(spark, request.getfixturevalue(request.param))


def query_to_pandas(name: str, data_dir: str) -> pd.DataFrame:
    query = f"FROM {name}" if name == "raw_readings" else build_statement(name)
    return run_sql(query, data_dir).to_pandas(date_as_object=False)


def load_plausible_readings(data_dir: str) -> pd.DataFrame:
    return query_to_pandas("usable_readings", data_dir).query("0 <= pm25 <= 1000")


def reference_daily_shapes(data_dir: str) -> pd.DataFrame:
    readings = load_plausible_readings(data_dir)
    hourly_means = (
        readings.groupby(["station_id", readings.timestamp.dt.hour])
        .pm25.mean()
        .unstack()
        .dropna()
    )
    return hourly_means.div(hourly_means.mean(axis=1), axis=0).dropna()


def test_approximate_percentiles_are_within_rank_error(network):
    raw = query_to_pandas("raw_readings", network.folder).fillna(
        {"station_type": "null"}
    )
    rows = statistics.approx_percentiles(network.readings).fillna("null").collect()
    counts = raw.groupby("station_type")[["pm25", "pm10", "no2", "o3"]].count()
    assert len(rows) == np.count_nonzero(counts)
    for row in rows:
        values = raw.loc[
            raw.station_type == row.station_type, row.measure_name
        ].dropna()
        assert row.readings == len(values)
        for name, quantile in statistics.NETWORK_PERCENTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_coverage_sketches_estimate_distinct_station_counts(network, warehouse):
    sketches = CoverageSketches(warehouse)
    sketches.summarise(network.readings.where("timestamp < '2025-11-12'"))
    sketches.summarise(network.readings.where("timestamp >= '2025-11-10'"))
    readings = query_to_pandas("usable_readings", network.folder)
    week_start = readings.date - readings.date.dt.weekday.to_numpy().astype(
        "timedelta64[D]"
    )
    expected = {("all", None): readings}
    for period, start in (("day", readings.date), ("week", week_start)):
        expected |= {
            (period, key.date()): group for key, group in readings.groupby(start)
        }
    actual = {
        (row.period, row.period_start): row for row in sketches.by_period().collect()
    }
    assert actual.keys() == expected.keys()
    actual["span"] = sketches.between(
        dt.date(2025, 11, 8), dt.date(2025, 11, 11)
    ).first()
    expected["span"] = readings[readings.date.between("2025-11-08", "2025-11-11")]
    for key, group in expected.items():
        unhealthy_count = group[group.pm25 > 55.4].station_id.nunique()
        assert actual[key].readings == len(group)
        assert actual[key].reporting_stations == pytest.approx(
            group.station_id.nunique(), rel=0.05
        )
        assert actual[key].unhealthy_stations == pytest.approx(
            unhealthy_count, rel=0.05
        )


def test_drift_alarms_match_reference_cusum(network):
    readings = query_to_pandas("usable_readings", network.folder).query(
        "pm25 > 0 and pm10 > 0"
    )
    log_ratios = (
        np.log(readings.pm25 / readings.pm10)
        .groupby([readings.station_id, readings.hour_start])
        .mean()
    )
    expected = []
    for _, series in log_ratios.groupby("station_id"):
        baseline = series.iloc[:72].median()
        cusums = {"up": 0, "down": 0}
        for key, value in series.iloc[72:].items():
            deviation = min(1, max(-1, value - baseline))
            cusums = {
                "up": max(0, cusums["up"] + deviation - 0.3),
                "down": max(0, cusums["down"] - deviation - 0.3),
            }
            if max(cusums.values()) > 5:
                expected.append(
                    (*key, max(cusums, key=cusums.get), max(cusums.values()))
                )
                cusums = {"up": 0, "down": 0}
    actual = sensors.sensor_drift_alarms(network.readings).toArrow()
    assert expected
    assert_same_rows(
        actual, pa.table(list(map(list, zip(*expected))), schema=actual.schema)
    )


def test_adjusted_level_matches_dense_ridge_regression(network):
    daily_means = (
        load_plausible_readings(network.folder)
        .groupby(["station_id", "date"])
        .pm25.mean()
        .reset_index()
    )
    design = np.hstack(
        [
            pd.get_dummies(daily_means[key]).to_numpy(float)
            for key in ("date", "station_id")
        ]
    )
    mean = daily_means.pm25.mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (daily_means.pm25 - mean),
    )
    actual = (
        network_level.adjusted_network_level(network.readings)
        .orderBy("date")
        .toPandas()
    )
    assert actual.stations.tolist() == daily_means.groupby("date").size().tolist()
    np.testing.assert_allclose(
        actual.plain_pm25, daily_means.groupby("date").pm25.mean(), rtol=1e-12
    )
    np.testing.assert_allclose(
        actual.adjusted_pm25, mean + effects[: len(actual)], rtol=1e-10
    )


def test_calendar_effects_match_least_squares(network):
    features = query_to_pandas("calendar_features", network.folder).fillna(
        {"station_type": "null"}
    )
    features = features.dropna(subset=["timestamp", "temperature", "humidity"]).query(
        "pm25 > 0"
    )
    actual = by_type.calendar_effects(network.readings).fillna("null").collect()
    groups = {
        name: group
        for name, group in features.groupby("station_type")
        if len(group) >= 100
    }
    assert {row.station_type for row in actual} == groups.keys()
    for name, count, *estimates in actual:
        group = groups[name]
        calendar_flags = [
            group.hour.isin(STANDARD_RULES.rush_hours),
            group.day_of_week.isin([0, 6]),
        ]
        design = np.column_stack(
            [np.ones(count), *calendar_flags, group.temperature, group.humidity]
        )
        weights, [rss], *_ = np.linalg.lstsq(design, np.log(group.pm25))
        r_squared = 1 - rss / count / np.log(group.pm25).var(ddof=0)
        np.testing.assert_allclose(
            estimates, [*weights, r_squared], rtol=1e-7, atol=1e-10
        )


def test_calendar_effects_are_null_for_rank_deficient_design(spark):
    rows = []
    for h in range(150):
        defaults = {
            "hours": h,
            "pm25": 5.0 + h % 11,
            "temperature": h % 7 / 10,
            "humidity": h % 13,
        }
        rows.append(
            make_reading(station_type="constant", **defaults | {"temperature": 0.1})
        )
        rows.append(
            make_reading(
                station_type="collinear", **defaults | {"humidity": 3 + h % 7 * 0.7}
            )
        )
        rows.append(make_reading(station_type="flat", **defaults | {"pm25": 7.3}))
    actual = {
        row[0]: row[2:]
        for row in by_type.calendar_effects(make_dataframe(spark, rows)).collect()
    }
    assert actual["constant"] == actual["collinear"] == (None,) * 6
    assert actual["flat"] == pytest.approx((np.log(7.3), 0, 0, 0, 0, None), abs=1e-9)


def test_anomaly_scores_match_squared_mahalanobis_distance(network):
    raw = query_to_pandas("raw_readings", network.folder)
    scored = raw[(raw[list(by_type.EMITTED_POLLUTANTS)] > 0).all(axis=1)].assign(
        score=0.0
    )
    for _, group in scored.groupby("station_type", dropna=False):
        if len(group) >= 100:
            log_values = np.log(group[list(by_type.EMITTED_POLLUTANTS)].to_numpy())
            centred = log_values - log_values.mean(axis=0)
            distance_terms = centred @ np.linalg.inv(np.cov(log_values.T)) * centred
            scored.loc[group.index, "score"] = distance_terms.sum(1)
    rescaled_readings = network.readings.withColumn("co", col("co") * 1000)
    actual = by_type.multivariate_anomalies(rescaled_readings).toArrow()
    assert actual.num_rows
    assert_same_rows(
        actual, pa.Table.from_pandas(scored[scored.score > 25], actual.schema)
    )


def test_station_type_with_singular_covariance_has_no_anomalies(spark, sample_dir):
    readings = Network(spark, sample_dir).readings.withColumn("pm10", col("pm25") * 1.8)
    assert by_type.multivariate_anomalies(readings).isEmpty()


def test_similar_stations_match_exact_nearest_neighbours(network):
    daily_shapes = reference_daily_shapes(network.folder)
    actual = (
        shapes.similar_stations(network.readings)
        .orderBy("station_id", "place")
        .toPandas()
    )
    assert set(actual.station_id) == set(daily_shapes.index)
    for station, neighbours in actual.groupby("station_id"):
        differences = daily_shapes.drop(station) - daily_shapes.loc[station]
        distances = differences.pow(2).sum(axis=1).pow(0.5).nsmallest(5)
        assert neighbours.place.tolist() == [1, 2, 3, 4, 5]
        assert neighbours.similar_id.tolist() == distances.index.tolist()
        np.testing.assert_allclose(neighbours.distance, distances)


def test_shape_clusters_converge_and_outperform_morning_quintile_baseline(
    spark, sample_dir
):
    daily_shapes = reference_daily_shapes(sample_dir)
    actual = (
        models.daily_shape_clusters(spark, sample_dir)
        .toPandas()
        .set_index("station_id")
    )
    assert sorted(actual.index) == sorted(daily_shapes.index) and set(
        actual.cluster
    ) == set(range(5))
    actual = actual.loc[daily_shapes.index]
    centroids = daily_shapes.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(daily_shapes.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(1) == actual.cluster).mean() >= 0.98
    quintiles = np.array_split(daily_shapes.sort_values(8).to_numpy(), 5)
    assert actual.distance.pow(2).sum() <= 0.9 * sum(
        ((q - q.mean(0)) ** 2).sum() for q in quintiles
    )


def test_identical_shapes_are_assigned_to_same_cluster(spark):
    rows = [
        make_reading(s, h, (1.0 + h) * k)
        for s, k in (("A", 1), ("B", 2))
        for h in range(24)
    ]
    rows += [make_reading("ZERO", h, 0.0) for h in range(24)] + [
        make_reading("SHORT", 1, 5.0)
    ]
    actual = (
        shapes.shape_clusters(make_dataframe(spark, rows))
        .orderBy("station_id")
        .collect()
    )
    assert actual == [("A", 0, 0.0), ("B", 0, 0.0)]


def test_imputation_model_outperforms_station_mean_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    result = models.pm25_gap_model(spark, sample_dir, model_dir=str(tmp_path))
    predictions = result.toPandas()
    readings = query_to_pandas("usable_readings", sample_dir)
    assert len(predictions) == (readings.timestamp >= CUTOFF).sum()
    assert predictions.predicted_pm25.between(0, 1000).all()
    station_means = (
        load_plausible_readings(sample_dir)
        .query("timestamp < @CUTOFF")
        .groupby("station_id")
        .pm25.mean()
    )
    scored = (
        predictions.assign(usual=predictions.station_id.map(station_means))
        .query("0 <= pm25 <= 1000")
        .dropna()
    )
    mae = scored[["predicted_pm25", "usual"]].sub(scored.pm25, axis=0).abs().mean()
    assert mae.predicted_pm25 <= 0.7 * mae.usual

    holdout = Network(spark, sample_dir).readings.where(
        col("timestamp") >= str(HOLD_OUT_START)
    )
    unlabelled = parse_valid_readings(
        holdout.withColumn("pm25", lit(None).cast("double")), "station_id"
    )
    reloaded_result = GapModel.load(Location(spark, str(tmp_path))).predict(unlabelled)
    columns = ["station_id", "timestamp", "predicted_pm25"]
    assert_same_rows(
        reloaded_result.select(columns).toArrow(), result.select(columns).toArrow()
    )


def test_imputation_model_predicts_for_unseen_station_with_null_measures(spark):
    model = GapModel.fit(
        parse_valid_readings(
            make_dataframe(spark, [make_reading("A", h, 20.0) for h in range(5)])
        )
    )
    assert model.predict(
        parse_valid_readings(make_dataframe(spark, [make_reading("NEW")]))
    ).first()[-1] == pytest.approx(20)


def test_hourly_forecast_outperforms_running_mean(spark, sample_dir):
    predictions = models.pm25_next_day_forecast(spark, sample_dir).toPandas()
    readings = load_plausible_readings(sample_dir)
    daily_totals = readings.groupby(["station_id", "date"]).pm25.agg(["sum", "count"])
    prior_totals = (daily_totals.groupby("station_id").cumsum() - daily_totals).query(
        "count > 0"
    )
    hourly_means = (
        readings[readings.date >= CUTOFF]
        .groupby(["station_id", "date", "hour_start"])
        .pm25.mean()
    )
    expected = (
        hourly_means.to_frame()
        .join((prior_totals["sum"] / prior_totals["count"]).rename("usual"))
        .dropna()
    )
    joined = predictions.merge(expected.reset_index(), on=["station_id", "hour_start"])
    assert (
        len(joined) == len(predictions) == len(expected)
        and joined.forecast_pm25.between(0, 1000).all()
    )
    np.testing.assert_allclose(joined.actual_pm25, joined.pm25)
    mae = joined[["forecast_pm25", "usual"]].sub(joined.pm25, axis=0).abs().mean()
    assert mae.forecast_pm25 <= 0.8 * mae.usual


def test_unhealthy_day_warning_meets_auc_and_brier_thresholds(spark, sample_dir):
    predictions = models.unhealthy_day_warning(spark, sample_dir).toPandas()
    peaks = (
        load_plausible_readings(sample_dir)
        .groupby(["station_id", "date"])
        .pm25.max()
        .reset_index()
    )
    expected = peaks[peaks.duplicated("station_id") & (peaks.date >= CUTOFF)]
    assert (len(predictions), predictions.was_unhealthy.sum()) == (
        len(expected),
        (expected.pm25 > 55.4).sum(),
    )
    positive_scores, negative_scores = (
        predictions.probability[predictions.was_unhealthy == x].to_numpy()
        for x in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8
    brier_score = (predictions.probability - predictions.was_unhealthy).pow(2).mean()
    assert brier_score <= 0.85 * predictions.was_unhealthy.var(ddof=0)


@pytest.mark.parametrize("kind", [HourlyForecast, UnhealthyDayWarning])
def test_backtest_does_not_leak_future_data(spark, sample_dir, tmp_path, kind):
    readings = Network(spark, sample_dir).readings
    forecast_date = dt.date(2025, 11, 27)
    history = readings.where(col("timestamp") < str(forecast_date))
    model_dir = Location(spark, str(tmp_path))
    kind.fit(history, HOLD_OUT_START).save(model_dir)
    forecast = kind.load(model_dir).forecast(history, forecast_date)
    join_keys = forecast.columns[:2]
    backtest = kind.fit(readings, HOLD_OUT_START).back_test(readings, forecast_date)
    backtest = backtest.where(col(join_keys[1]).cast("date") == forecast_date).select(
        forecast.columns
    )
    assert not backtest.isEmpty()
    assert_same_rows(
        forecast.join(backtest, join_keys, "left_semi").toArrow(), backtest.toArrow()
    )


@pytest.mark.parametrize("kind", [HourlyForecast, UnhealthyDayWarning])
def test_forecast_handles_empty_training_set(spark, kind):
    readings = make_dataframe(
        spark, [make_reading("A", 1, 9.0), make_reading("A", 30, 70.0)]
    )
    first_day = dt.date(2025, 11, 1)
    [row] = kind.fit(readings, first_day).back_test(readings, first_day).collect()
    assert row[-1] == pytest.approx(9.0 if kind is HourlyForecast else 0.5)


@pytest.mark.parametrize("logistic", [False, True])
def test_linear_model_recovers_true_weights(spark, logistic):
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.normal(size=(20_000, 2)), columns=["a", "b"])
    target = 0.5 + 2 * features.a - features.b + rng.logistic(size=len(features))
    train_df = spark.createDataFrame(
        pa.table(features.assign(y=target > 0 if logistic else target))
    )
    model = LinearModel.fit(train_df, "y", ["a", "b"], logistic)
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [0.5, 2, -1], abs=0.1
    )


def test_classifier_predicts_listed_station_types(spark, sample_dir):
    predictions = models.station_type_classifier(spark, sample_dir).toPandas()
    reporting_stations = run_sql(
        "FROM stations SEMI JOIN raw_readings USING (station_id)", sample_dir
    )
    assert (
        len(predictions) == len(reporting_stations)
        and predictions.predicted_type.notna().all()
    )
    labelled = predictions.dropna()
    assert (labelled.listed_type == labelled.predicted_type).mean() >= 0.85


@pytest.mark.parametrize(
    ("listed", "predicted"),
    [
        (["low", "low", "high", "high", None], ["low", "low", "high", "high", "high"]),
        (
            ["own", "low", "high", "high", "high"],
            ["low", "own", "high", "high", "high"],
        ),
        (["only", None, None, None, None], [None, "only", "only", "only", "only"]),
        ([None] * 5, [None] * 5),
    ],
)
def test_station_prediction_excludes_own_label(spark, tmp_path, listed, predicted):
    levels = dict(zip("ABCDE", [1.0, 1.1, 90.0, 95.0, 99.0]))
    rows = [
        make_reading(s, 0, level, no2=level, so2=level, co=level)
        for s, level in levels.items()
    ]
    labels = spark.createDataFrame(
        list(zip(levels, listed)), "station_id string, listed_type string"
    )
    stations = station_types.station_features(make_dataframe(spark, rows)).join(
        labels, "station_id"
    )
    station_types.TypeClassifier.fit(stations).save(Location(spark, str(tmp_path)))
    actual = station_types.TypeClassifier.load(Location(spark, str(tmp_path))).predict(
        stations
    )
    assert [
        row.predicted_type for row in actual.orderBy("station_id").collect()
    ] == predicted


@pytest.mark.parametrize(("types", "max_labelled"), [(1001, 100_000), (6, 40)])
def test_classifier_matches_leave_one_out_lda(spark, types, max_labelled):
    rng = np.random.default_rng(3)
    num_features = len(station_types.FEATURES)
    labels = np.arange(1200) % types
    points = rng.normal(size=(types, num_features))[labels] + rng.normal(
        size=(1200, num_features)
    )
    features = pd.DataFrame(points, columns=station_types.FEATURES)
    stations = spark.createDataFrame(
        features.assign(station_id=features.index, listed_type=labels.astype(str))
    )
    model = station_types.TypeClassifier.fit(stations, max_labelled)
    predictions = (
        model.predict(stations)
        .selectExpr("*", "xxhash64(station_id) as draw")
        .toPandas()
    )
    train_mask = (predictions.draw <= model.last_draw).to_numpy()
    scaled = (points - model.means) / model.spreads
    assert (
        train_mask.sum() == min(1200, max_labelled)
        and predictions.predicted_type.notna().all()
    )
    for station in [*range(0, 1200, 20), *np.flatnonzero(train_mask)[:40]]:
        train_df = pd.DataFrame(scaled, index=labels)[
            train_mask & (features.index != station)
        ]
        groups = train_df.groupby(level=0)
        centred = (train_df - groups.transform("mean")).to_numpy()
        differences = groups.mean() - scaled[station]
        squared_distances = (
            differences
            @ np.linalg.inv(centred.T @ centred + 0.5 * np.eye(num_features))
            * differences
        ).sum(axis=1)
        costs = len(train_df) * squared_distances - 2 * np.log(groups.size())
        assert predictions.predicted_type[station] == str(costs.idxmin())


def test_models_report_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("hazemill.models.linear._MAX_PASSES", 1)
    monkeypatch.setattr(sources, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        LinearModel.fit(spark.range(9), "id > 3", ["id"], logistic=True)
    assert not models.source_apportionment(spark, sample_dir).first().profiles_settled
    with pytest.raises(ConvergenceError):
        network_level._conjugate_gradients(
            lambda v: v + 9 * v[::-1] * [1, -1], np.copy, np.ones(2)
        )


def create_stations_df(spark, *station_ids: str):
    return make_dataframe(
        spark,
        [{"station_id": s, "district_id": n} for n, s in enumerate(station_ids)],
        STATIONS_SCHEMA,
    )


def test_apportionment_recovers_true_source_shares(spark):
    rng = np.random.default_rng(2)
    profiles = np.array(
        [
            *sources.SOURCE_PROFILES.values(),
            sources.REGIONAL_PROFILE,
            sources.REGIONAL_PROFILE,
        ]
    )
    profiles[:, 1:] *= rng.uniform(0.9, 1.1, (5, 4))
    source_names = [*sources.SOURCE_PROFILES, "regional", "smoke"]
    true_contributions = {
        "ROAD": [20, 2, 2, 0, 0],
        "WORKS": [3, 25, 1, 0, 0],
        "HOMES": [2, 1, 15, 0, 0],
        "HAZE": [3, 3, 3, 6, 0],
        "FIRE": [2, 2, 2, 1, 20],
    }
    rows = [make_reading("GASLESS", 0, 5.0, pm10=9.0)]
    for station, contributions in true_contributions.items():
        for hour in range(240):
            scale_factors = [*rng.uniform(0.2, 1.8, 4), 5 * (hour < 48)]
            concentrations = (
                np.multiply(contributions, scale_factors)
                @ profiles
                * rng.normal(1, 0.05, 5)
            )
            rows.append(
                make_reading(
                    station,
                    hour,
                    **dict(zip(by_type.EMITTED_POLLUTANTS, concentrations)),
                )
            )
    actual = sources.source_apportionment(
        make_dataframe(spark, rows),
        create_stations_df(spark, "GASLESS", *true_contributions),
    )
    unapportioned = actual.where("reason is not null").select("station_id", "share_pct")
    assert unapportioned.collect() == [("GASLESS", None)] * len(source_names)
    apportioned = actual.where("reason is null").toPandas()
    shares = apportioned.pivot(index="station_id", columns="source", values="share_pct")
    assert set(shares.index) == set(true_contributions)
    np.testing.assert_allclose(shares.sum(axis=1), 100)
    for station, contributions in true_contributions.items():
        expected = 100 * np.array(contributions) / sum(contributions)
        np.testing.assert_allclose(shares.loc[station, source_names], expected, atol=12)


def test_local_source_share_is_highest_at_matching_station_type(spark, sample_dir):
    actual = models.source_apportionment(spark, sample_dir).toPandas()
    assert actual.profiles_settled.all()
    top_type_by_source = actual.pivot_table(
        "share_pct", "station_type", "source"
    ).idxmax()
    assert top_type_by_source[list(sources.SOURCE_PROFILES)].tolist() == [
        "traffic",
        "industrial",
        "residential",
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.source_apportionment,
        models.weather_normalised_pm25,
        analysis.traffic_restriction_effect,
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, awkward_dir, query):
    result = query(spark, awkward_dir).toPandas()
    estimates = (
        result[result.reason.isna()] if "reason" in result else result
    ).select_dtypes(float)
    assert len(estimates) and np.isfinite(estimates).all(axis=None)


def test_normalisation_removes_weather_effects_and_preserves_emission_reduction(spark):
    rng, rows = np.random.default_rng(3), []
    for day in range(28):
        daily_temp_offset = 6 * (-1) ** day
        daily_humidity_offset = 12 * (-1) ** (min(day, 27 - day) // 2)
        for hour in range(24):
            temp_offset = daily_temp_offset + rng.normal()
            humidity_offset = daily_humidity_offset + rng.normal()
            base_pm25 = (30 if day < 14 else 15) * (
                1.5 if hour in STANDARD_RULES.rush_hours else 1
            )
            pm25 = base_pm25 * np.exp(-0.05 * temp_offset + 0.01 * humidity_offset)
            weather_fields = {
                "temperature": 10 + hour / 3 + temp_offset,
                "humidity": 60 + humidity_offset,
            }
            rows.append(make_reading("A", 24 * day + hour, pm25, **weather_fields))
    actual = (
        weather.weather_normalised_pm25(make_dataframe(spark, rows))
        .orderBy("date")
        .toPandas()
    )
    base_pm25 = np.repeat([30 * 1.125, 15 * 1.125], 14)
    assert np.abs(actual.observed_pm25 / base_pm25 - 1).min() > 0.1
    np.testing.assert_allclose(actual.normalised_pm25, base_pm25, rtol=0.05)


def test_traffic_restrictions_reduce_weekday_rush_hour_excess(spark):
    rows = []
    for hour in range(24, 72):
        is_rush_hour = hour % 24 in STANDARD_RULES.rush_hours
        rows += [
            make_reading("ROAD", hour, 30.0 if is_rush_hour else 10.0),
            make_reading("PARK", hour, 8.0 - is_rush_hour),
        ]
    road, park = (
        districts.traffic_restriction_effect(
            make_dataframe(spark, rows), create_stations_df(spark, "ROAD", "PARK"), 0.4
        )
        .orderBy("district_id")
        .collect()
    )
    # Six of the 48 hours across Sunday and Monday are restricted, each with a PM2.5 excess of 20.
    assert (road.avg_pm25, road.rush_excess_pm25, road.restricted_avg_pm25) == (
        15,
        20,
        14,
    )
    assert (road.reduction_pct, road.max_reduction_pct) == pytest.approx(
        (100 / 15, 100 / 6)
    )
    assert park.reduction_pct == 0 and park.restricted_avg_pm25 == park.avg_pm25
