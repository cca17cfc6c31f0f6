"""Tests for the models, using brute-force reference implementations and held-out windows."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc, lit, when

from tests.support import NAN, assert_same_rows, at, create_df, collect_rows, run_sql
from tickstrata.models import forecast
from tickstrata.models.anomalies import score_anomalies
from tickstrata.models.autoregression import fit_autoregression
from tickstrata.models.garch import fit_garch
from tickstrata.models.regimes import cluster_market_regimes
from tickstrata.plans import models
from tickstrata.plans.inputs import read_valid_windows, read_windows
from tickstrata.plans.inputs_sql import WINDOW_RETURNS
from tickstrata.schemas import SERIES

KEY_COLUMNS = ["topic", "window_start"]


def run_reference_sql(sql, data_dir):
    return run_sql(f"WITH {WINDOW_RETURNS} {sql}", data_dir)


def create_series_df(spark, prices, volumes=None):
    volumes = [1.0] * len(prices) if volumes is None else volumes
    return create_df(
        spark,
        [
            ("a", at(n), float(p), float(v))
            for n, (p, v) in enumerate(zip(prices, volumes))
        ],
        SERIES,
    )


def join_held_out_actuals(predictions, data_dir):
    sql = """SELECT topic, window_start, total_volume, lag(total_volume) OVER past AS last_volume,
            avg_price > lag(avg_price) OVER past AS rose
        FROM series WINDOW past AS (PARTITION BY topic ORDER BY window_start)
        QUALIFY row_number() OVER past > ceil(4 * count(*) OVER (PARTITION BY topic) / 5)"""
    actuals_pdf = run_reference_sql(sql, data_dir).to_pandas()
    predictions_pdf = predictions.toArrow().to_pandas()
    joined_pdf = actuals_pdf.merge(predictions_pdf, on=KEY_COLUMNS)
    assert len(joined_pdf) == len(actuals_pdf) == len(predictions_pdf)
    return joined_pdf


def test_volume_forecast_outperforms_naive_baseline(spark, sample_dir):
    rows = join_held_out_actuals(models.volume_forecast(spark, sample_dir), sample_dir)
    assert (rows.actual_volume == rows.total_volume).all()
    assert (
        np.isfinite(rows.predicted_volume).all() and (rows.predicted_volume >= 0).all()
    )
    model_error, baseline_error = (
        np.abs(np.log1p(predicted) - np.log1p(rows.total_volume)).mean()
        for predicted in (rows.predicted_volume, rows.last_volume)
    )
    assert model_error <= 0.95 * baseline_error


def test_direction_model_meets_auc_threshold(spark, sample_dir):
    rows = join_held_out_actuals(
        models.price_direction_model(spark, sample_dir), sample_dir
    )
    assert (rows.went_up == rows.rose).all() and rows.up_probability.between(0, 1).all()
    n_pos = rows.went_up.sum()
    n_neg = (~rows.went_up).sum()
    auc = (rows.up_probability.rank()[rows.went_up].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.62


@pytest.mark.parametrize(
    "features, names",
    [
        (forecast.volume_features, forecast.VOLUME_FEATURES),
        (forecast.direction_features, forecast.DIRECTION_FEATURES),
    ],
)
def test_features_do_not_leak_current_or_future_windows(
    spark, awkward_dir, features, names
):
    series = read_valid_windows(spark, awkward_dir)
    cutoff = lit(at(1450))
    factor = when(col("window_start") >= cutoff, 3.0).otherwise(1.0)
    perturbed = series.withColumns(
        {name: col(name) * factor for name in ("avg_price", "total_volume")}
    )
    before, after = (
        features(df).filter(col("window_start") <= cutoff) for df in (series, perturbed)
    )
    assert_same_rows(
        after.select(*KEY_COLUMNS, *names), before.select(*KEY_COLUMNS, *names)
    )


def test_saved_model_reproduces_predictions_and_is_not_trained_on_held_out_windows(
    spark, folder
):
    volumes = np.random.default_rng(1).lognormal(size=100)
    series = create_series_df(spark, [1] * 100, volumes)
    predictions = forecast.forecast_volume(series, folder / "first")
    model = PipelineModel.load((folder / "first").path)
    assert_same_rows(
        forecast.predict_volume(
            model, forecast.volume_features(series).filter("held_out")
        ),
        predictions,
    )
    forecast.forecast_volume(
        create_series_df(spark, [1] * 100, [*volumes[:80], *[9e9] * 20]),
        folder / "second",
    )
    retrained_model = PipelineModel.load((folder / "second").path)
    assert list(retrained_model.stages[-1].coefficients) == pytest.approx(
        list(model.stages[-1].coefficients)
    )


def test_models_handle_constant_series(spark, folder):
    flat = create_series_df(spark, [5] * 120, [2] * 120)
    volumes = forecast.forecast_volume(flat, folder / "volume").select(
        "predicted_volume"
    )
    assert_same_rows(volumes, [(2.0,)] * 24, tolerance=1e-6)
    assert (
        collect_rows(
            forecast.forecast_direction(flat, folder / "direction").select(
                "up_probability"
            )
        )
        == [(0,)] * 24
    )
    assert collect_rows(cluster_market_regimes(flat).select("regime")) == [(0,), (0,)]
    assert fit_garch(flat).isEmpty() and fit_autoregression(flat).isEmpty()
    assert score_anomalies(flat).filter("is_anomaly").isEmpty()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_autoregression_matches_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for topic, rows in (
        run_reference_sql("FROM returns", data_dir).to_pandas().groupby("topic")
    ):
        returns = dict(zip(rows.minute_no, rows.ret))
        lagged = np.array(
            [[returns.get(minute - lag, NAN) for lag in range(4)] for minute in returns]
        )
        samples = lagged[~np.isnan(lagged).any(axis=1)]
        design_matrix = np.column_stack([np.ones(len(samples)), samples[:, 1:]])
        coefficients, residuals, rank, _ = np.linalg.lstsq(design_matrix, samples[:, 0])
        if len(samples) >= 30 and rank == 4:
            expected.append(
                (
                    topic,
                    len(samples),
                    *coefficients.tolist(),
                    math.sqrt(residuals[0] / len(samples)),
                )
            )
    assert_same_rows(models.return_autoregression(spark, data_dir), expected)


def test_autoregression_skips_topics_with_collinear_lags(spark):
    assert fit_autoregression(create_series_df(spark, [100, 103] * 40)).isEmpty()


def reference_garch_filter(returns, omega, alpha, beta):
    variance = np.mean(np.square(returns))
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(2 * math.pi * variance) + value**2 / variance) / 2
        variance = omega + alpha * value**2 + beta * variance
    return log_likelihood, variance


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_garch_matches_reference_and_is_no_worse_than_grid_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT topic, list(ret ORDER BY minute_no) FROM returns
        GROUP BY topic HAVING count(*) >= 100 AND sum(ret * ret) > 0"""
    returns_by_topic = dict(collect_rows(run_reference_sql(sql, data_dir)))
    fits = collect_rows(models.volatility_model_fit(spark, data_dir))
    assert sorted(row[0] for row in fits) == sorted(returns_by_topic)
    for topic, count, mean_square, omega, alpha, beta, loglik, variance in fits:
        returns = returns_by_topic[topic]
        assert (count, mean_square) == (
            len(returns),
            pytest.approx(np.mean(np.square(returns)), rel=1e-9, abs=0),
        )
        assert omega > 0 and alpha >= 0 and beta >= 0 and alpha + beta < 1
        assert (loglik, variance) == pytest.approx(
            reference_garch_filter(returns, omega, alpha, beta), rel=1e-8, abs=0
        )
        grid = [(a, b) for a in (0, 0.05, 0.1) for b in (0.5, 0.8, 0.85)]
        assert (
            loglik
            >= max(
                reference_garch_filter(returns, mean_square * (1 - a - b), a, b)[0]
                for a, b in grid
            )
            - 1e-6
        )


def test_garch_recovers_known_parameters_in_single_task_and_distributed_fits(spark):
    variance, returns = 1e-6, []
    for shock in np.random.default_rng(2).standard_normal(6000):
        returns.append(math.sqrt(variance) * shock)
        variance = 1e-7 + 0.15 * returns[-1] ** 2 + 0.75 * variance
    series = create_series_df(spark, np.exp(np.cumsum(returns)))
    single_task_fit = collect_rows(fit_garch(series))
    assert single_task_fit[0][4:6] == pytest.approx((0.15, 0.75), abs=0.04)
    assert_same_rows(
        fit_garch(series, max_returns_per_task=100, block=timedelta(minutes=20)),
        single_task_fit,
        1e-5,
    )


def test_garch_warm_start_reaches_same_optimum_in_single_task_and_distributed_fits(
    spark,
):
    shocks = np.random.default_rng(3).standard_normal(3000) * np.repeat(
        [1e-3, 4e-3] * 15, 100
    )
    series = create_series_df(spark, np.exp(np.cumsum(shocks)))
    settings = {"pilot_returns": 900, "block": timedelta(hours=5)}
    warm_start_fit = collect_rows(fit_garch(series, **settings))
    assert warm_start_fit[0][6] == pytest.approx(
        collect_rows(fit_garch(series))[0][6], abs=0.01
    )
    assert_same_rows(
        fit_garch(series, max_returns_per_task=100, **settings), warm_start_fit, 1e-5
    )


def test_regime_clusters_are_compact_and_ordered_by_volatility(spark, sample_dir):
    result = models.market_regimes(spark, sample_dir).toArrow()
    sql = """SELECT topic, date_trunc('hour', window_start), sqrt(avg(ret * ret)), avg(total_volume) / max(usual)
        FROM (SELECT *, avg(total_volume) OVER (PARTITION BY topic) AS usual FROM moves)
        GROUP BY ALL HAVING count(ret) >= 10 AND sum(total_volume) > 0"""
    assert_same_rows(result.drop_columns("regime"), run_reference_sql(sql, sample_dir))
    hourly_pdf = result.to_pandas()
    points = hourly_pdf[["volatility", "relative_volume"]]
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(hourly_pdf.regime).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.volatility.is_monotonic_increasing
    )
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert (distances.argmin(axis=1) == hourly_pdf.regime).mean() >= 0.95
    assert (
        distances[np.arange(len(hourly_pdf)), hourly_pdf.regime].sum()
        <= 0.5 * np.square(points.to_numpy()).sum()
    )


def test_injected_anomalies_are_flagged(spark):
    rng = np.random.default_rng(4)
    returns = rng.normal(0, 0.001, 2000)
    volumes = rng.lognormal(4, 0.3, 2000)
    returns[500], returns[700], volumes[900] = 2.0, -0.01, 5000
    prices = np.exp(np.cumsum(returns))
    prices[1200] = NAN
    scores = score_anomalies(create_series_df(spark, prices, volumes))
    assert_same_rows(
        scores.filter("is_anomaly").select("window_start", "main_cause"),
        [
            (at(500), "price"),
            (at(700), "price"),
            (at(900), "volume"),
            (at(1200), "unsound_value"),
        ],
    )


def test_stale_price_is_flagged_and_invalid_window_ranks_first(spark):
    prices = np.exp(np.cumsum(np.random.default_rng(5).normal(0, 0.001, 2000)))
    prices[1435:1445], prices[50] = prices[1434], NAN
    flagged = (
        score_anomalies(create_series_df(spark, prices))
        .filter("is_anomaly")
        .orderBy(desc("anomaly_score"))
    )
    stale_rows = [(at(minute), "frozen_price") for minute in range(1444, 1437, -1)]
    assert collect_rows(flagged.select("window_start", "main_cause")) == [
        (at(50), "unsound_value"),
        *stale_rows,
    ]


def test_every_window_is_scored(spark, awkward_dir):
    scores = models.window_anomaly_scores(spark, awkward_dir)
    assert_same_rows(scores.select(*SERIES.names), read_windows(spark, awkward_dir))
    assert (
        scores.filter("anomaly_score BETWEEN 0 AND 1e300").count()
        == read_valid_windows(spark, awkward_dir).count()
    )
    assert scores.filter("anomaly_score IS NULL").isEmpty()
