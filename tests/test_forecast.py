"""Forecasting: folds never see the future, Shapley values add up, planted
trend and season are recovered, recursive forecasts feed back."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import forecast as fc


def _train_rows(spark, n_accounts=3, n_months=24, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for a in range(n_accounts):
        for cat_i, cat in enumerate(["A", "B"]):
            base = 100 + 50 * a + 30 * cat_i
            series = [base + 5 * t + 20 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 2) for t in range(n_months)]
            for t in range(3, n_months):
                p = 2024 * 12 + t + 1
                rows.append((a, cat, p, float(series[t - 1]), float(series[t - 2]), float(series[t - 3]),
                             (p - 1) % 12 + 1, ((p - 1) % 12) // 3 + 1, cat_i, float(series[t - 1] * 2),
                             float(series[t])))
    return spark.createDataFrame(rows, "account_id long, category_code string, period int, lag_1m_spend double, "
                                 "lag_2m_spend double, lag_3m_spend double, month int, quarter int, category_index int, "
                                 "lag_1m_total double, label double")


def test_cv_folds_never_see_the_future(spark):
    train = _train_rows(spark, n_months=20)
    folds = fc.cv_folds(train)
    assert len(folds) == 5
    for f in folds:
        assert f["train_last"] < f["test_first"] <= f["test_last"]
    assert folds[-1]["test_last"] == train.agg(F.max("period")).first()[0]


def test_training_set_needs_three_rows(spark):
    feats = spark.createDataFrame([(1, "A", 24300, 1, 1, 10.0, 1.0, 1.0, 1.0, 10.0, 10.0)] * 2,
                                  "account_id long, category_code string, period int, month int, quarter int, "
                                  "total_spend double, lag_1m_spend double, lag_2m_spend double, lag_3m_spend double, "
                                  "month_total double, lag_1m_total double")
    assert fc.training_set(feats).count() == 0


def test_boosted_model_shapley_law(spark, scratch):
    train = _train_rows(spark)
    model = fc.fit_boosted(train, maxIter=15)
    path = f"{scratch}/model"
    model.write().overwrite().save(path)
    scored = fc.predict(model, train)
    assert scored.filter(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    shap = fc.shapley_values(spark, path, train)
    base = fc.expected_value(spark, path)
    sums = shap.groupBy("account_id", "category_code", "period").agg(F.sum("shap").alias("s"))
    j = sums.join(scored, ["account_id", "category_code", "period"]).select("s", "prediction").toPandas()
    assert len(j) == train.count()
    np.testing.assert_allclose(j["s"] + base, j["prediction"], rtol=1e-6, atol=1e-6)
    # exact against brute-force enumeration of all 128 coalitions on a sample
    from shapley_bruteforce import shapley as brute
    trees = fc.read_trees(spark, path)
    X = train.select(*fc.FEATURES).limit(40).toPandas().to_numpy(dtype=float)
    want, want_base = brute(trees, X, len(fc.FEATURES))
    got, got_base = fc.shapley_batch(fc.ensemble_paths(trees), X, len(fc.FEATURES))
    np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-7)
    assert abs(got_base - want_base) < 1e-7 * max(1.0, abs(want_base))
    summary = fc.shapley_summary(shap)
    assert summary.select("top_feature").distinct().count() == 1
    imp = fc.feature_importance(spark, model).collect()
    assert len(imp) == 7 and abs(sum(r.importance for r in imp) - 1) < 1e-9


def test_seasonal_model_recovers_trend_and_season():
    periods = np.arange(2022 * 12 + 1, 2022 * 12 + 49)
    y = 200 + 3.0 * (periods - periods[0]) + 40 * np.sin(2 * np.pi * ((periods - 1) % 12) / 12)
    pdf = pd.DataFrame({"account_id": 1, "category_code": "A", "period": periods, "y": y})
    params = fc.fit_series(pdf).assign(after=periods[-1]).iloc[0]
    future, yhat, half = fc.predict_series(params, 3)
    truth = 200 + 3.0 * (future - periods[0]) + 40 * np.sin(2 * np.pi * ((future - 1) % 12) / 12)
    assert np.all(np.abs(yhat - truth) / truth < 0.05)
    assert np.all(half >= 0)


def test_an_accounts_series_are_fitted_apart():
    rng = np.random.default_rng(7)
    rows = [(5, code, 24_001 + t, 100.0 + 3 * t + rng.normal(0, 9)) for code, n in (("B", 20), ("A", 9), ("C", 2), (None, 5)) for t in range(n)]
    pdf = pd.DataFrame(rows, columns=["account_id", "category_code", "period", "y"]).sample(frac=1, random_state=1)
    together = fc.fit_account_series(pdf)
    assert together["category_code"].tolist() == ["A", "B"]
    alone = pd.concat([fc.fit_series(pdf[pdf["category_code"] == code]) for code in "AB"], ignore_index=True)
    pd.testing.assert_frame_equal(together, alone)
    assert together["periods"][0] == list(range(24_001, 24_010))


def test_one_bend_gives_one_changepoint():
    rng = np.random.default_rng(2)
    periods = np.arange(24_001, 24_049)
    found, hits = [], []
    for _ in range(60):
        truth = 200 + 2.0 * np.arange(51) + 9.0 * np.maximum(np.arange(51) - rng.integers(14, 30), 0)
        y = truth + rng.normal(0, 8, 51)
        fitted = fc.fit_series(pd.DataFrame({"account_id": 1, "category_code": "A", "period": periods, "y": y[:48]})).assign(after=periods[-1]).iloc[0]
        _, prior = fc._design(periods.astype(float), periods.astype(float))
        found.append(np.count_nonzero(np.array(fitted.coef)[prior == fc.CHANGEPOINT_PRIOR]))
        _, yhat, half = fc.predict_series(fitted, 3)
        hits.append(np.abs(y[48:] - yhat) <= half)
    assert np.median(found) == 1 and np.mean(np.array(found) == 1) >= 0.8
    assert 0.7 <= np.mean(hits) <= 0.95


@pytest.mark.parametrize("points", [6, 12, 24, 60])
def test_interval_holds_four_of_five_future_months(points):
    rng = np.random.default_rng(points)
    periods = np.arange(24_001, 24_001 + points)
    hits = []
    for _ in range(300):
        y = 200 + rng.normal(0, 20, points + 3)
        fitted = fc.fit_series(pd.DataFrame({"account_id": 1, "category_code": "A", "period": periods, "y": y[:points]}))
        _, yhat, half = fc.predict_series(fitted.assign(after=periods[-1]).iloc[0], 3)
        hits.append(np.abs(y[points:] - yhat) <= half)
    assert 0.7 <= np.mean(hits) <= 0.9


def test_seasonal_skips_short_series(spark):
    stats = spark.createDataFrame([(1, "A", 24300 + i, 10.0 + i) for i in range(2)] +
                                  [(1, "B", 24300 + i, 10.0 + i) for i in range(5)],
                                  "account_id long, category_code string, period int, total_spend double")
    params = fc.fit_seasonal(stats)
    assert [r.category_code for r in params.collect()] == ["B"]
    out = fc.seasonal_forecast(params, 3).collect()
    assert len(out) == 3 and all(r.yhat >= 0 and r.yhat_lower <= r.yhat_upper for r in out)
    assert min(r.forecast_month for r in out) == dt.date(2025, 5, 1)  # last point is period 24304, April 2025


def test_recursive_forecast_feeds_back(spark):
    train = _train_rows(spark, n_accounts=2, n_months=12)
    model = fc.fit_boosted(train, maxIter=5)
    seed = spark.createDataFrame([(0, "A", 24300, 100.0, 90.0, 80.0, 300.0), (0, "B", 24300, 50.0, 40.0, 30.0, 300.0)],
                                 "account_id long, category_code string, origin_period int, lag_1m_spend double, "
                                 "lag_2m_spend double, lag_3m_spend double, lag_1m_total double")
    index = spark.createDataFrame([("A", 0), ("B", 1)], "category_code string, category_index int")
    out = fc.recursive_forecast(model, seed, index, n_months=3).collect()
    assert len(out) == 6
    assert {r.forecast_month for r in out} == {dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)}
    assert all(r.predicted_spend >= 0 for r in out)


def test_blend_sources(spark):
    b = spark.createDataFrame([(1, "A", dt.date(2027, 1, 1), 100.0), (1, "B", dt.date(2027, 1, 1), 10.0)],
                              "account_id long, category_code string, forecast_month date, predicted_spend double")
    s = spark.createDataFrame([(1, "A", dt.date(2027, 1, 1), 90.0, 150.0, 200.0),
                               (1, "C", dt.date(2027, 1, 1), 5.0, 1.0, 9.0)],
                              "account_id long, category_code string, forecast_month date, yhat double, "
                              "yhat_lower double, yhat_upper double")
    got = {r.category_code: r for r in fc.blend(b, s).collect()}
    assert got["A"].source == "both" and float(got["A"].prediction_lower) == 150.0
    assert got["B"].source == "boosted" and float(got["B"].prediction_lower) == 8.0
    assert float(got["B"].prediction_upper) == 12.0
    assert got["C"].source == "seasonal" and float(got["C"].predicted_spend) == 5.0


def test_bounds_follow_the_account_not_the_series(spark):
    stats = spark.createDataFrame([(1, "A", 24300 + i, 10.0 + i) for i in range(5)] + [(1, "B", 24308, 5.0)],
                                  "account_id long, category_code string, period int, total_spend double")
    out = fc.seasonal_forecast(fc.fit_seasonal(stats), 2, fc.account_origins(stats)).collect()
    assert sorted(r.forecast_month for r in out) == [dt.date(2025, 9, 1), dt.date(2025, 10, 1)]
    boosted = spark.createDataFrame([(1, c, dt.date(2025, 9, 1), 10.0) for c in "AB"],
                                    "account_id long, category_code string, forecast_month date, predicted_spend double")
    got = {r.category_code: r for r in fc.with_bounds(boosted, spark.createDataFrame(out)).collect()}
    assert float(got["A"].prediction_lower) == float(min(out, key=lambda r: r.forecast_month).yhat_lower)
    assert (float(got["B"].prediction_lower), float(got["B"].prediction_upper)) == (8.0, 12.0)


def test_training_partitions_follow_the_cores_not_the_rows():
    assert [fc.training_parts(rows, cores=12) for rows in (3, 19_999, 50_000, 3_000_000, 10**9)] == [1, 1, 2, 12, 12]


def test_boosting_trains_on_partitions_of_equal_size(spark, monkeypatch):
    monkeypatch.setattr(fc, "ROWS_A_PART", 500)
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000 * cores, 1, 2 * cores).filter(f"id < {600 * cores}")  # many partitions are empty
    train = rows.select(F.col("id").alias("account_id"), F.lit("A").alias("category_code"), F.lit(24300).alias("period"),
                        *[F.lit(1.0).alias(c) for c in fc.FEATURES], F.col("id").cast("double").alias("label"))
    trained_on = []

    def fit(self, data):
        trained_on.append([r[1] for r in data.groupBy(F.spark_partition_id()).count().collect()])

    monkeypatch.setattr(fc.GBTRegressor, "fit", fit)
    fc.fit_boosted(train)
    sizes = trained_on[0]
    assert len(sizes) == cores and max(sizes) < 1.3 * sum(sizes) / cores
