"""Forecasting jobs on small made-up marts: equal spending, and months and categories that come later."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerspark.operators import forecast as fc
from ledgerspark.plans import forecasting
from ledgerspark.schemas import MART_FACTS


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    monkeypatch.setitem(fc.GBT_PARAMS, "maxIter", 3)


def store_mart(spark, folder, months, categories=("RENT",), amount=lambda c, i: D(-50)):
    """One expense per category and month, from January 2025."""
    rows = [(100 * i + j, 1, "load", dt.date(2025 + i // 12, i % 12 + 1, 5), amount(c, i), D(0), "PLN", "BLIK", "text", None, None, c, 1, 1,
             dt.datetime(2026, 3, 1)) for i in range(months) for j, c in enumerate(categories)]
    spark.createDataFrame(rows, MART_FACTS).write.mode("overwrite").parquet(f"{folder}/mart_facts.parquet")
    return folder


def test_one_fixed_subscription(spark, scratch):
    data = store_mart(spark, scratch, 10)
    assert forecasting.train_boosted_model(spark, data).count() == 7
    (metrics,) = forecasting.regression_metrics(spark, data).collect()
    assert (metrics.n_samples, metrics.mae, metrics.r2) == (7, 0.0, None)
    (run,) = forecasting.retrain_forecaster(spark, data).collect()
    assert (run.n_samples, run.r2, run.categories) == (7, None, ["RENT"])
    assert [r.predicted_spend for r in forecasting.forecast_next_months(spark, data).collect()] == [D(50)] * 3
    assert len(forecasting.feature_importance(spark, data).collect()) == 7
    assert forecasting.shapley_attribution(spark, data).count() == 49


def test_forecasts_follow_the_mart(spark, scratch):
    def spent(category, i):
        return D(-(20 + 3 * i if category == "FOOD" else 50 + i % 4))

    data = store_mart(spark, scratch, 9, ("FOOD", "RENT"), spent)
    assert {r.source for r in forecasting.blend_forecasts(spark, data).collect()} == {"both"}
    store_mart(spark, scratch, 13, ("FOOD", "GYM", "RENT"), spent)
    seeds = {r.category_code for r in forecasting.forecast_seed(spark, data).collect()}
    assert seeds == {"FOOD", "GYM", "RENT"}
    months = {dt.date(2026, m, 1) for m in (2, 3, 4)}
    found = forecasting.recursive_forecast(spark, data).collect()
    assert {(r.category_code, r.forecast_month) for r in found} == {(c, m) for c in seeds for m in months} and len(found) == 9
    blended = forecasting.blend_forecasts(spark, data).collect()
    assert {r.forecast_month for r in blended} == months and {r.source for r in blended} == {"both"}


def test_hand_counted_seed_and_retraining(spark, scratch):
    data = store_mart(spark, scratch, 8, ("FOOD",), lambda _, i: D(-10 * (i + 1)))
    (seed,) = forecasting.forecast_seed(spark, data).collect()
    assert (seed.origin_period, seed.lag_1m_spend, seed.lag_2m_spend, seed.lag_3m_spend, seed.lag_1m_total) == (
        2025 * 12 + 8, D(80), D(70), D(60), D(80))
    for trained, new in ((dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), 8), (dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), 0)):
        (due,) = forecasting.retrain_due(spark, data, trained, min_new=5).collect()
        assert (due.new_facts, due.due) == (new, new >= 5)


def test_newest_model_is_found(spark, scratch):
    store = forecasting.ModelStore(spark, scratch)
    assert store.newest("boosted") is None
    for version, kind in (("20260101_0000", "boosted"), ("20260301_0000", "boosted"), ("20260201_0000", "boosted"), ("20260401_0000", "seasonal")):
        store.record(dict.fromkeys(("n_samples", "categories", "first_period", "last_period", "mae", "mape", "r2", "training_key"))
                     | {"model_version": version, "kind": kind, "path": f"at-{version}", "created_at": dt.datetime(2026, 5, 1)})
    assert store.newest("boosted") == "at-20260301_0000"
