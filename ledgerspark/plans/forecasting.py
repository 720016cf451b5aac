"""Forecasting queries and the retrain and predict jobs.

Models live in a model store under the shared folder, one per ledger (data
folder): boosted models are MLlib ``GBTRegressionModel`` saves, series models a
Parquet table of per-series parameters, and a runs table records every
training run. Forecasts load the newest run and train one only when the store is
empty; results about the training data itself also train one when that data has changed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import features as feat
from ledgerspark.operators import forecast as fc
from ledgerspark.operators.forecast_store import newest_forecasts
from ledgerspark.plans.common import facts
from ledgerspark.plans.warehouse import lit_ts, now_utc, version_tag
from ledgerspark.schemas import TOTAL
from ledgerspark.session import ensure_checkpoint_dir, shared_root
from ledgerspark.sources.tables import read_table, stored_parquet

UTC = dt.timezone.utc
RUNS_SCHEMA = ("model_version string, kind string, path string, created_at timestamp, n_samples bigint, "
               "categories array<string>, first_period int, last_period int, mae double, mape double, r2 double, "
               "training_key string")


class ModelStore:
    """Saved models, runs and forecasts of one ledger, named by its data folder or warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str):
        key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        self.spark = spark
        self.root = f"{shared_root(spark)}/ledgerspark/models/{key}"

    def record(self, row: dict) -> None:
        df = self.spark.createDataFrame([row], RUNS_SCHEMA)
        df.write.mode("append").parquet(f"{self.root}/runs")

    def runs(self) -> DataFrame | None:
        return stored_parquet(self.spark, f"{self.root}/runs")

    def newest(self, kind: str) -> str | None:
        runs = self.runs()
        if runs is None:
            return None
        r = runs.filter(F.col("kind") == kind).agg(F.max_by("path", F.struct("model_version", "created_at"))).first()
        return r[0] if r else None

    def training_key(self, path: str) -> str | None:
        return self.runs().filter(F.col("path") == path).select("training_key").first()[0]

    def save_forecasts(self, forecasts: DataFrame, version: str) -> DataFrame:
        """Append forecasts under their version; readers take the newest of each account, category and month."""
        target = f"{self.root}/forecasts/run={version}-{uuid.uuid4().hex[:8]}"
        forecasts.withColumn("model_version", F.lit(version)).withColumn("created_at", lit_ts(now_utc())).write.parquet(target)
        return self.spark.read.parquet(target).drop("model_version", "created_at")

    def forecasts(self) -> DataFrame:
        return newest_forecasts(self.spark.read.parquet(f"{self.root}/forecasts"))


def _stats(spark, data_dir):
    return feat.monthly_category_stats(facts(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled training rows: seven features and the monthly spend label."""
    return fc.training_set(feat.monthly_ml_features(_stats(spark, data_dir)))


def _materialized_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set written once to the shared checkpoint folder: model
    fitting, scoring and run records all read it, and lineage stays short."""
    ensure_checkpoint_dir(spark)
    return training_set(spark, data_dir).checkpoint(eager=True)


def training_key(train: DataFrame) -> str:
    """A key that changes with the training rows, whatever their order."""
    rows, total = train.agg(F.count("*"), F.sum(F.xxhash64(*train.columns).cast("decimal(38,0)"))).first()
    return f"{rows}:{total}"


def train_and_save(store: ModelStore, train: DataFrame, version: str):
    model = fc.fit_boosted(train)
    if model is None:
        return None, None
    path = f"{store.root}/boosted/{version}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    train.select("category_code", "category_index").distinct().write.parquet(f"{path}-categories")
    return model, path


def trained_categories(spark: SparkSession, path: str) -> DataFrame:
    """The category numbers a saved model was trained with; other categories can't be scored."""
    return spark.read.parquet(f"{path}-categories")


def boosted_model(spark: SparkSession, data_dir: str, train: DataFrame | None = None):
    """The newest saved boosted model of this ledger, trained and saved when none exists.

    With ``train`` given, only a model that was fitted to exactly these rows will do.
    """
    ensure_checkpoint_dir(spark)
    store = ModelStore(spark, data_dir)
    path = store.newest("boosted")
    if path and (train is None or store.training_key(path) == training_key(train)):
        return GBTRegressionModel.load(path), path
    train = _materialized_training_set(spark, data_dir) if train is None else train
    version = version_tag(now_utc())
    model, path = train_and_save(store, train, version)
    if model is not None:
        record_boosted(store, version, path, train, model)
    return model, path


def record_boosted(store, version, path, train, model):
    m = fc.regression_metrics(fc.predict(model, train)).first()
    info = train.agg(F.array_sort(F.collect_set("category_code")).alias("c"), F.min("period").alias("lo"),
                     F.max("period").alias("hi")).first()
    store.record(dict(model_version=version, kind="boosted", path=path, created_at=now_utc(),
                      n_samples=int(m["n_samples"]), categories=list(info["c"]), first_period=info["lo"],
                      last_period=info["hi"], mae=m["mae"], mape=m["mape"], r2=m["r2"],
                      training_key=training_key(train)))


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the pooled model; one in-sample prediction per training row."""
    ensure_checkpoint_dir(spark)
    store = ModelStore(spark, data_dir)
    train = _materialized_training_set(spark, data_dir)
    version = version_tag(now_utc())
    model, path = train_and_save(store, train, version)
    if model is None:
        return _empty(spark, "account_id bigint, category_code string, period int, label decimal(18,2), "
                             "prediction double")
    record_boosted(store, version, path, train, model)
    return fc.predict(model, train).select("account_id", "category_code", "period", "label", "prediction")


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window cross-validation by month."""
    ensure_checkpoint_dir(spark)
    return fc.time_series_cv(spark, training_set(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_training_set(spark, data_dir)
    model, _ = boosted_model(spark, data_dir, train)
    if model is None:
        return _empty(spark, "n_samples bigint, mae double, mape double, r2 double")
    return fc.regression_metrics(fc.predict(model, train))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = boosted_model(spark, data_dir, _materialized_training_set(spark, data_dir))
    if model is None:
        return _empty(spark, "feature string, importance double, rank int")
    return fc.feature_importance(spark, model)


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values per training row and feature, with per-feature means."""
    train = _materialized_training_set(spark, data_dir)
    model, path = boosted_model(spark, data_dir, train)
    if model is None:
        return _empty(spark, "account_id bigint, category_code string, period int, feature string, shap double, "
                             "mean_abs_shap double, top_feature string")
    return fc.shapley_summary(fc.shapley_values(spark, path, train))


def fit_and_save_seasonal(store: ModelStore, stats: DataFrame, version: str) -> DataFrame:
    path = f"{store.root}/seasonal/{version}-{uuid.uuid4().hex[:8]}"
    fc.fit_seasonal(stats).write.parquet(path)
    store.record(dict(model_version=version, kind="seasonal", path=path, created_at=now_utc(), n_samples=None,
                      categories=None, first_period=None, last_period=None, mae=None, mape=None, r2=None,
                      training_key=training_key(stats)))
    return store.spark.read.parquet(path)


def seasonal_params(spark: SparkSession, data_dir: str, stats: DataFrame | None = None) -> DataFrame:
    """The newest saved series models, fitted and saved when there are none.

    With ``stats`` given, only models that were fitted to exactly these rows will do.
    """
    store = ModelStore(spark, data_dir)
    path = store.newest("seasonal")
    if path and (stats is None or store.training_key(path) == training_key(stats)):
        return spark.read.parquet(path)
    return fit_and_save_seasonal(store, _stats(spark, data_dir) if stats is None else stats, version_tag(now_utc()))


def seasonal_forecast(spark: SparkSession, data_dir: str, n_months: int = 3) -> DataFrame:
    """Fit and save one trend-and-season model per series, then forecast each."""
    ensure_checkpoint_dir(spark)
    params = fit_and_save_seasonal(ModelStore(spark, data_dir), _stats(spark, data_dir), version_tag(now_utc()))
    return fc.seasonal_forecast(params, n_months)


def forecast_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_seed(_stats(spark, data_dir), training_set(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str, n_months: int = 3, retrain: bool = True) -> DataFrame:
    """The next months of every account and category, each month feeding the next.

    A model that was trained on other rows than today's is replaced first. Without
    ``retrain`` the newest one serves as it is, for the categories that it knows.
    """
    train = _materialized_training_set(spark, data_dir)
    model, path = boosted_model(spark, data_dir, train if retrain else None)
    if model is None:
        return _empty(spark, "account_id bigint, category_code string, forecast_month date, "
                             "predicted_spend decimal(18,2)")
    return fc.recursive_forecast(model, fc.forecast_seed(_stats(spark, data_dir), train), trained_categories(spark, path), n_months)


def blend_forecasts(spark: SparkSession, data_dir: str, n_months: int = 3) -> DataFrame:
    boosted = recursive_forecast(spark, data_dir, n_months)
    seasonal = fc.seasonal_forecast(seasonal_params(spark, data_dir, _stats(spark, data_dir)), n_months)
    return fc.blend(boosted, seasonal)


def retrain_due(spark: SparkSession, data_dir: str,
                last_trained: dt.datetime = dt.datetime(2026, 10, 15, tzinfo=UTC), min_new: int = 30) -> DataFrame:
    """Whether at least ``min_new`` facts arrived after the last training run."""
    return (facts(spark, data_dir).agg(F.count_if(F.col("created_at") > F.lit(last_trained)).alias("new_facts"))
            .select("new_facts", (F.col("new_facts") >= min_new).alias("due")))


def retrain_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly job: rebuild features from all facts, retrain both models, record the run."""
    ensure_checkpoint_dir(spark)
    store = ModelStore(spark, data_dir)
    train = _materialized_training_set(spark, data_dir)
    version = version_tag(now_utc())
    model, path = train_and_save(store, train, version)
    schema = ("model_version string, n_samples bigint, categories array<string>, first_period int, last_period int, "
              "mae double, mape double, r2 double")
    if model is None:
        return _empty(spark, schema)
    fit_and_save_seasonal(store, _stats(spark, data_dir), version)
    record_boosted(store, version, path, train, model)
    runs = store.runs()
    return (runs.filter((F.col("kind") == "boosted") & (F.col("model_version") == version))
            .orderBy(F.col("created_at").desc()).limit(1)
            .select("model_version", "n_samples", "categories", "first_period", "last_period", "mae", "mape", "r2"))


def forecast_next_months(spark: SparkSession, data_dir: str, n_months: int = 3) -> DataFrame:
    """Predict-only job: newest models, three months per account and category,
    added to the forecast table of the model store."""
    ensure_checkpoint_dir(spark)
    boosted = recursive_forecast(spark, data_dir, n_months, retrain=False)
    seasonal = fc.seasonal_forecast(seasonal_params(spark, data_dir), n_months, fc.account_origins(_stats(spark, data_dir)))
    return ModelStore(spark, data_dir).save_forecasts(fc.with_bounds(boosted, seasonal), version_tag(now_utc()))
