"""Monthly spending forecasts: pooled gradient-boosted trees and per-series
trend-and-season models.

* The training set is built from the monthly feature table with window
  functions; the category index is a tiny lookup derived from the data.
* One ``GBTRegressor`` (MLlib, distributed) is fitted on all accounts.
* Cross-validation folds are expanding windows over distinct months; folds are
  fitted concurrently from driver threads, each an ordinary Spark job.
* Shapley values are exact: the fitted trees (bounded by trees x 2^depth
  nodes) are read from the saved model and broadcast as root-to-leaf paths,
  and each leaf's closed-form contribution is added per Arrow batch in
  ``mapInPandas``.
* Per-series models follow the additive model of Taylor and Letham,
  "Forecasting at Scale" (2018): a piecewise-linear trend with changepoints
  plus yearly Fourier terms, fitted as a penalized least-squares problem per
  (account, category) group in ``applyInPandas``. A group is one series of at
  most one point per month, so no group grows with traffic.
"""

from __future__ import annotations

import math
import sys
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.calendar import period_start
from ledgerspark.schemas import TOTAL

# Executor-side functions of this module (series fits, Shapley batches) travel
# with the task by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["lag_1m_spend", "lag_2m_spend", "lag_3m_spend", "month", "quarter", "category_index", "lag_1m_total"]
GBT_PARAMS = dict(maxIter=200, maxDepth=5, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                  seed=42, lossType="squared")
MAX_TREE_NODES = 1_000_000  # trees x nodes of a model read back for Shapley values
MIN_ROWS = 3
ROWS_A_PART = 20_000


# ---------------------------------------------------------------- training set

def category_index(codes: DataFrame) -> DataFrame:
    """0-based position of each distinct code in code-point order (a small lookup)."""
    d = codes.select("category_code").distinct()
    return d.withColumn("category_index", (F.row_number().over(Window.orderBy("category_code")) - 1).cast("int"))


def training_set(features: DataFrame) -> DataFrame:
    """Rows with all lags present, the category index and the label; empty when
    fewer than three rows exist before or after dropping incomplete rows."""
    clean = features.dropna(subset=["lag_1m_spend", "lag_2m_spend", "lag_3m_spend", "lag_1m_total"])
    idx = category_index(clean)
    enough = (F.lit(MIN_ROWS) <= features.select(F.count(F.lit(1))).scalar()) & \
             (F.lit(MIN_ROWS) <= clean.select(F.count(F.lit(1))).scalar())
    return (clean.join(F.broadcast(idx), "category_code", "inner").filter(enough)
            .select("account_id", "category_code", "period", "lag_1m_spend", "lag_2m_spend", "lag_3m_spend",
                    "month", "quarter", "category_index", "lag_1m_total",
                    F.col("total_spend").cast(TOTAL).alias("label")))


def assemble(df: DataFrame) -> DataFrame:
    cast = df.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in FEATURES])
    return VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="features").transform(cast).drop(
        *[f"_f_{c}" for c in FEATURES])


def training_parts(rows: int, cores: int) -> int:
    """Partitions to train on: every boosting round runs several jobs over all of them, so there
    are no more than cores, and none holds fewer than 20,000 rows unless it is the only one."""
    return max(1, min(rows // ROWS_A_PART, cores))


def spread_evenly(train: DataFrame, parts: int) -> DataFrame:
    """Training rows in ``parts`` partitions of about equal size, whose contents and order depend on the rows alone."""
    key = ["account_id", "category_code", "period"]
    return train.repartition(parts, *key).sortWithinPartitions(*key)


def fit_boosted(train: DataFrame, **overrides) -> GBTRegressionModel | None:
    """Fit the pooled model; None when there are fewer than three rows."""
    n = train.count()
    if n < MIN_ROWS:
        return None
    parts = training_parts(n, train.sparkSession.sparkContext.defaultParallelism)
    # Every pass of every round waits for the largest partition.
    rows = spread_evenly(train, parts) if parts > 1 else train.coalesce(1)
    data = assemble(rows).select("features", F.col("label").cast("double").alias("label")).cache()
    try:
        params = dict(GBT_PARAMS)
        params.update(overrides)
        return GBTRegressor(featuresCol="features", labelCol="label", **params).fit(data)
    finally:
        data.unpersist()


def predict(model: GBTRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(assemble(rows)).drop("features")


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Errors of scored rows; R squared is null where all labels are equal."""
    y, p = F.col("label").cast("double"), F.col("prediction")
    scored = scored.select(y.alias("label"), p.alias("prediction"))
    y, p = F.col("label"), F.col("prediction")
    mean_y = scored.agg(F.avg(y)).first()[0]  # one number: the second pass centers on it
    if mean_y is None:
        mean_y = 0.0
    return scored.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.round(F.avg(F.abs(y - p)), 2).alias("mae"),
        F.round(F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(1e-9))), 6).alias("mape"),
        F.round(1 - F.try_divide(F.sum((y - p) ** 2), F.sum((y - F.lit(mean_y)) ** 2)), 6).alias("r2"))


def feature_importance(spark: SparkSession, model: GBTRegressionModel) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(FEATURES)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- cross-validation

def cv_folds(train: DataFrame, max_folds: int = 5) -> list[dict]:
    """Expanding-window folds over the sorted distinct periods (a short list)."""
    periods = sorted(r[0] for r in train.select("period").distinct().collect())
    n = len(periods)
    k = min(max_folds, n // 2)
    if k < 2:
        return []
    s = n // (k + 1)
    folds = []
    for f in range(1, k + 1):
        lo, hi = n - (k - f + 1) * s + 1, n - (k - f) * s
        test = periods[lo - 1:hi]
        folds.append({"fold": f, "train_last": periods[lo - 2], "test_first": test[0], "test_last": test[-1]})
    return folds


def time_series_cv(spark: SparkSession, train: DataFrame, max_folds: int = 5, parallelism: int = 5,
                   **overrides) -> DataFrame:
    folds = cv_folds(train, max_folds)
    schema = ("fold int, train_first_period int, train_last_period int, test_first_period int, "
              "test_last_period int, n_train bigint, n_test bigint, mape double")
    if not folds:
        return spark.createDataFrame([], schema)
    train = train.cache()

    def run(f):
        tr = train.filter(F.col("period") <= f["train_last"])
        te = train.filter(F.col("period").between(f["test_first"], f["test_last"]))
        model = fit_boosted(tr, **overrides)
        y, p = F.col("label").cast("double"), F.col("prediction")
        stats = tr.agg(F.min("period"), F.count(F.lit(1))).first()
        n_test, mape = predict(model, te).agg(
            F.count(F.lit(1)), F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(1e-9)))).first() \
            if model is not None else (te.count(), None)
        return (f["fold"], stats[0], f["train_last"], f["test_first"], f["test_last"], stats[1], n_test, mape)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, folds))
    train.unpersist()
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- Shapley values

def read_trees(spark: SparkSession, model_path: str):
    """Node arrays of a saved boosted model (bounded by trees x 2^depth)."""
    data = spark.read.parquet(f"{model_path}/data")
    n = data.count()
    if n > MAX_TREE_NODES:
        raise ValueError("model too large to broadcast for Shapley values")
    meta = spark.read.parquet(f"{model_path}/treesMetadata")  # (tree id, metadata, weight)
    tid_col, weight_col = meta.columns[0], meta.columns[-1]
    weights = {r[tid_col]: r[weight_col] for r in meta.collect()}
    trees: dict[int, dict] = {}
    for r in data.select("treeID", "nodeData.*").collect():
        t = trees.setdefault(r["treeID"], {})
        split = r["split"]
        t[r["id"]] = (r["leftChild"], r["rightChild"], split["featureIndex"] if split else -1,
                      (split["leftCategoriesOrThreshold"][0] if split and split["leftCategoriesOrThreshold"] else 0.0),
                      r["prediction"], float(r["impurityStats"][0]) if r["impurityStats"] else float(r["rawCount"]))
    out = []
    for tid in sorted(trees):
        nodes = trees[tid]
        ids = sorted(nodes)
        pos = {i: k for k, i in enumerate(ids)}
        arr = np.array([[pos.get(nodes[i][0], -1), pos.get(nodes[i][1], -1), nodes[i][2], nodes[i][3],
                         nodes[i][4], nodes[i][5]] for i in ids], dtype=float)
        root = pos[0] if 0 in pos else 0
        out.append((weights[tid], root, arr))
    return out


def tree_paths(tree) -> list[tuple[float, list[tuple[int, float, bool, float]]]]:
    """Root-to-leaf paths of one tree: (weighted leaf value, [(feature, threshold,
    goes_left, cover ratio of the child taken)])."""
    weight, root, arr = tree
    left, right, feat, thr, val, cnt = (arr[:, 0].astype(int), arr[:, 1].astype(int), arr[:, 2].astype(int),
                                        arr[:, 3], arr[:, 4], arr[:, 5])
    out = []
    stack = [(root, [])]
    while stack:
        node, conds = stack.pop()
        if left[node] < 0:
            out.append((weight * val[node], conds))
            continue
        total = cnt[left[node]] + cnt[right[node]]
        for child, goes_left in ((left[node], True), (right[node], False)):
            ratio = cnt[child] / total if total > 0 else 0.5
            stack.append((child, conds + [(int(feat[node]), float(thr[node]), goes_left, float(ratio))]))
    return out


def shapley_batch(paths, X: np.ndarray, nfeat: int) -> tuple[np.ndarray, float]:
    """Exact Shapley values of a tree ensemble for rows X, and its expected value.

    The value of a coalition S is each tree's expectation with features outside
    S integrated out by training cover along the paths. Every leaf contributes
    a product game over the features on its path (1 or 0 for a feature in S,
    the cover ratio otherwise), whose Shapley values have a closed form over at
    most ``depth`` players; features off the path are null players.
    """
    rows = X.shape[0]
    phi = np.zeros((rows, nfeat))
    base = 0.0
    fact = [math.factorial(i) for i in range(nfeat + 1)]
    for value, conds in paths:
        a: dict[int, np.ndarray] = {}
        b: dict[int, float] = {}
        for f, t, goes_left, ratio in conds:
            hit = X[:, f] <= t if goes_left else X[:, f] > t
            a[f] = hit if f not in a else (a[f] & hit)
            b[f] = b.get(f, 1.0) * ratio
        feats = sorted(a)
        d = len(feats)
        base += value * float(np.prod([b[f] for f in feats])) if feats else value
        for i in feats:
            others = [f for f in feats if f != i]
            acc = np.zeros(rows)
            for k in range(1 << len(others)):
                size = bin(k).count("1")
                prod = np.full(rows, fact[size] * fact[d - size - 1] / fact[d])
                for j, f in enumerate(others):
                    prod = prod * (a[f] if (k >> j) & 1 else b[f])
                acc += prod
            phi[:, i] += value * (a[i].astype(float) - b[i]) * acc
    return phi, base


def ensemble_paths(trees) -> list:
    return [p for t in trees for p in tree_paths(t)]


def shapley_values(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Per row and feature Shapley value; rows keep their key columns."""
    trees = spark.sparkContext.broadcast(ensemble_paths(read_trees(spark, model_path)))
    key = ["account_id", "category_code", "period"]
    X = rows.select(*key, *[F.col(c).cast("double").alias(c) for c in FEATURES])

    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            phi, _ = shapley_batch(trees.value, pdf[FEATURES].to_numpy(dtype=float), len(FEATURES))
            out = pd.DataFrame({
                "account_id": np.repeat(pdf["account_id"].to_numpy(), len(FEATURES)),
                "category_code": np.repeat(pdf["category_code"].to_numpy(), len(FEATURES)),
                "period": np.repeat(pdf["period"].to_numpy(), len(FEATURES)),
                "feature": np.tile(np.array(FEATURES, dtype=object), len(pdf)),
                "shap": phi.reshape(-1),
            })
            yield out

    schema = "account_id bigint, category_code string, period int, feature string, shap double"
    shap = X.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInPandas(fn, schema)
    return shap


def expected_value(spark: SparkSession, model_path: str) -> float:
    _, base = shapley_batch(ensemble_paths(read_trees(spark, model_path)), np.zeros((1, len(FEATURES))),
                            len(FEATURES))
    return base


def shapley_summary(shap: DataFrame) -> DataFrame:
    # the values feed three branches; materialize them once in the shared folder
    shap = shap.checkpoint(eager=True)
    per_feature = shap.groupBy("feature").agg(F.round(F.avg(F.abs("shap")), 4).alias("mean_abs_shap"))
    top = per_feature.agg(F.min_by("feature", F.struct(-F.col("mean_abs_shap"), F.col("feature"))).alias("top_feature"))
    # seven rows and one row: bounded lookups
    return (shap.join(F.broadcast(per_feature), "feature", "inner")
            .join(F.broadcast(top), how="inner", on=F.lit(True))
            .select("account_id", "category_code", "period", "feature", "shap", "mean_abs_shap", "top_feature"))


# ---------------------------------------------------------------- per-series model

SEASONAL_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("category_code", T.StringType()),
    T.StructField("periods", T.ArrayType(T.IntegerType())), T.StructField("y_scale", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())), T.StructField("sigma", T.DoubleType()),
    T.StructField("freedom", T.DoubleType()),
])
HARMONICS = 3
# A shorter series can't tell a yearly season from noise.
SEASON_POINTS = 12
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
TREND_PRIOR = 5.0
# Noise that the priors are weighed against, relative to the largest value.
ASSUMED_NOISE = 0.1
Z80 = 1.2815515655446004


def _design(at: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Model terms at the months ``at`` for a series observed in ``periods``, and the prior scale of each term."""
    n, span = len(periods), max(periods[-1] - periods[0], 1.0)
    t, seen = (at - periods[0]) / span, (periods - periods[0]) / span
    bends = min(25, max(int(0.8 * n) - 1, 0))
    changepoints = np.quantile(seen[seen <= 0.8], np.linspace(0, 1, bends + 2)[1:-1]) if bends else []
    terms = [np.ones_like(t), t, *(np.maximum(t - c, 0.0) for c in changepoints)]
    prior = [TREND_PRIOR] * 2 + [CHANGEPOINT_PRIOR] * bends
    if n >= SEASON_POINTS:
        angle = 2 * np.pi * ((at - 1) % 12) / 12
        terms += [f(k * angle) for k in range(1, HARMONICS + 1) for f in (np.sin, np.cos)]
        prior += [SEASONALITY_PRIOR] * (2 * HARMONICS)
    return np.column_stack(terms), np.array(prior)


def _fit(terms: np.ndarray, prior: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients under a Laplace prior on bends, which leaves most of them at zero, and a normal one on the rest.

    Coordinate descent, with the noise estimated anew after each round; then bends that
    don't pay for themselves go, least useful first.
    """
    bends = prior == CHANGEPOINT_PRIOR
    coef, noise = [0.0] * len(prior), ASSUMED_NOISE
    # Plain numbers and one array a term, since this loop takes most of the time of a fit.
    each = [*zip(np.ascontiguousarray(terms.T), (terms**2).sum(axis=0).tolist(), prior.tolist(), bends.tolist())]
    for _ in range(2):
        left = y - terms @ np.array(coef)
        for _ in range(25):
            most = 0.0
            for j, (term, square, width, bend) in enumerate(each):
                was = coef[j]
                pull = float(term @ left) + square * was
                if bend:
                    new = math.copysign(max(abs(pull) - noise**2 / width, 0.0), pull) / max(square, 1e-12)
                else:
                    new = pull / (square + (noise / width) ** 2)
                if new != was:
                    left += term * (was - new)
                    coef[j], most = new, max(most, abs(new - was))
            if most < 1e-3:
                break
        noise = min(max(float(np.sqrt(np.mean(left**2))), 0.01), ASSUMED_NOISE)

    def refit(used: np.ndarray) -> tuple[float, np.ndarray]:
        x = terms[:, used]
        found = np.linalg.solve(x.T @ x + np.diag((ASSUMED_NOISE / np.maximum(prior[used], 1.0)) ** 2), x.T @ y)
        return len(y) * np.log(np.mean((y - x @ found) ** 2) + 1e-8) + 2 * np.log(len(y)) * np.count_nonzero(bends & used), found

    used = ~bends | (np.abs(np.array(coef)) > 1e-6)
    cost, found = refit(used)
    while (bends & used).any():
        trials = []
        at = np.flatnonzero(bends & used)
        for low, high in [*zip(at, at), *zip(at, at[1:])]:
            # Without this bend, or with a single one in place of two neighbours.
            for place in [None] if low == high else range(low, high + 1):
                trial = used.copy()
                trial[low:high + 1] = False
                if place is not None:
                    trial[place] = True
                trials.append((refit(trial)[0], len(trials), trial))
        least, _, trial = min(trials, key=lambda t: t[:2])
        if least > cost:
            break
        used = trial
        cost, found = refit(used)
    coef = np.zeros(len(prior))
    coef[used] = found
    return coef


def _bend_variance(coef: np.ndarray, prior: np.ndarray, span: float, ahead: np.ndarray) -> np.ndarray:
    """Variance that bends yet to come add to the trend ``ahead`` months, if they are as frequent and strong as those seen."""
    bends = coef[(prior == CHANGEPOINT_PRIOR) & (coef != 0)]
    # Bends a month, times their mean square, times the squared reach of a bend in each month to come.
    return len(bends) / span * np.mean((bends / span) ** 2) * ahead**3 / 3 if len(bends) else 0 * ahead


def _covariance(terms: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Covariance of the coefficients for noise of size 1."""
    return np.linalg.inv(terms.T @ terms + np.diag((ASSUMED_NOISE / prior) ** 2))


def _t80(freedom: float) -> float:
    """Upper 10 % point of Student's t distribution, by its expansion around the normal one."""
    z, v = Z80, freedom
    return (z + (z**3 + z) / (4 * v) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * v**2)
            + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * v**3))


def _fitted(periods: np.ndarray, y: np.ndarray) -> dict | None:
    """The parameters of one series in order of time; None when it cannot be fitted.

    The noise is estimated from the residuals over the points left after the
    coefficients have taken their effective share.
    """
    if len(y) < 3 or not np.all(np.isfinite(y)):
        return None
    scale = max(float(np.max(np.abs(y))), 1.0)
    terms, prior = _design(periods, periods)
    coef = _fit(terms, prior, y / scale)
    used = (coef != 0) | (prior != CHANGEPOINT_PRIOR)
    share = float(np.trace(terms[:, used] @ _covariance(terms[:, used], np.maximum(prior[used], 1.0)) @ terms[:, used].T))
    # A bend also takes the choice of its place from the data.
    freedom = max(len(y) - share - np.count_nonzero(coef[prior == CHANGEPOINT_PRIOR]), 1.0)
    sigma = float(np.sqrt(np.sum((y / scale - terms @ coef) ** 2) / freedom))
    return {"periods": periods.astype(int).tolist(), "y_scale": scale, "coef": coef.tolist(), "sigma": sigma, "freedom": freedom}


def fit_account_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit every category series of one account (one point per category and month)."""
    pdf = pdf.sort_values("period")
    account, codes = pdf["account_id"].iloc[0], pdf["category_code"]
    periods, y = pdf["period"].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float)
    fits = [{"account_id": account, "category_code": code, **found} for code, at in sorted(codes.groupby(codes).indices.items())
            if (found := _fitted(periods[at], y[at]))]
    return pd.DataFrame(fits, columns=SEASONAL_SCHEMA.names)


def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit one series (``period``, ``y``); an empty frame when it cannot be fitted."""
    return fit_account_series(pdf)


def fit_seasonal(stats: DataFrame) -> DataFrame:
    """One parameter row per (account, category) series with at least three months.

    Groups are accounts: a group holds at most one point per category and
    month, so its size is bounded by the calendar, never by traffic.
    """
    series = stats.select("account_id", "category_code", "period", F.col("total_spend").cast("double").alias("y"))
    return series.groupBy("account_id").applyInPandas(fit_account_series, SEASONAL_SCHEMA)


def predict_series(row, n_months: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The months that follow ``row.after``, their forecasts and half the width of each 80 % interval.

    The interval covers the noise of the month itself, the uncertainty of the coefficients and bends yet to come.
    """
    periods = np.array(row.periods, dtype=float)
    months = row.after + np.arange(1.0, n_months + 1)
    coef, (terms, prior) = np.array(row.coef), _design(months, periods)
    used = (coef != 0) | (prior != CHANGEPOINT_PRIOR)
    covariance = _covariance(_design(periods, periods)[0][:, used], np.maximum(prior[used], 1.0))
    variance = row.sigma**2 * (1 + np.einsum("ij,jk,ik->i", terms[:, used], covariance, terms[:, used]))
    variance += _bend_variance(coef, prior, max(periods[-1] - periods[0], 1.0), months - periods[-1])
    return months, terms @ coef * row.y_scale, _t80(row.freedom) * np.sqrt(variance) * row.y_scale


def account_origins(stats: DataFrame) -> DataFrame:
    """Each account's latest month with an expense."""
    return stats.groupBy("account_id").agg(F.max("period").alias("origin_period"))


def seasonal_forecast(params: DataFrame, n_months: int = 3, origins: DataFrame | None = None) -> DataFrame:
    """Forecast ``n_months`` month starts: those after each series' last point, or after the account's origin if given."""
    after = F.element_at("periods", -1)
    if origins is not None:
        params, after = params.join(origins, "account_id"), F.col("origin_period")
    params = params.withColumn("after", after)

    def fn(batches):
        for pdf in batches:
            out = [(r.account_id, r.category_code, int(p), max(y, 0.0), y - h, y + h)
                   for r in pdf.itertuples() for p, y, h in zip(*predict_series(r, n_months))]
            yield pd.DataFrame(out, columns=["account_id", "category_code", "period", "yhat", "lo", "hi"])

    # As text, since pandas turns whole numbers beside a null into floats.
    raw = params.withColumn("account_id", F.col("account_id").cast("string")).mapInPandas(fn, "account_id string, category_code string, period int, yhat double, lo double, "
                                 "hi double")
    def d(c: str):
        return F.round(F.col(c), 2).cast(TOTAL)

    return raw.select(F.col("account_id").cast("long"), "category_code", period_start(F.col("period")).alias("forecast_month"),
                      d("yhat").alias("yhat"), d("lo").alias("yhat_lower"), d("hi").alias("yhat_upper"))


# ---------------------------------------------------------------- recursive forecast

def forecast_seed(stats: DataFrame, train: DataFrame) -> DataFrame:
    """Each account's origin month and per-category last three observed totals."""
    origin = account_origins(stats)
    month_total = stats.groupBy("account_id", "period").agg(F.sum("total_spend").cast(TOTAL).alias("mt"))
    w = Window.partitionBy("account_id", "category_code").orderBy(F.col("period").desc())
    ranked = stats.select("account_id", "category_code", "period", "total_spend").withColumn("_r", F.row_number().over(w))
    lags = ranked.filter(F.col("_r") <= 3).groupBy("account_id", "category_code").agg(
        *[F.coalesce(F.max(F.when(F.col("_r") == k, F.col("total_spend"))), F.lit(0)).cast(TOTAL).alias(f"lag_{k}m_spend")
          for k in (1, 2, 3)])
    seen = F.broadcast(train.select("category_code").distinct())  # category codes: a bounded set
    return (lags.join(seen, "category_code", "left_semi").join(origin, "account_id")
            .join(month_total.withColumnRenamed("period", "origin_period"), ["account_id", "origin_period"], "left")
            .select("account_id", "category_code", "origin_period", "lag_1m_spend", "lag_2m_spend", "lag_3m_spend",
                    F.coalesce("mt", F.lit(0)).cast(TOTAL).alias("lag_1m_total")))


def recursive_forecast(model: GBTRegressionModel, seed: DataFrame, index: DataFrame, n_months: int = 3,
                       checkpoint: bool = True) -> DataFrame:
    """Score ``n_months`` steps, feeding each floored prediction back as the newest lag.

    The loop runs over the horizon only; each step scores every account and
    category at once, and lineage is cut after each step.
    """
    state = (seed.join(F.broadcast(index), "category_code", "inner")
             .select("account_id", "category_code", "origin_period", "category_index",
                     *[F.col(f"lag_{k}m_spend").cast("double").alias(f"lag_{k}m_spend") for k in (1, 2, 3)],
                     F.col("lag_1m_total").cast("double").alias("lag_1m_total")))
    outputs = []
    for h in range(1, n_months + 1):
        p = F.col("origin_period") + h
        step = state.withColumn("month", ((p - 1) % 12 + 1).cast("int")).withColumn(
            "quarter", (((p - 1) % 12) / 3 + 1).cast("int"))
        scored = predict(model, step).withColumn("pred", F.greatest(F.col("prediction"), F.lit(0.0)))
        if checkpoint:
            scored = scored.checkpoint(eager=True)
        outputs.append(scored.select("account_id", "category_code",
                                     period_start(F.col("origin_period") + h).alias("forecast_month"),
                                     F.round("pred", 2).cast(TOTAL).alias("predicted_spend")))
        acct_total = scored.groupBy("account_id").agg(F.sum("pred").alias("_tot"))
        # origin stays fixed; step h + 1 takes month and quarter of origin + h + 1
        state = (scored.join(acct_total, "account_id")
                 .select("account_id", "category_code", "origin_period", "category_index",
                         F.col("pred").alias("lag_1m_spend"), F.col("lag_1m_spend").alias("lag_2m_spend"),
                         F.col("lag_2m_spend").alias("lag_3m_spend"), F.col("_tot").alias("lag_1m_total")))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def with_bounds(boosted: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Boosted forecasts with the series models' intervals, or 0.8 and 1.2 times the forecast where there is none."""
    def bound(found: str, times: float):
        return F.coalesce(found, F.round(F.col("predicted_spend") * F.lit(times), 2).cast(TOTAL))

    key = ["account_id", "category_code", "forecast_month"]
    return boosted.join(seasonal, key, "left").select(
        *key, "predicted_spend", bound("yhat_lower", 0.8).alias("prediction_lower"),
        bound("yhat_upper", 1.2).alias("prediction_upper"))


def blend(boosted: DataFrame, seasonal: DataFrame) -> DataFrame:
    key = ["account_id", "category_code", "forecast_month"]
    j = boosted.join(seasonal, key, "full_outer")
    both = F.col("predicted_spend").isNotNull() & F.col("yhat").isNotNull()
    only_b = F.col("predicted_spend").isNotNull() & F.col("yhat").isNull()
    def r2(c):
        return F.round(c, 2).cast(TOTAL)

    return j.select(
        *key,
        F.coalesce("predicted_spend", "yhat").cast(TOTAL).alias("predicted_spend"),
        F.when(both, F.col("yhat_lower")).when(only_b, r2(F.col("predicted_spend") * F.lit(0.8))).otherwise(
            F.col("yhat_lower")).cast(TOTAL).alias("prediction_lower"),
        F.when(both, F.col("yhat_upper")).when(only_b, r2(F.col("predicted_spend") * F.lit(1.2))).otherwise(
            F.col("yhat_upper")).cast(TOTAL).alias("prediction_upper"),
        F.when(both, "both").when(only_b, "boosted").otherwise("seasonal").alias("source"))
