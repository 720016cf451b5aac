"""Batch jobs that write to a warehouse: facts, aggregates, late refreshes,
reports and SQL views."""

from __future__ import annotations

import datetime as dt
import traceback
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.rules import CategoryDim
from ledgerspark.operators import features as feat
from ledgerspark.operators import forecast as fc
from ledgerspark.operators import mart as mart_op
from ledgerspark.operators import reports as rp
from ledgerspark.plans import forecasting, ingest
from ledgerspark.plans import mart as mart_plans
from ledgerspark.plans.aggregates import Aggregates
from ledgerspark.plans.common import as_stored, dim, known_account, rules
from ledgerspark.plans.sqltext import EXP, INC, mean2, money
from ledgerspark.plans.warehouse import Warehouse, lit_ts, now_utc, part_name, version_tag
from ledgerspark.session import ensure_checkpoint_dir, run_folder
from ledgerspark.sources.tables import read_table

FACT_COLUMNS = ["raw_id", "account_id", "transaction_date", "amount", "balance", "description_clean",
                "merchant_name", "city", "category_code", "category_id", "is_expense"]
FORECAST_SCHEMA = ("account_id bigint, category_code string, forecast_month date, predicted_spend decimal(18,2), "
                   "prediction_lower decimal(18,2), prediction_upper decimal(18,2)")
UTC = dt.timezone.utc


def _warehouse(spark, data_dir, job, root=None) -> Warehouse:
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, data_dir, root or run_folder(spark, job))


def build_fact_table(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Insert facts for staged rows not yet in the mart; rerunning inserts nothing twice."""
    wh = _warehouse(spark, data_dir, "build_fact_table", warehouse_root)
    run_at = now_utc()
    written = ingest.build_facts(wh, part_name("run", run_at), rules(spark, data_dir), dim(spark, data_dir),
                                 run_at)
    return written.select(*FACT_COLUMNS)


def refresh_monthly_aggregates(spark: SparkSession, data_dir: str,
                               since: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=UTC),
                               warehouse_root: str | None = None) -> DataFrame:
    """Rebuild the stored monthly aggregate for touched months only; the daily
    aggregate is rebuilt in full. Returns the rebuilt monthly rows."""
    wh = _warehouse(spark, data_dir, "refresh_monthly_aggregates", warehouse_root)
    ingest.refresh_aggregates(wh, dt.datetime(1970, 1, 1, tzinfo=UTC))  # first build of the stored tables
    fresh = ingest.refresh_aggregates(wh, since)
    return fresh


def reprocess_mart(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild all facts from staging under today's rules and return those whose category or expense flag moved.

    Stores the complete fact table and both aggregates; staging and forecasts stay as they are.
    """
    wh = _warehouse(spark, data_dir, "reprocess_mart", warehouse_root)
    run_at = now_utc()
    version = f"{run_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    before, staged = wh.read("mart_facts"), wh.read("staged_rows")
    unstaged = wh.write_part("unstaged_ids", mart_op.unstaged_ids(staged, before), version)
    after = wh.rebuild("mart_facts", mart_op.rebuilt_facts(
        staged, before, unstaged, rules(spark, data_dir), dim(spark, data_dir), lit_ts(run_at)), version)
    # Whole tables: a month may have lost its last expense.
    (mart_op.monthly_spending(after).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "month").parquet(wh.path("monthly_spending")))
    wh.overwrite("daily_spending", mart_op.daily_spending(after))
    return mart_op.moved_facts(before, after)


def _load_statements(wh: Warehouse, data_dir: str, started: dt.datetime) -> str:
    """Stage new statement files, add their facts and bring the aggregates up to date; returns the part written."""
    spark, part = wh.spark, part_name("run", started)
    ingest.ingest_files(wh, read_table(spark, data_dir, "statement_docs"), part, rules(spark, data_dir), dim(spark, data_dir),
                        read_table(spark, data_dir, "accounts"), run_at=started)
    Aggregates(wh).refresh()
    return part


def _monthly_stats(wh: Warehouse) -> DataFrame:
    """The base of all forecasts, from the stored monthly aggregates."""
    return known_account(Aggregates(wh).monthly()).select(
        "account_id", "year", "month", "category_code", (F.col("year") * 12 + F.col("month")).alias("period"), "total_spend",
        F.col("transaction_count").alias("tx_count"), F.col("avg_transaction").alias("avg_spend"), F.col("max_transaction").alias("max_spend"))


def _retrain_and_forecast(wh: Warehouse, started: dt.datetime, n_months: int) -> DataFrame:
    """Train all models on every fact, store and return the next months' forecasts.

    A failure is recorded in the table ``failed_trainings`` and raised.
    """
    stats = _monthly_stats(wh).checkpoint()
    train = fc.training_set(feat.monthly_ml_features(stats)).checkpoint()
    store, version = forecasting.ModelStore(wh.spark, wh.root), version_tag(started)
    try:
        model, path = forecasting.train_and_save(store, train, version)
        if model is None:
            return wh.spark.createDataFrame([], FORECAST_SCHEMA)
        forecasting.record_boosted(store, version, path, train, model)
        seasonal = fc.seasonal_forecast(forecasting.fit_and_save_seasonal(store, stats, version), n_months,
                                        fc.account_origins(stats))
    except Exception as error:
        wh.spark.createDataFrame([(version, str(error)[:2000])], "model_version string, error string").write.mode(
            "append").parquet(wh.path("failed_trainings"))
        raise
    boosted = fc.recursive_forecast(model, fc.forecast_seed(stats, train), forecasting.trained_categories(wh.spark, path), n_months)
    return store.save_forecasts(as_stored(fc.with_bounds(boosted, seasonal)), version)


def load_retrain_forecast(spark: SparkSession, data_dir: str, warehouse_root: str | None = None,
                          n_months: int = 3) -> DataFrame:
    """End-to-end run: load new statements, retrain all models on every fact, store and return the next months' forecasts.

    Rows without an account count as one account. Loaded data stays if the training
    fails; the failure is recorded in the table ``failed_trainings`` and raised.
    """
    wh = _warehouse(spark, data_dir, "load_retrain_forecast", warehouse_root)
    started = now_utc()
    _load_statements(wh, data_dir, started)
    return _retrain_and_forecast(wh, started, n_months)


def late_statement_refresh(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Recompute rolling spends reached by late rows, store them for the affected
    months and refresh those months' aggregates (month-over-month is derived from them)."""
    wh = _warehouse(spark, data_dir, "late_statement_refresh", warehouse_root)
    facts = wh.read("mart_facts")
    # the late rows are few: materialize them once instead of re-running the
    # anti join and categorization for every write below
    new = mart_op.new_fact_rows(wh.read("staged_rows"), facts, rules(spark, data_dir), dim(spark, data_dir)
                                ).checkpoint(eager=True)
    refreshed = feat.late_rolling_refresh(facts, new).checkpoint(eager=True)
    months = new.select(F.trunc("transaction_date", "month").alias("month")).distinct()
    rolling = refreshed.withColumn("month", F.trunc("transaction_date", "month"))
    if ingest.stored(wh, "fact_rolling"):
        # other rows of the rewritten months keep their stored values
        kept = wh.table("fact_rolling").join(F.broadcast(rolling.select("month").distinct()), "month", "left_semi").join(
            rolling.select("raw_id"), "raw_id", "left_anti")
        rolling = rolling.unionByName(kept).checkpoint()
    wh.overwrite_partitions("fact_rolling", rolling, ["month"])
    # monthly aggregates of the affected months and the month after each (its change moves too)
    touched = months.select(F.explode(F.array("month", F.add_months("month", 1))).alias("m")).distinct()
    both = facts.unionByName(new.withColumn("created_at", lit_ts(now_utc())).select(*facts.columns))
    scoped = both.join(F.broadcast(touched), F.trunc(both.transaction_date, "month") == touched.m, "left_semi")
    monthly = mart_op.monthly_spending(scoped)
    wh.overwrite_partitions("monthly_spending", monthly, ["year", "month"])
    wh.overwrite_partitions("month_over_month", mart_op.month_over_month(
        mart_op.monthly_spending(both)).join(
            F.broadcast(touched.select(F.year("m").alias("year"), F.month("m").alias("month"))),
            ["year", "month"], "left_semi"), ["year", "month"])
    return refreshed


REPORTS = ["monthly_cashflow", "category_totals", "merchant_leaderboard", "category_breakdown",
           "calendar_heatmap", "spending_trend", "top_merchants", "category_trend", "weekday_patterns",
           "balance_timeline", "savings_rate", "summary_report", "category_deep_dive", "bi_measures",
           "expense_matrix", "amount_histogram", "income_sources", "daily_spending", "monthly_spending",
           "actual_vs_predicted"]


def run_reports(spark: SparkSession, data_dir: str, warehouse_root: str | None = None,
                reports: list[str] | None = None, parallelism: int = 4) -> DataFrame:
    """Compute and store every report; a failing report is recorded and skipped.

    Reports are independent Spark jobs, submitted from a few driver threads so
    small reports overlap. Returns one row per report: status and stored row count.
    """
    from concurrent.futures import ThreadPoolExecutor

    wh = _warehouse(spark, data_dir, "run_reports", warehouse_root)

    def run(name: str) -> DataFrame:
        target = wh.path(f"reports/{name}")
        try:
            getattr(mart_plans, name)(spark, data_dir).write.mode("overwrite").parquet(target)
            return spark.read.parquet(target).groupBy().count().select(
                F.lit(name).alias("report"), F.lit("OK").alias("status"), F.col("count").alias("rows"),
                F.lit(None).cast("string").alias("error"))
        except Exception as e:  # one bad report must not stop the others
            msg = "".join(traceback.format_exception_only(type(e), e)).strip()[:500]
            return spark.range(1).select(
                F.lit(name).alias("report"), F.lit("FAILED").alias("status"), F.lit(None).cast("long").alias("rows"),
                F.lit(msg).alias("error"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        summaries = list(pool.map(run, reports or REPORTS))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


VIEW_SQL = {
    "v_monthly_cashflow": "monthly_cashflow",
    "v_category_totals": "category_totals",
    "v_merchant_leaderboard": "merchant_leaderboard",
    "v_daily_spending": "daily_spending",
    "v_monthly_spending": "monthly_spending",
}


def register_mart_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Expose the mart tables and report views as temporary views for ad-hoc
    Spark SQL in the same session."""
    names = []
    for t in ("mart_facts", "category_dim", "staged_rows", "load_log", "past_forecasts"):
        read_table(spark, data_dir, t).createOrReplaceTempView(t)
        names.append(t)
    for view, plan in VIEW_SQL.items():
        getattr(mart_plans, plan)(spark, data_dir).createOrReplaceTempView(view)
        names.append(view)
    return names


def mart_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and answer an ad-hoc SQL question through them: each
    account's yearly spend per category beside the category label."""
    register_mart_views(spark, data_dir)
    return spark.sql("""
        SELECT f.account_id, year(f.transaction_date) AS year, f.category_code, d.category_label,
               CAST(sum(abs(f.amount)) AS DECIMAL(18,2)) AS total_spend, count(*) AS tx_count
        FROM mart_facts f LEFT JOIN category_dim d ON f.category_code = d.category_code
        WHERE f.is_expense = 1
        GROUP BY f.account_id, year(f.transaction_date), f.category_code, d.category_label
    """)


# ---------------------------------------------------------------- reference SQL


_NEW_ROWS = """
WITH s AS (SELECT * FROM staged_rows WHERE raw_id NOT IN (SELECT raw_id FROM mart_facts)),
w AS (SELECT s.raw_id, coalesce(min_by(r.category_code, (r.priority, r.category_code)), 'OTHER') AS code
      FROM s LEFT JOIN category_rules r ON regexp_matches(s.raw_description, '(?i)' || r.pattern) GROUP BY s.raw_id)
SELECT s.*, w.code AS category_code,
       CASE WHEN w.code NOT IN ('INCOME', 'TRANSFER') AND s.amount < 0 THEN 1 ELSE 0 END AS is_expense
FROM s JOIN w ON s.raw_id = w.raw_id
"""

BUILD_FACT_TABLE_SQL = f"""
WITH n AS ({_NEW_ROWS})
SELECT n.raw_id, n.account_id, n.transaction_date, coalesce(n.amount, 0)::DECIMAL(12,2) AS amount,
       coalesce(n.balance, 0)::DECIMAL(12,2) AS balance, substring(n.raw_description, 1, 512) AS description_clean,
       nullif(substring(n.merchant_raw, 1, 200), '') AS merchant_name, nullif(substring(n.city_raw, 1, 100), '') AS city,
       n.category_code, d.category_id, n.is_expense
FROM n LEFT JOIN category_dim d ON d.category_code = n.category_code
"""

REPROCESS_MART_SQL = """
WITH w AS (SELECT s.raw_id, coalesce(min_by(r.category_code, (r.priority, r.category_code)), 'OTHER') AS code
           FROM staged_rows s LEFT JOIN category_rules r
           ON trim(s.raw_description) <> '' AND regexp_matches(s.raw_description, '(?i)' || r.pattern) GROUP BY s.raw_id),
n AS (SELECT s.*, w.code, CASE WHEN w.code NOT IN ('INCOME', 'TRANSFER') AND s.amount < 0 THEN 1 ELSE 0 END AS flag
      FROM staged_rows s JOIN w ON s.raw_id = w.raw_id)
SELECT f.raw_id, n.account_id, n.transaction_date, coalesce(n.amount, 0)::DECIMAL(12,2) AS amount,
       f.category_code AS old_category, n.code AS new_category, f.is_expense AS old_is_expense, n.flag AS new_is_expense
FROM mart_facts f JOIN n ON f.raw_id = n.raw_id WHERE f.category_code <> n.code OR f.is_expense <> n.flag
"""

REFRESH_MONTHLY_AGGREGATES_SQL = f"""
WITH t AS (SELECT DISTINCT year(transaction_date) AS y, month(transaction_date) AS m FROM mart_facts
           WHERE created_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00')
SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month, category_code,
       {money("sum(abs(amount))")} AS total_spend, count(*) AS transaction_count,
       {mean2("sum(abs(amount))", "count(*)")} AS avg_transaction,
       CAST(max(abs(amount)) AS DECIMAL(12,2)) AS max_transaction, CAST(min(abs(amount)) AS DECIMAL(12,2)) AS min_transaction
FROM mart_facts f JOIN t ON year(f.transaction_date) = t.y AND month(f.transaction_date) = t.m
WHERE is_expense = 1 GROUP BY 1, 2, 3, 4
"""

LATE_STATEMENT_REFRESH_SQL = f"""
WITH n AS ({_NEW_ROWS}),
b AS (SELECT raw_id, account_id, transaction_date, amount, is_expense FROM mart_facts
      UNION ALL SELECT raw_id, account_id, transaction_date, coalesce(amount, 0), is_expense FROM n),
s AS (SELECT account_id, min(transaction_date) AS s FROM n GROUP BY 1),
a AS (SELECT b.* FROM b JOIN s ON b.account_id = s.account_id AND b.transaction_date BETWEEN s.s AND s.s + 29)
SELECT a.raw_id, a.account_id, a.transaction_date,
       {money("(SELECT coalesce(sum(abs(x.amount)), 0) FROM b x WHERE x.account_id = a.account_id AND x.is_expense = 1 AND x.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date)")} AS rolling_7d_spend,
       {money("(SELECT coalesce(sum(abs(x.amount)), 0) FROM b x WHERE x.account_id = a.account_id AND x.is_expense = 1 AND x.transaction_date BETWEEN a.transaction_date - 29 AND a.transaction_date)")} AS rolling_30d_spend
FROM a
"""

STREAM_DAILY_SPENDING_SQL = f"""
SELECT account_id, transaction_date AS spend_date, {money(f"coalesce(sum({EXP}), 0)")} AS total_expenses,
       {money(f"coalesce(sum({INC}), 0)")} AS total_income, {money("sum(amount)")} AS net_flow,
       count(*) AS transaction_count
FROM mart_facts GROUP BY 1, 2
"""


def export_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export every fact to CSV with a header and byte-order mark; returns the files read back."""
    from ledgerspark.operators.export import read_csv, write_csv
    from ledgerspark.plans.common import facts
    ensure_checkpoint_dir(spark)
    folder = folder or run_folder(spark, "export_csv")
    write_csv(facts(spark, data_dir), folder)
    return read_csv(spark, folder)


EXPORT_CSV_SQL = """
SELECT CAST(raw_id AS VARCHAR) AS raw_id, CAST(account_id AS VARCHAR) AS account_id, load_id,
       strftime(transaction_date, '%Y-%m-%d') AS transaction_date, CAST(amount AS VARCHAR) AS amount,
       CAST(balance AS VARCHAR) AS balance, currency, transaction_type, description_clean, merchant_name, city,
       category_code, CAST(category_id AS VARCHAR) AS category_id, CAST(is_expense AS VARCHAR) AS is_expense,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS created_at
FROM mart_facts
"""


class StageLog:
    """What each stage of a run handled; a failed stage is recorded and the run goes on."""

    SCHEMA = "stage string, rows bigint, status string, error string"

    def __init__(self, wh: Warehouse):
        self.wh, self.rows = wh, []

    def done(self, stage: str, rows: int) -> None:
        self.rows.append((stage, rows, "OK", None))

    def failed(self, stage: str, error: Exception) -> None:
        self.rows.append((stage, None, "FAILED", str(error)[:500]))

    def loaded(self) -> None:
        """The stages of loading statements, counted while they were written."""
        for stage, table in (("staged_rows", "staged_rows"), ("load_audit", "load_log"), ("quarantined_lines", "rejects"),
                             ("new_facts", "mart_facts"), ("monthly_rows_refreshed", "monthly")):
            self.done(stage, self.wh.rows_written(table))

    def store_reports(self, category_dim: CategoryDim, names: list[str]) -> None:
        facts = self.wh.read("mart_facts")
        for name in names:
            stage, target = f"report_{name.removesuffix('_report')}", f"reports/{name}"
            try:
                of = getattr(rp, name, None) or getattr(mart_op, name)
                self.wh.overwrite(target, of(facts, category_dim) if name == "category_totals" else of(facts))
                self.done(stage, self.wh.rows_written(target))
            except Exception as error:
                self.failed(stage, error)

    def table(self) -> DataFrame:
        return self.wh.spark.createDataFrame(self.rows, self.SCHEMA)


def ledger_refresh(spark: SparkSession, data_dir: str, warehouse_root: str | None = None,
                   forecast_months: int = 3) -> DataFrame:
    """End-to-end run over one warehouse: ingest new statement files (staging,
    audit, quarantine, facts), refresh the aggregates, store the main reports over
    the updated facts and forecast from the newest saved models.

    Reports and forecasts that fail are recorded and do not stop the run.
    Returns one row per stage with the rows it wrote and its status.
    """
    wh = _warehouse(spark, data_dir, "ledger_refresh", warehouse_root)
    _load_statements(wh, data_dir, now_utc())
    log = StageLog(wh)
    log.loaded()
    log.store_reports(dim(spark, data_dir), ["monthly_cashflow", "category_totals", "merchant_leaderboard", "summary_report"])
    try:
        model, path = forecasting.boosted_model(spark, data_dir)
        if model is None:
            raise ValueError("too little history to train a model")
        stats = _monthly_stats(wh)
        seed = fc.forecast_seed(stats, fc.training_set(feat.monthly_ml_features(stats)))
        wh.overwrite("forecasts", as_stored(fc.recursive_forecast(model, seed, forecasting.trained_categories(spark, path), forecast_months)))
        log.done("forecast_rows", wh.rows_written("forecasts"))
    except Exception as error:  # model trouble is not fatal either
        log.failed("forecast_rows", error)
    return log.table()


def full_run_digest(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """End-to-end run with every report and all models trained anew; returns one digest for each account.

    A failed report or training is recorded and leaves only its own columns empty. The
    table ``run_stages`` tells what each stage wrote.
    """
    wh = _warehouse(spark, data_dir, "full_run_digest", warehouse_root)
    started = now_utc()
    part = _load_statements(wh, data_dir, started)
    log = StageLog(wh)
    log.loaded()
    log.store_reports(dim(spark, data_dir), [r for r in REPORTS if r != "actual_vs_predicted"])
    try:
        forecasts = _retrain_and_forecast(wh, started, n_months=3)
        log.done("forecast_rows", forecasts.count())
    except Exception as error:
        forecasts = spark.createDataFrame([], FORECAST_SCHEMA)
        log.failed("forecast_rows", error)
    wh.write_part("run_stages", log.table(), part)
    return rp.account_digest(known_account(Aggregates(wh).days()), known_account(Aggregates(wh).monthly()),
                             known_account(wh.appended("mart_facts").filter(F.col("part") == part)), known_account(forecasts)
                             ).transform(as_stored)
