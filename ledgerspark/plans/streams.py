"""Streaming queries over the stored tables, run to completion (available-now)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.mart import month_changes
from ledgerspark.plans.aggregates import Aggregates
from ledgerspark.plans.common import dim, rules
from ledgerspark.plans.statements import STAGED_COLUMNS
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.schemas import MART_FACTS, STATEMENT_DOCS
from ledgerspark.session import ensure_checkpoint_dir, run_folder
from ledgerspark.sources.tables import read_table, table_path
from ledgerspark.streaming import alerts
from ledgerspark.streaming import daily as daily_stream
from ledgerspark.streaming.features import current_features
from ledgerspark.streaming.statements import catch_up, run_until_done, start_statement_ingest


# What one batch of a stored table's stream takes. Every batch has a cost of its own, so their
# number must follow the size of what has arrived, not the number of files it is cut into.
BATCH_BYTES = 128 * 1024**2


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stored table, one file or a folder of part files, read as a stream of its files.

    A batch takes the files that wait, up to ``batch_bytes``, but one at least. As a
    pattern the path may name a file or a folder; a plain path must be a folder.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes))
            .parquet(f"{table_path(data_dir, name)[:-1]}[t]"))


def stream_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing listing into staging, then restart from the checkpoint
    to show that a resumed stream loads nothing twice; returns the staged rows."""
    ensure_checkpoint_dir(spark)
    root = run_folder(spark, "stream_statements")
    wh = Warehouse(spark, data_dir, f"{root}/warehouse")
    r, d, accounts = rules(spark, data_dir), dim(spark, data_dir), read_table(spark, data_dir, "accounts")
    for _ in range(2):  # first run, then a restart over the same checkpoint
        q = start_statement_ingest(table_stream(spark, data_dir, "statement_docs", STATEMENT_DOCS),
                                   wh, f"{root}/checkpoint", r, d, accounts)
        run_until_done(q)
    Aggregates(wh).refresh()
    return wh.appended_rows("staged_rows").select(*STAGED_COLUMNS)


def stream_mart_refresh(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Carry each landing statement through to the facts and aggregates; returns the stored monthly totals with their change.

    Run again over the same warehouse, it goes on with the files that came since.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark, data_dir, warehouse_root or run_folder(spark, "stream_mart_refresh"))
    run_until_done(start_statement_ingest(
        table_stream(spark, data_dir, "statement_docs", STATEMENT_DOCS), wh, f"{wh.root}/checkpoint", rules(spark, data_dir),
        dim(spark, data_dir), read_table(spark, data_dir, "accounts"), refresh=True))
    return month_changes(Aggregates(wh).monthly())


def stream_transaction_features(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Give each landing statement's transactions their spending features as they arrive.

    The full feature set is stored for every new fact, and again for earlier ones that a
    late statement reaches. Returns the spending features of all rows that the stream loaded.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark, data_dir, warehouse_root or run_folder(spark, "stream_transaction_features"))
    run_until_done(start_statement_ingest(
        table_stream(spark, data_dir, "statement_docs", STATEMENT_DOCS), wh, f"{wh.root}/checkpoint", rules(spark, data_dir),
        dim(spark, data_dir), read_table(spark, data_dir, "accounts"), features=True))
    loaded = wh.appended_rows("staged_rows").select("raw_id", "line_no")
    return current_features(wh).join(loaded, "raw_id").select(
        "load_id", "line_no", "account_id", "transaction_date", "rolling_7d_spend", "rolling_30d_spend", "spending_velocity",
        "monthly_category_share")


def stream_daily_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily totals current from a stream of facts; returns the stored totals."""
    ensure_checkpoint_dir(spark)
    root = run_folder(spark, "stream_daily_spending")
    q = daily_stream.start_daily_totals(table_stream(spark, data_dir, "mart_facts", MART_FACTS),
                                        f"{root}/daily", f"{root}/checkpoint")
    run_until_done(q)
    return daily_stream.read_daily_totals(spark, f"{root}/daily")


def stream_spending_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alert an account on the day its spending in a category passes that month's forecast; returns all alerts.

    Run again with the same ``root``, it goes on with the facts that came since.
    """
    ensure_checkpoint_dir(spark)
    root = root or run_folder(spark, "stream_spending_alerts")
    run_until_done(alerts.start_spending_alerts(table_stream(spark, data_dir, "mart_facts", MART_FACTS),
                                                read_table(spark, data_dir, "past_forecasts"), root, f"{root}/checkpoint"))
    return alerts.stored_alerts(spark, root)


def catch_up_ingest(spark: SparkSession, data_dir: str,
                    stop_at: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Stop the ingestion stream at ``stop_at``, restart it, and return the staged rows of the files that came meanwhile.

    The landing listing is split into what was there before the stop and what arrived
    later; the restarted stream archives what it has processed.
    """
    ensure_checkpoint_dir(spark)
    root = run_folder(spark, "catch_up_ingest")
    docs = read_table(spark, data_dir, "statement_docs")
    wh = Warehouse(spark, data_dir, f"{root}/warehouse")
    r, d, accounts = rules(spark, data_dir), dim(spark, data_dir), read_table(spark, data_dir, "accounts")
    listing = spark.readStream.schema(STATEMENT_DOCS)
    docs.filter(F.col("modification_time") < F.lit(stop_at)).write.parquet(f"{root}/landing/before")
    run_until_done(start_statement_ingest(listing.parquet(f"{root}/landing/*"), wh, f"{root}/checkpoint", r, d, accounts))
    docs.filter(F.col("modification_time") >= F.lit(stop_at)).write.parquet(f"{root}/landing/meanwhile")
    archiving = listing.option("cleanSource", "archive").option("sourceArchiveDir", f"{root}/archive")
    added = catch_up(archiving.parquet(f"{root}/landing/*"), wh, f"{root}/checkpoint", r, d, accounts)
    return added.select(*STAGED_COLUMNS)


# ---------------------------------------------------------------- reference SQL

STREAM_SPENDING_ALERTS_SQL = """
WITH forecast AS (
  SELECT account_id, category_code, forecast_month, max_by(predicted_spend, model_version) AS predicted_spend
  FROM past_forecasts GROUP BY ALL),
days AS (
  SELECT account_id, category_code, date_trunc('month', transaction_date)::date AS forecast_month, transaction_date,
         sum(abs(amount)) AS spent
  FROM mart_facts WHERE is_expense = 1 GROUP BY ALL),
running AS (
  SELECT *, sum(spent) OVER (PARTITION BY account_id, category_code, forecast_month ORDER BY transaction_date) AS so_far
  FROM days)
SELECT r.account_id, r.category_code, r.forecast_month, min(r.transaction_date) AS alert_date,
       min(r.so_far)::decimal(18,2) AS spend_to_date, f.predicted_spend
FROM running r JOIN forecast f ON r.account_id IS NOT DISTINCT FROM f.account_id
  AND r.category_code IS NOT DISTINCT FROM f.category_code AND r.forecast_month = f.forecast_month
WHERE r.so_far > f.predicted_spend
GROUP BY ALL
"""
