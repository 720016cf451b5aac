"""Statement ingestion: parse new files into staging, audit, quarantine, facts
and refreshed aggregates.

``ingest_files`` is the unit of work shared by the batch job, the streaming job
(one call per micro-batch) and the catch-up job. It is idempotent per
``part``: the same batch written twice replaces itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import CategoryDim, RuleSet
from ledgerspark.functions.text import merchant_and_city_struct, reference_number, transaction_type
from ledgerspark.operators import mart as mart_op
from ledgerspark.operators import statements as st
from ledgerspark.plans.warehouse import Warehouse, lit_ts, now_utc
from ledgerspark.schemas import STAGED_ROWS
from ledgerspark.session import ensure_checkpoint_dir
from ledgerspark.sources.tables import stored_parquet


def number_rows(parsed: DataFrame, files: DataFrame, last_id: int) -> DataFrame:
    """Add ``raw_id``: consecutive ranges after ``last_id``, one for each file in order of arrival.

    No two rows can share an id, and a retry over the same stored rows gives the same
    ids. Offsets are summed within days first, then over the days, so that no task
    handles all files. One job at a time may add to a warehouse.
    """
    spans = (parsed.groupBy("load_id").agg(F.max("line_no").cast("long").alias("_span"))
             .join(files.select("load_id", "modification_time"), "load_id")
             .withColumn("_day", F.to_date("modification_time")))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = spans.groupBy("_day").agg(F.sum("_span").alias("_sum")).select(
        "_day", F.coalesce(F.sum("_sum").over(earlier_days), F.lit(0)).alias("_before"))
    same_day = Window.partitionBy("_day").orderBy("modification_time", "load_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_within", F.coalesce(F.sum("_span").over(same_day), F.lit(0))).join(days, "_day").select(
        "load_id", (F.col("_before") + F.col("_within") + last_id).alias("_offset"))
    return parsed.join(offsets, "load_id").withColumn("raw_id", F.col("_offset") + F.col("line_no")).drop("_offset")


def parse_batch(docs: DataFrame, load_log: DataFrame, accounts: DataFrame):
    """Parse the new files of a batch. Returns (files, parsed rows, rejects, audit)."""
    ensure_checkpoint_dir(docs.sparkSession)
    files = st.statement_files(docs)
    # Stored once: staged rows, rejects and the audit all read these.
    chosen = st.chosen_files(files, load_log).checkpoint()
    lines = st.statement_lines(chosen).checkpoint()
    parsed = st.parse_transactions(lines).checkpoint()
    rejects = st.statement_rejects(lines).checkpoint()
    audit = st.file_audit(chosen, parsed, rejects).checkpoint()
    parsed = st.attach_accounts(parsed, chosen, accounts)
    return chosen, parsed, rejects, audit


def staged_rows_of(parsed: DataFrame, inserted_at: dt.datetime) -> DataFrame:
    """Parsed rows in the staging layout (types, references, merchants)."""
    d = F.col("raw_description")
    parsed = parsed.withColumn("_mc", merchant_and_city_struct(d))
    merchant, city = F.col("_mc.merchant"), F.col("_mc.city")

    def fmt(c: str) -> F.Column:
        # statement notation: space-grouped thousands, comma decimals
        return F.translate(F.format_number(F.col(c), 2), ",.", " ,")

    # type and reference come from the line's own text, before continuations
    line = F.col("line_description")
    df = (parsed.withColumn("transaction_type", transaction_type(line))
          .withColumn("reference_number", reference_number(F.upper(line))))
    cols = {
        "raw_id": F.col("raw_id"),
        "load_id": F.col("load_id"), "account_id": F.col("account_id"), "line_no": F.col("line_no"),
        "transaction_date": F.col("transaction_date"), "booking_date": F.col("transaction_date"),
        "raw_description": d,
        "amount_raw": F.concat_ws(" ", fmt("amount"), F.col("currency")),
        "balance_raw": F.concat_ws(" ", fmt("balance"), F.col("currency")),
        "amount": F.col("amount"), "balance": F.col("balance"),
        "currency": F.coalesce(F.col("currency"), F.lit("PLN")),
        "transaction_type": F.col("transaction_type"), "reference_number": F.col("reference_number"),
        "merchant_raw": merchant, "city_raw": city,
        "inserted_at": lit_ts(inserted_at),
    }
    return df.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in STAGED_ROWS.fields])


def last_raw_id(wh: Warehouse, part: str) -> int:
    """The largest ``raw_id`` outside ``part``, in staging or the facts; all rows are read for it only once."""
    known = stored_parquet(wh.spark, wh.path("raw_ids"))
    if known is None:
        found = [wh.read(t, exclude_part=part).agg(F.max("raw_id")).first()[0] or 0 for t in ("staged_rows", "mart_facts")]
        _keep_last_id(wh, "before", max(found))
        return max(found)
    return known.filter(F.col("part") != part).agg(F.max("last_id")).first()[0]


def _keep_last_id(wh: Warehouse, part: str, last_id: int) -> None:
    row = wh.spark.createDataFrame([(last_id,)], "last_id bigint")
    row.coalesce(1).write.mode("overwrite").parquet(wh.path(f"raw_ids/part={part}"))


def stage_files(wh: Warehouse, docs: DataFrame, part: str, accounts: DataFrame,
                run_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Stage one batch of landing files, quarantine rejected lines and audit every file.

    Returns the staged rows written and the audit.
    """
    chosen, parsed, rejects, audit = parse_batch(docs, wh.read("load_log", exclude_part=part), accounts)
    last_id = last_raw_id(wh, part)
    staged = wh.write_part("staged_rows", staged_rows_of(number_rows(parsed, chosen, last_id), run_at), part)
    _keep_last_id(wh, part, staged.agg(F.max("raw_id")).first()[0] or last_id)
    wh.write_part("rejects", rejects.withColumn("quarantined_at", lit_ts(run_at)), part)
    # audit rows last: staged rows of this part become visible only now
    audit_rows = audit.select(
        "load_id", "file_name", "file_size_bytes", "account_number", F.lit("text").alias("bank_format"),
        "transactions_parsed", lit_ts(run_at).alias("loaded_at"), "status",
        F.when(F.col("status") == "FAILED", F.lit("no transaction accepted or unreadable text"))
        .when(F.col("status") == "PARTIAL", F.concat(F.col("rejected").cast("string"), F.lit(" lines rejected")))
        .alias("error_message"))
    wh.write_part("load_log", audit_rows, part)
    return staged, audit


def ingest_files(wh: Warehouse, docs: DataFrame, part: str, rules: RuleSet, dim: CategoryDim,
                 accounts: DataFrame, refresh: bool = True, run_at: dt.datetime | None = None) -> DataFrame:
    """Ingest one batch of landing files into the warehouse; returns the staged rows written."""
    run_at = run_at or now_utc()
    staged, _ = stage_files(wh, docs, part, accounts, run_at)
    if refresh:
        build_facts(wh, part, rules, dim, run_at)
    return staged


def build_facts(wh: Warehouse, part: str, rules: RuleSet, dim: CategoryDim,
                run_at: dt.datetime | None = None) -> DataFrame:
    """Insert facts for staged rows not yet in the mart; existing facts stay unchanged."""
    run_at = run_at or now_utc()
    new = mart_op.new_fact_rows(wh.read("staged_rows"), wh.read("mart_facts", exclude_part=part), rules, dim)
    return wh.write_part("mart_facts", new.withColumn("created_at", lit_ts(run_at)).select(
        *wh.read("mart_facts").columns), part)


def refresh_aggregates(wh: Warehouse, since: dt.datetime) -> DataFrame:
    """Rewrite the monthly aggregate for touched months only, and the daily one in full."""
    facts = wh.read("mart_facts")
    fresh = mart_op.refresh_monthly_aggregates(facts, since)
    if wh.appended("monthly_spending") is None and not stored(wh, "monthly_spending"):
        wh.overwrite_partitions("monthly_spending", mart_op.monthly_spending(facts), ["year", "month"])
    else:
        wh.overwrite_partitions("monthly_spending", fresh, ["year", "month"])
    wh.overwrite("daily_spending", mart_op.daily_spending(facts))
    return fresh


def stored(wh: Warehouse, name: str) -> bool:
    """Whether a table was written before; any error but a missing path is raised."""
    return stored_parquet(wh.spark, wh.path(name)) is not None
