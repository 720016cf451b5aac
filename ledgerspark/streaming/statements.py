"""Streaming statement ingestion.

Each micro-batch of new files runs the same unit of work as the batch job
(:func:`ledgerspark.plans.ingest.ingest_files`) inside ``foreachBatch``. The
stream's checkpoint records which files were seen; the warehouse's load log
records which contents were loaded, so a copy arriving later, a replayed batch
or a restart never loads anything twice. A file that cannot be parsed is
audited as FAILED and the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.rules import CategoryDim, RuleSet
from ledgerspark.operators import mart as mart_op
from ledgerspark.plans import ingest
from ledgerspark.plans.aggregates import Aggregates
from ledgerspark.plans.warehouse import Warehouse, lit_ts, now_utc
from ledgerspark.streaming.features import store_features


def start_statement_ingest(stream: DataFrame, wh: Warehouse, checkpoint: str, rules: RuleSet,
                           dim: CategoryDim, accounts: DataFrame, available_now: bool = True,
                           processing_time: str | None = None, query_name: str | None = None,
                           refresh: bool = False, features: bool = False) -> StreamingQuery:
    """Start ingesting a stream of landing files (``path, modification_time, length, content``).

    With ``refresh``, every batch also brings the stored monthly and daily aggregates up to
    date; with ``features``, it stores the features of its facts and mends earlier ones.
    """
    aggregates = Aggregates(wh)
    if refresh or features:
        aggregates.refresh()  # the facts from before this stream

    def batch(df: DataFrame, batch_id: int) -> None:
        part = f"stream-{batch_id}"
        run_at = now_utc()
        staged = ingest.ingest_files(wh, df, part, rules, dim, accounts, refresh=False, run_at=run_at)
        # facts of this batch only: its rows carry new content keys, and a replay
        # of the batch overwrites the same part
        facts = mart_op.fact_rows(staged, rules, dim).withColumn("created_at", lit_ts(run_at))
        wh.write_part("mart_facts", facts.select(*wh.read("mart_facts").columns), part)
        if refresh or features:
            aggregates.refresh(rewritten=part)
        if features:
            store_features(aggregates, part, batch_id)

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_until_done(q: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def catch_up(stream: DataFrame, wh: Warehouse, checkpoint: str, rules: RuleSet, dim: CategoryDim,
             accounts: DataFrame) -> DataFrame:
    """Restart the ingestion stream from its checkpoint, process every file that
    arrived while it was stopped, and return the staged rows this run added.

    Pass a stream built with ``archive_dir`` to move processed files away.
    """
    loads = wh.appended_rows("load_log").select("load_id").distinct().checkpoint()  # as before this run
    run_until_done(start_statement_ingest(stream, wh, checkpoint, rules, dim, accounts, available_now=True))
    Aggregates(wh).refresh()
    return wh.appended_rows("staged_rows").join(loads, "load_id", "left_anti")
