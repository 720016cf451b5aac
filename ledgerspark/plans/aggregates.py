"""The stored daily and monthly aggregates of a warehouse.

Every part of the fact table has partial aggregates of its own; readers merge them. A
refresh therefore reads only parts that are new or were written again, never all facts.
``compact`` merges many small partials into one set.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import partials
from ledgerspark.plans.warehouse import Warehouse, now_utc
from ledgerspark.sources.tables import stored_parquet

BASE = "base"
KINDS = {"monthly": (partials.monthly_partials, partials.merge_monthly), "daily": (partials.daily_partials, partials.merge_daily)}


class Aggregates:
    """Partial aggregates in sets; the newest set counts.

    A set's base covers the facts that were there when it began: its row in the table
    ``sets``, written last, names the parts among them.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def _path(self, name: str, kind: str) -> str:
        return self.wh.path(f"aggregates/{name}/{kind}")

    def _newest(self) -> tuple[str, set[str]] | None:
        """Name of the newest set and the parts in its base; None before the first refresh and after a rebuild of the facts."""
        sets = stored_parquet(self.wh.spark, self.wh.path("aggregates/sets"))
        newest = sets and sets.agg(F.max_by(F.struct("name", "facts_version", "parts"), "name").alias("s")).select("s.*").first()
        return (newest.name, set(newest.parts)) if newest and newest.facts_version == self.wh.version("mart_facts") else None

    def _begin(self, bases: dict[str, DataFrame], parts: set[str]) -> None:
        name = f"{now_utc():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        for kind, base in bases.items():
            self.wh.counted(kind, base).write.parquet(f"{self._path(name, kind)}/part={BASE}")
        row = (name, self.wh.version("mart_facts"), sorted(parts))
        self.wh.spark.createDataFrame([row], "name string, facts_version string, parts array<string>").coalesce(1).write.mode(
            "append").parquet(self.wh.path("aggregates/sets"))

    def refresh(self, rewritten: str | None = None) -> None:
        """Aggregate the parts that have no partials yet, and the part ``rewritten`` again."""
        found = self._newest()
        facts = self.wh.appended("mart_facts")
        parts = part_names(facts)
        if found is None:
            everything = self.wh.read("mart_facts")
            self._begin({kind: of(everything) for kind, (of, _) in KINDS.items()}, parts)
            return
        name, covered = found
        # Days are written last and exist for every fact, so they tell which parts are done.
        new = parts - covered - part_names(stored_parquet(self.wh.spark, self._path(name, "daily"))) | {rewritten} & (parts - covered)
        if new:
            added = facts.filter(F.col("part").isin(*new))
            for kind, (of, _) in KINDS.items():
                (self.wh.counted(kind, of(added, "part")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("part").parquet(self._path(name, kind)))

    def stored(self, kind: str) -> DataFrame:
        """The stored partials of all parts, with the column ``part``."""
        if self._newest() is None:
            self.refresh()
        name, _ = self._newest()
        return self.wh.spark.read.parquet(self._path(name, kind))

    def monthly(self) -> DataFrame:
        """Expenses per account, month and category."""
        return partials.merge_monthly(self.stored("monthly"))

    def days(self) -> DataFrame:
        """One row per account and day."""
        return partials.merge_daily(self.stored("daily"))

    def compact(self, *pending: str) -> None:
        """Merge the partials into the base of a new set; the old set stays for readers that have begun.

        Parts that may yet be written again, such as a stream's last one, go in ``pending`` and stay apart.
        """
        self.refresh()
        name, covered = self._newest()
        stored = {kind: self.wh.spark.read.parquet(self._path(name, kind)).filter(~F.col("part").isin(*pending)) for kind in KINDS}
        merged = {kind: merge(stored[kind]) for kind, (_, merge) in KINDS.items()}
        self._begin({"monthly": merged["monthly"].drop("avg_transaction"), "daily": merged["daily"]},
                    covered | part_names(self.wh.spark.read.parquet(self._path(name, "daily"))) - {BASE, *pending})
        self.refresh()


def part_names(stored: DataFrame | None) -> set[str]:
    """The part folders of a stored table, from its file names alone."""
    return {m[1] for f in stored.inputFiles() if (m := re.search("/part=([^/]+)/", f))} if stored is not None else set()
