"""Stored tables of a ledger that jobs append to.

A warehouse reads the seed tables of a data folder (read-only) together with
the parts jobs appended under its own root. Each write goes to its own part
folder with overwrite semantics, so a retried batch replaces its own output
instead of duplicating it. Staged rows count only once their load's audit row
exists: audit rows are written last, which makes a crash between the two
writes harmless.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schemas import TABLES
from ledgerspark.sources.tables import read_table, stored_parquet


class Warehouse:
    def __init__(self, spark: SparkSession, seed_dir: str | None, root: str):
        self.spark = spark
        self.seed_dir = seed_dir
        self.root = root.rstrip("/")
        self._counts: dict[str, Observation] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def appended(self, name: str, exclude_part: str | None = None) -> DataFrame | None:
        """Rows of all appended parts (optionally without one part), with a ``part`` column."""
        df = stored_parquet(self.spark, f"{self.path(name)}/part=*", self.path(name))
        if df is not None and exclude_part is not None:
            df = df.filter(F.col("part") != exclude_part)
        return df

    def read(self, name: str, exclude_part: str | None = None) -> DataFrame:
        """Seed rows plus appended rows of a table.

        ``exclude_part`` hides one part, so a batch that is being retried does
        not see its own earlier attempt.
        """
        parts = []
        rebuilt = self.rebuilt(name)
        extra = self.appended(name, exclude_part)
        if rebuilt is not None:
            parts.append(rebuilt)
            if extra is not None:  # the rebuilt table holds the rows appended before it
                extra = extra.join(rebuilt.select("raw_id"), "raw_id", "left_anti")
        elif self.seed_dir is not None:
            parts.append(read_table(self.spark, self.seed_dir, name))
        if extra is not None:
            if name == "staged_rows":
                audited = self.appended("load_log", exclude_part)
                keys = audited.select("load_id", "part").distinct() if audited is not None else None
                extra = extra.join(keys, ["load_id", "part"], "left_semi") if keys is not None else extra.limit(0)
            extra = (extra.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])
                     if name in TABLES else extra.drop("part"))
            parts.append(extra)
        if not parts:
            raise FileNotFoundError(f"no table {name}")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def rebuilt(self, name: str) -> DataFrame | None:
        """The rows of the newest complete version of a table that was rebuilt, if any."""
        newest = self.version(name)
        if newest is None:
            return None
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.path(name)}-rebuilt/version={newest}")

    def version(self, name: str) -> str | None:
        """The newest complete version of a table that was rebuilt, if any."""
        versions = stored_parquet(self.spark, f"{self.path(name)}-rebuilt")
        return versions and versions.agg(F.max("version")).first()[0]

    def rebuild(self, name: str, df: DataFrame, version: str) -> DataFrame:
        """Store a complete new version of a table; earlier versions stay for readers that have begun."""
        target = f"{self.path(name)}-rebuilt/version=v{version}"
        df.select(*TABLES[name].names).write.parquet(target)
        return self.spark.read.schema(TABLES[name]).parquet(target)

    def appended_rows(self, name: str) -> DataFrame:
        """Only the rows jobs appended (no seed rows); staged rows only of audited loads."""
        seed, self.seed_dir = self.seed_dir, None
        try:
            return self.read(name)
        except FileNotFoundError:
            return self.spark.createDataFrame([], TABLES[name])
        finally:
            self.seed_dir = seed

    def counted(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, whose rows are counted while it is written; :meth:`rows_written` tells how many they were."""
        self._counts[name] = Observation()
        return df.observe(self._counts[name], F.count(F.lit(1)).alias("rows"))

    def rows_written(self, name: str) -> int:
        """Rows of the last write under ``name`` by this object, 0 if there was none."""
        return self._counts[name].get["rows"] if name in self._counts else 0

    def write_part(self, name: str, df: DataFrame, part: str) -> DataFrame:
        """Write one part (replacing an earlier attempt of the same part) and read it back."""
        target = f"{self.path(name)}/part={part}"
        self.counted(name, df).write.mode("overwrite").parquet(target)
        reader = self.spark.read
        if name in TABLES:
            reader = reader.schema(TABLES[name])
        return reader.parquet(target)

    def overwrite_partitions(self, name: str, df: DataFrame, cols: list[str]) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*cols).parquet(self.path(name)))

    def overwrite(self, name: str, df: DataFrame) -> None:
        self.counted(name, df).write.mode("overwrite").parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def part_name(prefix: str, ts: dt.datetime) -> str:
    """A name for the part of one run; two runs never share it, even within a second."""
    return f"{prefix}-{ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def version_tag(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%d_%H%M")


def lit_ts(ts: dt.datetime):
    return F.lit(ts).cast("timestamp")
