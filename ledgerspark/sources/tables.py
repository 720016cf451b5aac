"""Read the stored tables of a data folder with their declared schemas.

Tables are Parquet, one per name (``<folder>/<name>.parquet``). Reading with a
declared schema skips inference and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; its schema is declared in :mod:`ledgerspark.schemas`."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stored_parquet(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """What a job stored at ``path``, or None if nothing was; any other error is raised."""
    reader = spark.read.option("basePath", base) if base else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # A partitioned table without rows is a folder without files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
