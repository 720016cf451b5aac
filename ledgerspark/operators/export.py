"""CSV export for spreadsheet users: header row, UTF-8 with a byte-order mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
}


# Spreadsheets hold 1,048,576 rows. Also a file can't be split when it is read back, since texts may hold line breaks.
ROWS_A_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, rows_a_file: int = ROWS_A_FILE) -> None:
    """Write ``df`` as CSV files whose header starts with the byte-order mark.

    Each part file carries its own header, so every file opens correctly in a
    spreadsheet; the files are written in parallel, at least one per partition.
    """
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_a_file).csv(folder)


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back as text columns, without the mark on the first name."""
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(folder)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM)) if first.startswith(BOM) else df
