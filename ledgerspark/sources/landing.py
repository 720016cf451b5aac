"""Landing folders of statement files, read with Spark's ``binaryFile`` source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hadoop glob matching '.pdf' in any letter case.
PDF_GLOB = "*.[pP][dD][fF]"
# Fixed schema of the binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _normalize(df: DataFrame) -> DataFrame:
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """All ``.pdf`` files (any case) directly inside ``folder`` (a path or glob), as a batch."""
    return _normalize(spark.read.format("binaryFile").option("pathGlobFilter", PDF_GLOB)
                      .option("recursiveFileLookup", "false").load(folder))


def stream_landing(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                   archive_dir: str | None = None) -> DataFrame:
    """New ``.pdf`` files of ``folder`` as a stream, oldest modification time first.

    With ``archive_dir`` the source moves files of committed batches there (best effort).
    """
    r = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", PDF_GLOB)
         .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        r = r.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return _normalize(r.load(folder))
