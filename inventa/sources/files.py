"""Listing the data files below a storage root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def storage_inventory(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, modificationTime`` of every non-empty data file below ``root``.

    Uses the ``binaryFile`` source with recursive lookup; the file contents are
    never read because only metadata columns are selected.  Hidden files
    (names starting with ``_`` or ``.``) and directories are skipped by the
    file index.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", "length", "modificationTime").where(F.col("length") > 0)
