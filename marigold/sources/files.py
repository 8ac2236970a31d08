"""Batch reads of landed CSV files, and listings of landing folders.

Business columns are read as text by default (typing happens in silver, where
bad values are handled by rule); type inference is available for files known
to be clean. Lineage comes from each file's metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.session import tune_file_listing
from marigold.sources.tables import overwrite_snapshot
from marigold.streaming.ingest import CSV_READ_OPTIONS, with_lineage


def read_csv_files(spark: SparkSession, paths: str | list[str], *, infer_types: bool = False) -> DataFrame:
    """Rows of every CSV file matching ``paths`` (globs allowed), with a header,
    plus lineage: the read time (one value for the whole read), file name and
    file size. Headers must agree across files."""
    tune_file_listing(spark)
    reader = spark.read.options(**{k: v for k, v in CSV_READ_OPTIONS.items() if k != "enforceSchema"})
    reader = reader.option("inferSchema", "true" if infer_types else "false")
    return with_lineage(reader.csv(paths), carried=False)


def ingest_csv_snapshot(spark: SparkSession, paths: str | list[str], bronze: str) -> DataFrame:
    """Replace the bronze table with every matching CSV file (a full rebuild,
    as for monthly price files), then return it read back."""
    overwrite_snapshot(read_csv_files(spark, paths), bronze, "replace")
    return spark.read.parquet(bronze)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(file_path, file_name, file_size, modified_at) of every file under
    ``folder`` matching ``glob``. File contents are not read."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return listing.select(
        F.col("path").alias("file_path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
    )
