"""Incremental ingest of landed files into bronze tables.

``ingest_landing`` appends every new landing file to bronze exactly once: a
Structured Streaming file source remembers the files it has taken in its
checkpoint, the Parquet file sink commits each micro-batch atomically, and an
``availableNow`` trigger takes everything present, then stops. A rerun or a
restart after a crash resumes from the checkpoint without loss or repeats.

``ingest_drifting`` handles landing CSV files whose headers change over time:
columns are bound by header name, and the bronze schema is the union of all
columns seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marigold.session import tune_file_listing

LINEAGE = ("read_timestamp", "file_name", "file_size")
# CSV reading: an unquoted empty field is null, a quoted empty field ("") is
# empty text. No text stands for null: the marker is a control character that
# export files do not contain.
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\x01",
}
LINEAGE_TYPES = {"read_timestamp": "timestamp", "file_name": "string", "file_size": "bigint"}


def text_schema(columns: Sequence[str]) -> T.StructType:
    """All-text schema: landed business columns are never typed on read."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def with_lineage(df: DataFrame, carried: bool) -> DataFrame:
    """Lineage columns on each row. Stamped lineage is the micro-batch time
    (shared by all rows of one ingest) and the source file's name and size;
    carried lineage is already in the landed records and is only typed."""
    if carried:
        return df.withColumns({c: F.col(c).cast(t) for c, t in LINEAGE_TYPES.items()})
    return df.select(
        *[c for c in df.columns if c not in LINEAGE],
        F.current_timestamp().alias("read_timestamp"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
    )


def landing_stream(
    spark: SparkSession,
    landing: str,
    columns: Sequence[str],
    *,
    fmt: str = "csv",
    carried_lineage: bool = False,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """A stream of landing-file rows under a declared all-text schema.

    CSV files must carry a header equal to ``columns``; a file whose header
    differs fails the stream instead of shifting values between columns.
    ``path_glob`` restricts the files taken from the landing folder.
    """
    tune_file_listing(spark)
    reader = spark.readStream.schema(text_schema(columns) if fmt == "csv" else _typed(columns))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    df = reader.format(fmt).load(landing)
    return with_lineage(df, carried_lineage)


_SPARK_TYPES = {"timestamp": T.TimestampType(), "string": T.StringType(), "bigint": T.LongType()}


def _typed(columns: Sequence[str]) -> T.StructType:
    """Text schema, except for lineage columns carried with their own types."""
    return T.StructType(
        [T.StructField(c, _SPARK_TYPES[LINEAGE_TYPES.get(c, "string")], True) for c in columns]
    )


def ingest_landing(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    columns: Sequence[str],
    *,
    fmt: str = "csv",
    carried_lineage: bool = False,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> None:
    """Append every landing file not yet taken to the bronze Parquet table,
    then stop. Safe to rerun: files already taken are skipped."""
    stream = landing_stream(
        spark,
        landing,
        columns,
        fmt=fmt,
        carried_lineage=carried_lineage,
        max_files_per_trigger=max_files_per_trigger,
        path_glob=path_glob,
    )
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bronze)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _header_groups(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Group CSV files by their header line. The first line of every file is
    found by a distributed text scan; only one header per file returns."""
    lines = (
        spark.read.text(list(paths))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            "value",
        )
        .where(F.col("block") == 0)
        .groupBy("path")
        .agg(F.min_by("value", "pos").alias("header"))
        .collect()
    )
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in lines:
        header = tuple(h.strip().strip('"') for h in (row["header"] or "").split(","))
        groups.setdefault(header, []).append(row["path"])
    return groups


def read_drifting_csv(
    spark: SparkSession, paths: Sequence[str], carried_lineage: bool = False
) -> DataFrame | None:
    """Read CSV files whose headers differ, binding columns by header name.
    One read per distinct header; the union has every column seen."""
    frames = []
    for header, files in sorted(_header_groups(spark, paths).items()):
        df = spark.read.schema(text_schema(header)).options(**CSV_READ_OPTIONS).csv(files)
        frames.append(with_lineage(df, carried_lineage))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def ingest_drifting(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    *,
    carried_lineage: bool = False,
    max_files_per_trigger: int = 2000,
    path_glob: str = "*.csv",
) -> None:
    """Ingest CSV files whose headers change over time into a bronze table
    whose schema widens as new columns appear.

    The stream tracks only file paths (no content is read by the file
    listing). Each micro-batch reads its files grouped by header and writes
    them to its own folder ``batch=<stream>-<number>`` in overwrite mode, so a
    replayed batch replaces its own output instead of appending twice, and
    several landing folders can feed one table. A micro-batch
    takes at most ``max_files_per_trigger`` files, which bounds the file list
    the driver handles at once.
    """
    tune_file_listing(spark)
    listing = "path string, modificationTime timestamp, length bigint, content binary"
    files = (
        spark.readStream.format("binaryFile")
        .schema(listing)
        .option("pathGlobFilter", path_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    paths = files.load(landing).select("path")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_paths = [r["path"] for r in batch.collect()]
        if not batch_paths:
            return
        rows = read_drifting_csv(spark, batch_paths, carried_lineage)
        if rows is not None:
            # The stream's own id, which Spark keeps in the checkpoint.
            stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
            rows.write.mode("overwrite").parquet(f"{bronze}/batch={stream_id}-{batch_id}")

    query = (
        paths.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze rows with the union of all columns; the batch folder is hidden."""
    df = spark.read.option("mergeSchema", "true").parquet(bronze)
    return df.drop("batch") if "batch" in df.columns else df
