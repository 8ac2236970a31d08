"""Parquet tables addressed by path: snapshot, append and upsert writes.

Tables are plain Parquet folders. Reads always merge schemas, so a column
added by a later write reads null on older rows. Partitioned tables are
upserted partition by partition: only partitions the source touches are read,
merged, staged to the shared working folder and then replaced with dynamic
partition overwrite, so a daily increment rewrites a few days, not the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.operators.dedup import assert_unique
from marigold.operators.upsert import merge_rows
from marigold.session import checkpoint_root


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` with all its columns, or ``None`` if there is none."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table with at least one data file is at ``path`` (reads one
    footer, not all of them)."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them back, so that later steps neither
    compute them again nor notice when the tables behind them change."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_snapshot(df: DataFrame, path: str, schema_policy: str = "replace") -> None:
    """Replace every row of the table.

    ``schema_policy`` is ``replace`` (take the new schema), ``keep`` (write the
    existing columns only; a missing one is an error) or ``add`` (keep existing
    columns and add new ones; columns the new rows lack are null).
    """
    spark = df.sparkSession
    if schema_policy != "replace":
        existing = read_table(spark, path)
        if existing is not None:
            old = existing.schema
            if schema_policy == "keep":
                missing = [f.name for f in old if f.name not in df.columns]
                if missing:
                    raise ValueError(f"new rows lack columns {missing} of {path}")
                df = df.select(*[F.col(f.name).cast(f.dataType) for f in old])
            elif schema_policy == "add":
                df = df.select(
                    *[
                        (F.col(f.name) if f.name in df.columns else F.lit(None))
                        .cast(f.dataType)
                        .alias(f.name)
                        for f in old
                    ],
                    *[c for c in df.columns if c not in old.fieldNames()],
                )
            else:
                raise ValueError(f"unknown schema policy {schema_policy!r}")
    df.write.mode("overwrite").parquet(path)


def append_evolving(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows, creating the table if needed; new columns are accepted
    (readers merge schemas, so older rows read null for them)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_if_nonempty(df: DataFrame, path: str) -> bool:
    """Append only when there is at least one row, so no empty table is
    created. Returns whether anything was written."""
    if df.isEmpty():
        return False
    append_evolving(df, path)
    return True


def _staging_path(spark: SparkSession, target: str) -> str:
    """One staging folder per target table, overwritten by each upsert, so a
    stream of thousands of micro-batches keeps a single staged copy."""
    digest = hashlib.sha1(target.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/staging/{digest}"


def upsert_table(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    *,
    partition_by: str | None = None,
    null_safe: bool = True,
    update_columns: Sequence[str] | None = None,
    insert_columns: Mapping[str, str] | None = None,
    source_wins: Callable[..., Column] | None = None,
    layout: Callable[[DataFrame], DataFrame] | None = None,
    check_unique: bool = True,
    laid_out: bool = False,
) -> None:
    """Upsert ``source`` into the table at ``path`` (see ``merge_rows``).

    The table is created from the source when absent. Duplicate source keys
    are rejected first, since a merge could not tell which one should win;
    ``check_unique`` may be off for rows just reduced to one per key.
    With ``partition_by`` (a column that is part of the key, so a key never
    spans partitions) only the partitions present in the source are rewritten.
    The merged rows are staged in the shared working folder before the target
    is replaced, so the write never reads the files it overwrites, and a lost
    executor only reruns its own tasks. ``layout`` arranges rows before the
    write (for example clustering by date). A source that is ``laid_out`` already, and
    needs no check, is written to a new table at once, without being staged.
    """
    spark = source.sparkSession
    staging = _staging_path(spark, path)
    if laid_out and not check_unique and not _is_pending(spark, staging) and not table_exists(spark, path):
        _create_table(merge_rows(None, source, keys, insert_columns=insert_columns), path, partition_by)
        return
    # The source feeds the checks, the merge and the layout. It is computed once and
    # kept in files, so memory does not grow with it.
    source.write.mode("overwrite").parquet(f"{staging}/source")
    source = spark.read.schema(source.schema).parquet(f"{staging}/source")
    if check_unique:
        assert_unique(source, keys, what=f"upsert source for {path}")
    arrange = layout or (lambda d: d)
    if _is_pending(spark, staging):
        _apply_staged(spark, staging, path, partition_by, arrange)
    target = read_table(spark, path)

    if target is None:
        _create_table(arrange(merge_rows(None, source, keys, insert_columns=insert_columns)), path, partition_by)
        return

    if partition_by:
        # As many values as the source touches partitions (bounded by the calendar).
        touched = [row[0] for row in source.select(partition_by).distinct().collect()]
        values = [v for v in touched if v is not None]
        cond = F.col(partition_by).isin(values) if values else F.lit(False)
        if len(values) < len(touched):
            cond = cond | F.col(partition_by).isNull()
        target = target.where(cond)

    merged = merge_rows(
        target,
        source,
        keys,
        null_safe=null_safe,
        update_columns=update_columns,
        insert_columns=insert_columns,
        source_wins=source_wins,
    )
    _stage_and_apply(merged, staging, path, partition_by, arrange)


def _create_table(rows: DataFrame, path: str, partition_by: str | None) -> None:
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def _stage_and_apply(rows: DataFrame, staging: str, path: str, partition_by: str | None, arrange: Callable[[DataFrame], DataFrame]) -> None:
    rows.write.mode("overwrite").parquet(f"{staging}/rows")
    _mark_pending(rows.sparkSession, staging, True)
    _apply_staged(rows.sparkSession, staging, path, partition_by, arrange)


def replace_partitions(rows: DataFrame, path: str, partition_by: str, layout: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the partitions present in ``rows``, which may be read from the same
    table, and leave the files of all others alone. Returns the rows as staged, so that
    callers need not compute them again; the next write to the table replaces them."""
    staging = _staging_path(rows.sparkSession, path)
    if _is_pending(rows.sparkSession, staging):
        _apply_staged(rows.sparkSession, staging, path, partition_by, lambda staged: staged)
    _stage_and_apply(rows, staging, path, partition_by, layout)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{staging}/rows")


def _apply_staged(spark: SparkSession, staging: str, path: str, partition_by: str | None, arrange: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table, or the partitions present in the staged rows. Staged
    rows stay pending until this is done: an upsert that finds them pending
    applies them first, so a write that stopped half-way loses nothing."""
    writer = arrange(spark.read.parquet(f"{staging}/rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(path)
    _mark_pending(spark, staging, False)


def _mark_pending(spark: SparkSession, staging: str, pending: bool) -> None:
    spark.range(1).select(F.lit(pending).alias("pending")).write.mode("overwrite").parquet(f"{staging}/state")


def _is_pending(spark: SparkSession, staging: str) -> bool:
    state = read_table(spark, f"{staging}/state")
    return state is not None and not state.where("pending").isEmpty()
