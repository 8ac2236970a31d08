"""Rows made in Python tasks, as pandas frames for Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def to_frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """``rows`` under the column names of a DDL schema ("name type, ...");
    long columns may hold None."""
    columns = [column.split() for column in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=[name for name, _ in columns])
    return frame.astype({name: "Int64" for name, kind in columns if kind == "long"})


def in_small_frames(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``: bounds a task's memory where
    a step makes much from each row."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
