"""Upsert (merge) of a source frame into a target frame.

``merge_rows`` returns the merged rows; writing them is left to the caller
(see ``marigold.sources.tables.upsert_table``). Matched rows can take every
source value, nulls included, and rows present on one side only pass
through. Nothing is ever deleted. The merge is one full outer join on the key,
so each side is read and shuffled once, whatever their sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T = "__t_"
_S = "__s_"


def _key_condition(keys: Sequence[str], null_safe: bool) -> Column:
    conds = [
        F.col(_T + k).eqNullSafe(F.col(_S + k)) if null_safe else F.col(_T + k) == F.col(_S + k)
        for k in keys
    ]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_rows(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
    update_columns: Sequence[str] | None = None,
    insert_columns: Mapping[str, str] | None = None,
    source_wins: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    - Matched rows take every source column (or only ``update_columns``);
      columns only in the target keep their value.
    - Source rows without a match are inserted; ``insert_columns`` may map each
      inserted target column to the source column it takes (other columns are
      null), else all source columns are inserted as they are.
    - Target rows without a match are kept unchanged.
    - The output has the target's columns followed by new source columns, so a
      source with extra columns widens the table; untouched rows read null.
    - With ``null_safe`` a null key matches a null key, which makes a rerun
      idempotent; without it, rows with a null key are inserted again.
    - ``source_wins(src, tgt)`` may veto an update: given accessors for the
      source and target value of a column, it returns a boolean column; where
      it is false the matched target row stays as it is.
    """
    if target is None:
        if insert_columns is None:
            return source
        return source.select([F.col(src).alias(name) for name, src in insert_columns.items()])

    tcols = list(target.columns)
    scols = list(source.columns)
    out_cols = tcols + [c for c in scols if c not in tcols]
    types = {c: (target.schema[c] if c in tcols else source.schema[c]).dataType for c in out_cols}

    t = target.select(F.lit(True).alias(_T), *[F.col(c).alias(_T + c) for c in tcols])
    s = source.select(F.lit(True).alias(_S), *[F.col(c).alias(_S + c) for c in scols])
    both = t.join(s, _key_condition(keys, null_safe), "full")

    def src(c: str) -> Column:
        return F.col(_S + c)

    def tgt(c: str) -> Column:
        return F.col(_T + c) if c in tcols else F.lit(None)

    def inserted(c: str) -> Column:
        if insert_columns is not None:
            return src(insert_columns[c]) if c in insert_columns else F.lit(None)
        return src(c) if c in scols else F.lit(None)

    updates = F.col(_S).isNotNull()
    if source_wins is not None:
        updates = updates & source_wins(src, tgt)
    updatable = set(scols if update_columns is None else update_columns) & set(scols) - set(keys)
    columns = []
    for c in out_cols:
        value = F.when(F.col(_T).isNull(), inserted(c).cast(types[c]))
        if c in updatable:
            value = value.when(updates, src(c).cast(types[c]))
        columns.append(value.otherwise(tgt(c).cast(types[c])).alias(c))
    return both.select(*columns)


def newest_wins(order: Sequence[tuple[str, str]]) -> Callable[..., Column]:
    """A ``source_wins`` rule: the source row replaces the target row only if
    it sorts first under ``order`` — pairs of (column, 'desc' | 'asc'), nulls
    last — so an older version arriving late never overwrites a newer one."""

    def rule(src: Callable[[str], Column], tgt: Callable[[str], Column]) -> Column:
        decided = F.lit(False)
        still_equal = F.lit(True)
        for c, direction in order:
            s, t = src(c), tgt(c)
            if direction == "desc":
                better = (s.isNotNull() & t.isNull()) | (s > t)
            else:
                better = (s.isNotNull() & t.isNull()) | (s < t)
            decided = decided | (still_equal & F.coalesce(better, F.lit(False)))
            still_equal = still_equal & s.eqNullSafe(t)
        # Fully equal rows: taking the source changes nothing, so let it win.
        return decided | still_equal

    return rule
