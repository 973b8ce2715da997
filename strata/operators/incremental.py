"""Pure transforms behind the incremental strategies.

Each function takes the current target rows and a batch and returns the rows
the target should hold afterwards (or the part of it a strategy needs). They
are lazy and side-effect free; ``strata.plans.incremental`` applies them to
stored tables.

Semantics kept on purpose:

* delete+insert is not an upsert. A target row goes only when its key occurs
  in the batch *and* every predicate on it is true; then the whole batch is
  inserted. Repeats in the batch survive, NULL keys never match, and a row
  shielded by a false or NULL predicate stays beside its replacement.
* an empty, blank or missing key only appends.
* a key part is a column name or else a SQL expression on the row, such as
  ``lower(email)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.schema import align_to


def key_columns(unique_key: str | Sequence[str] | None) -> list[str]:
    """Distinct key column names, in first-seen order; empty for no key."""
    if unique_key is None:
        return []
    if isinstance(unique_key, str):
        return [unique_key] if unique_key.strip() else []
    seen: list[str] = []
    for k in unique_key:
        if k and k.strip() and k.lower() not in [s.lower() for s in seen]:
            seen.append(k)
    return seen


def key_value(df: DataFrame, key: str) -> Column:
    """A key part of a row: the column of that name, or what the expression gives."""
    return F.col(f"`{key}`") if key.lower() in [c.lower() for c in df.columns] else F.expr(key)


def _predicate(predicates: str | Column | Sequence[str | Column] | None) -> Column | None:
    if predicates is None:
        return None
    if isinstance(predicates, (str, Column)):
        predicates = [predicates]
    cols = [F.expr(p) if isinstance(p, str) else p for p in predicates]
    if not cols:
        return None
    return reduce(lambda a, b: a & b, cols)


def batch_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key tuples of the batch (a NULL part never matches).

    The key columns are renamed ``__k0, __k1, ...`` so that predicates written
    against the target's own column names stay unambiguous in the join.
    """
    picked = batch.select(*[key_value(batch, k).alias(f"__k{i}") for i, k in enumerate(keys)])
    return picked.dropna().distinct()


def _key_match(target: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [key_value(target, k) == F.col(f"__k{i}") for i, k in enumerate(keys)])


def rows_to_replace(
    target: DataFrame,
    batch: DataFrame,
    unique_key: str | Sequence[str] | None,
    predicates: str | Column | Sequence[str | Column] | None = None,
) -> DataFrame:
    """Target rows that a delete+insert of ``batch`` would delete (a semi join)."""
    keys = key_columns(unique_key)
    if not keys:
        return target.limit(0)
    kd = batch_keys(batch, keys)
    cond = _key_match(target, keys)
    pred = _predicate(predicates)
    if pred is not None:
        cond = cond & pred
    return target.join(kd, cond, "left_semi")


def delete_insert(
    target: DataFrame,
    batch: DataFrame,
    unique_key: str | Sequence[str] | None,
    predicates: str | Column | Sequence[str | Column] | None = None,
) -> DataFrame:
    """Target rows with no matching key (under the predicates), plus the whole batch.

    One anti join against the batch's distinct keys: the batch side shrinks to
    one row per key before the shuffle, and predicates sit inside the join
    condition so they narrow only the delete.
    """
    batch = align_to(batch, target.schema)
    keys = key_columns(unique_key)
    if not keys:
        return target.unionByName(batch)
    kd = batch_keys(batch, keys)
    cond = _key_match(target, keys)
    pred = _predicate(predicates)
    if pred is not None:
        cond = cond & pred
    kept = target.join(kd, cond, "left_anti")
    return kept.unionByName(batch)


def insert_overwrite_dynamic(target: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Target rows in partitions the batch does not touch, plus the batch."""
    batch = align_to(batch, target.schema)
    touched = batch.select(*[F.col(c).alias(f"__p{i}") for i, c in enumerate(partition_by)]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__p{i}")) for i, c in enumerate(partition_by)])
    return target.join(touched, cond, "left_anti").unionByName(batch)


def insert_overwrite_static(
    target: DataFrame, batch: DataFrame, partitions: Sequence[dict], partition_by: Sequence[str]
) -> DataFrame:
    """Target rows outside the listed partitions, plus the whole batch."""
    batch = align_to(batch, target.schema)
    if not partitions:
        return target.unionByName(batch)
    listed = [
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(p[c])) for c in partition_by if c in p])
        for p in partitions
    ]
    hit = reduce(lambda a, b: a | b, listed)
    return target.where(~hit).unionByName(batch)


def high_water_mark(target: DataFrame | None, column: str) -> object:
    """Largest value of ``column`` in the target; None for an empty or absent one."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def new_rows(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Source rows strictly newer than the target's high-water mark.

    With an empty or absent target every source row is new. Only the one
    scalar mark reaches the driver; the filter then prunes the source scan.
    """
    mark = high_water_mark(target, column)
    if mark is None:
        return source
    return source.where(F.col(column) > F.lit(mark))


class DuplicateKeyError(ValueError):
    """Raised when a merge batch holds a key more than once."""


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Uses a max-by aggregate over a struct, which combines map-side, instead of
    a window that would pull each key's rows into one sorted group.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in [order_col] + [c for c in others if c != order_col]])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    return agg.select(*keys, "__row.*").select(*df.columns)


def merge_upsert(target: DataFrame, batch: DataFrame, unique_key: str | Sequence[str]) -> DataFrame:
    """Upsert: target rows whose key is in the batch take the batch's values.

    Batch keys not in the target are inserted; other target rows stay. A
    batch that repeats a key is an error (checked with one aggregate).
    """
    keys = key_columns(unique_key)
    batch = align_to(batch, target.schema)
    dup = batch.groupBy(*[key_value(batch, k) for k in keys]).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge batch repeats key {dup[0].asDict()}")
    kept = target.join(batch_keys(batch, keys), _key_match(target, keys), "left_anti")
    return kept.unionByName(batch)


def previous_row(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Pair each row with the previous row of its key (by ``order_col``)."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in df.columns if c not in keys])
