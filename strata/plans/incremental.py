"""The incremental materialization: build once, then apply batches.

``run_incremental`` builds the table in full when it is missing, when a view
holds its name, or when a full refresh is asked for. Otherwise it checks the
batch's schema against the table and applies one strategy:

* ``append``            -- insert every batch row (any unique key is ignored).
* ``delete+insert``     -- delete target rows whose key is in the batch (under
                           optional predicates), then insert the batch. On a
                           partitioned table only the touched partitions are
                           rewritten: those of the batch plus those holding the
                           matched rows, since a key can move between partitions.
* ``insert_overwrite``  -- with ``partitions``: empty the listed partitions, then
                           insert the whole batch; without: replace exactly the
                           partitions the batch has rows for.
* ``merge``             -- upsert on the key, one row per key.

An unknown strategy is an error raised before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators import incremental as ops
from strata.plans.key_index import partitions_holding
from strata.plans.schema import ContractColumn, check_no_drift, enforce_contract, evolve_columns, schema_changes
from strata.plans.store import TableStore, partition_values

STRATEGIES = ("append", "delete+insert", "insert_overwrite", "merge")


def check_strategy(strategy: str) -> str:
    s = (strategy or "append").lower()
    if s not in STRATEGIES:
        raise ValueError(f"unknown incremental strategy {strategy!r}; choose one of {', '.join(STRATEGIES)}")
    return s


def is_incremental(store: TableStore, name: str, full_refresh: bool = False) -> bool:
    """True when a run would apply a batch rather than build in full."""
    return not full_refresh and store.kind(name) == "table"


def new_input(store: TableStore, name: str, source: DataFrame, column: str) -> DataFrame:
    """Source rows newer than the stored table's high-water mark on ``column``.

    All rows when the table is absent or empty.
    """
    target = store.read(name) if store.kind(name) == "table" else None
    return ops.new_rows(source, target, column)


def in_partitions(parts: Sequence[str], values: Sequence[dict]) -> Column:
    """A literal predicate selecting exactly the listed partitions (prunes the scan)."""
    terms = [
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v[c])) for c in parts])
        for v in values
    ]
    return reduce(lambda a, b: a | b, terms)


def _touched_delete_insert(
    store: TableStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    predicates: str | Column | Sequence[str | Column] | None,
    stage_batch: bool = True,
    touched: Sequence[dict] | None = None,
) -> None:
    """Delete+insert that rewrites only the partitions it touches.

    Touched partitions are those of the batch plus those holding the rows it
    replaces (a key can move between partitions). The latter are looked for in
    the partitions that the table's key index names or, without one, in all,
    reading only the key and partition columns. The touched partitions are then
    rewritten in one dynamic-overwrite job that reads them (Spark replaces
    partition directories only at commit), and partitions left empty are
    dropped.
    """
    parts = store.partition_columns(name)
    staged_name = None
    if stage_batch:
        staged_name, batch = store.stage(batch, "batch")
    try:
        target = store.read(name)
        if touched is None:
            searched, candidates = target, partitions_holding(store, name, batch, keys)
            if candidates is not None:
                found = partition_values(candidates, parts)
                searched = target.where(in_partitions(parts, found)) if found else target.limit(0)
            matched = ops.rows_to_replace(searched, batch, keys, predicates)
            touched_df = batch.select(*parts).unionByName(matched.select(*parts)).distinct()
            touched = partition_values(touched_df, parts)
        if not touched:
            return
        inside = target.where(in_partitions(parts, touched))
        rewritten = ops.delete_insert(inside, batch, keys, predicates)
        seen = Observation("touched_partitions")
        observed = rewritten.observe(seen, F.collect_set(F.struct(*parts)).alias("written"))
        store.overwrite_partitions(name, observed, fresh=batch)
        written = [r.asDict() for r in seen.get["written"]]
        emptied = [v for v in touched if v not in written]
        store.drop_partitions(name, emptied)
    finally:
        if staged_name:
            store.drop(staged_name)


def replace_partitions(store: TableStore, name: str, touched: Sequence[dict], rows: DataFrame) -> None:
    """Put ``rows``, which may be read from the table itself, in place of the ``touched`` partitions; those left without rows go."""
    parts = store.partition_columns(name)
    seen = Observation("replaced_partitions")
    store.overwrite_partitions(name, rows.observe(seen, F.collect_set(F.struct(*parts)).alias("written")))
    written = [r.asDict() for r in seen.get["written"]]
    store.drop_partitions(name, [v for v in touched if v not in written])


def partition_files(store: TableStore, name: str) -> DataFrame:
    """The files of a partitioned table: its partition columns, ``file`` and ``written``, when it was last changed."""
    kept = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("written")]
    return store.read(name).select(*store.partition_columns(name), *kept).distinct()


def check_rewritten(before: DataFrame, after: DataFrame, allowed: DataFrame) -> None:
    """Raise if a partition's files differ between two ``partition_files`` and it isn't one of ``allowed``."""
    parts = allowed.columns
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).select(*parts).distinct()
    wrong = changed.exceptAll(allowed.distinct()).limit(5).collect()
    if wrong:
        raise RuntimeError(f"partitions without rows of the batch were rewritten: {', '.join(map(str, wrong))}")


def _overwrite_listed(store: TableStore, name: str, model: DataFrame, partitions: Sequence[dict]) -> None:
    """Empty the listed partitions and insert the whole batch.

    One overwrite writes every partition that the batch has rows for, with the
    old rows of those that aren't listed. Listed partitions without new rows
    are dropped after it, so a failure leaves the old rows in place.
    """
    parts = store.partition_columns(name)
    staged_name, batch = store.stage(model, "batch")
    try:
        stored, types = store.read(name), store.schema(name)
        listed = reduce(
            lambda a, b: a | b,
            [
                reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v).cast(types[c].dataType)) for c, v in spec.items()])
                for spec in partitions
            ],
        )
        # A list may name only some of the partition columns, so what it covers is looked up.
        emptied = partition_values(stored.where(listed), parts)
        touched = partition_values(batch, parts)
        if touched:
            kept = stored.where(in_partitions(parts, touched) & ~listed)
            store.overwrite_partitions(name, kept.unionByName(batch))
        store.drop_partitions(name, [p for p in emptied if p not in touched])
    finally:
        store.drop(staged_name)


def run_incremental(
    store: TableStore,
    name: str,
    model: DataFrame,
    strategy: str = "append",
    unique_key: str | Sequence[str] | None = None,
    partition_by: str | Sequence[str] | None = None,
    cluster_by: str | Sequence[str] | None = None,
    partitions: Sequence[dict] | None = None,
    predicates: str | Column | Sequence[str | Column] | None = None,
    full_refresh: bool = False,
    on_schema_change: str = "fail",
    stage_batch: bool = True,
    contract: Sequence[ContractColumn | tuple] | None = None,
    touched: Sequence[dict] | None = None,
) -> DataFrame:
    """Apply one incremental run of ``model`` to the table ``name``; return the table.

    ``stage_batch`` writes a batch that is read more than once to a scratch
    table first; turn it off only when the batch does not read the target.
    With a ``contract``, every run's names, types and not-null columns are
    checked, and a batch that breaks it leaves the table as it was.
    ``touched`` gives a partitioned delete+insert the partitions of the batch and
    of all rows that it replaces, if they are known, so that it needn't look for them.
    """
    strategy = check_strategy(strategy)
    if on_schema_change not in ("fail", "append_new_columns"):
        raise ValueError(f"unknown on_schema_change {on_schema_change!r}")
    if contract is not None:
        model = enforce_contract(model, contract)
    if not is_incremental(store, name, full_refresh):
        return store.build_table(name, model, partition_by=partition_by, cluster_by=cluster_by)

    target_schema = store.schema(name)
    if on_schema_change == "fail":
        check_no_drift(model.schema, target_schema)
    else:
        bad = [c for c in schema_changes(model.schema, target_schema) if c.change == "retyped"]
        if bad:
            check_no_drift(model.schema, target_schema)
        store.add_columns(name, evolve_columns(target_schema, model.schema))

    keys = ops.key_columns(unique_key)
    if strategy == "append" or (strategy == "delete+insert" and not keys):
        store.append(name, model)
    elif strategy == "delete+insert":
        if store.partition_columns(name):
            _touched_delete_insert(store, name, model, keys, predicates, stage_batch, touched)
        else:
            store.rewrite(name, ops.delete_insert(store.read(name), model, keys, predicates))
    elif strategy == "insert_overwrite":
        if not store.partition_columns(name):
            raise ValueError(f"insert_overwrite needs a partitioned table; {name} has no partition_by")
        if partitions:
            _overwrite_listed(store, name, model, partitions)
        else:
            store.overwrite_partitions(name, model)
    else:
        if not keys:
            raise ValueError("merge needs a unique_key")
        store.rewrite(name, ops.merge_upsert(store.read(name), model, keys))
    return store.read(name)
