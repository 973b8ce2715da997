"""Schema checks that guard every write.

Tables never evolve silently: an incremental batch whose columns were added,
removed or retyped against its target is refused (``schema_changes`` says
which), unless the caller asks to widen the target (``evolve_columns``).
Inserts go by column name (``align_to``), and a declared contract fixes
names, types, order and not-null columns (``enforce_contract``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaDriftError(ValueError):
    """Raised when a batch's columns differ from its target's."""

    def __init__(self, changes: list["ColumnChange"]):
        self.changes = changes
        text = ", ".join(f"{c.column_name} {c.change}" for c in changes)
        super().__init__(f"schema drift against the target: {text}")


class ContractError(ValueError):
    """Raised when a model does not match its declared contract."""


class NotNullViolation(ValueError):
    """Raised when a not-null column holds NULLs; carries the counts."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        bad = ", ".join(f"{k} ({v} NULL rows)" for k, v in counts.items() if v)
        super().__init__(f"not-null constraint violated: {bad}")


@dataclass(frozen=True)
class ColumnChange:
    column_name: str
    change: str  # 'added', 'removed' or 'retyped'
    source_type: str | None
    target_type: str | None


def strip_nullability(dt: T.DataType) -> T.DataType:
    """The type with every nested nullability flag set to True."""
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(strip_nullability(dt.keyType), strip_nullability(dt.valueType), True)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, strip_nullability(f.dataType), True) for f in dt.fields])
    return dt


def schema_changes(source: T.StructType, target: T.StructType) -> list[ColumnChange]:
    """Columns added, removed or retyped in ``source`` relative to ``target``.

    Names compare case-insensitively and nullability is ignored. Added columns
    come first in source order, then removed and retyped ones in target order.
    """
    src = {f.name.lower(): f for f in source.fields}
    tgt = {f.name.lower(): f for f in target.fields}
    changes: list[ColumnChange] = []
    for f in source.fields:
        if f.name.lower() not in tgt:
            changes.append(ColumnChange(f.name, "added", f.dataType.simpleString(), None))
    for f in target.fields:
        s = src.get(f.name.lower())
        if s is None:
            changes.append(ColumnChange(f.name, "removed", None, f.dataType.simpleString()))
        elif strip_nullability(s.dataType) != strip_nullability(f.dataType):
            changes.append(
                ColumnChange(f.name, "retyped", s.dataType.simpleString(), f.dataType.simpleString())
            )
    return changes


def changes_frame(spark: SparkSession, changes: Sequence[ColumnChange]) -> DataFrame:
    """The changes as a DataFrame: column_name, change, source_type, target_type."""
    schema = "column_name string, change string, source_type string, target_type string"
    rows = [(c.column_name, c.change, c.source_type, c.target_type) for c in changes]
    return spark.createDataFrame(rows, schema)


def check_no_drift(source: T.StructType, target: T.StructType) -> None:
    """Raise ``SchemaDriftError`` unless the two schemas agree."""
    changes = schema_changes(source, target)
    if changes:
        raise SchemaDriftError(changes)


def align_to(batch: DataFrame, target: T.StructType) -> DataFrame:
    """Select the columns both sides share, in target order, matched by name.

    Target columns the batch lacks become typed NULLs, so the result can be
    inserted positionally into the target.
    """
    by_lower = {c.lower(): c for c in batch.columns}
    cols: list[Column] = []
    for f in target.fields:
        name = by_lower.get(f.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{name}`").alias(f.name))
    return batch.select(*cols)


def shared_columns(batch: DataFrame, target: T.StructType) -> list[str]:
    """Target columns that the batch also has, in target order."""
    have = {c.lower() for c in batch.columns}
    return [f.name for f in target.fields if f.name.lower() in have]


@dataclass(frozen=True)
class ContractColumn:
    name: str
    data_type: str
    not_null: bool = False


def parse_contract(columns: Iterable[ContractColumn | tuple]) -> list[ContractColumn]:
    out = []
    for c in columns:
        out.append(c if isinstance(c, ContractColumn) else ContractColumn(*c))
    return out


def contract_mismatches(df: DataFrame, contract: Sequence[ContractColumn]) -> list[str]:
    """Human-readable differences between a model's columns and a contract."""
    have = {f.name.lower(): f for f in df.schema.fields}
    want = {c.name.lower(): c for c in contract}
    problems = []
    for c in contract:
        f = have.get(c.name.lower())
        if f is None:
            problems.append(f"{c.name}: missing from the model")
            continue
        declared = T.DataType.fromDDL(c.data_type)
        if strip_nullability(declared) != strip_nullability(f.dataType):
            problems.append(f"{c.name}: model type {f.dataType.simpleString()}, declared {declared.simpleString()}")
    for f in df.schema.fields:
        if f.name.lower() not in want:
            problems.append(f"{f.name}: not in the contract")
    return problems


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column_name and null_rows, in one aggregate pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint")
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stack = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    )
    return agg.select(stack)


def guard_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df``, failing the job that evaluates them on a NULL.

    The check runs inside the write itself, so a violating build fails before
    anything is committed and no separate pass over the data is needed.
    """
    if not columns:
        return df
    cols = []
    targets = {c.lower() for c in columns}
    for name in df.columns:
        if name.lower() in targets:
            msg = f"not-null constraint violated: column {name} holds NULL"
            cols.append(F.coalesce(F.col(f"`{name}`"), F.raise_error(F.lit(msg)).cast(df.schema[name].dataType)).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def enforce_contract(df: DataFrame, contract: Sequence[ContractColumn]) -> DataFrame:
    """Check names and types against the contract and select in declared order.

    Raises ``ContractError`` naming the offending columns. NULLs in not-null
    columns fail the write that consumes the result (see ``guard_not_null``).
    """
    contract = parse_contract(contract)
    problems = contract_mismatches(df, contract)
    if problems:
        raise ContractError("model does not match its contract: " + "; ".join(problems))
    by_lower = {c.lower(): c for c in df.columns}
    ordered = df.select(*[F.col(f"`{by_lower[c.name.lower()]}`").alias(c.name) for c in contract])
    return guard_not_null(ordered, [c.name for c in contract if c.not_null])


def evolve_columns(target: T.StructType, batch: T.StructType) -> list[T.StructField]:
    """Batch columns missing from the target, to be added to it."""
    have = {f.name.lower() for f in target.fields}
    return [f for f in batch.fields if f.name.lower() not in have]


def ddl_columns(schema: T.StructType) -> str:
    """Column list for DDL statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
