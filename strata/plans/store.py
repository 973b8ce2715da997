"""A catalog of Parquet tables and views with staged, failure-safe writes.

``TableStore`` owns one database. Every full build is staged: the new rows
are written to a staging table first, and only once that write has committed
is the old relation moved aside, the staging table renamed in and the old one
dropped. A failed build therefore leaves the old table intact. Parquet tables
have no row-level writes, so incremental updates work on whole partitions
(dynamic overwrite, partition drops) or, for unpartitioned tables, on a staged
rewrite.

Renaming a partitioned table moves its files but not the partition locations
the catalog holds, so every rename is followed by ``MSCK REPAIR TABLE ... SYNC
PARTITIONS``.

Layout options:

* ``partition_by`` -- directory partitions; queries filtering on them read
  only the matching directories.
* ``cluster_by``   -- the primary index: rows are range-partitioned and sorted
  on these columns before writing, so each file covers a narrow key range and
  Parquet min/max statistics let readers skip files.
* ``table_type``   -- ``'fact'`` (default) or ``'dimension'``. A fact table may
  be stored in buckets of a key (``bucket_by``, see ``strata.plans.buckets``),
  so that joins on it need no exchange. A dimension is packed into few files;
  whether it is broadcast is left to the optimizer's size check.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _dec
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import key_index
from strata.plans.schema import align_to, ddl_columns
from strata.plans.workspace import Database

_PROP_CLUSTER = "strata.cluster_by"
_PROP_TYPE = "strata.table_type"
_PROP_BUCKETS = "strata.buckets"

#: How empty text is written in a partition column.
EMPTY_TEXT = "__EMPTY_TEXT__"


def _as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols] if cols.strip() else []
    return [c for c in cols]


def sql_literal(value: object) -> str:
    """A SQL literal for a partition value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float, _dec.Decimal)):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def laid_out(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Arrange rows for a full build: range-partition and sort on the primary index.

    Rows are range-partitioned on the partition columns followed by the
    cluster columns, then sorted within each task, so every written file holds
    one directory partition's narrow slice of the cluster key. A hash of the
    row comes last in the range, so a key with very many rows is split.
    """
    keys = [*partition_by, *cluster_by]
    if not cluster_by:
        return gathered(df, partition_by, cluster_by)
    return df.repartitionByRange(*keys, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).sortWithinPartitions(*keys)


def gathered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Arrange a batch for writing: each partition's rows in as few files as their size asks for.

    The rebalance hint brings a partition's rows together and lets adaptive
    execution split large partitions and join small ones.
    """
    if not partition_by:
        return df.sortWithinPartitions(*cluster_by) if cluster_by else df
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *cluster_by)


class TableStore:
    """Tables and views of one database."""

    def __init__(self, spark: SparkSession, database: Database):
        self.spark = spark
        self.db = database
        # Layout of the tables this store wrote, so that writes need no
        # catalog round trip to learn it: name -> (partition_by, cluster_by, type).
        self._layout: dict[str, tuple[list[str], list[str], str]] = {}
        self._buckets: dict[str, tuple[list[str], int] | None] = {}

    # -- lookup -----------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return self.db.table(name)

    def kind(self, name: str) -> str | None:
        """``'table'``, ``'view'`` or ``None`` when nothing has that name."""
        if name in self._layout:
            return "table"
        if not self.spark.catalog.tableExists(f"{self.db.name}.{name}"):
            return None
        t = self.spark.catalog.getTable(f"{self.db.name}.{name}")
        return "view" if t.tableType == "VIEW" else "table"

    def exists(self, name: str) -> bool:
        return self.kind(name) is not None

    def read(self, name: str) -> DataFrame:
        table = self.spark.table(self.qualified(name))
        texts = [c for c in self.partition_columns(name) if isinstance(table.schema[c].dataType, T.StringType)]
        return table.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts}) if texts else table

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def partition_columns(self, name: str) -> list[str]:
        if name in self._layout:
            return list(self._layout[name][0])
        cols = self.spark.catalog.listColumns(f"{self.db.name}.{name}")
        return [c.name for c in cols if c.isPartition]

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def cluster_columns(self, name: str) -> list[str]:
        if name in self._layout:
            return list(self._layout[name][1])
        raw = self.properties(name).get(_PROP_CLUSTER, "")
        return [c for c in raw.split(",") if c]

    def table_type(self, name: str) -> str:
        if name in self._layout:
            return self._layout[name][2]
        return self.properties(name).get(_PROP_TYPE, "fact")

    def bucketing(self, name: str) -> tuple[list[str], int] | None:
        """The key and the number of buckets that a table is stored in, if it is."""
        if name not in self._buckets:
            count, _, key = self.properties(name).get(_PROP_BUCKETS, "").partition(" ")
            self._buckets[name] = (key.split(","), int(count)) if count else None
        return self._buckets[name]

    def list_partitions(self, name: str) -> list[str]:
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()]

    # -- drops and renames --------------------------------------------------------
    def drop(self, name: str) -> None:
        """Drop the relation of that name, whichever kind it is."""
        kind = self.kind(name)
        if kind == "view":
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        elif kind == "table":
            index = key_index.index_of(self, name)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            if index:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(index[0])}")
        self._layout.pop(name, None)
        self._buckets.pop(name, None)

    def _rename(self, src: str, dst: str) -> None:
        parts = self.partition_columns(src)
        self.spark.sql(f"ALTER TABLE {self.qualified(src)} RENAME TO {self.qualified(dst)}")
        if src in self._layout:
            self._layout[dst] = self._layout.pop(src)
        if src in self._buckets:
            self._buckets[dst] = self._buckets.pop(src)
        if parts:
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(dst)} SYNC PARTITIONS")

    def _swap_in(self, staged: str, name: str) -> None:
        """Put a fully written staging table in place of ``name``."""
        kind = self.kind(name)
        if kind == "view":
            self.drop(name)
            self._rename(staged, name)
        elif kind == "table":
            aside = f"{name}__old_{uuid.uuid4().hex[:8]}"
            self._rename(name, aside)
            try:
                self._rename(staged, name)
            except Exception:
                self._rename(aside, name)
                raise
            self.drop(aside)
        else:
            self._rename(staged, name)

    # -- full builds --------------------------------------------------------------
    def _write_new(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        cluster_by: Sequence[str],
        table_type: str,
        bucketing: tuple[list[str], int] | None = None,
    ) -> None:
        if bucketing:
            # A bucket's rows come together; adaptive execution still splits a very large one over several files.
            placed = df.withColumn("__bucket", F.pmod(F.hash(*bucketing[0]), F.lit(bucketing[1])))
            arranged = placed.hint("rebalance", "__bucket").drop("__bucket")
        elif table_type == "dimension" and not partition_by and not cluster_by:
            arranged = df.hint("rebalance")
        else:
            arranged = laid_out(df, partition_by, cluster_by)
        writer = self._stored(arranged, partition_by).write.format("parquet").mode("errorifexists")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        props = {_PROP_TYPE: table_type, _PROP_CLUSTER: ",".join(cluster_by)}
        if bucketing:
            writer = writer.bucketBy(bucketing[1], *bucketing[0]).sortBy(*bucketing[0])
            props[_PROP_BUCKETS] = f"{bucketing[1]} {','.join(bucketing[0])}"
        writer.saveAsTable(self.qualified(name))
        text = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({text})")
        self._layout[name] = (list(partition_by), list(cluster_by), table_type)
        self._buckets[name] = bucketing

    def build_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | Sequence[str] | None = None,
        cluster_by: str | Sequence[str] | None = None,
        table_type: str = "fact",
        index_key: str | Sequence[str] | None = None,
        bucket_by: str | Sequence[str] | None = None,
        buckets: int = 1,
    ) -> DataFrame:
        """Replace ``name`` (table, view or nothing) with the rows of ``df``.

        The rows are written to a staging table first; the old relation is
        replaced only after that write has committed. ``index_key`` names the
        columns by which a partitioned table's rows will be replaced, for a
        lookup that doesn't read the table (``strata.plans.key_index``).
        ``bucket_by`` stores a fact table without partitions in that many
        ``buckets`` of a key; tables to be joined on it need equal numbers.
        """
        if table_type not in ("fact", "dimension"):
            raise ValueError(f"unknown table_type {table_type!r}; use 'fact' or 'dimension'")
        partition_by, cluster_by = _as_list(partition_by), _as_list(cluster_by)
        bucketing = (_as_list(bucket_by), buckets) if _as_list(bucket_by) else None
        if bucketing and (partition_by or cluster_by or table_type == "dimension"):
            raise ValueError("only a fact table without partitions or cluster columns can be stored in buckets")
        staged = f"{name}__stage_{uuid.uuid4().hex[:8]}"
        try:
            self._write_new(staged, df, partition_by, cluster_by, table_type, bucketing)
            if index_key and partition_by:
                key_index.build_index(self, staged, _as_list(index_key))
        except Exception:
            if self.exists(staged):
                self.drop(staged)
            raise
        self._swap_in(staged, name)
        return self.read(name)

    def build_view(self, name: str, select_sql: str) -> DataFrame:
        """Create or replace a view; a table of that name goes once the view exists."""
        self.spark.sql(select_sql)  # analysed only: bad SQL fails here and changes nothing
        aside = f"{name}__old_{uuid.uuid4().hex[:8]}" if self.kind(name) == "table" else None
        if aside:
            self._rename(name, aside)
        try:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")
        except Exception:
            if aside:
                self._rename(aside, name)
            raise
        if aside:
            self.drop(aside)
        return self.read(name)

    def move(self, src: str, dst: str, cluster_by: str | Sequence[str] | None = None,
             partition_by: str | Sequence[str] | None = None) -> DataFrame:
        """Copy every row of ``src`` to ``dst`` with a new layout, then drop ``src``."""
        out = self.build_table(dst, self.read(src), partition_by=partition_by, cluster_by=cluster_by)
        self.drop(src)
        return out

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows with ``df``, keeping its partitioning, layout and index."""
        index = key_index.index_of(self, name)
        bucket_by, buckets = self.bucketing(name) or (None, 1)
        return self.build_table(
            name,
            df,
            partition_by=self.partition_columns(name),
            cluster_by=self.cluster_columns(name),
            table_type=self.table_type(name),
            index_key=index and index[1],
            bucket_by=bucket_by,
            buckets=buckets,
        )

    # -- incremental writes -------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        """Insert every row of ``df``, matching columns by name."""
        key_index.add_keys(self, name, df)
        self._arranged(name, df).write.insertInto(self.qualified(name))

    def _arranged(self, name: str, df: DataFrame) -> DataFrame:
        """A batch with the table's columns and layout."""
        parts = self.partition_columns(name)
        return self._stored(gathered(align_to(df, self.schema(name)), parts, self.cluster_columns(name)), parts)

    @staticmethod
    def _stored(df: DataFrame, parts: Sequence[str]) -> DataFrame:
        """Empty text in partition columns under a name of its own, as folders can't tell it from NULL."""
        texts = [c for c in parts if isinstance(df.schema[c].dataType, T.StringType)]
        return df.withColumns({c: F.when(F.col(c) == "", EMPTY_TEXT).otherwise(F.col(c)) for c in texts}) if texts else df

    def _check_dynamic(self, name: str) -> None:
        if name in self._layout:
            return  # created here, always with dynamic partition overwrite
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        storage = " ".join(str(r["data_type"]) for r in rows if r["col_name"] == "Storage Properties")
        if "partitionOverwriteMode=dynamic" not in storage:
            raise RuntimeError(
                f"table {name} was not created for dynamic partition overwrite; "
                "an overwrite would erase untouched partitions"
            )

    def overwrite_partitions(self, name: str, df: DataFrame, fresh: DataFrame | None = None) -> None:
        """Replace exactly the partitions that ``df`` has rows for.

        ``fresh`` are those of its rows that the table didn't hold, if that is known.
        """
        if not self.partition_columns(name):
            raise ValueError(f"table {name} is not partitioned; insert_overwrite needs partition_by")
        self._check_dynamic(name)
        key_index.add_keys(self, name, df if fresh is None else fresh)
        self._arranged(name, df).write.insertInto(self.qualified(name), overwrite=True)

    def drop_partitions(self, name: str, specs: Sequence[Mapping[str, object]]) -> None:
        """Drop listed partitions, single or multi-column; missing ones are ignored.

        Values keep their types (dates stay dates, NULL matches the NULL
        partition), and each partition goes as a whole directory.
        """
        part_cols = self.partition_columns(name)
        if not specs:
            return
        clauses = []
        for spec in specs:
            lower = {k.lower(): v for k, v in spec.items()}
            unknown = set(lower) - {c.lower() for c in part_cols}
            if unknown:
                raise ValueError(f"not partition columns of {name}: {sorted(unknown)}")
            stored = {k: EMPTY_TEXT if v == "" else v for k, v in lower.items()}
            body = ", ".join(f"`{c}` = {sql_literal(stored[c.lower()])}" for c in part_cols if c.lower() in stored)
            clauses.append(f"PARTITION ({body})")
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {', '.join(clauses)}")

    def stage(self, df: DataFrame, label: str = "batch") -> tuple[str, DataFrame]:
        """Write ``df`` once to a scratch table, for a batch that is read twice."""
        name = f"{label}__tmp_{uuid.uuid4().hex[:8]}"
        df.write.format("parquet").saveAsTable(self.qualified(name))
        return name, self.read(name)

    def add_columns(self, name: str, fields: Sequence[T.StructField]) -> None:
        """Widen a table with new nullable columns; existing rows read NULL there."""
        if fields:
            cols = ddl_columns(T.StructType(list(fields)))
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({cols})")

    def register_files(self, name: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Declare an external table over files, such as a source table."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} USING {fmt} LOCATION '{path}'")
        return self.read(name)


def partition_values(df: DataFrame, columns: Sequence[str]) -> list[dict[str, object]]:
    """Distinct partition tuples of ``df``, collected as typed dicts.

    Only partition values reach the driver; their number is bounded by the
    table's partition count, not by its rows.
    """
    rows = df.select(*[F.col(f"`{c}`") for c in columns]).distinct().collect()
    return [r.asDict() for r in rows]
