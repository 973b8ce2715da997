"""Lookup tables that enrich facts with dimension columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.store import TableStore


def build_lookup(
    store: TableStore, name: str, dimension: DataFrame, join_columns: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Store a narrow lookup table: the join columns plus renamed dimension columns.

    ``columns`` maps dimension column names to their names in the lookup.
    Both ``join_columns`` and ``columns`` are required.
    """
    if not join_columns or not columns:
        raise ValueError("a lookup needs join_columns and at least one dimension column")
    narrow = dimension.select(*join_columns, *[F.col(c).alias(a) for c, a in columns.items()])
    return store.build_table(name, narrow, table_type="dimension")


def enrich(facts: DataFrame, lookup: DataFrame, join_columns: Sequence[str]) -> DataFrame:
    """Left-join facts to the lookup; facts without a partner get NULLs.

    No broadcast is forced: adaptive execution broadcasts the lookup only
    when its measured size is under the broadcast threshold and otherwise
    keeps a sort-merge join, splitting skewed fact keys.
    """
    return facts.join(lookup, list(join_columns), "left")
