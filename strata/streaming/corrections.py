"""A summary kept current from a stream in which later versions of a row withdraw earlier ones."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.extremes import exhausted, rebuilt, summary_after
from strata.operators.incremental import latest_per_key
from strata.plans.incremental import in_partitions, run_incremental
from strata.plans.key_index import partitions_holding
from strata.plans.store import TableStore, partition_values
from strata.streaming.loads import _run

#: Column of the summary that names the micro-batch it was last brought up to.
UP_TO = "up_to_batch"


def corrected_summary_stream(
    stream: DataFrame, store: TableStore, latest: str, summary: str, checkpoint: str,
    key: Sequence[str], order_col: str, groups: Sequence[str], value: str,
) -> DataFrame:
    """Summarise ``value`` by ``groups`` over the latest version of each ``key``; returns the summary (``strata.operators.extremes``).

    ``latest`` keeps those versions, partitioned by the first of ``groups`` and
    indexed by the key, so a batch reads the partitions that hold its keys. A
    group is read again only if its kept minima or maxima are used up. The
    summary is written before the versions and names its batch, so a batch that
    is repeated after a failure counts once.
    """
    key, groups = list(key), list(groups)
    columns = [*dict.fromkeys([*key, order_col, *groups, value])]
    source = hashlib.md5(checkpoint.encode()).hexdigest()[:8]

    def apply(batch: DataFrame, batch_id: int) -> None:
        this = f"{source}-{batch_id}"
        arrived_name, arrived = store.stage(latest_per_key(batch.select(*columns), key, order_col), "arrived")
        changed_name = None
        try:
            if not store.exists(latest):
                store.build_table(latest, arrived.limit(0), partition_by=groups[0], index_key=key)
            held = partition_values(partitions_holding(store, latest, arrived, key), [groups[0]])
            stored = store.read(latest)
            stored = stored.where(in_partitions([groups[0]], held)) if held else stored.limit(0)
            old = stored.select(*key, F.struct(*columns).alias("__old"))
            newer = F.col("__old").isNull() | (F.col(order_col) > F.col(f"__old.{order_col}"))
            changed_name, changed = store.stage(arrived.join(old, key, "left").where(newer), "changed")
            fresh = changed.select(*columns)
            before = store.read(summary) if store.exists(summary) else None
            if before is None or not before.where(F.col(UP_TO) == this).limit(1).count():
                gone = changed.where("__old is not null").select("__old.*")
                signed = fresh.withColumn("sign", F.lit(1)).union(gone.withColumn("sign", F.lit(-1)))
                after = summary_after(signed, groups, value, before).withColumn(UP_TO, F.lit(this))
                store.build_table(summary, after)
            replaced = changed.where("__old is not null").select(F.col(f"__old.{groups[0]}"))
            touched = partition_values(changed.select(groups[0]).union(replaced), [groups[0]])
            run_incremental(store, latest, fresh, strategy="delete+insert", unique_key=key, stage_batch=False, touched=touched)
            used_up = partition_values(store.read(summary).where(exhausted()), [groups[0]])
            if used_up:
                rows = store.read(latest).where(in_partitions([groups[0]], used_up))
                store.build_table(summary, rebuilt(store.read(summary), rows, groups, value).withColumn(UP_TO, F.lit(this)))
        finally:
            for name in (arrived_name, changed_name):
                if name:
                    store.drop(name)

    _run(stream.writeStream.foreachBatch(apply), checkpoint, f"corrected_{summary}")
    return store.read(summary)
