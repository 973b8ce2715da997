"""Balanced shards of a corpus by histogram sort.

Documents are ordered by a key that keeps equal texts together. Splitters are
found by counting the exact bytes below many candidate keys at once, and
probing again between the two nearest candidates until every splitter meets
the tolerance. Only then are the documents exchanged, once, each straight to
its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved

#: The last bits of a key tell equal texts apart, so that even they can be split.
TIE_BITS = 24
#: Candidate keys that are counted in one pass.
PROBES = 1 << 12
#: Bytes of text that one task sorts.
TASK_BYTES = 32 << 20


def _below(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Bytes and rows with a key below each probe, and in all, as one row per count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), dtype=np.int64)
        for batch in batches:
            key, size = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            slot = np.searchsorted(probes, key, side="right")
            total[1] += np.bincount(slot, minlength=len(probes) + 1)
            np.add.at(total[0], slot, size)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["at", "b", "n"])

    rows = keys.mapInArrow(count, "at long, b long, n long").groupBy("at").agg(F.sum("b"), F.sum("n")).collect()
    found = np.zeros((2, len(probes) + 1), dtype=np.int64)
    for at, size, n in rows:
        found[:, at] = size, n
    return np.cumsum(found, axis=1)


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut ``keys`` (``key``, ``size``) into parts of equal size, and the rows below each.

    A splitter is settled once the bytes below it are within ``tolerance`` of a
    part from their goal, or no row lies between its neighbours. It stays
    between different texts unless one text's copies alone exceed the tolerance.
    """
    step = 1 << TIE_BITS
    low = [-(1 << 63)] * (parts - 1)
    high = [(1 << 63) - step] * (parts - 1)
    best: list[tuple[float, int, int]] = [(float("inf"), 0, 0)] * (parts - 1)
    open_parts = list(range(parts - 1))
    while open_parts:
        each = max(3, PROBES // len(open_parts))
        ladders = {}
        for i in open_parts:
            width = high[i] - low[i]
            grain = step if width > step else 1
            ladders[i] = sorted({low[i] + width * k // (each - 1) // grain * grain for k in range(each)} | {low[i], high[i]})
        probes = np.unique(np.array([p for ladder in ladders.values() for p in ladder], dtype=np.int64))
        size, rows = _below(keys, probes)
        part = size[-1] / parts
        still = []
        for i, ladder in ladders.items():
            at = np.searchsorted(probes, np.array(ladder, dtype=np.int64))
            goal = (i + 1) * part
            nearest = at[int(np.argmin(np.abs(size[at] - goal)))]
            best[i] = min(best[i], (abs(size[nearest] - goal), int(probes[nearest]), int(rows[nearest])))
            above = min(max(int(np.searchsorted(size[at], goal)), 1), len(at) - 1)
            low[i], high[i] = ladder[above - 1], ladder[above]
            between = rows[at[above]] - rows[at[above - 1]]
            if best[i][0] > tolerance * part and between > 1 and high[i] - low[i] > 1:
                still.append(i)
        open_parts = still
    order = sorted((key, rows) for _, key, rows in best)
    return np.array([k for k, _ in order], dtype=np.int64), np.array([n for _, n in order], dtype=np.int64)


def shard_documents(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.02, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal all documents into ``shards`` parts of near equal bytes.

    Adds ``size`` (UTF-8 bytes of the text plus 1, so 1 for a null text),
    ``shard`` from 0 and ``slot``, a gapless number within the shard; columns of
    these names are replaced. Equal texts follow each other, and share a shard
    unless that would break the tolerance. Each task sorts a range of keys of
    about ``TASK_BYTES``, many to a large shard.
    """
    text, doc_id = docs[text_col], docs[id_col]
    ties = (1 << TIE_BITS) - 1
    key = F.xxhash64(text).bitwiseAND(F.lit(~ties)).bitwiseOR(F.xxhash64(doc_id, F.lit(1)).bitwiseAND(F.lit(ties)))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    keys = saved(docs.select(key.alias("key"), size.alias("size")), "shard_keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = max(1, round(total / shards / TASK_BYTES))
    bounds, below = find_splitters(keys, shards * ranges, tolerance)
    first = np.append(0, below)
    first -= np.repeat(first[::ranges], ranges)

    @F.pandas_udf("range int, first long")
    def place(key: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(bounds, key.to_numpy(), side="right")
        return pd.DataFrame({"range": at.astype(np.int32), "first": first[at]})

    kept = [docs[f"`{c}`"] for c in docs.columns if c not in ("size", "shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), size.alias("size"), key.alias("key")).withColumn("place", place("key"))
    placed = rows.repartitionById(shards * ranges, F.col("place.range")).sortWithinPartitions("key")
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.select(
        "row.*",
        "size",
        F.floor(F.col("place.range") / ranges).cast("int").alias("shard"),
        (F.col("place.first") + in_range).alias("slot"),
    )
