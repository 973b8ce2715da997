"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the text's bytes, and a chunk ends where the hash has a
given pattern. As that depends on the bytes just before only, an insertion
moves no boundary but those next to it, and equal passages fall into equal
chunks wherever they stand. A few chunks in a row are compared by one digest, as
single ones are short enough to repeat by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.words import raw_bytes, slices, span_hashes

#: Bits of the hash that have to be zero at a boundary: one in 16 bytes is one.
BOUNDARY_BITS = 4
#: A boundary needs this many bytes without one before it, so runs of one character stay whole.
LEAST_GAP = 4
#: A longer stretch without boundaries is also cut at every hash that is the least of so
#: many nearby, as text that repeats a few words over and over may hold no boundary at all.
LONG_GAP, NEARBY = 128, 33
#: Chunks under one digest.
TOGETHER = 3
#: Shortest repeated passage, in bytes, that is reported. The ends of a passage, up to
#: its first and last boundary, aren't seen.
LEAST_BYTES = 110

#: A random number for each byte value.
GEAR = np.random.default_rng(64).integers(0, 1 << 16, 256, dtype=np.uint16)


def boundaries(data: np.ndarray) -> np.ndarray:
    """Where chunks end in the bytes, leaving out the last end.

    The rolling hash of 16 bytes is built by doubling: the hash of ``2 k`` bytes
    is that of the last ``k`` plus that of the ``k`` before, shifted by ``k``.
    """
    rolled = GEAR[data]
    for k in (1, 2, 4, 8):
        before = rolled[:-k] << np.uint16(k)
        rolled[k:] += before
    ends = np.flatnonzero(rolled >> np.uint16(16 - BOUNDARY_BITS) == 0) + 1
    ends = ends[np.diff(ends, prepend=-LEAST_GAP) >= LEAST_GAP]
    edges = np.concatenate([[0], ends, [len(data)]])
    more = [ends]
    for at in np.flatnonzero(np.diff(edges) > LONG_GAP):
        inside = rolled[edges[at] + 16 : edges[at + 1]]
        around = sliding_window_view(inside, NEARBY).min(axis=1)
        least = np.flatnonzero(inside[NEARBY // 2 : NEARBY // 2 + len(around)] == around)
        # Where the least hashes are a short period apart, any few periods are as good as the next.
        step = -(-LEAST_GAP // int(np.diff(least).min())) if len(least) > 1 else 1
        more.append(least[::step] + edges[at] + 17 + NEARBY // 2)
    ends = np.unique(np.concatenate(more))
    ends = ends[ends < len(data)]
    return ends[data[ends] & 0xC0 != 0x80]  # not inside a character


def chunk_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every few chunks in a row as (``doc_id``, ``start``, ``end``, ``digest``), in bytes of the UTF-8 text.

    A text of fewer chunks is one row, an empty or null one none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                data, bounds = raw_bytes(batch.column(1).slice(a, b - a))
                if not len(data):
                    continue
                ends = [boundaries(data[x:y]) + x for x, y in zip(bounds, bounds[1:]) if y > x]
                edges = np.unique(np.concatenate([*ends, bounds]))
                starts = edges[:-1]
                owner = np.searchsorted(bounds, starts, side="right") - 1
                ends = np.minimum(edges[np.minimum(np.arange(len(starts)) + TOGETHER, len(edges) - 1)], bounds[owner + 1])
                whole = (ends < bounds[owner + 1]) | (np.append(-1, ends[:-1]) < ends)  # none within another at the end
                starts, ends, owner = starts[whole], ends[whole], owner[whole]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(a + owner)),
                        pa.array((starts - bounds[owner]).astype(np.int32)),
                        pa.array((ends - bounds[owner]).astype(np.int32)),
                        pa.array(span_hashes(data, starts, ends).view(np.int64)),
                    ],
                    ["doc_id", "start", "end", "digest"],
                )

    chosen = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(cut, "doc_id long, start int, end int, digest long")


def _passages(found: Column) -> Column:
    """Sorted spans (``start``, ``end``, ``first``) with those that overlap or touch made one.

    Some of a passage's chunks may stand in earlier documents by chance, so its
    own first document is the latest of theirs.
    """
    span = "struct<start:int,end:int,first:bigint>"
    none = F.struct(F.array().cast(f"array<{span}>").alias("done"), F.lit(None).cast(span).alias("last"))

    def closed(seen: Column) -> Column:
        return F.when(seen.last.isNull(), seen.done).otherwise(F.concat(seen.done, F.array(seen.last)))

    def add(seen: Column, next_one: Column) -> Column:
        follows = F.coalesce(seen.last.end >= next_one.start, F.lit(False))
        longer = F.struct(
            seen.last.start.alias("start"),
            F.greatest(seen.last.end, next_one.end).alias("end"),
            F.greatest(seen.last.first, next_one.first).alias("first"),
        )
        return F.struct(
            F.when(follows, seen.done).otherwise(closed(seen)).alias("done"),
            F.when(follows, longer).otherwise(next_one).alias("last"),
        )

    return F.aggregate(found, none, add, closed)


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that stand in more than one document.

    Returns ``doc_id``, ``start`` and ``end`` in bytes of the UTF-8 text, and
    ``first_doc_id``, the document that keeps the passage when the others drop
    it. Every document that has the passage gets a row. Where a document is the
    first to hold a passage but parts of it stand in earlier ones, those parts
    have rows of their own. Repeats within one document don't count, nor do rows
    that repeat an id. Null and empty texts have none; other columns are ignored.
    """
    chunks = chunk_texts(docs.where(docs[id_col].isNotNull()), id_col=id_col, text_col=text_col)
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Written first, so that the join below can split a digest that very many documents share.
    shared = saved(shared.where(F.col("first") < F.col("last")).select("digest", "first"), "shared_digests")
    spans = chunks.join(shared, "digest").groupBy("doc_id")
    spans = spans.agg(F.sort_array(F.collect_set(F.struct("start", "end", "first"))).alias("found"))
    # What earlier documents hold is merged apart, so that it isn't kept for the sake of what stands beside it.
    own = F.filter(_passages(F.col("found")), lambda p: p.first == F.col("doc_id"))
    earlier = _passages(F.filter("found", lambda s: s.first < F.col("doc_id")))
    passages = spans.select("doc_id", F.inline(F.concat(own, earlier)))
    return passages.where(F.col("end") - F.col("start") >= LEAST_BYTES).select(
        "doc_id", "start", "end", F.col("first").alias("first_doc_id")
    )


def without_repeats(docs: DataFrame, passages: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each repeated passage left only in its first document.

    ``passages`` comes from ``repeated_passages``. All columns are kept, and
    documents without repeats are unchanged.
    """
    cuts = passages.where("doc_id <> first_doc_id").groupBy(F.col("doc_id").alias("__id"))
    cuts = cuts.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__cuts"))
    raw = F.col(f"`{text_col}`").cast("binary")
    none = F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept"))

    def cut(done: Column, span: Column) -> Column:
        return F.struct(span.end.alias("at"), F.concat(done.kept, F.substring(raw, done.at + 1, span.start - done.at)).alias("kept"))

    rest = F.aggregate("__cuts", none, cut, lambda done: F.concat(done.kept, F.substring(raw, done.at + 1, F.octet_length(raw))))
    text = F.when(F.col("__cuts").isNull(), F.col(f"`{text_col}`")).otherwise(rest.cast("string"))
    joined = docs.join(cuts, docs[id_col] == F.col("__id"), "left")
    return joined.select(*(text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns))
