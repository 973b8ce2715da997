"""Hard negatives: vectors of another label that an anchor finds almost as near as its positives.

Vectors are put in the order of a Hilbert curve and stored in blocks, each with
the least and greatest value of every dimension. From those, interval arithmetic
gives the range of inner products that an anchor can have with a block, so a
search reads only blocks whose range meets a window of scores that it asks for.
Two searches follow each other: for an anchor's positives, and for the negatives
in the window below each positive's score.

Anchors are searched in slices and blocks in parts, one task for each pair of
them that has a block to read. All scores are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import saved

#: Vectors are compared as whole numbers of this part.
SCALE = 256
#: Values in a block of vectors.
BLOCK_VALUES = 1 << 16
#: Blocks, ranges of blocks and anchors that a search task holds, on average.
BLOCKS, RANGES, ANCHORS = 4, 4096, 8192
#: Cells of the curve along a dimension, as a power of two.
CURVE_BITS = 4
#: The greatest score; greater ones, and components beyond 64 bits, are held at the limit.
MOST = 1 << 60


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Position of each row of ``cells`` along the Hilbert curve through a grid of 2**bits cells a side.

    Follows Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    axes = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for axis in axes:
            turned = (axis & side) > 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & (side - 1))
            axes[0] ^= np.where(turned, side - 1, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turns = np.zeros(axes.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turns
    planes = np.concatenate([(axes >> level) & 1 for level in range(bits - 1, -1, -1)])
    return [key.tobytes() for key in np.packbits(planes.astype(np.uint8), axis=0).T.copy()]


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: in floating point only where that rounds nothing."""
    size = float(np.abs(left.astype(float)).max(initial=0)) * float(np.abs(right.astype(float)).max(initial=0))
    if size * left.shape[1] < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return np.clip(left.astype(object) @ right.astype(object).T, -MOST, MOST).astype(np.int64)


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.int64)


def _may_meet(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which anchors can have a score in one of their windows with a vector of which block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    greatest = np.clip(_products(up, highs) + _products(down, lows), -MOST, MOST)
    least = np.clip(_products(up, lows) + _products(down, highs), -MOST, MOST)
    return ((greatest[:, :, None] >= wanted[:, None, :, 0]) & (least[:, :, None] <= wanted[:, None, :, 1])).any(axis=2)


def _windows(anchors: pd.DataFrame) -> np.ndarray:
    """Least and greatest score of each anchor's windows, filled up with windows that hold nothing."""
    most = max(map(len, anchors["wanted"]), default=0)
    found = np.tile(np.array([1, 0], dtype=np.int64), (len(anchors), most, 1))
    for i, windows in enumerate(anchors["wanted"]):
        for j, window in enumerate(windows):
            found[i, j] = window["low"], window["high"]
    return found


def _best(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The first rows of each anchor's window."""
    found = found.sort_values(["anchor", "window", "score", "id"], ascending=[True, True, False, True])
    return found[found.groupby(["anchor", "window"]).cumcount() < most]


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of successive vectors of one length, with the range of every dimension."""
    number, waiting = TaskContext.get().partitionId() << 32, None
    for frame in frames:
        frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
        blocks, waiting = [], None
        for size, rows in frame.groupby("size", sort=True):
            step = max(1, BLOCK_VALUES // max(1, size))
            for at in range(0, len(rows), step):
                part = rows.iloc[at : at + step]
                if len(part) < step and size == frame["size"].iloc[-1]:
                    waiting = part
                else:
                    blocks.append(part)
        for part in blocks:
            yield _block(number, part)
            number += 1
    if waiting is not None:
        yield _block(number, waiting)


def _block(number: int, rows: pd.DataFrame) -> pd.DataFrame:
    points = _matrix(rows["point"])
    columns = {"lows": points.min(axis=0), "highs": points.max(axis=0), "points": points.ravel()}
    columns |= {"ids": rows["id"].to_numpy(), "labels": rows["label"].to_numpy(), "anchors": rows["anchor"].to_numpy()}
    return pd.DataFrame({"block": [number], "size": [points.shape[1]], **{k: [v] for k, v in columns.items()}})


_BLOCK = (
    "block long, size int, lows array<long>, highs array<long>, points array<long>, "
    "ids array<long>, labels array<string>, anchors array<boolean>"
)
_ANCHOR = "anchor long, label string, size int, point array<long>, wanted array<struct<id:bigint,low:bigint,high:bigint>>"


def _find_anchors(most: int):
    """Anchors of each block, and the score that their positives reach at least, as their own block shows."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame.itertuples():
                points = block.points.reshape(len(block.ids), block.size)
                chosen = np.flatnonzero(block.anchors.astype(bool))
                rows = []
                for at in chosen:
                    scores = _products(points[at : at + 1], points)[0]
                    scores = np.sort(scores[(block.labels == block.labels[at]) & (block.ids != block.ids[at])])
                    low = int(scores[-most]) if len(scores) >= most else -MOST
                    rows.append((block.ids[at], block.labels[at], block.size, points[at], [{"id": None, "low": low, "high": MOST}]))
                yield pd.DataFrame(rows, columns=["anchor", "label", "size", "point", "wanted"])

    return find


def _choose(anchors: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
    """Blocks that some anchor of the slice must read."""
    chosen = np.zeros(len(ranges), dtype=bool)
    for size in set(anchors["size"]) & set(ranges["size"]):
        some, at = anchors[anchors["size"] == size], np.flatnonzero(ranges["size"] == size)
        lows, highs = _matrix(ranges["lows"].iloc[at]), _matrix(ranges["highs"].iloc[at])
        points, wanted = _matrix(some["point"]), _windows(some)
        for i in range(0, len(some), 128):
            chosen[at] |= _may_meet(points[i : i + 128], lows, highs, wanted[i : i + 128]).any(axis=0)
    return ranges.loc[chosen, ["slice", "block"]]


def _search(same: bool, most: int):
    """The best vectors of some blocks in each window of the anchors that must read them."""

    def search(anchors: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []}, dtype="int64")]
        for block in blocks.itertuples():
            some = anchors[anchors["size"] == block.size]
            if some.empty:
                continue
            points, wanted, labels = _matrix(some["point"]), _windows(some), some["label"].to_numpy()
            ids, names = block.ids, some["anchor"].to_numpy()
            reads = _may_meet(points, block.lows[None, :], block.highs[None, :], wanted)[:, 0]
            others = block.points.reshape(len(ids), block.size)
            readers = np.flatnonzero(reads)
            for i in range(0, len(readers), 256):
                part = readers[i : i + 256]
                scores = _products(points[part], others)
                fits = ((labels[part, None] == block.labels[None, :]) == same) & (names[part, None] != ids[None, :])
                for window in range(wanted.shape[1]):
                    low, high = wanted[part, window].T
                    row, column = np.nonzero(fits & (scores >= low[:, None]) & (scores <= high[:, None]))
                    hits = {"window": window, "id": ids[column], "score": scores[row, column]}
                    hits["anchor"] = some.index.to_numpy()[part[row]]
                    found.append(_best(pd.DataFrame(hits), most))
        best = _best(pd.concat(found), most)
        asked = [anchors["wanted"].iat[a][w] for a, w in zip(best["anchor"], best["window"])]
        return pd.DataFrame(
            {
                "anchor": anchors["anchor"].to_numpy()[best["anchor"]],
                "asked": pd.array([w["id"] for w in asked], dtype="Int64"),
                "high": np.array([w["high"] for w in asked], dtype=np.int64),
                "id": best["id"].to_numpy(),
                "score": best["score"].to_numpy(),
            }
        )

    return search


def _nearest(anchors: DataFrame, blocks: DataFrame, same: bool, most: int) -> DataFrame:
    """The ``most`` best vectors in each window of each anchor, ranked, from the blocks that can hold them."""
    slices, n_blocks = -(-anchors.count() // ANCHORS) or 1, blocks.count()

    def dealt(parts: int) -> DataFrame:
        sliced = anchors.withColumn("slice", F.pmod(F.xxhash64("anchor"), F.lit(slices)))
        return sliced.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("slice", "part")

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")

    few = -(-n_blocks // RANGES) or 1
    ranges = blocks.select("block", "size", "lows", "highs", part(few).alias("part"))
    ranges = ranges.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    chosen = dealt(few).cogroup(ranges.groupBy("slice", "part")).applyInPandas(_choose, "slice long, block long")

    many = -(-n_blocks // BLOCKS) or 1
    read = blocks.drop("anchors").join(chosen, "block").withColumn("part", part(many)).groupBy("slice", "part")
    found = dealt(many).cogroup(read).applyInPandas(
        _search(same, most), "anchor long, asked long, high long, id long, score long"
    )
    order = Window.partitionBy("anchor", "asked").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """Negatives for the best positives of each row where ``anchors`` holds.

    Positives are the best other rows of the anchor's label; negatives of a
    positive are the best rows of other labels that score no more than it and no
    less than ``least_percent`` of it. Scores are inner products of components in
    whole 256ths, rounded down; ties go to the smaller id. ``rank`` counts a
    positive's negatives from 1. A positive without any has no row.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. Of rows with the same id, one counts: that with the
    least label and vector. Only vectors of the same length are compared. Other
    columns are ignored; an empty table gives no rows.
    """
    whole = F.transform(F.col("vector"), lambda x: F.floor(x * SCALE))
    rows = vectors.select(
        vectors[id_col].cast("long").alias("id"),
        vectors[label_col].cast("string").alias("label"),
        vectors[vector_col].cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("point"), "anchor")).alias("row")).select("id", "row.*")
    rows = saved(rows.withColumn("size", F.size("point")), "vectors")
    reach = rows.agg(F.max(F.array_max(F.transform("point", lambda x: F.abs(x.cast("double")))))).first()[0] or 1.0

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                if size:
                    cells = (_matrix(part["point"]) / reach + 1) * (1 << CURVE_BITS) / 2
                    part["place"] = hilbert_keys(np.clip(cells.astype(np.int64), 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
                else:
                    part["place"] = b""
                yield part

    placed = rows.mapInPandas(place, "id long, label string, point array<long>, anchor boolean, size int, place binary")
    order = ["size", "place", "id"]
    blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place").mapInPandas(_pack, _BLOCK)
    blocks = saved(blocks, "blocks")

    chosen = saved(blocks.select("size", "points", "ids", "labels", "anchors").mapInPandas(_find_anchors(positives), _ANCHOR), "anchors")
    best = _nearest(chosen, blocks, True, positives).select("anchor", "id", "score")
    lowest = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("id", lowest.alias("low"), F.col("score").alias("high")))).alias("wanted"))
    windows = saved(chosen.drop("wanted").join(windows, "anchor"), "windows")
    return _nearest(windows, blocks, False, negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("asked").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
