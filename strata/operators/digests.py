"""Find how two tables differ without moving the rows on which they agree.

The rows of each part of the tables are reduced to sums of their hashes, which
don't depend on the order of the rows and count repeats. Parts with equal sums
hold the same rows. Within the others, rows are put into many small cells by
their hash and compared the same way, and only rows of cells that differ are
exchanged and compared in full. Sums are built where the rows are read, so what
is exchanged before that follows the number of parts and cells, not of rows.

Rows are equal if all compared columns are, with two NULLs equal.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells that the rows of differing parts are put into. A cell's number takes 8 bytes, so all of them fit any executor.
CELLS = 1 << 20

#: Bits of a hash that are summed together.
_PIECE = 21


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """A 64-bit hash of a row that tells NULL from empty text and from a NULL in another column."""
    return F.xxhash64(F.lit(seed), *[v for c in columns for v in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])


def differing(a: DataFrame, b: DataFrame, columns: Sequence[str], by: dict[str, Column]) -> DataFrame:
    """The values of ``by`` for which ``a`` and ``b`` don't hold the same rows equally often.

    Two hashes of 64 bits are summed in pieces, which can't overflow below two
    trillion rows a value and makes a missed difference practically impossible.
    """
    low = (1 << _PIECE) - 1
    pieces = {"__n": F.lit(1)}
    for seed in (0, 1):
        h = row_hash(columns, seed)
        pieces |= {
            f"__high{seed}": F.shiftrightunsigned(h, 2 * _PIECE),
            f"__middle{seed}": F.shiftrightunsigned(h, _PIECE).bitwiseAND(low),
            f"__low{seed}": h.bitwiseAND(low),
        }
    named = [value.alias(name) for name, value in by.items()]
    sides = [side.select(*named, *[(v * sign).alias(n) for n, v in pieces.items()]) for side, sign in ((a, 1), (b, -1))]
    sums = sides[0].union(sides[1]).groupBy(*by).agg(*[F.sum(n).alias(n) for n in pieces])
    return sums.where(reduce(lambda x, y: x | y, [F.col(n) != 0 for n in pieces])).select(*by)


def row_changes(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The changes that turn the rows of ``b`` into those of ``a``.

    One row for each distinct row that they hold a different number of times:
    the columns, ``change`` ('insert' or 'delete'), ``copies`` and
    ``copies_after``, how many there are in ``a``.
    """
    cell = {"__cell": F.pmod(row_hash(columns), F.lit(CELLS))}
    cells = F.broadcast(differing(a, b, columns, cell))  # at most CELLS rows
    values = [F.col(f"`{c}`") for c in columns]
    sides = [
        side.select(*values, F.lit(n).alias("__a"), F.lit(1 - n).alias("__b"), cell["__cell"].alias("__cell")).join(cells, "__cell", "left_semi")
        for side, n in ((a, 1), (b, 0))
    ]
    counts = sides[0].union(sides[1]).groupBy(*columns).agg(F.sum("__a").alias("__a"), F.sum("__b").alias("__b"))
    more = F.col("__a") - F.col("__b")
    return counts.where(more != 0).select(
        *columns, F.when(more > 0, "insert").otherwise("delete").alias("change"), F.abs(more).alias("copies"), F.col("__a").alias("copies_after")
    )


def changed_rows(rows: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` after ``row_changes``; rows that no change names stay as they are."""
    named = changes.select(*[F.col(f"`{c}`").alias(f"__{i}") for i, c in enumerate(columns)])
    same = reduce(lambda x, y: x & y, [F.col(f"`{c}`").eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(columns)])
    kept = rows.select(*columns).join(named, same, "left_anti")
    # Copies are written out in blocks, so that a row with very many of them needs no long array.
    block, left = 10_000, F.col("copies_after") - F.col("__block") * 10_000
    blocks = changes.where("copies_after > 0").withColumn("__block", F.explode(F.sequence(F.lit(0), F.expr(f"(copies_after - 1) div {block}"))))
    return kept.union(blocks.select(*columns, F.explode(F.sequence(F.lit(1), F.least(F.lit(block), left))).alias("__copy")).drop("__copy"))
