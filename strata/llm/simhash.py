"""Near-duplicate documents by SimHash fingerprints within a few bits.

Fingerprints are searched by the general pigeonhole principle. Their 64 bits
are grouped into ``m`` partitions, and every partition gets a threshold so that
the thresholds add up to ``distance - m + 1``. Two fingerprints within
``distance`` bits then lie within the threshold in at least one partition. Bits
that go together share a partition, and the thresholds are the cheapest ones by
the candidate counts estimated from all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import saved
from strata.llm.words import slices, split_words

BITS = 64
HASH_SEED = 42
#: Numbers of partitions that are weighed against each other.
PARTITION_COUNTS = (2, 3, 4, 5)
#: Cost of a probe row, which is shuffled and sorted, in comparisons of a candidate pair.
PROBE_COST = 40
#: Members of a bucket that all others in it are compared with before pairs are formed.
PIVOTS = 4


class Part(NamedTuple):
    """Some bits of the fingerprint and in how many of them a candidate may differ."""

    bits: tuple[int, ...]
    threshold: int


def _fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprint of each text, as unsigned 64-bit numbers."""
    words = split_words(texts)
    lengths = words.ends - words.starts + 1
    spaced_ends = np.cumsum(lengths) - 1
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    spaced = np.full(int(lengths.sum()), 32, dtype=np.uint8)
    gaps = np.ones(len(spaced), dtype=bool)
    gaps[spaced_ends] = False
    spaced[gaps] = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    spaced, spaced_starts = spaced.tobytes(), spaced_ends - lengths + 1

    # The first word of each shingle: all but the last few of a text, or its first word alone.
    last = np.cumsum(words.counts)
    number = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    keep = np.repeat(last - words.counts, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    final = np.minimum(keep + shingle, np.repeat(last, number)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(spaced[a:b], HASH_SEED) for a, b in zip(spaced_starts[keep].tolist(), spaced_ends[final].tolist())),
        dtype=np.uint64,
        count=len(keep),
    )
    result = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(number)
    if len(full):
        bounds = (np.cumsum(number) - number)[full]
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), bounds)
            result[full] |= (2 * ones > number[full]).astype(np.uint64) << np.uint64(bit)
    return result


def fingerprints(docs: DataFrame, shingle: int = 4, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SimHash of every document, as (``doc_id``, ``fingerprint``), a signed 64-bit number.

    Words are separated by ASCII white space, A-Z are lower-cased. A shingle is
    ``shingle`` words joined by single spaces; repeated ones count each time. A
    shorter text is one shingle, a null text or one without words has
    fingerprint 0. A bit is set if it is set in over half of the shingles' XXH64.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found = _fingerprints_of(batch.column(1).slice(a, b - a), shingle)
                ids = batch.column(0).slice(a, b - a)
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(compute, "doc_id long, fingerprint long")


def _as_bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each number, lowest bit first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(table: DataFrame, measure, size: int) -> np.ndarray:
    """Sum over all fingerprints of an array of ``size`` counts that ``measure`` makes from a batch."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 50_000):
                total += measure(batch.column(0).slice(at, 50_000).to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "n"])

    rows = table.select("fingerprint").mapInArrow(compute, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    result = np.zeros(size, dtype=np.int64)
    for at, n in rows.collect():
        result[at] = n
    return result


def group_bits(together: np.ndarray, total: int, count: int) -> list[tuple[int, ...]]:
    """Deal the bits into ``count`` partitions, each around the most correlated bits left.

    ``together[i, j]`` is the number of fingerprints, of ``total``, with both bits set.
    """
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for k in range(count):
        size = -(-len(left) // (count - k))
        group = [max(left, key=lambda b: (related[b, left].max(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost that add up to ``distance - len(costs) + 1``.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` for partition ``i``, from
    -1, which leaves the partition out. Solved by dynamic programming.
    """
    goal = distance + 1  # the sum of thresholds, each counted from -1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (paid, chosen) in best.items():
            for t in range(min(len(cost), goal - spent + 1)):
                if spent + t not in step or paid + cost[t] < step[spent + t][0]:
                    step[spent + t] = (paid + cost[t], [*chosen, t - 1])
        best = step
    return best[goal]


def plan_search(distinct: DataFrame, distance: int) -> list[Part]:
    """Partitions and thresholds for a table of distinct fingerprints.

    Two passes over all of them: which bits are set together, then how far apart
    fingerprints paired at random are in each partition. Only counts reach the driver.
    """

    def together(values: np.ndarray) -> np.ndarray:
        bits = _as_bits(values).astype(np.float32)
        return np.append((bits.T @ bits).astype(np.int64).ravel(), len(values))

    found = _summed(distinct, together, BITS * BITS + 1)
    total = int(found[-1])
    plans = [group_bits(found[:-1].reshape(BITS, BITS), total, m) for m in PARTITION_COUNTS if m <= distance + 1]
    groups = [group for plan in plans for group in plan]

    def apart(values: np.ndarray) -> np.ndarray:
        counts, order = np.zeros((len(groups), BITS + 1), dtype=np.int64), np.random.default_rng(0)
        bits = _as_bits(values)
        for _ in range(8):
            other = bits ^ bits[order.permutation(len(values))]
            for g, group in enumerate(groups):
                counts[g] += np.bincount(other[:, group].sum(axis=1), minlength=BITS + 1)
        return counts.ravel()

    near = np.cumsum(_summed(distinct, apart, len(groups) * (BITS + 1)).reshape(len(groups), -1), axis=1)
    costs = {}
    for group, seen in zip(groups, near):
        costs[group] = [0.0]
        for t in range(distance + 1):
            ball = sum(comb(len(group), k) for k in range(t + 1))
            chance = max(seen[t] / max(seen[-1], 1), ball / 2 ** len(group))
            costs[group].append(total * ball * PROBE_COST + total * total * chance)
    chosen = min((allocate([costs[g] for g in plan], distance) + (plan,) for plan in plans), key=lambda x: x[0])
    return [Part(group, t) for group, t in zip(chosen[2], chosen[1]) if t >= 0]


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bucket_keys(number: int, part: Part, probing: bool) -> Column:
    """Bucket keys of a fingerprint in one partition: its own value, or all within the threshold."""
    own = F.col("fingerprint").bitwiseAND(F.lit(_signed(part.bits)))
    near = [_signed(c) for t in range(part.threshold + 1 if probing else 1) for c in combinations(part.bits, t)]
    flips = F.array(*(F.lit(value).cast("long") for value in near))
    return F.transform(flips, lambda flip: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(flip).alias("key")))


def _entries(nodes: DataFrame, parts: list[Part], probing: bool) -> DataFrame:
    """A row for each fingerprint and bucket key."""
    keys = F.concat(*(_bucket_keys(i, part, probing) for i, part in enumerate(parts)))
    return nodes.select("*", F.inline(keys))


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits of each other.

    ``nodes`` has a distinct ``fingerprint`` and a ``node`` id per row. Within a
    bucket, everything is first compared with a few pivots. Pairs are then formed
    only between what these links leave apart, so a large group of near copies
    gives links in proportion to its size, and no two groups stay apart that any
    pair would link.
    """
    parts = plan_search(nodes, distance)
    entries = _entries(nodes, parts, False)
    pivots = entries.groupBy("part", "key").agg(
        F.count("*").alias("n"),
        *(F.min_by(F.struct("node", "fingerprint"), F.xxhash64("node", F.lit(p))).alias(f"p{p}") for p in range(PIVOTS)),
    )
    pivots = pivots.where("n > 1").select("part", "key", F.array_distinct(F.array(*(f"p{p}" for p in range(PIVOTS)))).alias("pivots"))
    near = F.filter("pivots", lambda p: F.bit_count(p.fingerprint.bitwiseXOR(F.col("fingerprint"))) <= distance)
    first = saved(
        entries.join(pivots, ["part", "key"])
        .select(F.col("node").alias("a"), F.explode(near).alias("p"))
        .select("a", F.col("p.node").alias("b"))
        .where("a <> b")
        .distinct(),
        "pivot_links",
    )
    joined = connected_components(first)
    grouped = saved(
        nodes.join(joined, "node", "left").select("node", "fingerprint", F.coalesce("component", "node").alias("grp")),
        "grouped",
    )
    left = _entries(grouped, parts, False)
    right = _entries(grouped, parts, True).select(
        "part", "key", F.col("fingerprint").alias("other"), F.col("grp").alias("other_grp")
    )
    apart = left.join(
        right,
        (left["part"] == right["part"])
        & (left["key"] == right["key"])
        & (F.col("grp") != F.col("other_grp"))
        & (_differing("fingerprint", "other") <= distance),
    )
    return joined.toDF("a", "b").union(apart.select("grp", "other_grp"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group the documents that links of at most ``distance`` differing bits connect.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest id in the group, for every row. Texts are read as in
    ``fingerprints``; those without words share fingerprint 0 and link like any
    other. Other columns are ignored, rows without an id are left out.
    """
    prints = saved(fingerprints(docs.where(docs[id_col].isNotNull()), shingle, id_col=id_col, text_col=text_col), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    groups = connected_components(near_links(nodes, distance))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
