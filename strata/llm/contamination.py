"""Documents that contain passages of a benchmark, found by winnowing.

Of every window of words, the smallest hash among its shorter word groups is
kept as fingerprint. Equal windows have equal fingerprints, so each shared
passage of at least a window shares one, while neighbouring windows mostly
repeat each other's. Documents whose fingerprints match are then compared
window by window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.text import lower_ascii, pieces, windows

#: Characters between words: all of ASCII but digits and letters, after lower-casing.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: Words of the groups whose hashes are winnowed.
GROUP = 5
#: Largest table of benchmark fingerprints that is sent to every task instead of being joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    return pieces(lower_ascii(text), SEPARATORS)


def _winnowed(words: Column, size: int) -> Column:
    """Fingerprint of every window of ``size`` words: the least hash of its word groups."""
    group = min(GROUP, size)
    hashes, span = windows(words, group), size - group + 1
    if span == 1:
        return hashes
    # A one-element array binds the hashes to a name, so that they are computed once.
    bound = F.transform(
        F.array(hashes),
        lambda h: F.transform(
            F.when(F.size(h) >= span, F.sequence(F.lit(1), F.size(h) - span + 1)).otherwise(F.array().cast("array<int>")),
            lambda i: F.array_min(F.slice(h, i, span)),
        ),
    )
    return F.element_at(bound, 1)


def _sent_or_shuffled(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Which words of each document lie in a window of ``size`` words of a benchmark item.

    An item of fewer words is one window; one without words matches nothing.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words hit), ``n_items`` and
    ``items``, the matching ids as sorted strings. There is a row for each
    different pair of id and text, so repeated rows count once; a null text has
    no words. Other columns are ignored.
    """
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), _words(benchmark[item_text_col]).alias("words"))
    items = items.where((F.size("words") > 0) & F.col("item").isNotNull())
    items = items.withColumn("span", F.least(F.size("words"), F.lit(size)))
    sizes = sorted(r[0] for r in items.select("span").distinct().collect()) or [size]

    def per_size(make) -> Column:
        """An entry for each window of the item's own size."""
        chosen = F.array().cast("array<long>")
        for n in sizes:
            chosen = F.when(F.col("span") == n, make(F.col("words"), n)).otherwise(chosen)
        return chosen

    hashed = saved(
        items.select("item", "span", F.explode(F.arrays_zip(per_size(windows).alias("hash"), per_size(_winnowed).alias("print"))).alias("w"))
        .select("item", "span", "w.hash", "w.print")
        .distinct(),
        "benchmark_windows",
    )

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).withColumn("version", F.xxhash64("text"))
    split = rows.withColumn("words", _words(F.col("text")))
    prints = F.array_distinct(F.concat(*(_winnowed(F.col("words"), n) for n in sizes)))
    known = _sent_or_shuffled(hashed.select("print", F.lit(True).alias("match")).distinct())
    checked = saved(
        split.select("doc_id", "version", F.size("words").cast("long").alias("n_words"), F.explode_outer(prints).alias("print"))
        .join(known, "print", "left")
        .groupBy("doc_id", "version")
        .agg(F.first("n_words").alias("n_words"), F.coalesce(F.bool_or("match"), F.lit(False)).alias("match")),
        "checked_documents",
    )

    suspects = rows.join(checked.where("match").select("doc_id", "version"), ["doc_id", "version"], "left_semi")
    suspects = suspects.distinct().withColumn("words", _words(F.col("text")))
    found = [
        suspects.select("doc_id", "version", F.posexplode(windows(F.col("words"), n)).alias("start", "hash"))
        .join(_sent_or_shuffled(hashed.where(F.col("span") == n).select("hash", "item").distinct()), "hash")
        .select("doc_id", "version", "item", F.struct("start", (F.col("start") + n).alias("end")).alias("hit"))
        for n in sizes
    ]
    hits = reduce(DataFrame.union, found).groupBy("doc_id", "version")
    hits = hits.agg(F.sort_array(F.collect_set("item")).alias("items"), F.sort_array(F.collect_set("hit")).alias("hits"))
    return (
        checked.join(hits, ["doc_id", "version"], "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(_union_length(F.col("hits")), F.lit(0)).cast("long").alias("n_hit"),
            F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def _union_length(hits: Column) -> Column:
    """Places that sorted spans (``start``, ``end``) cover together."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(seen: Column, hit: Column) -> Column:
        new = F.greatest(hit.end - F.greatest(hit.start, seen.end), F.lit(0))
        return F.struct(F.greatest(seen.end, hit.end).alias("end"), (seen.total + new).alias("total"))

    return F.aggregate(hits, none, add, lambda seen: seen.total)
