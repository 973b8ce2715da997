"""How far the word use of each source lies from that of other sources in its language.

A language keeps the terms that enough of its documents hold. A term's share in
a source is a smoothed whole number of billionths, so sums are exact. Two
sources are as far apart as their shares differ over all kept terms.

Most sources hold few of the terms. With every term that a source lacks at the
same smallest share, the distance of two sources is that of two sources without
terms, corrected for each term that one of them holds, and again for each that
both hold. The corrections for pairs come from a frequent-pattern tree: a
term's sources with their shares, commonest source first, form a path, terms
with the same beginning share its nodes, and each node corrects the pair that
it forms with an ancestor once, times the terms that pass through it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import saved

#: A term: a run of letters, where every character outside ASCII is one.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Documents of its language that a term must occur in.
LEAST_DOCS = 30
#: Added to every count, so that no share is zero.
SMOOTHING = 5
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Distinct terms that a task counts before it passes them on.
COUNTED = 500_000
#: Pairs of a node and an ancestor that are worked on at once.
PAIRS_AT_ONCE = 1 << 21


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source.

    Every group also gets a row with an empty term, so that those without terms are known.
    """
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), (found, docs) in groups.items():
            terms = ["", *found]
            rows = {"term": terms, "n": [found[t] for t in terms], "docs": [docs[t] for t in terms]}
            yield pd.DataFrame({"lang": lang, "source": source, **rows})
        groups.clear()

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            found, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            terms = TERM.findall(text.encode().lower().decode())  # bytes.lower() changes A-Z only
            found.update(terms)
            docs.update(set(terms))
        if sum(len(found) for found, _ in groups.values()) > COUNTED:
            yield from counted()
    yield from counted()


def _share(count: str, total: str, smoothing: int) -> Column:
    """Share of a term with ``count`` of ``total`` occurrences, among ``kept`` terms; exact beyond 64 bits."""
    part = f"{UNIT} * cast({count} + {smoothing} as decimal(20,0))"
    whole = f"nullif(cast({total} + {smoothing} * kept as decimal(20,0)), 0)"
    return F.expr(f"coalesce(1 + ({part}) div {whole}, 0)")


def _correct_single(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distance of a source to every other one of its language, were the terms of those at their smallest share.

    ``held`` has the source's shares in ascending order with how many terms have
    each. Only the source that comes first of a pair adds the distance of two
    sources without terms.
    """
    for frame in frames:
        found = []
        for place, absent, kept, held, others in zip(*(frame[c] for c in ("place", "absent", "kept", "held", "others"))):
            shares = np.array([h["share"] for h in held], dtype=np.int64)
            terms = np.array([h["terms"] for h in held], dtype=np.int64)
            others = np.asarray(others, dtype=np.int64)
            below = np.searchsorted(shares, others)
            counts, sums = (np.concatenate([[0], np.cumsum(x)]) for x in (terms, terms * shares))
            gap = np.abs(others - absent)
            away = others * (2 * counts[below] - counts[-1]) + sums[-1] - 2 * sums[below]
            first = np.arange(1, len(others) + 1) > place
            found.append(away - gap * counts[-1] + np.where(first, kept * gap, 0))
        yield pd.DataFrame({"lang": frame["lang"], "place": frame["place"], "distances": found})


def _correct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the pairs of sources that hold a term together, from sorted paths.

    The tree is held one batch at a time. In sorted paths a node is the element
    at one depth of successive paths that agree up to there.
    """
    for batch in batches:
        paths, weights = batch["path"], batch["terms"].to_numpy()
        langs = batch["lang"].dictionary_encode()
        language = langs.indices.to_numpy()
        bounds = paths.offsets.to_numpy().astype(np.int64)
        bounds, elements = bounds - bounds[0], paths.flatten()
        place, share, absent = (elements.field(i).to_numpy() for i in range(3))
        lengths = np.diff(bounds)
        row = np.repeat(np.arange(len(lengths)), lengths)
        depth = np.arange(len(row)) - bounds[row]

        before = np.maximum(row - 1, 0)
        same = (row > 0) & (language[row] == language[before]) & (depth < lengths[before])
        twin = np.where(same, bounds[before] + depth, 0)
        same &= (place == place[twin]) & (share == share[twin])
        agreed = np.minimum.reduceat(np.where(same, lengths[row], depth), bounds[:-1])
        fresh = depth >= agreed[row]

        by_depth = np.lexsort((row, depth))
        starts = np.flatnonzero(fresh[by_depth])
        nodes = by_depth[starts]
        passing = np.add.reduceat(weights[row[by_depth]], starts)

        ends = np.cumsum(depth[nodes])
        at = 0
        while at < len(nodes):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
            some, terms = nodes[at:upto], passing[at:upto]
            at = upto
            size = depth[some]
            if not size.sum():
                continue
            low = np.repeat(some, size)
            up = np.arange(len(low)) - np.repeat(np.cumsum(size) - size, size) + bounds[row[low]]
            value = (
                np.abs(share[up] - share[low])
                - np.abs(share[up] - absent[low])
                - np.abs(absent[up] - share[low])
                + np.abs(absent[up] - absent[low])
            ) * np.repeat(terms, size)
            keys = [language[row[low]], np.minimum(place[up], place[low]), np.maximum(place[up], place[low])]
            order = np.lexsort(keys)
            keys = [k[order] for k in keys]
            new = np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))
            lang, left, right = (k[new] for k in keys)
            columns = [langs.dictionary.take(pa.array(lang)), left, right, np.add.reduceat(value[order], new)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "place", "other", "distance"])


def audit_sources(
    docs: DataFrame,
    *,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least_docs: int = LEAST_DOCS,
    smoothing: int = SMOOTHING,
    most_terms: int = 50,
) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Rows with ``part`` ``pair`` name every other source of the language in
    ``item``, with the distance in ``value``. Rows with ``part`` ``term`` name the
    terms whose share in the source exceeds that in the whole language the most,
    up to ``most_terms``, with the excess. ``rank`` counts from the greatest value
    in each; ties go by item. Null languages, sources and texts are empty text.
    A source without terms has distances but no terms; without kept terms all
    distances are 0. Repeated rows count as often as they occur; other columns
    are ignored. An empty table gives no rows.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for name, c in columns.items()))
    counts = texts.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long")
    found = (
        counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where((F.col("term") == "") | (F.col("docs") >= least_docs))
    )
    found = saved(found, "terms")
    terms = found.where("term <> ''")
    held = terms.select("lang", "term", "in_lang", F.inline("sources"))

    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("distinct"))
    groups = found.where("term = ''").select("lang", F.explode("sources.source").alias("source"))
    groups = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0)
    commonest = Window.partitionBy("lang").orderBy(F.desc("distinct"), "source")
    groups = groups.withColumn("absent", _share("0", "total", smoothing)).withColumn("place", F.row_number().over(commonest))
    groups = saved(groups, "sources")

    shares = held.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "place",
        "absent",
        _share("n", "total", smoothing).alias("share"),
        _share("in_lang", "lang_total", smoothing).alias("usual"),
    )
    shares = saved(shares, "shares")

    single = shares.groupBy("lang", "place", "share").agg(F.count("*").alias("terms"))
    single = single.groupBy("lang", "place").agg(F.sort_array(F.collect_list(F.struct("share", "terms"))).alias("held"))
    others = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "absent"))).alias("others"))
    single = groups.select("lang", "place", "absent", "kept").join(single, ["lang", "place"], "left").join(others, "lang")
    single = single.withColumn("held", F.coalesce("held", F.expr("cast(array() as array<struct<share:bigint,terms:bigint>>)")))
    single = single.withColumn("others", F.col("others.absent"))
    single = single.mapInPandas(_correct_single, "lang string, place int, distances array<long>")
    single = single.select("lang", "place", F.posexplode("distances").alias("other", "distance")).select(
        "lang", F.least("place", F.col("other") + 1).alias("place"), F.greatest("place", F.col("other") + 1).alias("other"), "distance"
    )

    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "share", "absent"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count("*").alias("terms"))
    # Paths with one beginning belong to one tree; a beginning of very many paths is split.
    paths = paths.withColumn("start", F.slice("path", 1, 4)).hint("rebalance", "lang", "start").drop("start")
    paths = paths.sortWithinPartitions("lang", "path")
    both = paths.mapInArrow(_correct_pairs, "lang string, place int, other int, distance long")

    near = single.where("place < other").union(both).groupBy("lang", "place", "other").agg(F.sum("distance").alias("value"))
    near = near.union(near.select("lang", F.col("other"), F.col("place"), "value"))
    named = groups.select("lang", "place", "source")
    pairs = (
        near.join(named, ["lang", "place"])
        .join(named.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), ["lang", "other"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    apart = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(apart)
