"""Language identification that weighs the text against what is declared and where it came from.

For every language, Bayes' rule combines the likelihood of the text's letters,
of the declared language and of the address suffix with a prior for the host.
All of them are counted over the whole corpus. A host's prior is smoothed
towards its parent domain's, that one towards the suffix's, and so on to the
corpus, so rare hosts borrow from larger groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.words import lowered, slices

#: Letter triples are counted in this many buckets.
BUCKETS = 1 << 14
#: Share of a text's log likelihood that counts, as overlapping triples repeat each other.
TEXT_WEIGHT = 1 / 3
#: Documents' worth of belief that a group's prior takes from the group above it.
PRIOR_DOCS = 5.0
#: The last part of a host's name, as top-level domains are spelled; there are about 1,500 of them.
SUFFIX = r"[.]([a-z]{2,}|xn--[a-z0-9-]+)$"
#: What isn't text in a page: scripts, styles, comments, tags and character references.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
#: The language that a page's markup declares.
DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)"
#: The host of a URL.
HOST = r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
#: The class of texts that fit no language: every letter triple is equally likely,
#: at a fraction of its even share so that a short text needs clear evidence for it.
UNKNOWN = "und"
UNKNOWN_SHARE = 0.25
#: Share of the corpus's letter triples that is spread evenly, as a language may have some that no other text has.
EVEN_SHARE = 0.1
#: Largest table of host priors that is sent to every task instead of being joined by a shuffle.
BROADCAST_HOSTS = 100_000


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every three bytes in a row, lower-cased, and the bounds of each text's."""
    data, bounds = lowered(texts)
    raw = data.astype(np.uint32)
    mixed = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA6B) + raw[2:] * np.uint32(0xC2B2AE35)
    return ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int64), np.minimum(bounds, len(mixed))


def learn_letters(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log probability of each letter triple by language, learned from ``declared`` and ``text``.

    Returns the languages, with the unknown one last, and a row for each. Every
    text with a declared language takes part. A language gives the triples that
    it lacks their share in the corpus, weighted by how often it still meets new
    ones, so one with few texts borrows most. What is borrowed counts at the
    fraction of the unknown language, or a rare language would draw odd texts.
    """
    known = texts.where("declared is not null")
    names = [r[0] for r in known.select("declared").distinct().orderBy("declared").collect()]
    place = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names) * BUCKETS, dtype=np.int64)
        for batch in batches:
            at = np.array([place.get(x, -1) for x in batch.column(0).to_pylist()], dtype=np.int64)
            for a, b in slices(batch.column(1)):
                triples, bounds = _triples(batch.column(1).slice(a, b - a))
                owner = np.repeat(at[a:b], np.diff(bounds))
                total += np.bincount((owner * BUCKETS + triples)[owner >= 0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "n"])

    counts = np.zeros(len(names) * BUCKETS)
    for at, n in known.select("declared", "text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        counts[at] += n
    counts = counts.reshape(len(names), BUCKETS)
    learned = counts.any(axis=1)  # not from empty texts
    names, counts = [name for name, any_text in zip(names, learned) if any_text], counts[learned]
    corpus = (1 - EVEN_SHARE) * counts.sum(axis=0) / max(counts.sum(), 1) + EVEN_SHARE / BUCKETS
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    logs = np.log((counts + UNKNOWN_SHARE * kinds * corpus) / (counts.sum(axis=1, keepdims=True) + kinds))
    return [*names, UNKNOWN], np.vstack([logs, np.full((1, BUCKETS), np.log(UNKNOWN_SHARE / BUCKETS))]).astype(np.float32)


def scorer(logs: np.ndarray, declared_logs: dict[str, list[float]], suffix_logs: dict[str, list[float]]):
    """Column function of text, declared language and suffix: their log likelihood under each language."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series, declared: pd.Series, suffix: pd.Series) -> pd.Series:
        column, found = pa.array(texts, type=pa.string(), from_pandas=True), np.zeros((len(texts), len(logs)))
        for a, b in slices(column):
            triples, bounds = _triples(column.slice(a, b - a))
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                for i, row in enumerate(logs):
                    found[a + full, i] = TEXT_WEIGHT * np.add.reduceat(row[triples], bounds[:-1][full], dtype=np.float64)
        for values, known in ((declared, declared_logs), (suffix, suffix_logs)):
            if known:
                silent = np.zeros(len(logs))
                found += np.array([silent if v is None else known.get(v, known[""]) for v in values]).reshape(found.shape)
        return pd.Series(list(found))

    return score


def _groups(host: Column) -> Column:
    """A host's groups from narrow to wide: itself, its parent domains, its suffix and the corpus."""
    parts = F.split(F.coalesce(host, F.lit("")), r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    return F.concat(F.filter(names, lambda n: n != ""), F.array(F.lit("*")))


def host_priors(guesses: DataFrame, size: int) -> DataFrame:
    """Prior of each of ``size`` languages for every host, as (``host``, ``prior``).

    ``guesses`` counts rows (``n``) by ``host`` and place of the likeliest
    language (``guess``).
    """

    def totals(values: Column) -> list[Column]:
        return [F.sum(value).cast("double") for value in values]

    per_language = [F.when(F.col("guess") == i, F.col("n")).otherwise(0) for i in range(size)]
    by_host = guesses.groupBy("host").agg(F.array(*totals(per_language)).alias("n"))
    levels = by_host.select("host", "n", F.posexplode(_groups(F.col("host"))).alias("level", "grp"))
    sums = levels.groupBy("grp").agg(F.array(*totals([F.col("n")[i] for i in range(size)])).alias("total"))
    stacked = (
        levels.select("host", "level", "grp")
        .join(sums, "grp")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("level", "total")), asc=False).alias("up"))
    )

    def smooth(prior: Column, step: Column) -> Column:
        own = F.aggregate(step.total, F.lit(0.0), lambda a, x: a + x)
        return F.transform(prior, lambda p, i: (F.get(step.total, i) + PRIOR_DOCS * p) / (own + PRIOR_DOCS))

    flat = F.array(*(F.lit(1 / size) for _ in range(size)))
    return stacked.select("host", F.aggregate("up", flat, smooth).alias("prior"))


def _likelihoods(guesses: DataFrame, column: str, size: int) -> dict[str, list[float]]:
    """Log probability of each value of ``column`` given the language; '' stands for all others.

    Every value counts once more than it occurs, so a rare one says little.
    """
    counts = guesses.where(F.col(column).isNotNull()).groupBy(column, "guess").agg(F.sum("n").alias("n")).collect()
    place = {value: i for i, value in enumerate(sorted({r[0] for r in counts} | {""}))}
    table = np.ones((len(place), size))
    for value, guess, n in counts:
        table[place[value], guess] += n
    return dict(zip(place, np.log(table / table.sum(axis=0)).tolist()))


def identify_languages(docs: DataFrame, text: Column, declared: Column, host: Column) -> DataFrame:
    """Add the likeliest ``language`` of every row and its ``language_probability``.

    Columns of these names are replaced. ``declared`` is a language tag of which
    the first part counts ("de-AT" is "de"), ``host`` a name with dots. Either
    may be null, which says nothing. A text that looks like no language of the
    corpus, such as an encoded file, is "und"; so are null, empty and blank
    texts, with probability 1.
    """
    tag = F.regexp_extract(F.lower(declared), "^([a-z]{2,3})([-_]|$)", 1)
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in ("language", "language_probability")]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        text.alias("text"),
        F.when(tag != "", tag).alias("declared"),
        F.coalesce(F.lower(host), F.lit("")).alias("host"),
    ).withColumn("suffix", F.nullif(F.regexp_extract("host", SUFFIX, 1), F.lit("")))
    languages, logs = learn_letters(rows)
    size, evidence = len(languages), ("text", "declared", "suffix")

    by_text = rows.select("declared", "suffix", "host", scorer(logs, {}, {})(*evidence).alias("scores"))
    guess = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    guesses = saved(
        by_text.withColumn("guess", guess).groupBy("declared", "suffix", "host", "guess").agg(F.count("*").alias("n")),
        "language_guesses",
    )
    priors = saved(host_priors(guesses, size), "host_priors")
    if priors.count() <= BROADCAST_HOSTS:
        priors = F.broadcast(priors)
    score = scorer(logs, _likelihoods(guesses, "declared", size), _likelihoods(guesses, "suffix", size))
    scored = rows.withColumn("scores", score(*evidence)).join(priors, "host")
    total = F.zip_with("scores", "prior", lambda s, p: s + F.log(p))
    blank = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    scored = scored.select("row", blank.alias("blank"), total.alias("total")).withColumn("most", F.array_max("total"))
    place = F.array_position("total", F.col("most")).cast("int")
    share = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    return scored.select(
        "row.*",
        F.when(F.col("blank"), UNKNOWN).otherwise(F.element_at(F.array(*map(F.lit, languages)), place)).alias("language"),
        F.when(F.col("blank"), 1.0).otherwise(share).alias("language_probability"),
    )
