"""Quality rules on texts, with a test for how far a text diverges from its language.

A text's shares of character classes and of its language's commonest words are
compared with those of the whole language by Jensen-Shannon distance. Short
texts are not judged, as their shares say little. A text with hardly any of the
common words is less far from its language than one that overuses a few of them,
so it is told by their share as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.text import SPACE, covered, pieces, windows

#: Character classes without common characters, as regular expression classes; everything else is one more.
CHARACTER_CLASSES = (r"\p{Ll}\p{Lo}", r"\p{Lu}", r"\p{Nd}", SPACE, r".,;:!?'\"()\-")
#: Common words by language.
COMMON_WORDS = 30
#: Largest distances from the language that a text of fair length may have.
MOST_CHARACTER_DISTANCE = 0.35
MOST_WORD_DISTANCE = 0.45
#: Least share of common words in a text, as a part of their share in the language, and how many
#: of them a text of its length has to be expected to hold for that to be judged.
LEAST_COMMON = 0.2
LEAST_EXPECTED = 10
#: Fewest characters and words to be judged by.
LEAST_CHARACTERS = 200
LEAST_WORDS = 60
#: Words of a repeated window, fewest words of a text, and most percent of them that may repeat.
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 30


def _count(text: Column, characters: str) -> Column:
    """Characters of the text in a regular expression class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the text, first included."""

    def of(hashes: Column) -> Column:
        numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = F.transform(
            F.array(numbered),
            lambda s: F.filter(
                s,
                lambda e, i: (F.get(s, i + 1).h == e.h) | ((i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0))).h == e.h)),
            ),
        )
        starts = F.transform(repeats, lambda found: F.sort_array(F.transform(found, lambda e: e.i)))
        total = F.element_at(F.transform(starts, lambda s: covered(s, size)), 1)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(total)

    return F.element_at(F.transform(F.array(windows(words, size)), of), 1).cast("long")


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two lists of shares, from 0 to 1."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of ``total``, with the rest as one more."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def language_references(measured: DataFrame) -> DataFrame:
    """For every language, its shares of character classes and the hashes of its common words with their shares.

    ``measured`` has ``lang``, ``words``, ``n_chars`` and ``classes``. All
    of it is counted; of equally common words, the smaller hash goes first.
    """
    classes = [F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(len(CHARACTER_CLASSES))]
    characters = measured.groupBy("lang").agg(F.sum("n_chars").alias("n"), F.sum(F.size("words")).alias("n_words"), *classes)
    words = measured.select("lang", F.explode("words").alias("word")).select("lang", F.xxhash64("word").alias("word"))
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
    top = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top"))
    return characters.join(top, "lang", "left").select(
        "lang",
        _shares(F.array(*(f"c{i}" for i in range(len(classes)))), F.col("n")).alias("ref_classes"),
        F.col("top.word").alias("common"),
        _shares(F.col("top.n"), F.col("n_words")).alias("ref_words"),
    )


def judge_quality(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the counts and verdicts of the quality rules to every document.

    New columns, which replace others of their names: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (fewer than 20 words, or over 30 percent
    repeated), ``class_distance`` and ``word_distance`` from the language, and
    ``kept``. Distances are null for short texts and for texts without a
    language, which the base rules alone then judge. Other texts also have to
    hold some of their language's common words. A null text has no words.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept")
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c not in new)).alias("row")
    measured = docs.select(row, text.alias("text"), docs[lang_col].alias("lang"), pieces(text, SPACE).alias("words"))
    # Most characters are of the first class: the others are counted in what remains without it.
    measured = measured.withColumn("rest", F.regexp_replace("text", f"[{CHARACTER_CLASSES[0]}]+", ""))
    counts = [F.length("text") - F.length("rest"), *(_count(F.col("rest"), c) for c in CHARACTER_CLASSES[1:])]
    measured = measured.select(
        "*",
        windows(F.col("words"), 1).alias("hashes"),
        F.length("text").cast("long").alias("n_chars"),
        F.array(*(n.cast("long") for n in counts)).alias("classes"),
    )
    references = saved(language_references(measured.where("lang is not null")), "language_references")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    judged = measured.join(references, "lang", "left").select(
        "row",
        F.size("hashes").cast("long").alias("n_words"),
        F.col("n_chars"),
        (F.col("n_chars") - F.col("classes")[CHARACTER_CLASSES.index(SPACE)]).alias("word_chars"),
        _count(F.col("rest"), "#*$%&|<>").cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).alias("n_repeat_words"),
        distance(_shares(F.col("classes"), F.col("n_chars")), F.col("ref_classes")).alias("class_distance"),
        _shares(
            F.transform("common", lambda w: (F.size("hashes") - F.size(F.array_remove(F.col("hashes"), w))).cast("long")),
            F.size("hashes").cast("long"),
        ).alias("word_shares"),
        "ref_words",
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found, expected = (1 - F.element_at(shares, -1) for shares in ("word_shares", "ref_words"))
    foreign = (F.col("n_words") * expected >= LEAST_EXPECTED) & (found < LEAST_COMMON * expected)
    long_enough = F.col("n_words") >= LEAST_WORDS
    judged = judged.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(F.col("n_chars") >= LEAST_CHARACTERS, F.col("class_distance")).alias("class_distance"),
        F.when(long_enough, distance(F.col("word_shares"), F.col("ref_words"))).alias("word_distance"),
        F.coalesce(long_enough & foreign, F.lit(False)).alias("foreign"),
    )
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MOST_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE
    )
    return judged.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance",
        "word_distance", (~F.col("base_failed") & near & ~F.col("foreign")).alias("kept"),
    )
