"""Column expressions on texts that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression class.
SPACE = r"\x20\x09-\x0D"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pieces(text: Column, separators: str) -> Column:
    """What lies between runs of separator characters; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, f"[{separators}]+"), ""), F.array().cast("array<string>"))


def windows(words: Column, size: int) -> Column:
    """A hash of every ``size`` words in a row, none for fewer words.

    Hashes of shorter windows are paired, at most doubling the length each
    time, so a window costs a few steps and not one a word. Pairs may overlap.
    """
    if size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))

    def paired(hashes: Column, step: int) -> Column:
        first = F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0)))
        return F.transform(first, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    hashes, length = F.array(words), 1
    while length < size:
        step = min(length, size - length)
        hashes = F.transform(hashes, lambda shorter: paired(shorter, step))
        length += step
    return F.element_at(hashes, 1)


def covered(starts: Column, size: int) -> Column:
    """How many places the windows of ``size`` that begin at the sorted ``starts`` cover."""
    steps = F.transform(starts, lambda s, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - s, F.lit(size))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
