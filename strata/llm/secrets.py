"""Secrets in texts: known patterns, and strings that pass for random.

Long strings of letters and digits, and the long parts of those that slashes and
dashes join, are put through tests of randomness in the alphabet of the encoding
they seem to use: chi-squared for equal use of its
characters, runs above and below its middle, and serial correlation. Words,
names and paths fail them. How strict a test may be depends on how many strings
of a similar length there are: within each encoding and length class, the
Benjamini-Hochberg rule sets the cutoff so that few random strings are taken
for ordinary ones. What isn't rejected is reported.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved


class Pattern(NamedTuple):
    """A kind of secret: its pattern, the group that has to be long enough, and how long.

    Without a group, ``repeats`` is how often the pattern's last character class
    has to repeat for that length.
    """

    kind: str
    regex: str
    group: int
    least: int
    repeats: int = 1


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20, 16),
    Pattern("hex", r"[0-9a-f]+", 0, 24, 24),
)
#: Strings that are tested for randomness if they have a letter, and their parts that are tested alone,
#: as a key may follow a path or a prefix of ordinary words.
CANDIDATE = Pattern("random", r"[A-Za-z0-9+/_-]+", 0, 20, 20)
PART = Pattern("random", r"[A-Za-z0-9+]+", 0, 20, 20)
#: Encodings by the pattern of a whole string, first match first, with their alphabets.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", string.digits + "abcdef"),
    ("base32", "^[A-Z2-7]+$", string.ascii_uppercase + "234567"),
    ("base64", "", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
)
#: Share of truly random strings that may be rejected among all that are.
FALSE_REJECTIONS = 0.05
#: Steps per power of ten in which p-values are counted, and the smallest power.
P_STEPS, P_POWERS = 10, 12


#: Type of the spans that are found.
SPANS = "array<struct<start:int,number:int,end:int,kind:string,value:string>>"


def matches(text: Column, pattern: Pattern, number: int) -> Column:
    """Leftmost non-overlapping matches as (``start``, ``number``, ``end``, ``kind``, ``value``).

    Positions count code points. They follow from the lengths of the matches and
    of the texts between them. Matches whose group is too short are left out.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)) if pattern.group else whole
    parts = F.arrays_zip(F.split(text, pattern.regex, -1).alias("gap"), whole.alias("whole"), group.alias("grp"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(seen: Column, part: Column) -> Column:
        start = seen.at + F.length(part.gap)
        end = start + F.coalesce(F.length(part.whole), F.lit(0))
        found = F.struct(
            start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(pattern.kind).alias("kind"),
            part.whole.alias("value"),
        )
        long_enough = F.coalesce(F.length(part.grp), F.lit(0)) >= pattern.least
        return F.struct(
            end.alias("at"), F.when(long_enough, F.concat(seen.found, F.array(found))).otherwise(seen.found).alias("found")
        )

    return F.aggregate(parts, none, add, lambda seen: seen.found)


def _possible(text: Column, pattern: Pattern) -> Column:
    """Whether a text can have a match that is long enough; cheaper than finding all."""
    return text.rlike(pattern.regex) if pattern.group else text.rlike(f"{pattern.regex.removesuffix('+')}{{{pattern.repeats},}}")


def _spans(text: Column, pattern: Pattern, number: int) -> Column:
    return F.when(_possible(text, pattern), matches(text, pattern, number)).otherwise(F.array().cast(SPANS))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    z = F.least(z, F.lit(12.0))
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def randomness(value: Column) -> Column:
    """Encoding, length class and p-value step of a string under the hypothesis that it is random.

    The three tests count as one with three times the smallest p-value.
    """
    encoding = F.lit(len(ENCODINGS) - 1)
    for i, (_, pattern, _) in reversed(list(enumerate(ENCODINGS[:-1]))):
        encoding = F.when(value.rlike(pattern), i).otherwise(encoding)

    def tested(i: int) -> Column:
        alphabet = ENCODINGS[i][2]
        size = float(len(alphabet))
        plain = F.lower(value) if ENCODINGS[i][0] == "hex" else F.translate(value, "-_", "+/")
        digits = F.transform(F.split(plain, ""), lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("double"))

        def scores(v: Column) -> Column:
            n = F.size(v).cast("double")

            def total(values: Column) -> Column:
                return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

            pairs = F.slice(F.zip_with(v, F.slice(v, 2, F.size(v)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))), 1, F.size(v) - 1)
            squares = total(
                F.transform(F.array_distinct(v), lambda c: F.pow(F.size(F.filter(v, lambda x: x == c)).cast("double"), F.lit(2.0)))
            )
            uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
            half, middle = size / 2, (size - 1) / 2
            turns = total(F.transform(pairs, lambda p: F.when((p.a < half) != (p.b < half), 1.0).otherwise(0.0)))
            runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            products = total(F.transform(pairs, lambda p: (p.a - middle) * (p.b - middle)))
            serial = F.abs(products) / ((size * size - 1) / 12) / F.sqrt(n - 1)
            return F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(serial), F.lit(1 / 3)) * 3

        return F.element_at(F.transform(F.array(digits), scores), 1)

    p = tested(len(ENCODINGS) - 1)
    for i in range(len(ENCODINGS) - 1):
        p = F.when(encoding == i, tested(i)).otherwise(p)
    step = F.least(F.floor(-F.log10(p) * P_STEPS), F.lit(P_STEPS * P_POWERS)).cast("int")
    return F.struct(encoding.alias("encoding"), F.floor(F.log2(F.length(value))).cast("int").alias("scale"), step.alias("step"))


def _candidates(text: Column) -> Column:
    """Long strings with letters, each as an array of itself and its long parts with their test results."""

    def parts(whole: Column) -> Column:
        inside = F.when(whole.value.rlike("[/_-]"), _spans(whole.value, PART, len(PATTERNS))).otherwise(F.array().cast(SPANS))
        return F.transform(
            F.filter(inside, lambda s: s.value.rlike("[A-Za-z]")),
            lambda s: F.struct(
                (whole.start + s.start).alias("start"), s.number.alias("number"), (whole.start + s.end).alias("end"),
                s.kind.alias("kind"), s.value.alias("value"),
            ),
        )

    found = F.filter(_spans(text, CANDIDATE, len(PATTERNS)), lambda s: s.value.rlike("[A-Za-z]"))
    return F.transform(
        F.transform(found, lambda s: F.concat(F.array(s), parts(s))),
        lambda spans: F.transform(spans, lambda s: F.struct(s.alias("span"), randomness(s.value).alias("test"))),
    )


def rejection_steps(tests: DataFrame) -> dict[tuple[int, int], int]:
    """For each encoding and length class, the p-value step from which strings are rejected as ordinary.

    ``tests`` counts strings (``n``) by ``encoding``, ``scale`` and ``step``.
    Only these counts reach the driver; there are at most some thousand.
    """
    classes: dict[tuple[int, int], dict[int, int]] = {}
    for row in tests.collect():
        classes.setdefault((row.encoding, row.scale), {})[row.step] = row.n
    cutoffs = {}
    for key, counts in classes.items():
        total, seen = sum(counts.values()), 0
        for step in sorted(counts, reverse=True):
            seen += counts[step]
            if 10 ** (-step / P_STEPS) <= FALSE_REJECTIONS * seen / total:
                cutoffs[key] = step
    return cutoffs


def find_secrets(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, the sorted spans of all secrets in each text, to every row.

    A span has ``start`` and ``end`` in code points, end exclusive, ``kind``, its
    ``number`` in the order of kinds, and ``value``. Kinds may overlap, but a
    random string within another span isn't reported again. Null and empty texts
    have none. A column of that name is replaced.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    tests = docs.select(F.inline(F.flatten(_candidates(text)))).groupBy("test").agg(F.count("*").alias("n")).select("test.*", "n")
    cutoffs = rejection_steps(saved(tests, "randomness_tests"))
    limit = F.lit(P_STEPS * P_POWERS + 1)

    def passes(test: Column) -> Column:
        chosen = limit
        for (encoding, scale), step in cutoffs.items():
            chosen = F.when((test.encoding == encoding) & (test.scale == scale), step).otherwise(chosen)
        return test.step < chosen

    kept = [docs[f"`{c}`"] for c in docs.columns if c != "secrets"]
    known = F.concat(*(_spans(text, pattern, i) for i, pattern in enumerate(PATTERNS)))
    found = docs.select(*kept, known.alias("__known"), _candidates(text).alias("__tested"))

    def new(c: Column) -> Column:
        return passes(c.test) & ~F.exists("__known", lambda k: (k.start < c.span.end) & (c.span.start < k.end))

    # The parts of a string count only if the whole string doesn't.
    chosen = F.transform("__tested", lambda c: F.when(new(c[0]), F.slice(c, 1, 1)).otherwise(F.filter(c, new)))
    random = F.transform(F.flatten(chosen), lambda c: c.span)
    secrets = F.sort_array(F.concat("__known", random)).alias("secrets")
    return found.select(*(f"`{c}`" for c in docs.columns if c != "secrets"), secrets)


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; spans that overlap count as one."""
    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, done.at + 1, span.start - done.at)
        longer = F.concat(done.text, between, F.lit(mask))
        return F.struct(
            F.greatest(done.at, span.end).alias("at"), F.when(span.start >= done.at, longer).otherwise(done.text).alias("text")
        )

    rest = F.aggregate(secrets, none, add, lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)
