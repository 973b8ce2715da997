"""String, cast and comparison functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat(*parts: Column | str) -> Column:
    """Concatenation; NULL if any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def hash_text(value: Column | str) -> Column:
    """Lower-case hex MD5 of the value's text (UTF-8); NULL stays NULL."""
    return F.md5(_col(value).cast("string"))


def length(value: Column | str) -> Column:
    """Length in characters."""
    return F.length(_col(value))


def position(substring_text: Column | str, string_text: Column | str) -> Column:
    """1-based index of the first occurrence of the substring; 0 when absent.

    Note the argument order: the substring comes first.
    """
    sub = substring_text if isinstance(substring_text, Column) else F.lit(substring_text)
    return F.position(sub, _col(string_text))


def replace(string_text: Column | str, search: str | Column, replacement: str | Column) -> Column:
    """Replace every literal occurrence; a NULL replacement gives NULL."""
    s = search if isinstance(search, Column) else F.lit(search)
    r = replacement if isinstance(replacement, Column) else F.lit(replacement)
    return F.replace(_col(string_text), s, r)


def right(string_text: Column | str, length_expression: int | Column) -> Column:
    """Last n characters; 0 gives '', and a negative n the text from that place on."""
    n = length_expression if isinstance(length_expression, Column) else F.lit(length_expression)
    return F.when(n == 0, F.lit("")).when(n < 0, F.substr(_col(string_text), -n)).otherwise(
        F.right(_col(string_text), n)
    )


def split_part(string_text: Column | str, delimiter_text: str | Column, part_number: int | Column) -> Column:
    """The n-th piece of the text split on a plain-text delimiter; '' past the end.

    The delimiter may be a literal or a column.
    """
    d = delimiter_text if isinstance(delimiter_text, Column) else F.lit(delimiter_text)
    n = part_number if isinstance(part_number, Column) else F.lit(part_number)
    return F.split_part(_col(string_text), d, n)


def cast_bool_to_text(value: Column | str) -> Column:
    """'true', 'false' or NULL."""
    return _col(value).cast("boolean").cast("string")


def safe_cast(value: Column | str, data_type: str) -> Column:
    """Cast that gives NULL instead of failing."""
    return _col(value).try_cast(data_type)


def null_safe_equals(a: Column | str, b: Column | str) -> Column:
    """Equality where two NULLs are equal; never NULL."""
    return _col(a).eqNullSafe(_col(b))


def regex_prefix_match(value: Column | str, pattern: str) -> Column:
    """True when the pattern matches at the start of the value's text.

    NULL never matches.
    """
    text = _col(value).cast("string")
    return F.coalesce(text.rlike("^(?:" + pattern + ")"), F.lit(False))
