"""Portable column functions: dates, strings, arrays and aggregates.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from strata.functions.aggregates import any_value, bool_or, listagg, listagg_limit, listagg_ordered
from strata.functions.arrays import array_append, array_concat, array_construct
from strata.functions.dates import (
    current_timestamp,
    current_timestamp_ntz,
    current_timestamp_utc,
    date_spine,
    date_trunc,
    dateadd,
    datediff,
    elapsed_micros,
    generate_series,
    intervals_between,
    last_day,
    period_start,
)
from strata.functions.strings import (
    cast_bool_to_text,
    concat,
    hash_text,
    length,
    null_safe_equals,
    position,
    regex_prefix_match,
    replace,
    right,
    safe_cast,
    split_part,
)

__all__ = [
    "any_value", "array_append", "array_concat", "array_construct", "bool_or", "cast_bool_to_text",
    "concat", "current_timestamp", "current_timestamp_ntz", "current_timestamp_utc", "date_spine", "date_trunc", "dateadd", "datediff", "elapsed_micros", "generate_series", "hash_text",
    "intervals_between", "last_day", "length", "listagg", "listagg_limit", "listagg_ordered",
    "null_safe_equals", "period_start", "position", "regex_prefix_match", "replace", "right",
    "safe_cast", "split_part",
]
