"""Column-level building blocks: each function returns a native Spark ``Column``."""
from pedalflow.functions.parsing import (
    file_name_of_path,
    is_nan_text,
    lenient_casts,
    month_key,
    parse_double,
    parse_int,
    parse_timestamp,
    parse_year,
    trimmed,
)
from pedalflow.functions.render import parse_pairs, render_pairs

__all__ = [
    "file_name_of_path",
    "is_nan_text",
    "lenient_casts",
    "month_key",
    "parse_double",
    "parse_int",
    "parse_pairs",
    "parse_timestamp",
    "parse_year",
    "render_pairs",
    "trimmed",
]
