"""Column-level functions: missing tokens, exact numbers, dates and names.

All of them build JVM-side Column expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from solelake.functions.dates import calendar_names, is_day_first_date, parse_day_first, require_day_first
from solelake.functions.names import camel_case, camel_case_names
from solelake.functions.nulls import MISSING_TOKENS, null_if_missing
from solelake.functions.numbers import (
    is_finite_number,
    is_negative_number,
    round_half_up,
    to_decimal,
    to_whole_number,
)

__all__ = [
    "MISSING_TOKENS", "null_if_missing",
    "is_finite_number", "is_negative_number", "to_decimal", "to_whole_number", "round_half_up",
    "is_day_first_date", "parse_day_first", "require_day_first", "calendar_names",
    "camel_case", "camel_case_names",
]
