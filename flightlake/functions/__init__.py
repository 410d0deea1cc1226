"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column``, so plans stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from flightlake.functions.expressions import (
    clean_text,
    month_start,
    percentage,
    ratio,
    sum_or_null,
    to_whole_int,
    valid_month,
)

__all__ = [
    "clean_text",
    "month_start",
    "percentage",
    "ratio",
    "sum_or_null",
    "to_whole_int",
    "valid_month",
]
