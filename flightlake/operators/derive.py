"""Row-level derived measures added in the gold build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.schemas import CAUSE_MINUTES

ON_TIME_THRESHOLD = 15


def derive_on_time_flag(
    df: DataFrame, threshold: float = ON_TIME_THRESHOLD, delay: str = "arr_delay", out: str = "on_time_flag"
) -> DataFrame:
    """Add ``out``: 1 when ``delay`` is below ``threshold``, else 0; a NULL delay gives 0.

    The threshold applies to the row's stored monthly delay total, not to single flights.
    """
    return df.withColumn(out, F.when(F.col(delay) < threshold, F.lit(1)).otherwise(F.lit(0)))


def derive_total_delay(
    df: DataFrame, columns: tuple[str, ...] | list[str] = CAUSE_MINUTES, out: str = "total_delay"
) -> DataFrame:
    """Add ``out``, the sum of the cause-minute ``columns`` with NULL counted as 0; never NULL.

    The result keeps the input's numeric type, so integer minutes add up to an integer.
    """
    total = None
    for c in columns:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return df.withColumn(out, total)


def add_derived_fields(df: DataFrame, threshold: float = ON_TIME_THRESHOLD) -> DataFrame:
    """Both derived measures of the gold fact."""
    return df.transform(derive_on_time_flag, threshold).transform(derive_total_delay)
