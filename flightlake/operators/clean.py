"""Cleaning rules that turn bronze statistics into silver, and lookup normalisation.

Silver applies, in order: drop exact repeats, cast arr_flights to int and drop rows
without it, add the month's first day, normalise three text columns, drop corrupt rows.
Repeats are dropped before normalising, so rows that differ only in case or padding
both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions import clean_text, month_start, to_whole_int
from flightlake.schemas import STAT_COLUMNS

# Text columns of the statistics that silver normalises; the airport code is left as read.
CATEGORICAL_COLUMNS = ("carrier", "carrier_name", "airport_name")


def drop_exact_duplicates(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Keep one row of each group equal in ``columns`` (all columns by default); NULLs are equal.

    Planned as a partial hash aggregate before the shuffle, so a group of many copies
    collapses on the map side instead of landing whole on one task.
    """
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def cast_and_drop_missing(df: DataFrame, flights: str = "arr_flights", delay: str = "arr_delay") -> DataFrame:
    """Make ``flights`` an int (fraction dropped, out of range to NULL) and drop rows where it is NULL.

    ``delay`` is kept as a double. Nothing is imputed.
    """
    return df.withColumns(
        {flights: to_whole_int(flights), delay: F.col(delay).try_cast("double")}
    ).filter(F.col(flights).isNotNull())


def derive_month_date(df: DataFrame, year: str = "year", month: str = "month", out: str = "date") -> DataFrame:
    """Add ``out``, the first day of the row's reporting month; NULL for an invalid month, row kept."""
    return df.withColumn(out, month_start(year, month))


def normalize_categoricals(df: DataFrame, columns: list[str] | tuple[str, ...] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Trim U+0020 spaces and upper-case ``columns``; every other column is untouched."""
    return df.withColumns({c: clean_text(c) for c in columns})


def filter_corrupt_rows(df: DataFrame, flights: str = "arr_flights", delay: str = "arr_delay") -> DataFrame:
    """Keep rows with ``flights >= 0`` and ``delay >= 0``; zero is kept and NULL in either drops the row."""
    return df.filter((F.col(flights) >= 0) & (F.col(delay) >= 0))


def normalize_all_strings(df: DataFrame) -> DataFrame:
    """Trim and upper-case every string column found in the schema; other types are left alone."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: clean_text(c) for c in strings}) if strings else df


def clean_statistics(bronze: DataFrame) -> DataFrame:
    """Silver statistics: the 21 statistic columns of bronze through the five rules in order."""
    return (
        bronze.select(*STAT_COLUMNS)
        .transform(drop_exact_duplicates)
        .transform(cast_and_drop_missing)
        .transform(derive_month_date)
        .transform(normalize_categoricals)
        .transform(filter_corrupt_rows)
    )
