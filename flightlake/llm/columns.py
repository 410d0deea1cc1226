"""Names for helper columns that no input column has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(rows: DataFrame, stem: str) -> str:
    """``stem``, with as many underscores behind it as make it differ from every column, whatever the case."""
    taken = {name.lower() for name in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
