"""Tables stored in declared types: values that don't fit become NULL and are listed whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.schemas import CAUSE_COUNTS, DIM_WIDTHS


@dataclass(frozen=True)
class Whole:
    """Whole numbers: the nearest one, halves away from zero."""

    def fitted(self, column: str) -> Column:
        return F.round(F.col(column).cast("double")).try_cast("int")


@dataclass(frozen=True)
class Text:
    """Texts of at most ``width`` characters."""

    width: int

    def fitted(self, column: str) -> Column:
        return F.when(F.char_length(column) <= self.width, F.col(column))


# What the gold tables declare beyond the types they are built with.
GOLD_TYPES = {
    "dim_carrier": {column: Text(width) for column, width in DIM_WIDTHS["dim_carrier"].items()},
    "dim_airport": {column: Text(width) for column, width in DIM_WIDTHS["dim_airport"].items()},
    "fact_flight_performance": dict.fromkeys(CAUSE_COUNTS, Whole()),
}
GOLD_IDS = {"dim_carrier": "carrier_id", "dim_airport": "airport_id", "fact_flight_performance": "flight_id"}


def fit_to_types(rows: DataFrame, table: str, types: dict[str, Whole | Text], id_col: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in their declared types, and a row for each value that doesn't fit: table_name, column_name, id, value.

    Such a value is NULL in its row, which stays. NULL always fits.
    """
    rejected = [
        F.when(F.col(column).isNotNull() & kind.fitted(column).isNull(), F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")))
        for column, kind in types.items()
    ]
    listed = rows.select(F.col(id_col).cast("long").alias("id"), F.explode(F.array_compact(F.array(*rejected))).alias("_v"))
    rejects = listed.select(F.lit(table).alias("table_name"), "_v.column_name", "id", "_v.value")
    return rows.withColumns({column: kind.fitted(column) for column, kind in types.items()}), rejects
