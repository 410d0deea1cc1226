"""Named layer tables that all change together, when a complete run is released.

Each table has two places, of which every run fills the one not in use. The tables that
users query are views over the place of the last complete run. A run becomes complete by one
write: the log of its row counts, which all views look at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.profile import validate_columns
from flightlake.plans.layers import build_gold_star, silver_tables
from flightlake.schemas import STAT_COLUMNS
from flightlake.sources.catalog import LAYERS, TABLE_DDL
from flightlake.sources.versions import folder_exists

LOG_DDL = "run bigint, layer string, table_name string, rows_in bigint, rows_out bigint"


def _columns(layer: str, table: str) -> dict[str, str]:
    """The declared type of each column of a layer table."""
    return dict(column.split(" ") for column in TABLE_DDL[(layer, table)].split(", "))


class LayerRelease:
    """The nine layer tables under ``base``; ``prefix`` goes before their database names."""

    def __init__(self, spark: SparkSession, base: str, prefix: str = ""):
        self.spark, self.base, self.prefix = spark, base.rstrip("/"), prefix
        self.log = f"{self.base}/runs"

    def place(self, layer: str, table: str, run: int) -> str:
        return f"{self.base}/{layer}/{table}/place={run % 2}"

    def create(self) -> None:
        """Create the databases and views, and tables without rows where nothing has been released."""
        if not folder_exists(self.spark, self.log):
            for layer, tables in LAYERS.items():
                for table in tables:
                    self.spark.createDataFrame([], TABLE_DDL[(layer, table)]).write.mode("overwrite").parquet(self.place(layer, table, 0))
            self._complete(0, [(layer, table, 0, 0) for layer, tables in LAYERS.items() for table in tables])
        for layer, tables in LAYERS.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer}")
            for table in tables:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.prefix}{layer}.{table} AS SELECT {', '.join(_columns(layer, table))} "
                    f"FROM parquet.`{self.base}/{layer}/{table}` WHERE place = (SELECT max(run) % 2 FROM parquet.`{self.log}`)"
                )

    def last_run(self) -> int:
        return self.spark.read.parquet(self.log).agg(F.max("run")).first()[0]

    def report(self) -> DataFrame:
        """``layer``, ``table_name``, ``rows_in`` and ``rows_out`` of the last complete run."""
        return self.spark.read.parquet(self.log).where(F.col("run") == self.last_run()).drop("run")

    def _complete(self, run: int, counts: list[tuple]) -> None:
        rows = self.spark.createDataFrame([(run, *row) for row in counts], LOG_DDL)
        rows.coalesce(1).write.mode("append").parquet(self.log)  # one file, so all views switch at once

    def fill(self, layer: str, table: str, rows: DataFrame, run: int) -> tuple[DataFrame, int]:
        """Write a table for ``run``, its rows counted on the way; returns them as stored and their number."""
        seen, path = Observation(), self.place(layer, table, run)
        typed = rows.select(*(F.col(name).cast(kind) for name, kind in _columns(layer, table).items()))
        typed.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), seen.get["rows"]


def release_layer_tables(
    spark: SparkSession, raw: DataFrame, carriers: DataFrame, airports: DataFrame, base: str, prefix: str = ""
) -> DataFrame:
    """Run all layers over the inputs and let the nine tables show the result together.

    Until the last table is complete, and after a stop at any point, all show the run before (no
    rows if there was none). A new run over the same inputs leaves the same rows. Each table
    is made from the stored rows of the layer before. Returns one row for each table with the
    rows that it took in and those that it holds, counted while they were written.
    """
    validate_columns(raw)
    release = LayerRelease(spark, base, prefix)
    release.create()
    run, counts = release.last_run() + 1, []

    def filled(layer: str, tables: tuple[DataFrame, ...], rows_in: list[int] | None = None) -> tuple[list[DataFrame], list[int]]:
        results = [release.fill(layer, name, rows, run) for name, rows in zip(LAYERS[layer], tables, strict=True)]
        held = [number for _, number in results]
        counts.extend((layer, *row) for row in zip(LAYERS[layer], rows_in or held, held, strict=True))
        return [rows for rows, _ in results], held

    bronze, received = filled("bronze", (raw.select(*STAT_COLUMNS), carriers, airports))  # stored as they come in
    silver, cleaned = filled("silver", silver_tables(*bronze), received)
    star = build_gold_star(spark, *silver)
    filled("gold", (star.dim_carrier, star.dim_airport, star.fact), [cleaned[0]] * 3)
    release._complete(run, counts)
    return release.report()
