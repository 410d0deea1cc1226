"""Expected-result SQL, written independently for DuckDB, stating what each query returns.

Each ``<query>.sql`` is a final SELECT over the common table expressions of
``common.sql`` (silver rows, cleaned lookups, enriched rows and fact rows), which read
the input tables registered as views under their own names. Tests run the text in
DuckDB and compare the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "common.sql"
    )


def expected_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    common = _text("common").strip().rstrip(",")
    body = _text(name).strip()
    if body[:5].upper() == "WITH ":
        return "WITH " + common + ",\n" + body[5:]
    return "WITH " + common + "\n" + body
