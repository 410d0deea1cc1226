"""Closest lookup entries for codes that the lookups lack, by the edit distance of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.checks import unmatched_lookup_codes
from flightlake.session import stored

GRAM = 3  # letters in a group
EDGES = ("^", "$")


def _grams(name: str) -> Column:
    """The groups of letters in a name, its two ends marked."""
    marked = F.concat(F.lit(EDGES[0]), F.col(name), F.lit(EDGES[1]))
    last = F.greatest(F.char_length(marked) - GRAM + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(marked, at, F.lit(GRAM))))


def closest_names(names: DataFrame, entries: DataFrame) -> DataFrame:
    """``kind``, ``name``, ``entry`` and ``distance`` for the entries of the same kind at the smallest edit distance from each name.

    Both tables have ``kind`` and a text. Each group of letters knows three entries that hold it;
    the nearest of those that a name meets bounds its distance. Only entries whose length is
    within that bound can be as near, so lengths are the join key, and a comparison stops at the bound.
    """
    entries = stored(entries.select("kind", "entry").distinct().withColumn("length", F.char_length("entry")))
    names = stored(names.select("kind", "name").distinct())
    by_gram = entries.select("kind", "entry", F.explode(_grams("entry")).alias("gram")).groupBy("kind", "gram")
    known = by_gram.agg(F.array(F.min("entry"), F.max("entry"), F.min_by("entry", F.xxhash64("entry"))).alias("some"))
    met = names.select("kind", "name", F.explode(_grams("name")).alias("gram")).join(known, ["kind", "gram"])
    near = met.select("kind", "name", F.explode("some").alias("entry")).groupBy("kind", "name").agg(
        F.min(F.levenshtein("name", "entry")).alias("near")
    )
    shortest = entries.groupBy("kind").agg(F.min("length").alias("shortest"))
    size = F.char_length("name")
    bounded = names.join(shortest, "kind").join(near, ["kind", "name"], "left").withColumn(
        "bound", F.coalesce("near", F.greatest(size, F.col("shortest")))
    )
    asked = bounded.select("kind", "name", "bound", F.explode(F.sequence(F.greatest(size - F.col("bound"), F.lit(0)), size + F.col("bound"))).alias("length"))
    compared = asked.join(entries, ["kind", "length"]).withColumn("distance", F.levenshtein("name", "entry"))
    best = Window.partitionBy("kind", "name").orderBy("distance")
    within = compared.where(F.col("distance") <= F.col("bound"))
    return within.withColumn("_rank", F.rank().over(best)).where("_rank = 1").select("kind", "name", "entry", "distance")


def suggest_lookup_entries(silver: DataFrame, silver_carriers: DataFrame, silver_airports: DataFrame) -> DataFrame:
    """For each name of each code without a lookup entry, the entries whose names come closest, ties included.

    The lookup of airports names no city, so only what follows the first ``: `` of an airport name
    counts. Entries without a code are suggested too; null and empty names take no part.
    """
    missing = unmatched_lookup_codes(silver, silver_carriers, silver_airports).select("kind", "code")
    field = F.when(F.instr("airport_name", ": ") > 0, F.expr("substring(airport_name, instr(airport_name, ': ') + 2)")).otherwise(F.col("airport_name"))
    used = silver.select(F.lit("carrier").alias("kind"), F.col("carrier").alias("code"), F.col("carrier_name").alias("name")).unionByName(
        silver.select(F.lit("airport").alias("kind"), F.col("airport").alias("code"), field.alias("name"))
    )
    names = stored(used.where("name != ''").distinct().join(missing, ["kind", "code"]))
    entries = silver_carriers.select(F.lit("carrier").alias("kind"), F.col("carrier").alias("lookup_code"), F.col("carrier_name").alias("entry")).unionByName(
        silver_airports.select(F.lit("airport").alias("kind"), F.col("iata_code").alias("lookup_code"), F.col("name").alias("entry"))
    )
    entries = stored(entries.where("entry != ''").distinct())
    closest = closest_names(names, entries)
    return names.join(closest, ["kind", "name"]).join(entries, ["kind", "entry"]).select(
        "kind", "code", "name", "lookup_code", F.col("entry").alias("lookup_name"), "distance"
    )
