"""Learned views of punctuality: a seasonal forecast, an additive rate model and cause-mix clusters.

All fitting is done with Spark aggregations (or Spark ML), so the training data never
leaves the executors; only model tables with one row per carrier, airport or month are
joined back, broadcast when their size is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import percentage, ratio
from flightlake.schemas import CAUSE_MINUTES, CAUSES
from flightlake.session import materialize, stored


def delay_rate_forecast(facts: DataFrame, target_year: int = 2024, first_year: int = 2000) -> DataFrame:
    """Forecast each carrier's monthly delay percentage in ``target_year`` from earlier years.

    forecast = the carrier's level in its latest training year + its seasonal offset for
    the month (flight-weighted mean over training years of month rate minus year rate).
    Carriers without history use the all-carrier level and offsets. Clipped to 0-100.
    """
    sums = [F.sum("_d").alias("_yd"), F.sum("_n").alias("_yn")]
    counts = stored(
        facts.groupBy("carrier", "year", "month").agg(F.sum("arr_del15").alias("_d"), F.sum("arr_flights").alias("_n"))
    )
    monthly = counts.filter(F.col("year").between(first_year, target_year - 1) & F.col("month").between(1, 12))
    yearly = monthly.groupBy("carrier", "year").agg(*sums)
    gap = (
        monthly.join(yearly, ["carrier", "year"])
        .withColumn("_gap", percentage("_d", "_n") - percentage("_yd", "_yn"))
        .filter(F.col("_gap").isNotNull())
    )
    season = gap.groupBy("carrier", "month").agg(
        ratio(F.sum(F.col("_gap") * F.col("_n")), F.sum("_n")).alias("_season")
    )
    level = (
        yearly.filter(F.col("_yn") > 0)
        .groupBy("carrier")
        .agg(F.max_by(percentage("_yd", "_yn"), "year").alias("_level"))
    )
    all_monthly = monthly.groupBy("year", "month").agg(F.sum("_d").alias("_d"), F.sum("_n").alias("_n"))
    all_yearly = monthly.groupBy("year").agg(*sums)
    all_season = (
        all_monthly.join(all_yearly, "year")
        .withColumn("_gap", percentage("_d", "_n") - percentage("_yd", "_yn"))
        .filter(F.col("_gap").isNotNull())
        .groupBy("month")
        .agg(ratio(F.sum(F.col("_gap") * F.col("_n")), F.sum("_n")).alias("_all_season"))
    )
    all_level_row = (
        all_yearly.filter(F.col("_yn") > 0).agg(F.max_by(percentage("_yd", "_yn"), "year").alias("l")).first()
    )
    all_level = all_level_row["l"] if all_level_row else None

    target = counts.filter(F.col("year") == target_year)
    actual = target.filter(F.col("month").between(1, 12)).select(
        "carrier", "month", percentage("_d", "_n").alias("actual_percentage")
    )
    grid = target.select("carrier").distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    raw = (
        grid.join(level, "carrier", "left")
        .join(season, ["carrier", "month"], "left")
        .join(F.broadcast(all_season), "month", "left")
        .withColumn(
            "_f",
            F.coalesce("_level", F.lit(all_level).cast("double"))
            + F.coalesce("_season", "_all_season", F.lit(0.0)),
        )
    )
    forecast = F.least(F.greatest(F.col("_f"), F.lit(0.0)), F.lit(100.0))
    return raw.join(actual, ["carrier", "month"], "left").select(
        "carrier", F.col("month").cast("int"), forecast.alias("forecast_percentage"), "actual_percentage"
    )


def delay_rate_model(
    facts: DataFrame, test_year: int = 2024, rounds: int = 4, shrink: float = 500.0
) -> DataFrame:
    """Row-level delay rate from carrier, airport and calendar month, scored on ``test_year``.

    An additive model rate = mu + carrier + airport + month, fitted by backfitting
    flight-weighted mean residuals with shrinkage toward zero for thinly flown keys.
    The sums per carrier, airport and month hold all that the fit needs, so it reads the
    training rows once. Rows without a count of late arrivals are not learned from. Unseen
    keys contribute 0. Predictions are clipped to [0, 1].
    """
    rows = facts.filter(F.col("arr_flights") > 0)
    known = rows.filter((F.col("year") < test_year) & F.col("arr_del15").isNotNull())
    sums = (F.sum("arr_flights").cast("double").alias("_flights"), F.sum("arr_del15").cast("double").alias("_late"))
    train = materialize(known.groupBy("carrier", "airport", "month").agg(*sums), "training-sums")
    mu = train.agg(ratio(F.sum("_late"), F.sum("_flights")).alias("mu")).first()["mu"] or 0.0
    effects = {key: train.select(key).distinct().withColumn(f"_e_{key}", F.lit(0.0)) for key in ("carrier", "airport", "month")}

    def with_effects(df: DataFrame) -> DataFrame:
        out = df
        for key, table in effects.items():
            out = out.join(table, key, "left")
        return out.fillna(0.0, subset=[f"_e_{k}" for k in effects])

    for _ in range(rounds):
        for key in effects:
            others = sum((F.col(f"_e_{k}") for k in effects if k != key), F.lit(mu))
            residual = F.sum(F.col("_late") - F.col("_flights") * others)
            effect = (residual / (F.sum("_flights") + F.lit(shrink))).alias(f"_e_{key}")
            effects[key] = materialize(with_effects(train).groupBy(key).agg(effect), f"effect-{key}")

    test = rows.filter(F.col("year") == test_year)
    pred = F.lit(mu) + F.col("_e_carrier") + F.col("_e_airport") + F.col("_e_month")
    return with_effects(test).select(
        "year",
        "month",
        "carrier",
        "airport",
        F.col("arr_flights").cast("int"),
        ratio("arr_del15", "arr_flights").alias("actual_rate"),
        F.least(F.greatest(pred, F.lit(0.0)), F.lit(1.0)).alias("predicted_rate"),
    )


def airport_cause_clusters(facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster airports by the share of their delay minutes due to each cause (Spark ML k-means).

    Airports without delay minutes have no shares and no cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    sums = facts.groupBy("airport").agg(*[F.sum(m).alias(c) for c, m in zip(CAUSES, CAUSE_MINUTES)])
    filled = [F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSES]
    total = filled[0]
    for x in filled[1:]:
        total = total + x
    shares = materialize(sums.withColumn("total_minutes", total).select(
        "airport",
        "total_minutes",
        *[F.when(F.col("total_minutes") > 0, x / F.col("total_minutes")).alias(f"{c}_share") for c, x in zip(CAUSES, filled)],
    ), "cause-shares")
    share_cols = [f"{c}_share" for c in CAUSES]
    delayed = F.coalesce(F.col("total_minutes") > 0, F.lit(False))
    undecided = shares.filter(~delayed).select("airport", F.lit(None).cast("int").alias("cluster"), "total_minutes", *share_cols)
    features = VectorAssembler(inputCols=share_cols, outputCol="_features").transform(shares.filter(delayed))
    n_airports = features.limit(k + 1).count()
    if n_airports == 0:
        return undecided
    model = KMeans(k=min(k, n_airports), seed=seed, featuresCol="_features", predictionCol="cluster").fit(features)
    clustered = model.transform(features).select("airport", F.col("cluster").cast("int"), "total_minutes", *share_cols)
    return clustered.unionByName(undecided)
