"""Airport networks: connected components of airports linked by a carrier serving both in one month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import materialize


def connected_components(membership: DataFrame, node: str, group: str) -> DataFrame:
    """Label each node with the smallest node of its component; nodes sharing a group are linked.

    Min-label propagation over the node-group bipartite graph: a group takes the smallest
    label of its nodes, a node the smallest label of its groups, until nothing changes.
    Each round is two aggregations over the membership pairs, reduced map-side; the
    labels are written to the shared folder every round so the lineage stays short. Rounds grow with the
    component diameter, and no pair of nodes is ever materialised.
    """
    pairs = materialize(membership.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct(), "pairs")
    labels = materialize(pairs.select("n").distinct().withColumn("label", F.col("n")), "labels")
    while True:
        group_label = pairs.join(labels, "n").groupBy("g").agg(F.min("label").alias("glabel"))
        proposed = (
            pairs.join(group_label, "g")
            .groupBy("n")
            .agg(F.min("glabel").alias("new_label"))
        )
        updated = materialize(
            labels.join(proposed, "n", "left").select(
                "n",
                F.least("label", F.coalesce("new_label", "label")).alias("label"),
                (F.col("new_label") < F.col("label")).alias("_changed"),
            ),
            "labels",
        )
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.select("n", "label")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def carrier_airport_components(facts: DataFrame) -> DataFrame:
    """Per airport: its component (smallest airport code in it) and the component's size."""
    served = facts.filter((F.col("arr_flights") > 0) & F.col("year").isNotNull() & F.col("month").isNotNull())
    membership = served.select(
        "airport",
        F.struct("carrier", "year", "month").alias("carrier_month"),
    )
    comps = connected_components(membership, "airport", "carrier_month")
    sizes = comps.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, F.col("component") == F.col("_c")).select("airport", "component", "component_size")
