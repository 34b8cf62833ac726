"""Vehicle identity groups: staged VINs linked by a shared plate and state, to the transitive closure.

The links form a bipartite graph between VINs and (plate, state) keys, so a
plate shared by many VINs adds one edge per VIN instead of one per pair.
Connected components come from iterative minimum-label propagation with
pointer jumping (each VIN also adopts its label's label), which needs about
log(diameter) rounds on long chains. Every round is written to the shared
checkpoint folder and read back, so lineage stays short and a lost executor
recomputes only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.tables import materialise


def link_edges(staging: DataFrame) -> DataFrame:
    """Distinct (vin, key) edges for rows with a non-null plate and state."""
    return (
        staging.filter(F.col("vin").isNotNull() & F.col("license_plate").isNotNull() & F.col("state").isNotNull())
        .select("vin", F.to_json(F.struct("license_plate", "state")).alias("key"))
        .distinct()
    )


def connected_vins(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(vin, label) where label is the smallest VIN of the VIN's component.

    Labels only ever get smaller, so the rounds end.
    """
    labels = materialise(nodes.select("vin", F.col("vin").alias("label")), "identity-labels")
    edges = materialise(edges, "identity-edges")
    while True:
        key_min = edges.join(labels, "vin").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_min, "key").groupBy("vin").agg(F.min("key_label").alias("via"))
        step = labels.join(via_keys, "vin", "left").select(
            "vin", F.least("label", F.coalesce("via", "label")).alias("label")
        )
        jumped = (
            step.alias("s")
            .join(step.alias("t"), F.col("s.label") == F.col("t.vin"), "left")
            .select(F.col("s.vin").alias("vin"), F.least("s.label", F.coalesce("t.label", "s.label")).alias("label"))
        )
        jumped = materialise(jumped, "identity-labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "vin").filter(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels


def vehicle_identity_groups(staging: DataFrame) -> DataFrame:
    """Per distinct VIN: its group (smallest VIN of the component) and the group's size."""
    nodes = staging.filter(F.col("vin").isNotNull()).select("vin").distinct()
    labels = connected_vins(nodes, link_edges(staging))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("vin", F.col("label").alias("group_id"), "group_size")
