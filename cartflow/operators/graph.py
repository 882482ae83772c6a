"""Connected components of entities linked through shared groups.

Entities (customers) are linked when they share a group (a session).  The
components are found by label propagation on the entity-group membership
table itself, never on entity pairs: each round, every group takes the
smallest label among its members, and every member takes the smallest label
among its groups.  A group with a huge membership is one partially
aggregated ``min``, not a quadratic pair list.  After each round every
entity also takes the label of its label (pointer jumping), so a long chain
settles in a logarithmic number of rounds instead of one round per link.
The labels are checkpointed every round (to the session's checkpoint
directory) so the lineage stays short and a lost executor only recomputes the
last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_components(memberships: DataFrame, entity: str, group: str) -> DataFrame:
    """(entity, component, component_size) for every entity linked to at least one other.

    ``component`` is the smallest entity id in the connected component.
    ``memberships`` holds (entity, group) rows; nulls are ignored and
    repeats do not matter.
    """
    m = (
        memberships.where(F.col(entity).isNotNull() & F.col(group).isNotNull())
        .select(entity, group)
        .distinct()
    )
    linking = m.groupBy(group).agg(F.count(F.lit(1)).alias("_members")).where(F.col("_members") >= 2)
    m = m.join(linking.select(group), group, "left_semi").checkpoint(eager=True)
    labels = m.select(entity).distinct().withColumn("_label", F.col(entity)).checkpoint(eager=True)
    while True:  # labels only ever fall, so this ends
        group_label = m.join(labels, entity).groupBy(group).agg(F.min("_label").alias("_group_label"))
        new = m.join(group_label, group).groupBy(entity).agg(F.min("_group_label").alias("_label"))
        hop = new.select(F.col(entity).alias("_via"), F.col("_label").alias("_hop"))
        new = (
            new.join(hop, new["_label"] == hop["_via"], "left")
            .select(entity, F.least("_label", F.coalesce("_hop", "_label")).alias("_label"))
            .checkpoint(eager=True)
        )
        changed = (
            new.join(labels.withColumnRenamed("_label", "_old"), entity)
            .where(F.col("_label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "_label").select(entity, F.col("_label").alias("component"), "component_size")


def shared_session_customer_groups(kept_web: DataFrame) -> DataFrame:
    """Customers linked, directly or through others, by sharing a session: (customer_id, group_id, group_size)."""
    comps = linked_components(kept_web.select("customer_id", "session"), "customer_id", "session")
    return comps.select("customer_id", F.col("component").alias("group_id"), F.col("component_size").alias("group_size"))
