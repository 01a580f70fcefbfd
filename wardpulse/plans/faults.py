"""Group incidents and decisions by underlying fault using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.geo import axis_overlap
from wardpulse.functions.rules import WINDOW, is_active_decision, is_new
from wardpulse.functions.text import is_non_empty
from wardpulse.functions.time import elapsed_micros, time_bucket_index, slot_start
from wardpulse.operators.components import with_component
from wardpulse.operators.decision_log import final_decisions
from wardpulse.operators.incidents import incident_reports
from wardpulse.operators.joins import Lookup
from wardpulse.operators.spatial import ZoneGrid, zone_of
from wardpulse.schemas import GROUP, ZONE, ZONE_AND_TYPE
from wardpulse.session import materialize
from wardpulse.sources.tables import read_table

ADJACENT_DEGREES = 0.003


def duplicate_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents opened in the same window, zone and type, including transitive matches,
    and use the id of each group's earliest incident as the canonical id.

    Ids within a window are linked to the minimum id rather than pairwise.
    """
    incident_windows = materialize(
        incident_reports(read_table(spark, data_dir, "reports"))
        .filter(is_new())
        .withColumn("window_start", slot_start("reported_at", WINDOW))
        .groupBy(*GROUP, "incident_id")
        .agg(F.min("reported_at").alias("opened_ts"))
    )
    shared_windows = (
        incident_windows.filter(
            is_non_empty("district")
            & is_non_empty("neighborhood")
            & is_non_empty("type")
        )
        .groupBy(*GROUP)
        .agg(F.min("incident_id").alias("a"), F.count("*").alias("incidents"))
        .filter(F.col("incidents") > 1)
    )
    edges = (
        Lookup(shared_windows, GROUP)
        .join(incident_windows)
        .withColumnRenamed("incident_id", "b")
    )
    incidents = incident_windows.groupBy("incident_id").agg(
        F.min("opened_ts").alias("opened_ts")
    )
    incidents = materialize(with_component(incidents, "incident_id", edges))
    groups = incidents.groupBy("component").agg(
        F.min(F.struct("opened_ts", "incident_id"))["incident_id"].alias("earliest_id"),
        F.count("*").alias("members"),
    )
    return (
        Lookup(groups.filter(F.col("members") > 1), ["component"])
        .join(incidents, "left")
        .select(
            "incident_id",
            F.coalesce("earliest_id", "incident_id").alias("canonical_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
        )
    )


def _adjacent_zones(zones: DataFrame) -> DataFrame:
    """Return adjacent (zone, ``neighbour``) pairs, keyed by the zone with the smaller bounding box.

    This avoids a high join fan-out for a large zone with many neighbours.
    """
    box, other = F.col("box"), F.col("other")
    within_margin = [
        axis_overlap(box, other, axis) >= -ADJACENT_DEGREES for axis in ("lat", "lon")
    ]
    return (
        ZoneGrid(zones, margin=ADJACENT_DEGREES)
        .pairs(within_margin[0] & within_margin[1] & (zone_of(box) != zone_of(other)))
        .select(
            *[other[name].alias(name) for name in ZONE], zone_of(box).alias("neighbour")
        )
        .distinct()
    )


def _outage_edges(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Build edges between same-type nodes in the same or adjacent zones, at most a window apart."""
    same_zone = nodes.select(
        "*", F.struct(*ZONE).alias("neighbour"), F.lit(1).alias("step")
    )
    cross_zone = Lookup(_adjacent_zones(zones), ZONE).join(nodes)
    probes = same_zone.unionByName(
        cross_zone.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    ).select(
        "neighbour.*",
        "type",
        (F.col("slot") + F.col("step")).alias("slot"),
        F.struct("node", "first_start", "last_start").alias("origin"),
    )
    gap_micros = F.greatest(
        elapsed_micros("origin.last_start", "first_start"),
        elapsed_micros("last_start", "origin.first_start"),
    )
    return (
        probes.join(nodes, [*ZONE_AND_TYPE, "slot"])
        .filter(gap_micros <= WINDOW)
        .select(F.col("origin.node").alias("a"), F.col("node").alias("b"))
    )


def outage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active decisions across adjacent zones and consecutive windows into outage areas.

    Each graph node holds the decisions (normally one) for a zone, type and ten-minute bucket.
    """
    zones = read_table(spark, data_dir, "zones")
    log = read_table(spark, data_dir, "decision_log").dropna(subset=ZONE_AND_TYPE)
    known_zone_log = Lookup(zones.select(*ZONE).distinct(), ZONE).join(
        log.select(*GROUP, "batch_id", "decision_reason"), "semi"
    )
    node_key = [*ZONE_AND_TYPE, "slot"]
    active_decisions = materialize(
        final_decisions(known_zone_log, "decision_reason")
        .filter(is_active_decision())
        .select(*GROUP, time_bucket_index("window_start", WINDOW).alias("slot"))
    )
    nodes = materialize(
        active_decisions.groupBy(*node_key)
        .agg(
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    labels = with_component(
        nodes.select(*node_key, "node"), "node", _outage_edges(nodes, zones)
    )
    active_decisions = materialize(
        active_decisions.join(labels, node_key).select(*GROUP, "component")
    )
    areas = active_decisions.groupBy("component").agg(
        F.min(F.struct("window_start", *ZONE)).alias("least"),
        F.count("*").alias("area_members"),
        F.count_distinct(*ZONE).alias("area_zones"),
    )
    return (
        Lookup(areas, ["component"])
        .join(active_decisions)
        .select(
            *GROUP,
            F.col("least.window_start").alias("area_start"),
            *[F.col(f"least.{name}").alias(f"area_{name}") for name in ZONE],
            "area_members",
            "area_zones",
        )
    )
