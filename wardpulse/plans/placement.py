"""Assign reports to zones by their coordinates and validate the reported zones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_if, sum_columns
from wardpulse.functions.geo import box_holds, distance_to_box, is_valid_coordinate
from wardpulse.functions.text import normalize_name
from wardpulse.operators.spatial import ZoneGrid, zone_of
from wardpulse.schemas import POSITION, ZONE
from wardpulse.sources.tables import read_table

NEAREST_ZONE_DEGREES = 0.01
DISTANCE_DECIMALS = 9


def _zone_columns(struct_path: str) -> list[Column]:
    return [F.col(f"{struct_path}.{name}").alias(f"zone_{name}") for name in ZONE]


def _with_in_catalog(reported_zones: DataFrame, zones: DataFrame) -> DataFrame:
    catalog = zones.select(*ZONE).distinct().withColumn("in_catalog", F.lit(True))
    return reported_zones.join(catalog, list(ZONE), "left").fillna(
        {"in_catalog": False}
    )


def zone_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to a catalog zone by its coordinates, ignoring its reported zone."""
    reports = read_table(spark, data_dir, "reports").select(
        "report_id", "kafka_ts", *POSITION
    )
    assignments = ZoneGrid(read_table(spark, data_dir, "zones")).assign(reports)
    return assignments.select(*reports.columns, *_zone_columns("zone"), "zone_count")


def zone_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each reported zone against its reports' coordinates, since decisions trust that zone."""
    zones = read_table(spark, data_dir, "zones")
    reported_positions = (
        read_table(spark, data_dir, "reports")
        .groupBy(*ZONE, *POSITION)
        .agg(F.count("*").alias("report_count"))
    )
    box = F.col("box")
    # Null if no bounding box contains the position, else whether one in the reported zone does.
    in_reported_zone = F.bool_or(
        F.when(box.isNotNull(), zone_of(box) == F.struct(*ZONE))
    )
    match_kind = (
        F.when(F.isnull("incident_lat") | F.isnull("incident_lon"), "no_position")
        .when(F.col("as_claimed"), "inside_claimed")
        .when(~F.col("as_claimed"), "inside_other")
        .otherwise("outside_all")
    )
    match_kinds = ("no_position", "inside_claimed", "inside_other", "outside_all")
    counts = (
        ZoneGrid(zones)
        .summarize(
            reported_positions, box_holds(box), in_reported_zone.alias("as_claimed")
        )
        .groupBy(*ZONE)
        .agg(
            *sum_columns("report_count"),
            *[
                sum_if(match_kind == name, "report_count").alias(name)
                for name in match_kinds
            ],
        )
    )
    return _with_in_catalog(counts, zones).select(
        *ZONE, "in_catalog", "report_count", *match_kinds
    )


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone in range, if any, for each position outside all zone bounding boxes."""
    positions = (
        read_table(spark, data_dir, "reports")
        .filter(is_valid_coordinate())
        .select(*POSITION)
    )
    box = F.col("box")
    distance = F.round(distance_to_box(box), DISTANCE_DECIMALS)
    candidate = F.struct(distance.alias("distance_deg"), zone_of(box).alias("zone"))
    radius = NEAREST_ZONE_DEGREES + 10**-DISTANCE_DECIMALS
    nearest = F.min(
        F.when(box.isNotNull() & (distance <= NEAREST_ZONE_DEGREES), candidate)
    )
    grid = ZoneGrid(read_table(spark, data_dir, "zones"), margin=radius)
    unmatched = (
        grid.summarize(
            positions.distinct(), box_holds(box), F.count(box).alias("holders")
        )
        .filter(F.col("holders") == 0)
        .drop("holders")
    )
    assignments = grid.summarize(
        unmatched, distance_to_box(box) <= radius, nearest.alias("nearest")
    )
    return assignments.select(
        *POSITION, *_zone_columns("nearest.zone"), "nearest.distance_deg"
    )


def zone_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reported zones to the catalog, ignoring case, surrounding whitespace and Unicode form.

    Each spelling variant splits a decision group.
    """
    zones = read_table(spark, data_dir, "zones").select(*ZONE).distinct()
    normalized_keys = {f"plain_{name}": normalize_name(name) for name in ZONE}
    canonical_names = (
        zones.withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(F.count("*").alias("alike"), F.min(F.struct(*ZONE)).alias("spelling"))
    )
    reports = read_table(spark, data_dir, "reports")
    reported_zones = reports.groupBy(*ZONE).agg(F.count("*").alias("report_count"))
    kind = (
        F.when(F.col("in_catalog"), "exact")
        .when(F.col("alike") == 1, "repaired")
        .when(F.col("alike") > 1, "ambiguous")
        .otherwise("unknown")
    )
    zone = F.when(kind == "exact", F.struct(*ZONE)).when(
        kind == "repaired", F.col("spelling")
    )
    return (
        _with_in_catalog(reported_zones, zones)
        .withColumns(normalized_keys)
        .join(canonical_names, list(normalized_keys), "left")
        .withColumn("zone", zone)
        .select(*ZONE, "report_count", kind.alias("match_kind"), *_zone_columns("zone"))
    )
