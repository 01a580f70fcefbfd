"""Maintain the zone catalog from submitted CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.geo import box_has_area, axis_overlap
from wardpulse.operators.joins import Lookup
from wardpulse.operators.spatial import ZoneGrid, zone_of
from wardpulse.operators.zone_files import OK, validate_files, load_lines
from wardpulse.schemas import BOUNDS, ZONE
from wardpulse.session import resolve_output_dir
from wardpulse.sinks.tables import publish
from wardpulse.sources.tables import read_table

log = logging.getLogger(__name__)


def zone_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted zone file and return its status, line counts and first bad line."""
    return validate_files(read_table(spark, data_dir, "zone_lines"))


def _load_and_record_rejects(lines: DataFrame, target_dir: str) -> DataFrame:
    """The boxes of the good files. The others are listed in the table ``folder/rejected_files``."""
    rejected_path = f"{target_dir}/rejected_files"
    rejected = publish(
        validate_files(lines).filter(F.col("verdict") != OK), rejected_path
    )
    if not rejected.isEmpty():
        log.warning(
            "Some zone files were refused or hold no zones; they are listed in %s",
            rejected_path,
        )
    return load_lines(lines, rejected)


def zone_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load zone boxes from raw CSV lines into a table, rejecting files with a non-numeric bound."""
    lines = read_table(spark, data_dir, "zone_lines")
    target_dir = resolve_output_dir(spark, output_dir, "zone_file_load")
    return publish(_load_and_record_rejects(lines, target_dir), f"{target_dir}/zones")


def merge_into_catalog(zones: DataFrame, submitted: DataFrame) -> DataFrame:
    """Upsert each zone's latest valid bounding box into the catalog, replacing all its boxes."""
    latest_line = F.max(F.struct("file_id", "line_no", *BOUNDS)).alias("line")
    latest_boxes = Lookup(
        submitted.filter(box_has_area()).groupBy(*ZONE).agg(latest_line), ZONE
    )
    existing_zones = (
        zones.select(*ZONE).distinct().withColumn("action", F.lit("updated"))
    )
    upserted = latest_boxes.rows.join(existing_zones, list(ZONE), "left").select(
        *ZONE,
        *[f"line.{bound}" for bound in BOUNDS],
        F.coalesce("action", F.lit("inserted")).alias("action"),
        "line.file_id",
    )
    unchanged = latest_boxes.join(zones.select(*ZONE, *BOUNDS), "anti").distinct()
    return upserted.unionByName(
        unchanged.withColumn("action", F.lit("kept")), allowMissingColumns=True
    )


def zones_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submitted files into the catalog, using the latest valid line for each zone."""
    zones, lines = (
        read_table(spark, data_dir, table) for table in ("zones", "zone_lines")
    )
    target_dir = resolve_output_dir(spark, output_dir, "zones_upsert")
    return publish(
        merge_into_catalog(zones, _load_and_record_rejects(lines, target_dir)),
        f"{target_dir}/zones",
    )


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone pairs with overlapping bounding boxes, which make zone assignment ambiguous."""
    box, other = F.col("box"), F.col("other")
    height = axis_overlap(box, other, "lat")
    width = axis_overlap(box, other, "lon")
    zones = zone_of(box), zone_of(other)
    sides = {"a": F.least(*zones), "b": F.greatest(*zones)}
    return (
        ZoneGrid(read_table(spark, data_dir, "zones"))
        .pairs((height > 0) & (width > 0) & (zones[0] != zones[1]))
        .groupBy(
            *[
                sides[side][name].alias(f"{name}_{side}")
                for side in sides
                for name in ZONE
            ]
        )
        .agg(
            F.count("*").alias("box_pairs"), F.sum(height * width).alias("overlap_area")
        )
    )
