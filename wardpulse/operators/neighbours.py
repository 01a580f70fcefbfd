"""Exact spatiotemporal neighbour counts and nearest-neighbour search for each event.

Events are indexed in a grid over time and 3D Cartesian space, which avoids discontinuities at the
poles and the date line. Each event probes the few cells within its search radius and is compared
with their members. Dense cells are handled differently: one that lies fully within the radius
contributes its total count, and it is subdivided only for probes whose radius partially overlaps it
or whose nearest neighbour it may contain. This avoids pairwise comparisons in dense cells.

The coarsest cells are *blocks*, large enough that an event probes fewer than two on average. A
sparse block collects its probes in one shuffle, and then contains every neighbour of its own
events. Only events in or adjacent to dense blocks go on to the finer cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import degrees, sin
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_if
from wardpulse.functions.geo import (
    EARTH_RADIUS_METRES,
    great_circle_metres,
    is_valid_coordinate,
)
from wardpulse.operators.joins import Lookup
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.session import materialize

# A cell with more members than this is dense, and is split into SPLIT_FACTOR parts along each axis.
DENSE_CELL_THRESHOLD = 256
SPLIT_FACTOR = 4
TASKS_PER_CORE = 4
# Grid level of blocks. A block with more than DENSE_CELL_THRESHOLD probes is dense.
BLOCK_LEVEL = -1
# Cells at this level are micrometres wide, and are scanned regardless of their member count.
MAX_LEVEL = 15
# Rounding tolerance in metres when classifying a whole cell as inside or outside the radius, and
# the resolution at which distances are compared.
TOLERANCE = 1e-5
MILLIMETRE = 1e-3

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "t")
_SITE_KEYS = ("category", "t", "lat", "lon")


@dataclass(frozen=True)
class SearchRadius:
    """The maximum great-circle distance and time difference between neighbours."""

    metres: float
    duration: int

    @property
    def chord(self) -> float:
        """The straight-line chord length for an arc of ``metres``."""
        return 2 * EARTH_RADIUS_METRES * sin(self.metres / (2 * EARTH_RADIUS_METRES))

    def along(self, axis: str) -> float:
        """Return the maximum offset of a neighbour along ``axis``."""
        return self.duration if axis == "t" else self.chord + TOLERANCE

    def index(self, axis: str, value: Column, level: Column | int) -> Column:
        """Return the index along ``axis`` of the cell containing ``value``."""
        return F.floor(
            value / (3 * self.along(axis)) * F.pow(F.lit(SPLIT_FACTOR), F.lit(level))
        )

    def cell(self, point: Column, level: Column | int) -> Column:
        """Return the key of the cell containing ``point``."""
        indices = [self.index(axis, point[axis], level).alias(axis) for axis in _AXES]
        return F.struct(
            F.lit(level).alias("level"), point.category.alias("category"), *indices
        )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(reduce(add, [F.pow(component, 2) for component in components]))


def _candidate(event_id: Column, metres: Column) -> Column:
    """Build a nearest-neighbour candidate struct that sorts by distance in millimetres, then id."""
    rank = F.floor(metres / MILLIMETRE + 0.5)
    return F.struct(rank.alias("rank"), event_id.alias("id"), metres.alias("metres"))


def _cell_members(sites: DataFrame, radius: SearchRadius) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    coords = [
        (value * EARTH_RADIUS_METRES).alias(axis) for axis, value in unit_vector.items()
    ]
    members = sites.select(F.struct("*", *coords).alias("member"))
    return members.withColumn("cell", radius.cell(F.col("member"), 0))


def _initial_probes(
    members: DataFrame, radius: SearchRadius, level: int = 0
) -> DataFrame:
    probes = members.select(F.col("member").alias("point"))
    for axis in _AXES:
        value, offset = F.col("point")[axis], radius.along(axis)
        first, last = (
            radius.index(axis, bound, level)
            for bound in (value - offset, value + offset)
        )
        probes = probes.withColumn(axis, F.explode(F.sequence(first, last)))
    cell = F.struct(
        F.lit(level).alias("level"), F.col("point.category").alias("category"), *_AXES
    )
    return probes.select("point", cell.alias("cell"), F.lit(True).alias("uncounted"))


def _chord_to_member(radius: SearchRadius) -> Column:
    """Return the chord distance from ``point`` to another ``member`` in its time range, else null."""
    point, member = F.col("point"), F.col("member")
    eligible = (F.abs(point.t - member.t) <= radius.duration) & (point.id != member.id)
    return F.when(
        eligible,
        _euclidean_norm([point[axis] - member[axis] for axis in _SPATIAL_AXES]),
    )


def _metres_to_member() -> Column:
    return great_circle_metres(F.col("point"), F.col("member"))


def _is_near(radius: SearchRadius) -> Column:
    """Check whether ``member`` is within ``radius`` of ``point``.

    Uses the cheaper chord distance, falling back to great-circle distance at the boundary.
    """
    chord = _chord_to_member(radius)
    boundary_check = F.when(
        chord <= radius.chord + TOLERANCE, _metres_to_member() <= radius.metres
    )
    return (chord <= radius.chord - TOLERANCE) | boundary_check


def _search_sparse_cells(
    probes: DataFrame, members: DataFrame, radius: SearchRadius
) -> DataFrame:
    """Find neighbours by comparing each probe with every member of its sparse cell."""
    return (
        Lookup(members, ["cell"])
        .join(probes, condition=_is_near(radius))
        .select(
            "point.id",
            F.col("member.weight").alias("near"),
            _candidate(F.col("member.id"), _metres_to_member()).alias("nearest"),
        )
    )


def _search_dense_cells(
    probes: DataFrame, members: DataFrame, radius: SearchRadius
) -> DataFrame:
    """Like ``_search_sparse_cells``, but for subcells of dense cells, which produce many matches.

    Members are numbered in id order (``seat``). Distance in millimetres and this ordinal are packed
    into one integer, so a single join with a sum and a min gives each point's count and nearest member.
    """
    base = 2**62 // int(radius.metres / MILLIMETRE + 2)
    numbered = with_running_aggregates(
        members.select("*", "member.id"), ["id"], sums={"seat": F.lit(1)}
    )
    cells = Lookup(numbered.select("member", "cell", "seat"), ["cell"])
    metres = (
        2
        * EARTH_RADIUS_METRES
        * F.asin(_chord_to_member(radius) / (2 * EARTH_RADIUS_METRES))
    )
    nearest_ordinal = (
        F.min(F.floor(metres / MILLIMETRE + 0.5) * base + F.col("seat")) % base
    )
    point_stats = (
        cells.join(probes, condition=_is_near(radius))
        .groupBy("point.id", "point.lat", "point.lon")
        .agg(
            sum_if(F.col("uncounted"), "member.weight").alias("near"),
            nearest_ordinal.alias("seat"),
        )
        .withColumn("point", F.struct("lat", "lon"))
    )
    nearest = _candidate(F.col("member.id"), _metres_to_member()).alias("nearest")
    return point_stats.join(cells.rows, "seat").select("id", "near", nearest)


def _split_dense_cells(
    members: DataFrame, radius: SearchRadius, crowd: int
) -> DataFrame:
    """Return one row per member and enclosing dense ``cell``, with the member's subcell (``part``)
    and whether that subcell ``is_sparse``. All levels are counted in one pass."""
    member, level = F.col("member"), F.col("level")
    by_level = members.select(
        member, F.explode(F.lit(list(range(MAX_LEVEL)))).alias("level")
    )
    by_level = by_level.withColumn("cell", radius.cell(member, level))
    dense_cells = Lookup(
        by_level.groupBy("cell").count().filter(F.col("count") > crowd), ["cell"]
    )
    subcell_members = dense_cells.join(by_level, "semi").select(
        member,
        F.col("cell").alias("whole"),
        radius.cell(member, level + 1).alias("cell"),
    )
    return dense_cells.join(subcell_members, "left").select(
        member,
        F.col("whole").alias("cell"),
        F.col("cell").alias("part"),
        F.col("count").isNull().alias("is_sparse"),
    )


def _summarize_subcells(subcell_members: DataFrame) -> Lookup:
    """Compute the total weight, bounding box and a representative member of each subcell."""
    member = F.col("member")
    subcells = subcell_members.groupBy("cell", "part").agg(
        F.sum(member.weight).alias("weight"),
        F.struct(*[F.min(member[axis]).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(member[axis]).alias(axis) for axis in _AXES]).alias("high"),
        F.min(member).alias("member"),
    )
    return Lookup(subcells, ["cell"])


def _descend_to_subcells(
    probes: DataFrame, subcells: Lookup, radius: SearchRadius
) -> tuple[DataFrame, DataFrame]:
    """Move probes from dense cells down to the subcells that can still affect the result.

    Returns the ``near`` count per ``id`` from fully covered subcells, and the next level's probes.
    """
    point, low, high = map(F.col, ("point", "low", "high"))
    min_delta = {
        a: F.greatest(low[a] - point[a], point[a] - high[a], F.lit(0)) for a in _AXES
    }
    max_delta = {a: F.greatest(point[a] - low[a], high[a] - point[a]) for a in _AXES}
    min_dist, max_dist = (
        _euclidean_norm([delta[axis] for axis in _SPATIAL_AXES])
        for delta in (min_delta, max_delta)
    )
    overlaps = (min_delta["t"] <= radius.duration) & (
        min_dist <= radius.chord + TOLERANCE
    )
    covered = (max_delta["t"] <= radius.duration) & (
        max_dist <= radius.chord - TOLERANCE
    )
    own_weight = F.when(
        (min_dist == 0) & (min_delta["t"] == 0), point.weight
    ).otherwise(0)

    uncounted = F.col("uncounted")
    near_count = F.sum(F.when(uncounted & covered, F.col("weight") - own_weight)).alias(
        "near"
    )
    best_dist = F.coalesce(F.min(_chord_to_member(radius)), F.lit(radius.chord)).alias(
        "best"
    )
    overlapping = subcells.join(probes, condition=overlaps)
    point_stats = Lookup(
        overlapping.groupBy("point.id").agg(near_count, best_dist), ["id"]
    )
    probes_with_stats = point_stats.join(probes.select("*", "point.id"))
    needs_search = (uncounted & ~covered) | (
        min_dist <= F.col("best") + MILLIMETRE + TOLERANCE
    )
    next_probes = subcells.join(
        probes_with_stats, condition=overlaps & needs_search
    ).select(
        point, F.col("part").alias("cell"), (uncounted & ~covered).alias("uncounted")
    )
    return point_stats.rows.drop("best"), next_probes


def _partial_results(
    sites: DataFrame, radius: SearchRadius, crowd: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of site ``id`` with a partial ``near`` count, ``nearest`` candidate, or both."""
    members = _cell_members(sites, radius)
    probes = _initial_probes(members, radius)
    dense_cells = Lookup(
        members.groupBy("cell").count().filter(F.col("count") > crowd), ["cell"]
    )
    if dense_cells.is_empty:
        yield _search_sparse_cells(probes, members, radius)
        return
    yield _search_sparse_cells(probes, dense_cells.join(members, "anti"), radius)

    # Dense-cell members are exploded once per level, so sizing by input would give too few partitions.
    num_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dense_members = dense_cells.join(members, "semi").repartitionByRange(
        num_partitions, "member"
    )
    subcell_members = materialize(_split_dense_cells(dense_members, radius, crowd))
    subcells = _summarize_subcells(subcell_members)
    probes_by_level = []
    # Dense-cell probes are small but CPU-intensive, so partition by core count rather than data size.
    num_tasks = TASKS_PER_CORE * sites.sparkSession.sparkContext.defaultParallelism
    probes = dense_cells.join(probes, "semi").repartition(num_tasks, "point.id")
    for levels_left in reversed(
        range(subcells.rows.agg(F.max("part.level")).first()[0])
    ):
        covered_counts, probes = _descend_to_subcells(probes, subcells, radius)
        yield covered_counts
        # Don't materialize the last level: it has by far the most probes and is read only once.
        probes = materialize(probes) if levels_left else probes
        probes_by_level.append(probes)
    leaf_members = subcell_members.filter("is_sparse").select(
        "member", F.col("part").alias("cell")
    )
    yield _search_dense_cells(
        reduce(DataFrame.union, probes_by_level), leaf_members, radius
    )


def _search_cells(events: DataFrame, radius: SearchRadius, crowd: int) -> DataFrame:
    """Compute ``nearby`` results for events of any density.

    Events with the same category, time and position are deduplicated into one *site*, keyed by
    their minimum id. Results for the duplicates are derived from the site's result.
    """
    sites = materialize(
        events.groupBy(*_SITE_KEYS).agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )
    shared_sites = Lookup(
        sites.filter(F.col("weight") > 1).withColumnRenamed("id", "site_id"), _SITE_KEYS
    )
    duplicates = shared_sites.join(
        events, condition=F.col("id") != F.col("site_id")
    ).select("id", "site_id")
    same_site_candidates = duplicates.select(
        F.col("site_id").alias("id"),
        _candidate(F.col("id"), F.lit(0.0)).alias("nearest"),
    )
    partials = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [same_site_candidates, *_partial_results(sites, radius, crowd)],
        sites.select("id", "weight", (F.col("weight") - 1).alias("near")),
    )
    results = partials.groupBy("id").agg(
        F.sum("near").alias("near_count"),
        F.min("nearest").alias("nearest"),
        F.max("weight").alias("weight"),
    )
    if shared_sites.is_empty:
        return results.drop("weight")

    results = materialize(results)
    shared_results = results.filter(F.col("weight") > 1).withColumnRenamed(
        "id", "site_id"
    )
    nearest = F.least("nearest", _candidate(F.col("site_id"), F.lit(0.0)))
    duplicate_results = (
        Lookup(shared_results, ["site_id"])
        .join(duplicates)
        .select("id", "near_count", nearest)
    )
    return results.drop("weight").union(duplicate_results)


def _search_blocks(probes: DataFrame, radius: SearchRadius) -> DataFrame:
    """Compute ``nearby`` results for events located in sparse blocks.

    Each event scans its block's collected probes. A self-join would need another shuffle, and
    would sort all neighbour pairs to find the nearest.
    """
    point = F.col("point")
    max_lat_delta = degrees((radius.metres + TOLERANCE) / EARTH_RADIUS_METRES)
    probe = F.struct("point.id", "point.t", "point.lat", "point.lon", "is_home")

    def is_near(other: Column) -> Column:
        return (
            (F.abs(point.lat - other.lat) <= max_lat_delta)
            & (F.abs(point.t - other.t) <= radius.duration)
            & (point.id != other.id)
            & (great_circle_metres(point, other) <= radius.metres)
        )

    def to_candidate(other: Column) -> Column:
        return _candidate(other.id, great_circle_metres(point, other))

    return (
        probes.groupBy("cell")
        .agg(F.collect_list(probe).alias("visitors"))
        .withColumn("point", F.explode("visitors"))
        .filter(point.is_home)
        .withColumn("near", F.filter("visitors", is_near))
        .select(
            "point.id",
            F.size("near").cast("long").alias("near_count"),
            F.array_min(F.transform("near", to_candidate)).alias("nearest"),
        )
    )


def _are_well_formed(events: DataFrame) -> bool:
    """Check that every event has a time, valid coordinates and a unique id. Shuffles only hashes."""
    is_complete = (
        F.col("id").isNotNull()
        & F.col("t").isNotNull()
        & is_valid_coordinate("lat", "lon")
    )
    id_counts = events.groupBy(
        F.when(is_complete, F.xxhash64("id")).alias("hash")
    ).count()
    return id_counts.filter(F.col("hash").isNull() | (F.col("count") > 1)).isEmpty()


def nearby(
    events: DataFrame, radius: SearchRadius, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Count each event's same-category neighbours within ``radius`` and find the nearest.

    Expects a unique ``id``, a ``category``, a time ``t``, ``lat`` and ``lon``. Returns
    ``near_count`` and ``nearest`` (id, metres) per ``id``. ``crowd`` is the dense-cell threshold.
    """
    events = materialize(events.select("id", *_SITE_KEYS))
    if not _are_well_formed(events):
        # An id that is duplicated or lacks a valid time or position doesn't map to exactly one block.
        return _search_cells(events, radius, crowd)

    own_block = radius.cell(F.col("point"), BLOCK_LEVEL)
    probes = _initial_probes(_cell_members(events, radius), radius, BLOCK_LEVEL)
    probes = probes.withColumn("is_home", F.col("cell") == own_block)
    dense_blocks = Lookup(
        probes.groupBy("cell").count().filter(F.col("count") > crowd), ["cell"]
    )
    if dense_blocks.is_empty:
        return _search_blocks(probes, radius)

    # Events in sparse blocks count as neighbours in dense ones, but get results from their own block.
    sparse_probes, dense_probes = (
        dense_blocks.join(probes, how) for how in ("anti", "semi")
    )
    event_cols = [f"point.{name}" for name in events.columns]
    dense_events = dense_probes.filter("is_home").select(event_cols)
    border_probes = dense_blocks.join(
        dense_probes.filter(~F.col("is_home")).withColumn("cell", own_block), "anti"
    )
    border_events = materialize(border_probes.select(event_cols).distinct())
    dense_results = _search_cells(
        dense_events.union(border_events), radius, crowd
    ).join(border_events, "id", "anti")
    return _search_blocks(sparse_probes, radius).union(dense_results)
