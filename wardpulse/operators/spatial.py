"""Point-to-box and box-to-box spatial joins for zones, implemented as equi-joins on grid cells.

Each bounding box is indexed in a grid whose cells roughly match its height and width. It therefore
covers at most 25 cells regardless of its size, and a cell contains only a few dozen boxes unless
they overlap. Each point is looked up once per grid in use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.geo import box_has_area, box_holds
from wardpulse.operators.joins import Lookup, null_safe_join, salted_join
from wardpulse.schemas import BOUNDS, POSITION, ZONE
from wardpulse.session import materialize

# Level 0 cells are BASE_CELL_DEGREES wide; each higher level is LEVEL_FACTOR times coarser.
BASE_CELL_DEGREES = 1 / 64
LEVEL_FACTOR = 8.0
FINEST_LEVEL = -5
CELLS_ACROSS = 4
# Boxes up to this aspect ratio use square cells, which limits the number of grids.
ASPECT_RATIO_THRESHOLD = 4
# A grid id encodes its lat and lon levels, relative to FINEST_LEVEL, as two digits in this base.
LEVELS = 16
# Coordinates beyond this many degrees are invalid, and are clamped to the outermost cells.
GRID_EDGE = 1024.0
# Boxes are collected into per-cell arrays only if no cell has more than this many.
LONGEST_LIST = 1_000

_AXES = ("lat", "lon")
_CELL_KEYS = ("_grid", "_row", "_column")


def zone_of(box: Column) -> Column:
    """Return a box's zone as a struct that sorts by district, then neighborhood."""
    return F.struct(*[box[name].alias(name) for name in ZONE])


def _clamp_to_grid(degrees: Column) -> Column:
    return F.greatest(F.least(degrees, F.lit(GRID_EDGE)), F.lit(-GRID_EDGE))


def _level(grid: Column, axis: str) -> Column:
    return F.floor(grid / LEVELS) if axis == "lat" else grid % LEVELS


def _grid_id(lat_level: Column, lon_level: Column) -> Column:
    return (lat_level * LEVELS + lon_level).cast("int")


def _cell_index(degrees: Column, axis: str) -> Column:
    level = _level(F.col("_grid"), axis) + FINEST_LEVEL
    return F.floor(
        _clamp_to_grid(degrees)
        / (BASE_CELL_DEGREES * F.pow(F.lit(LEVEL_FACTOR), level))
    )


def _with_cell(points: DataFrame, grid: Column) -> DataFrame:
    lat, lon = map(F.col, POSITION)
    return points.withColumn("_grid", grid).withColumns(
        {"_row": _cell_index(lat, "lat"), "_column": _cell_index(lon, "lon")}
    )


class ZoneGrid:
    """Spatial index of distinct, positive-area boxes, keyed by the cells within ``margin`` of each."""

    def __init__(self, zones: DataFrame, margin: float = 0.0):
        self._margin = margin
        box = F.col("box")
        sides = [self._high(box, axis) - self._low(box, axis) for axis in _AXES]
        longest_side = F.greatest(*sides)

        def choose_level(side: Column) -> Column:
            extent = F.when(
                side * ASPECT_RATIO_THRESHOLD < longest_side, side
            ).otherwise(longest_side)
            level = F.ceil(
                F.log(LEVEL_FACTOR, extent / (CELLS_ACROSS * BASE_CELL_DEGREES))
            )
            return F.greatest(level - FINEST_LEVEL, F.lit(0))

        self._boxes = (
            zones.filter(box_has_area())
            .select(*ZONE, *BOUNDS)
            .distinct()
            .select(F.struct("*").alias("box"))
            .withColumn("_grid", _grid_id(*map(choose_level, sides)))
        )
        self._cells = Lookup(self._cover(self._boxes, box), _CELL_KEYS)
        box_counts = self._cells.rows.groupBy(*_CELL_KEYS).count()
        grid_ids, max_count = box_counts.agg(
            F.collect_set("_grid"), F.max("count")
        ).first()
        self._grids = sorted(grid_ids) or [0]
        self.fullest_cell = max_count or 0

    def _low(self, box: Column, axis: str) -> Column:
        return _clamp_to_grid(box[f"{axis}_min"] - self._margin)

    def _high(self, box: Column, axis: str) -> Column:
        return _clamp_to_grid(box[f"{axis}_max"] + self._margin)

    def _cover(self, boxes: DataFrame, box: Column) -> DataFrame:
        for name, axis in (("_row", "lat"), ("_column", "lon")):
            indices = F.sequence(
                _cell_index(self._low(box, axis), axis),
                _cell_index(self._high(box, axis), axis),
            )
            boxes = boxes.withColumn(name, F.explode(indices))
        return boxes

    def summarize(
        self, points: DataFrame, condition: Column, *aggregates: Column
    ) -> DataFrame:
        """Aggregate the nearby boxes matching ``condition`` for each of the distinct ``points``.

        ``condition`` and ``aggregates`` can reference the point's columns and the ``box`` struct.
        Aggregates must ignore a null ``box``, which indicates a grid with no match.
        """
        probes = _with_cell(points, F.explode(F.lit(self._grids)))
        return (
            self._cells.join(probes, "left", condition)
            .groupBy(*points.columns)
            .agg(*aggregates)
        )

    def assign(self, reports: DataFrame) -> DataFrame:
        """Add the minimum ``zone`` containing each row's position, and the ``zone_count`` of matches."""
        if self.fullest_cell <= LONGEST_LIST:
            return self._assign_from_lists(reports)
        box = F.col("box")
        zone = F.when(box.isNotNull(), zone_of(box))
        zones_by_position = self.summarize(
            reports.select(*POSITION).distinct(),
            box_holds(box),
            F.min(zone).alias("zone"),
            F.count_distinct(zone).cast("int").alias("zone_count"),
        )
        return salted_join(reports, zones_by_position, POSITION)

    def _assign_from_lists(self, reports: DataFrame) -> DataFrame:
        """Implement ``assign`` with one join per grid, broadcasting small grids to avoid a shuffle."""
        boxes_by_cell = self._cells.rows.groupBy(*_CELL_KEYS).agg(
            F.collect_list("box").alias("_boxes")
        )
        matching_zones = F.coalesce(
            F.transform(F.filter("_boxes", box_holds), zone_of), F.array()
        )
        match_cols = [f"_holders_{i}" for i in range(len(self._grids))]
        df, was_shuffled = reports, False
        for name, grid_id in zip(match_cols, self._grids, strict=True):
            probes = _with_cell(df, F.lit(grid_id))
            cells = boxes_by_cell.filter(F.col("_grid") == grid_id)
            if self._cells.is_small:
                df = null_safe_join(probes, F.broadcast(cells), _CELL_KEYS, "left")
            elif (grid_lookup := Lookup(cells, _CELL_KEYS)).is_small:
                df = grid_lookup.join(probes, "left")
            else:
                # A salted join reads its input twice; materialize to avoid repeating an earlier shuffle.
                df = grid_lookup.join(
                    materialize(probes) if was_shuffled else probes, "left"
                )
                was_shuffled = True
            df = df.withColumn(name, matching_zones).drop("_boxes")
        return df.withColumn(
            "_holders", F.array_distinct(F.concat(*match_cols))
        ).select(
            *reports.columns,
            F.array_min("_holders").alias("zone"),
            F.size("_holders").alias("zone_count"),
        )

    def pairs(self, condition: Column) -> DataFrame:
        """Return the box pairs (``other``, ``box``) that share a cell and satisfy ``condition``.

        ``condition`` must be symmetric. Boxes from different grids are joined in the grid with the
        coarser level on each axis. To avoid duplicates, a pair is emitted only in its first shared
        cell, with the box from the finer grid as ``other``.
        """
        box, other, box_grid, other_grid = map(
            F.col, ("box", "other", "_host", "_guest")
        )
        join_grid = _grid_id(
            *[F.greatest(_level(box_grid, a), _level(other_grid, a)) for a in _AXES]
        )

        def coarseness(grid: Column) -> Column:
            return (_level(grid, "lat") + _level(grid, "lon")) * LEVELS**2 + grid

        def index_boxes(box_col: str, grid_col: str, paired_grid_col: str) -> DataFrame:
            paired_grids = F.explode(F.lit(self._grids)).alias(paired_grid_col)
            boxes = self._boxes.select(
                box.alias(box_col), F.col("_grid").alias(grid_col), paired_grids
            )
            candidates = boxes.filter(
                coarseness(other_grid) <= coarseness(box_grid)
            ).withColumn("_grid", join_grid)
            return self._cover(candidates, F.col(box_col))

        def first_shared_index(axis: str) -> Column:
            return _cell_index(
                F.greatest(self._low(box, axis), self._low(other, axis)), axis
            )

        dedup_condition = (
            ((other_grid != box_grid) | (other < box))
            & (F.col("_row") == first_shared_index("lat"))
            & (F.col("_column") == first_shared_index("lon"))
        )
        box_lookup = Lookup(
            index_boxes("box", "_host", "_guest"), ["_host", "_guest", *_CELL_KEYS]
        )
        matches = box_lookup.join(
            index_boxes("other", "_guest", "_host"),
            "inner",
            condition & dedup_condition,
        )
        return matches.select(other, box)
