"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    sort_rows,
    get_physical_plan,
    make_topic_record,
    report,
    rows,
    settings,
    zone,
)
from wardpulse.functions.time import MINUTE
from wardpulse.operators import spatial
from wardpulse.operators.components import connected_components
from wardpulse.operators.hot_keys import HotKeys
from wardpulse.operators.joins import Lookup, salted_join
from wardpulse.operators.neighbours import SearchRadius, nearby
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.plans.lateness import watermark_culprits
from wardpulse.plans.placement import zone_assign
from wardpulse.plans.placement_sql import ASSIGNED_ZONES
from wardpulse.plans.zone_catalog import zone_overlaps
from wardpulse.plans.zone_catalog_sql import ZONE_OVERLAPS
from wardpulse.schemas import POSITION, TABLE_SCHEMAS
from wardpulse.session import BROADCAST_BYTES


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_null_safe_and_preserves_duplicates(spark, either_scale, how):
    facts = [("hot", 1)] * 150 + [(None, 2)] * 50 + [("alone", 3)] * 45 + [("rare", 4)]
    labels = [("hot", "a"), ("hot", "b"), (None, "c"), ("rare", "d"), ("unused", "e")]
    inner = [
        (*fact, label) for fact in facts for key, label in labels if key == fact[0]
    ]
    unmatched = [fact for fact in facts if fact[0] == "alone"]
    expected = {
        "inner": inner,
        "left": inner + [(*fact, None) for fact in unmatched],
        "semi": [fact for fact in facts if fact not in unmatched],
        "anti": unmatched,
    }
    lookup = Lookup(spark.createDataFrame(labels, "key string, label string"), ["key"])
    joined_df = lookup.join(spark.createDataFrame(facts, "key string, value int"), how)
    assert rows(joined_df) == sort_rows(expected[how])


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    facts_df = spark.range(9_000).withColumn("key", F.greatest("id", F.lit(4_500)))
    lookup_df = spark.range(9_000).toDF("key")
    joined_df = salted_join(facts_df, lookup_df, ["key"]).select(F.spark_partition_id())
    assert max(Counter(rows(joined_df)).values()) < 9_000 / 5


def test_totals_are_correct_for_hot_and_regular_keys(spark, either_scale):
    values = [
        (key, n)
        for key, size in [("hot", 90), (None, 30), ("rare", 3)]
        for n in range(size)
    ]
    df = spark.createDataFrame(values, "key string, value long")
    totals_df = HotKeys(df, ["key"]).with_totals(df, total=F.sum("value"))
    expected = [(key, n, sum(v for k, v in values if k == key)) for key, n in values]
    assert rows(totals_df) == sort_rows(expected)


def test_only_tables_within_size_threshold_are_broadcast(spark):
    def is_broadcastable(text_length):
        df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), text_length))
        return Lookup(df, ["id"]).is_small

    with settings(spark, {BROADCAST_BYTES: "2000"}):
        assert is_broadcastable(10) and not is_broadcastable(1_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not is_broadcastable(10)


def test_running_aggregates_carry_across_chunk_boundaries(spark, as_if_huge):
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["rare", None]
    values = [
        (rng.choice(keys), position, rng.choice([None, rng.randint(-9, position)]))
        for position in range(400)
    ]
    expected = []
    for key, position, value in values:
        preceding = [
            v for k, p, v in values if k == key and p < position and v is not None
        ]
        expected.append(
            (key, position, value, sum(preceding), max(preceding, default=None))
        )
    df = spark.createDataFrame(values, "key string, place int, value int")
    totals_df = with_running_aggregates(
        df, ["place"], ["key"], {"total": "value"}, {"most": "value"}
    )
    assert rows(totals_df) == sort_rows(expected)


def test_connected_components_handles_chains_stars_and_cycles(spark, either_scale):
    chain = random.Random(0).sample(range(300), 300)
    star = range(1_000, 1_100)
    edges = [*zip(chain, chain[1:]), *[(star[50], leaf) for leaf in star]]
    edges_df = spark.createDataFrame(
        [*edges, (-1, -2), (-2, -1), (-5, -5)], "a long, b long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(star),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_broadcast_grid_assigns_zones_of_all_sizes(spark, tangled_dir):
    assert_matches_sql(zone_assign(spark, tangled_dir), tangled_dir, ASSIGNED_ZONES)


def test_zone_assignment_handles_grid_cell_overflow(spark, tangled_dir, monkeypatch):
    monkeypatch.setattr(spatial, "LONGEST_LIST", 1)
    assert_matches_sql(zone_assign(spark, tangled_dir), tangled_dir, ASSIGNED_ZONES)


@pytest.mark.parametrize("across, down", [(64, 64), (4_096, 1), (1, 4_096), (256, 16)])
def test_candidates_per_grid_cell_are_bounded_for_any_aspect_ratio(spark, across, down):
    tiles = [
        ("D", f"{x} {y}", y / down, (y + 1) / down, x / across, (x + 1) / across)
        for x in range(across)
        for y in range(down)
    ]
    grid = spatial.ZoneGrid(spark.createDataFrame(tiles, TABLE_SCHEMAS["zones"]))
    assert grid.fullest_cell <= 9
    assigned_df = grid.assign(spark.createDataFrame([(0.3, 0.7)], POSITION))
    assert (
        assigned_df.first().zone.neighborhood
        == f"{int(0.7 * across)} {int(0.3 * down)}"
    )


def test_zone_overlaps_emits_each_pair_once_for_any_box_shape(
    spark, tables, either_scale
):
    rng, zones = random.Random(0), []
    for i in range(300):
        lat, lon = rng.random(), rng.random()
        height, width = (10 ** rng.uniform(-4, 0) for _ in range(2))
        zones.append(zone("D", f"{i}", lat, lat + height, lon, lon + width))
    data_dir = tables(zones=zones)
    assert_matches_sql(zone_overlaps(spark, data_dir), data_dir, ZONE_OVERLAPS)


def test_future_dated_reports_are_excluded_from_watermark_drop_counts(spark, tables):
    def append_and_count_drops(*timings):
        records = [
            make_topic_record(n, report("new", event_minute, kafka_ts=at(n)))
            for n, event_minute in timings
        ]
        drop_counts_df = watermark_culprits(spark, tables(report_topic=records))
        return rows(drop_counts_df, "msg_offset", "dropped_reports")

    assert append_and_count_drops((0, 9_000), (1, 300), (2, 400)) == []
    assert append_and_count_drops((3, 3)) == [(0, 1)]


def haversine_metres(left, right):
    (lat, lon), (other_lat, other_lon) = (
        map(math.radians, event[3:]) for event in (left, right)
    )
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term))
    )


def test_neighbour_counts_are_exact_in_dense_clusters(spark):
    rng = random.Random(0)
    clusters = [
        (26.0, -55.0, 0.03),
        (26.0, -55.0, 0.001),
        (26.01, -55.0, 0.0),
        (0.0, 179.99, 0.02),
    ]
    events = []
    for i in range(700):
        lat, lon, spread = rng.choice(clusters)
        position = (
            lat + spread * rng.random(),
            (lon + spread * rng.random() + 180) % 360 - 180,
        )
        time = rng.choice([10 * rng.randrange(6) * MINUTE, rng.randrange(100 * MINUTE)])
        events.append((f"e{i}", rng.choice("aaab"), time, *position))

    expected = []
    for event in events:
        neighbours = [
            (round(metres, 3), other[0], metres)
            for other in events
            if other is not event and other[1] == event[1]
            if abs(other[2] - event[2]) <= 30 * MINUTE
            if (metres := haversine_metres(event, other)) <= 2_000
        ]
        expected.append(
            (event[0], len(neighbours), *min(neighbours, default=[None] * 3)[1:])
        )

    events_df = spark.createDataFrame(events, ["id", "category", "t", "lat", "lon"])
    result_df = nearby(events_df, SearchRadius(2_000, 30 * MINUTE), crowd=8)
    flat_df = result_df.select(
        "id", "near_count", F.col("nearest.id").alias("other"), "nearest.metres"
    )
    assert_same_rows(rows(flat_df), sort_rows(expected))


def find_neighbours(spark, events, **options):
    events_df = spark.createDataFrame(
        events, "id string, category string, t long, lat double, lon double"
    )
    result_df = nearby(events_df, SearchRadius(2_000, 30 * MINUTE), **options)
    return result_df.select(
        "id", "near_count", F.col("nearest.id").alias("other"), "nearest.metres"
    )


def find_neighbours_brute_force(events):
    for event in events:
        neighbours = [
            (round(metres, 3), other[0], metres)
            for other in events
            if other is not event and other[1] == event[1]
            if abs(other[2] - event[2]) <= 30 * MINUTE
            if (metres := haversine_metres(event, other)) <= 2_000
        ]
        yield event[0], len(neighbours), *min(neighbours, default=[None] * 3)[1:]


def make_scattered_events():
    """Generate events normally distributed around a town, the antimeridian and the North Pole.

    Every tenth event is duplicated with a different ID.
    """
    rng, events = random.Random(1), []
    for i in range(1_200):
        lat, lon, lon_std = rng.choice(
            [(26.0, -55.0, 0.04), (0.0, 180.0, 0.04), (90.0, 0.0, 90)]
        )
        lat = rng.gauss(lat, 0.04)
        lon = rng.gauss(lon, lon_std)
        time = 10 * round(rng.gauss(2, 6)) * MINUTE
        attrs = (
            rng.choice(["a", "a", "", None]),
            time,
            min(lat, 180 - lat),
            (lon + 180) % 360 - 180,
        )
        events += [(f"{prefix}{i}", *attrs) for prefix in ("e" if i % 10 else "ed")]
    return events


def test_events_in_sparse_blocks_are_shuffled_once_without_joins(spark, either_scale):
    events = make_scattered_events()
    result_df = find_neighbours(spark, events)
    plan = get_physical_plan(result_df)
    assert plan.count(") Exchange") == 1 and "Join" not in plan
    assert_same_rows(rows(result_df), sort_rows(find_neighbours_brute_force(events)))


def test_neighbours_are_found_across_dense_and_sparse_blocks(spark, either_scale):
    events = make_scattered_events()
    result_df = find_neighbours(spark, events, crowd=60)
    assert "Union" in get_physical_plan(result_df)
    assert_same_rows(rows(result_df), sort_rows(find_neighbours_brute_force(events)))


@pytest.mark.parametrize(
    "odd, expected",
    [
        (("a", "x", 0, 1.0, 1.0), [("a", 1, None, None)]),
        (("a", "x", 0, 50.0, 1.0), [("a", 0, None, None)]),
        ((None, "x", 0, 1.0, 1.0), [("a", 1, None, None)]),
        (("b", "x", None, 1.0, 1.0), [("a", 0, None, None), ("b", 0, None, None)]),
        (("b", "x", 0, None, 1.0), [("a", 0, None, None), ("b", 0, None, None)]),
    ],
)
def test_neighbour_search_handles_duplicate_ids_and_nulls(spark, odd, expected):
    assert rows(find_neighbours(spark, [("a", "x", 0, 1.0, 1.0), odd])) == expected


def test_neighbour_search_handles_empty_input(spark):
    assert rows(find_neighbours(spark, [])) == []
