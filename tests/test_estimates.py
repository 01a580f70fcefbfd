"""Tests that compare approximate aggregations with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import make_topic_record, report, rows
from wardpulse.plans.estimates import (
    DELAY_PERCENTILES,
    arrival_delay_quantiles_approx,
    distinct_reporters_approx,
    heavy_keys_approx,
    trailing_reporters,
)
from wardpulse.sinks.tables import read_published
from wardpulse.sources.tables import read_table

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["large_sample_dir", "tangled_dir", "empty_dir"]
)


@parametrize_data_dirs
def test_distinct_reporter_counts_are_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reports = read_table(spark, data_dir, "reports").select(
        "district", "kafka_ts", "reporter.id"
    )
    daily_reporters = defaultdict(list)
    for district, kafka_ts, reporter_id in rows(reports.dropna(subset="id")):
        daily_reporters[district, kafka_ts.date()].append(reporter_id)

    estimates = rows(distinct_reporters_approx(spark, data_dir))
    assert len(estimates) == len(daily_reporters)
    for district, date, report_count, daily_distinct, weekly_distinct in estimates:
        week = [
            daily_reporters.get((district, date - timedelta(days=lag)), [])
            for lag in range(7)
        ]
        assert (report_count, daily_distinct) == (len(week[0]), len(set(week[0])))
        assert weekly_distinct == len(set().union(*week))


def test_high_cardinality_reporter_counts_use_bounded_sketches(spark, tables, out):
    reports = [
        report(minute=day * 1440, by=f"c{day * 10_000 + n}")
        for day in (0, 1)
        for n in range(30_000)
    ]
    estimates = rows(distinct_reporters_approx(spark, tables(reports=reports), out))
    assert [row[3:] for row in estimates] == [
        pytest.approx((30_000, 30_000), rel=0.05),
        pytest.approx((30_000, 40_000), rel=0.05),
    ]
    sketches = read_published(spark, f"{out}/sketches")
    assert all(len(sketch) < 33_000 for (sketch,) in rows(sketches, "sketch"))
    assert rows(trailing_reporters(sketches, days=30)) == estimates

    estimates_with_duplicates = distinct_reporters_approx(
        spark, tables(reports=reports[::-3])
    )
    assert [row[3:] for row in rows(estimates_with_duplicates)] == [
        row[3:] for row in estimates
    ]


@parametrize_data_dirs
def test_delay_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reports = read_table(spark, data_dir, "reports").dropna(subset="reported_at")
    delays = defaultdict(list)
    for source, reported_at, kafka_ts in rows(
        reports.select("source", "reported_at", "kafka_ts")
    ):
        delays[source].append((kafka_ts - reported_at).total_seconds())

    estimates = rows(arrival_delay_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(delays)
    for source, count, min_delay, max_delay, *quantiles in estimates:
        exact = sorted(delays[source])
        assert (count, min_delay, max_delay) == (len(exact), exact[0], exact[-1])
        for percentile, quantile in zip(DELAY_PERCENTILES, quantiles, strict=True):
            min_rank = bisect_left(exact, quantile) + 1
            max_rank = bisect_right(exact, quantile)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile * count / 100
                <= max_rank + tolerance
            )


def assert_heavy_hitters_found(spark, data_dir):
    records = read_table(spark, data_dir, "report_topic")
    keyed_rows = rows(records.select("partition_id", "msg_key").dropna())
    partition_sizes = Counter(partition for partition, _ in keyed_rows)
    counts = Counter((partition, key.hex().upper()) for partition, key in keyed_rows)
    estimates = rows(heavy_keys_approx(spark, data_dir))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.02 * partition_sizes[key[0]]
    }
    assert {row[:2] for row in estimates} >= heavy_hitters
    for partition, key, estimate, size in estimates:
        assert size == partition_sizes[partition]
        assert (
            counts[partition, key]
            >= 0.01 * size
            >= abs(estimate - counts[partition, key])
        )


@parametrize_data_dirs
def test_finds_heavy_hitters(spark, request, folder):
    assert_heavy_hitters_found(spark, request.getfixturevalue(folder))


def test_finds_borderline_heavy_hitters_when_keys_exceed_sketch_capacity(spark, tables):
    rng = random.Random(0)
    keys = [bytes([n]) for n in range(20)] * 1_200 + [b""] * 1_200 + [b"light"] * 590
    keys += [rng.randbytes(8) for _ in range(60_000 - len(keys))]
    rng.shuffle(keys)
    for file_index in range(6):
        records = [
            make_topic_record(n, None, msg_key=keys[n])
            for n in range(file_index, 60_000, 6)
        ]
        data_dir = tables(report_topic=records)
    assert_heavy_hitters_found(spark, data_dir)
