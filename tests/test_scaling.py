"""Test the scalability of the core jobs: column pruning, shuffle counts and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    report,
    rows,
    settings,
    make_signal,
)
from wardpulse import session
from wardpulse.operators.correlate import correlate
from wardpulse.plans.decisions import decision_payloads, topic_decisions
from wardpulse.plans.incidents import incident_correlate
from wardpulse.plans.reports import report_decode
from wardpulse.plans.rule_audits import consensus_reporter_audit
from wardpulse.plans.rule_audits_sql import CONSENSUS_REPORTER_AUDIT
from wardpulse.sources import tables as table_sources


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture
def many_row_groups(monkeypatch):
    """Treat every table as having enough row groups for all cores to read in parallel."""
    monkeypatch.setattr(table_sources, "ROW_GROUP_BYTES", 1)


def test_topic_decisions_parses_once_and_shuffles_once(
    spark, sample_dir, many_row_groups
):
    plan = get_physical_plan(topic_decisions(spark, sample_dir))
    assert (plan.count("from_json("), count_shuffles(plan)) == (1, 1)
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "partial_count" in plan and "Python" not in plan


def test_decoding_large_topic_does_not_shuffle(spark, sample_dir, many_row_groups):
    assert count_shuffles(get_physical_plan(report_decode(spark, sample_dir))) == 0


def test_decision_payloads_pushes_down_filter_and_prunes_description(spark, sample_dir):
    plan = get_physical_plan(decision_payloads(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(reported_at)]" in plan
    assert "description" not in re.search("ReadSchema: .*", plan).group()


def test_signals_without_hot_keys_are_shuffled_once(spark, sample_dir):
    assert count_shuffles(get_physical_plan(incident_correlate(spark, sample_dir))) == 1


def test_hot_key_signals_are_distributed_across_partitions(spark, tables, as_if_huge):
    data_dir = tables(
        citizen_signals=[make_signal(i, "reuse", 0) for i in range(4_000)]
    )
    correlated_df = correlate(
        table_sources.read_table(spark, data_dir, "citizen_signals")
    )
    rows_per_partition = Counter(
        rows(correlated_df.select("incident_id", F.spark_partition_id()))
    )
    assert {incident_id for incident_id, _ in rows_per_partition} == {0}
    assert max(rows_per_partition.values()) < 4_000 / 4


def test_audit_without_skew_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(consensus_reporter_audit(spark, sample_dir))
    assert count_shuffles(plan) == 1 and "Expand" not in plan


@pytest.mark.parametrize("task_rows, is_spread", [(1_000, False), (20, True)])
def test_audit_skew_handling_preserves_edge_case_id_counts(
    spark, tables, task_rows, is_spread
):
    ids = [None, "", "a", "A", "a"]
    reports = [
        *[
            report(report_id=report_id, by=reporter_id, district=None)
            for report_id in ids
            for reporter_id in ids
        ],
        *[
            report(minute=10, report_id="a", by=reporter_id, type=None)
            for reporter_id in ids
        ],
        *[report(minute=20, reporter=None)] * 2,
        *[report(minute=30, report_id=report_id, by="") for report_id in ids],
        *[report(kind, minute=40) for kind in ["new"] * 30 + ["end"]],
        *[report(reported_at=None), report("NEW"), report(None)] * 2,
    ]
    data_dir = tables(reports=reports)
    with settings(spark, {session.ROWS_PER_TASK: str(task_rows)}):
        audit_df = consensus_reporter_audit(spark, data_dir)
    assert_matches_sql(audit_df, data_dir, CONSENSUS_REPORTER_AUDIT)
    assert rows(audit_df, "verdict", "distinct_reports", "distinct_reporters") == [
        ("confirmed", 8, 3),
        ("retry_only", 1, 3),
        ("single_reporter", 4, 1),
        ("unknown", 2, 0),
    ]
    assert ("Expand" in get_physical_plan(audit_df)) == is_spread


def test_output_dir_defaults_to_session_checkpoint_dir(spark, tmp_path):
    session.get_shared_dir(spark)
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        assert session.resolve_output_dir(spark, None, "job").startswith(
            f"{tmp_path}/job-"
        )
