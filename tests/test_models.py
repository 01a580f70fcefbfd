"""Test models on held-out data: accuracy, label leakage, and scoring with persisted models."""

import math
import random
import statistics
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_same_rows, report, rows, run_sql
from wardpulse.models.common import load_model
from wardpulse.models.incidents import (
    confirmation_model,
    first_reports,
    predict_confirmation,
    predict_minutes,
    resolution_time_model,
)
from wardpulse.models.incidents_sql import CONFIRMATIONS, DURATIONS, TRAINING_DURATIONS
from wardpulse.models.report_types import predict, report_type_classifier, train
from wardpulse.models.reporters import ANOMALY_INDICATORS, suspicious_reporter_scores
from wardpulse.models.volumes import report_volume_forecast
from wardpulse.models.volumes_sql import DAILY_VOLUMES
from wardpulse.sinks.tables import read_published
from wardpulse.sources.tables import read_table

TEST_SPLIT_START = datetime(2025, 3, 24, tzinfo=UTC)
TEST_SPLIT_MINUTE = 14 * 24 * 60


def read_metrics(spark, output_dir):
    return read_published(spark, f"{output_dir}/metrics").first()


def test_classifier_predicts_types_for_held_out_reports(spark, sample_dir, out):
    scored_df = report_type_classifier(spark, sample_dir, out)
    predicted = dict(rows(scored_df, "description", "predicted_type"))
    sql = f"FROM reports WHERE kafka_ts >= '{TEST_SPLIT_START}' AND description <> ''"
    held_out = rows(run_sql(sample_dir, sql), "description", "type")
    assert set(predicted) == {description for description, _ in held_out}
    accuracy = statistics.mean(
        predicted[text] == label for text, label in held_out if label
    )
    assert accuracy >= 0.8
    assert read_metrics(spark, out).accuracy == pytest.approx(accuracy)

    upper_df = spark.createDataFrame(
        [(t, t.upper()) for t in predicted], ["text", "description"]
    )
    rescored_df = predict(read_published(spark, f"{out}/model"), upper_df)
    assert dict(rows(rescored_df, "text", "predicted_type")) == predicted


def test_classifier_handles_many_classes_and_large_vocabulary(spark, either_scale):
    filler = " ".join(f"filler{n}" for n in range(60_000))
    examples = [(f"word{n} here", f"type {n}") for n in range(150)] + [
        (filler, "wordy")
    ] * 2
    model = train(spark.createDataFrame(examples * 5, ["description", "type"]))
    df = spark.createDataFrame(
        [*examples[:150], ("unheard", "wordy")], ["description", "type"]
    )
    assert all(label == predicted for _, label, predicted in rows(predict(model, df)))


def test_resolution_model_retains_rare_type_feature_among_frequent_tokens(
    spark, tables
):
    def make_incident(incident_id, incident_type, minute, duration, text):
        fields = {
            "incident_id": incident_id,
            "type": incident_type,
            "description": text,
        }
        return [
            report("new", minute, **fields),
            report("end", minute + duration, **fields),
        ]

    texts = [" ".join(f"w{n}x{i}" for i in range(100)) for n in range(30)] * 6
    reports = sum(
        (make_incident(f"{n}", "leak", 0, 5, text) for n, text in enumerate(texts)), []
    )
    for n, minute in enumerate([0, 0, 0, 0, TEST_SPLIT_MINUTE]):
        reports += make_incident(f"rare {n}", "landslide", minute, 2_000, "")
    reports += make_incident("usual", "leak", TEST_SPLIT_MINUTE, 5, "")
    scored_df = resolution_time_model(spark, tables(reports=reports))
    predicted_minutes = dict(rows(scored_df, "incident_id", "predicted_minutes"))
    assert predicted_minutes["rare 4"] > 10 * predicted_minutes["usual"]


def test_confirmation_model_beats_random_baseline(spark, large_sample_dir, out):
    scored_df = confirmation_model(spark, large_sample_dir, out)
    assert_matches_sql(scored_df.drop("probability"), large_sample_dir, CONFIRMATIONS)
    confirmed, probabilities = map(
        np.array, zip(*rows(scored_df, "confirmed", "probability"))
    )
    auc = (
        np.sign(probabilities[confirmed][:, None] - probabilities[~confirmed]).mean()
        + 1
    ) / 2
    assert auc >= 0.61
    assert read_metrics(spark, out).area_under_roc == pytest.approx(auc)

    incidents_df = first_reports(read_table(spark, large_sample_dir, "reports"))
    rescored_df = predict_confirmation(load_model(spark, out), incidents_df)
    assert set(rows(scored_df, "incident_id", "probability")) < set(
        rows(rescored_df.drop("first"))
    )


def test_resolution_model_beats_median_baseline(spark, sample_dir, out):
    scored_df = resolution_time_model(spark, sample_dir, out)
    assert_matches_sql(scored_df.drop("predicted_minutes"), sample_dir, DURATIONS)
    actual, predicted = np.log1p(
        rows(scored_df.dropna(), "actual_minutes", "predicted_minutes")
    ).T
    median = np.median(run_sql(sample_dir, TRAINING_DURATIONS)["actual_minutes"])
    errors = np.abs(actual - predicted).mean(), np.abs(actual - np.log1p(median)).mean()
    assert errors[0] <= 0.65 * errors[1]
    assert tuple(read_metrics(spark, out)) == pytest.approx(errors, rel=0.01)

    incidents_df = first_reports(read_table(spark, sample_dir, "reports"))
    rescored_df = predict_minutes(load_model(spark, out), incidents_df)
    assert set(rows(scored_df.drop("actual_minutes"))) < set(
        rows(rescored_df.drop("first"))
    )


def test_volume_forecast_beats_mean_baseline(spark, large_sample_dir, out):
    forecast = rows(report_volume_forecast(spark, large_sample_dir, out))
    baseline = rows(run_sql(large_sample_dir, DAILY_VOLUMES))
    assert [row[:3] for row in forecast] == [row[:3] for row in baseline]
    errors = [
        statistics.mean(
            abs(actual - predicted) for *_, actual, predicted in predictions
        )
        for predictions in (forecast, baseline)
    ]
    assert errors[0] <= 0.97 * errors[1]
    assert list(read_metrics(spark, out)) == pytest.approx(errors)


def with_other_types(reports):
    return [
        row | {"type": "other"} if row["kafka_ts"] >= TEST_SPLIT_START else row
        for row in reports
    ]


def with_later_reports(reports):
    later_reports = [
        row
        | {
            "report_kind": kind,
            "reporter": {"id": "late"},
            "description": "all is different",
        }
        | {"reported_at": row["reported_at"] + timedelta(minutes=1)}
        for row in reports
        if row["report_kind"] == "new" and row["reported_at"]
        if min(row["reported_at"], row["kafka_ts"]) >= TEST_SPLIT_START
        for kind in ("new", "end")
    ]
    return reports + later_reports


@pytest.mark.parametrize(
    ("job", "change", "truth"),
    [
        (report_type_classifier, with_other_types, "report_count"),
        (confirmation_model, with_later_reports, "confirmed"),
        (resolution_time_model, with_later_reports, "actual_minutes"),
        (report_volume_forecast, with_later_reports, "actual_count"),
    ],
)
def test_predictions_have_no_label_leakage(
    spark, sample_dir, tables, job, change, truth
):
    changed_dir = tables(
        reports=change(run_sql(sample_dir, "FROM reports").to_pylist())
    )
    before, after = (
        rows(job(spark, path).drop(truth)) for path in (sample_dir, changed_dir)
    )
    assert_same_rows(before, after)


def make_incident_reports(minute, incident_id):
    fields = {"incident_id": incident_id, "description": "\U0001f600"}
    return [report("new", minute, **fields), report("end", minute + 5, **fields)]


@pytest.mark.parametrize(
    "history", [[], make_incident_reports(0, "old")], ids=["no history", "one incident"]
)
def test_models_handle_empty_or_minimal_training_data(spark, tables, history):
    data_dir = tables(reports=history + make_incident_reports(TEST_SPLIT_MINUTE, "new"))
    expected_type = "leak" if history else None
    assert rows(report_type_classifier(spark, data_dir)) == [
        ("\U0001f600", 2, expected_type)
    ]
    assert 0 <= confirmation_model(spark, data_dir).first().probability <= 1
    predicted_minutes = resolution_time_model(spark, data_dir).first().predicted_minutes
    assert predicted_minutes == pytest.approx(5 if history else 0)
    assert report_volume_forecast(spark, data_dir).count() == (7 if history else 0)


@pytest.mark.parametrize("folder", ["tangled_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (confirmation_model, "probability"),
        (resolution_time_model, "predicted_minutes"),
        (report_volume_forecast, "predicted_count"),
        (suspicious_reporter_scores, "score"),
    ],
)
def test_edge_case_predictions_are_finite_and_non_negative(
    spark, request, folder, job, prediction
):
    predictions = rows(job(spark, request.getfixturevalue(folder)), prediction)
    assert bool(predictions) == (folder == "tangled_dir")
    assert all(0 <= value < math.inf for (value,) in predictions)


def test_anomalous_reporters_rank_highest_with_expected_indicator(spark, tables):
    """All reporters in this test, both legitimate and abusive, are synthetic."""
    rng = random.Random(0)

    def make_report(reporter_id, minute, kind="new", **overrides):
        unique_cols = ("report_id", "description", "neighborhood")
        unique_values = {name: rng.randbytes(8).hex() for name in unique_cols}
        position = dict.fromkeys(("incident_lat", "incident_lon", "lat", "lon"), 1.0)
        return report(kind, minute, reporter_id, **unique_values | position | overrides)

    reports = [
        make_report(f"honest {n}", rng.uniform(0, 9_000))
        for n in range(300)
        for _ in range(5)
    ]
    reports += [make_report("busy but honest", 7 * step) for step in range(1_000)]
    reports += [make_report("retrying", 3)] * 50
    for start in range(0, 1_200, 60):
        reports += [
            *[make_report("rapid", start + second / 60) for second in range(3)],
            *[make_report("roaming", start, district=district) for district in "XYZ"],
            make_report("remote", start, lat=2.0),
            make_report("copied", start, description="Always the same"),
            *[
                make_report("self_confirmed", start + minute, neighborhood="own")
                for minute in (0, 4, 8)
            ],
            *[
                make_report(f"witness {start} {n}", start, neighborhood="shared")
                for n in range(2)
            ],
            make_report("contradicted", start, "end", neighborhood="shared"),
        ]
    scores_df = suspicious_reporter_scores(spark, tables(reports=reports))
    ranking = sorted(scores_df.collect(), key=lambda row: -row.score)
    top_reporters = {
        row.reporter_id: row.main_sign for row in ranking[: len(ANOMALY_INDICATORS)]
    }
    assert top_reporters == {indicator: indicator for indicator in ANOMALY_INDICATORS}
    legitimate_ids = ("busy but honest", "retrying")
    assert {row.score for row in ranking if row.reporter_id in legitimate_ids} == {0}
