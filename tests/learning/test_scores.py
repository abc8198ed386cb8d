"""Tests for the scoring models: holdout quality, data leakage and inference with a saved model."""

import math
from datetime import datetime
from statistics import fmean, mode

import pytest

from guildhall.learning.offer_acceptance import offer_acceptance_model
from guildhall.learning.opening_scores import client_value_model, quality_label_model
from guildhall.learning.training import HOLDOUT_START
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.raw_tables import deliver
from tests.support.results import collect_by_key

parametrize_models = pytest.mark.parametrize(
    "job", [client_value_model, quality_label_model, offer_acceptance_model]
)


def labels_and_scores(scores_df, split):
    return [
        tuple(row[2:])
        for row in scores_df.where(scores_df.data_split == split).collect()
    ]


def scores_by_id(scores_df):
    return collect_by_key(scores_df, scores_df.columns[0], scores_df.columns[-1])


def read_quality_metrics(spark, job):
    return collect_by_key(
        spark.table(f"scratch_{job.__name__}_quality"), "metric", "value"
    )


@pytest.fixture(params=["sample", "large_sample"])
def source_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_client_value_rmse_beats_mean_baseline(spark, source_dir):
    scores_df = client_value_model(spark, source_dir)
    train_mean = fmean(label for label, _ in labels_and_scores(scores_df, "train"))
    holdout = labels_and_scores(scores_df, "test")
    rmse = math.sqrt(fmean((label - score) ** 2 for label, score in holdout))
    baseline = math.sqrt(fmean((label - train_mean) ** 2 for label, _ in holdout))
    assert rmse <= 0.75 * baseline
    expected = {"test_rows": len(holdout), "rmse": rmse, "baseline_rmse": baseline}
    assert read_quality_metrics(spark, client_value_model) == pytest.approx(expected)


def test_quality_label_accuracy_beats_majority_class_baseline(spark, source_dir):
    scores_df = quality_label_model(spark, source_dir)
    majority_class = mode(label for label, _ in labels_and_scores(scores_df, "train"))
    holdout = labels_and_scores(scores_df, "test")
    accuracy = fmean(label == predicted for label, predicted in holdout)
    baseline = fmean(label == majority_class for label, _ in holdout)
    assert accuracy >= baseline + 0.10
    expected = {
        "test_rows": len(holdout),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert read_quality_metrics(spark, quality_label_model) == pytest.approx(expected)


def test_offer_acceptance_auc_meets_threshold(spark, source_dir):
    holdout = labels_and_scores(offer_acceptance_model(spark, source_dir), "test")
    positive_scores, negative_scores = (
        [p for label, p in holdout if label is outcome] for outcome in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.68
    reported_auc = read_quality_metrics(spark, offer_acceptance_model)["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=0.002)


def is_training_row(row):
    return (row["created_ts"] or datetime.max) < HOLDOUT_START


@parametrize_models
def test_no_leakage_from_holdout_labels_or_outcome_columns(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=3)
    unmasked_scores = scores_by_id(job(spark, deliver(tmp_path / "all", **tables)))

    train_opening_ids = {
        row["uid"] for row in tables["openings"] if is_training_row(row)
    }
    train_offer_ids = {
        row["instance_id"] for row in tables["offers"] if is_training_row(row)
    }
    outcome_columns = (
        "state",
        "term_id",
        "next_instance_id",
        "modified_ts",
        "termination_reason_id",
    )
    masked_dir = deliver(
        tmp_path / "blinded",
        openings=tables["openings"],
        offers=[{**row, **dict.fromkeys(outcome_columns)} for row in tables["offers"]],
        opening_details=[
            r
            for r in tables["opening_details"]
            if r["opening_uid"] in train_opening_ids
        ],
        offer_events=[
            row
            for row in tables["offer_events"]
            if row["offer_instance_id"] in train_offer_ids
        ],
    )
    assert scores_by_id(job(spark, masked_dir)) == pytest.approx(unmasked_scores)


@parametrize_models
def test_saved_model_scores_unlabelled_data(spark, tmp_path, target, job):
    tables = generate_edge_case_tables(seed=3)
    unlabelled_dir = deliver(
        tmp_path / "new", openings=tables["openings"], offers=tables["offers"]
    )
    with pytest.raises(FileNotFoundError, match="no trained model"):
        job(spark, unlabelled_dir, target, retrain=False)
    expected = scores_by_id(job(spark, deliver(tmp_path / "all", **tables), target))
    assert scores_by_id(
        job(spark, unlabelled_dir, target, retrain=False)
    ) == pytest.approx(expected)


@parametrize_models
def test_scores_row_with_null_features_and_no_training_data(spark, raw, job):
    raw_dir = raw(openings=[dict(uid=1)], offers=[dict(instance_id=1)])
    [(_, split, label, score)] = job(spark, raw_dir).collect()
    assert (split, label) == ("unlabelled", None)
    assert score in (1, 2, 3, 4) if job is quality_label_model else 0 <= score <= 1
