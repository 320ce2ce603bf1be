"""Tests that compare the models with simple baselines on held-out data and check for target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.brute_force import roc_area
from tests.compare import select
from wardline.operators.scratch import checkpoint
from wardline.plans import models
from wardline.plans.cleaning import cast_hospitals
from wardline.plans.history import read_history
from wardline.plans.reports import RATIO_COLUMNS
from wardline.plans.star import read_facts
from wardline.sources.tables import RawTables


@pytest.fixture(scope="module")
def history(spark, medium_dir):
    return checkpoint(read_history(spark, medium_dir))


@pytest.fixture(scope="module")
def risks(history):
    return models.penalty_risk(history)


def collect_by_key(df, *keys: str) -> dict:
    return {tuple(row[key] for key in keys): row[-1] for row in df.collect()}


def test_risk_is_scored_for_every_result_reported_in_consecutive_periods(
    risks, medium_dir
):
    expected = select(
        medium_dir,
        """SELECT facility_id, measure_id, earlier.excess_readmission_ratio, later.is_penalized
           FROM history AS later JOIN history AS earlier USING (facility_id, measure_id)
           WHERE later.start_date = '2022-07-01' AND earlier.start_date = '2021-07-01'
             AND later.is_reported AND earlier.is_reported""",
    )
    assert sorted(row[:4] for row in risks.rows.collect()) == sorted(expected)


def test_risk_matches_previous_ratio_auc_and_beats_constant_baseline(risks):
    _, _, previous_ratios, labels, scores = map(
        list, zip(*risks.rows.collect(), strict=True)
    )
    auc = roc_area(scores, labels)
    mse = np.mean((np.array(scores) - labels) ** 2)
    assert auc >= roc_area(previous_ratios, labels) - 0.02
    assert mse <= 0.9 * np.var(labels)
    assert risks.held_out == pytest.approx(
        {"roc_area": auc, "mean_squared_error": mse}, abs=1e-3
    )


def test_risk_has_no_leakage_from_target_period(history, risks):
    ratio_col = "excess_readmission_ratio"
    perturbed_df = history.withColumn(
        ratio_col,
        expr(f"IF(start_date < DATE '2022-07-01', {ratio_col}, 2 - {ratio_col})"),
    )
    keys = ("facility_id", "measure_id")
    assert collect_by_key(
        models.penalty_risk(perturbed_df).rows, *keys
    ) == pytest.approx(collect_by_key(risks.rows, *keys), abs=1e-9)


def test_risk_defaults_to_one_half_without_training_data(history):
    predictions_df = models.penalty_risk(
        history.filter("start_date >= DATE '2021-07-01'")
    ).rows
    assert {row.risk for row in predictions_df.collect()} == {0.5}


@pytest.fixture(scope="module")
def rate(spark, medium_dir):
    """Provide a function that replaces the known ratings with a SQL expression, then predicts ratings."""
    facts_df = read_facts(spark, medium_dir)
    hospitals_df = cast_hospitals(RawTables(spark, medium_dir).hospitals)
    return lambda rating_expr: models.predict_ratings(
        facts_df, hospitals_df.withColumn("overall_rating", expr(rating_expr))
    )


def test_rating_rmse_is_within_tolerance_of_linear_baseline(rate, medium_dir):
    mean_ratios = dict(
        select(
            medium_dir,
            "SELECT facility_id, avg(ticks) FROM facts WHERE is_reported GROUP BY ALL",
        )
    )
    predictions = rate("overall_rating")
    rows = predictions.rows.collect()
    train, test = (
        np.array(
            [
                (mean_ratios[row.facility_id], row.overall_rating, row.predicted_rating)
                for row in rows
                if row.split == split
            ]
        )
        for split in ("train", "test")
    )
    baseline = np.polyval(np.polyfit(train[:, 0], train[:, 1], 1), test[:, 0])
    rmse, baseline_rmse = (
        np.sqrt(np.mean((y_pred - test[:, 1]) ** 2))
        for y_pred in (test[:, 2], baseline)
    )
    assert sorted(row.facility_id for row in rows) == sorted(mean_ratios)
    assert rmse <= 1.1 * baseline_rmse
    assert predictions.held_out == pytest.approx({"root_mean_squared_error": rmse})


def test_ratings_have_no_leakage_from_test_labels(rate):
    perturbed_df = rate(
        "IF(facility_id RLIKE '[05]$', 6 - overall_rating, overall_rating)"
    ).rows
    assert collect_by_key(perturbed_df, "facility_id") == pytest.approx(
        collect_by_key(rate("overall_rating").rows, "facility_id")
    )


def test_ratings_default_to_midpoint_without_training_data(rate):
    assert {row[1:] for row in rate("smallint(9)").rows.collect()} == {
        (None, "unrated", 3.0)
    }


def test_clusters_converge_and_beat_quantile_baseline(spark, medium_dir):
    max_ratio_exprs = ", ".join(
        f"max(ticks) FILTER (measure_code = '{code}')" for code in RATIO_COLUMNS
    )
    reference_rows = select(
        medium_dir,
        f"SELECT facility_id, {max_ratio_exprs} FROM facts WHERE is_reported GROUP BY ALL ORDER BY 1",
    )
    ratios = np.array([row[1:] for row in reference_rows], dtype=float)
    profiles = np.nan_to_num(
        (ratios - np.nanmean(ratios, axis=0)) / np.nanstd(ratios, axis=0)
    )
    row_indices = np.arange(len(profiles))

    def compute_centroid_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in range(5)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    ids, reported_counts, cluster_numbers, distances = zip(
        *sorted(models.cluster_facility_profiles(spark, medium_dir).collect())
    )
    cluster_labels = np.array(cluster_numbers) - 1
    quantile_labels = (
        np.argsort(np.argsort(profiles.sum(axis=1), kind="stable")) * 5 // len(profiles)
    )
    assert list(ids) == [row[0] for row in reference_rows]
    assert list(reported_counts) == list((~np.isnan(ratios)).sum(axis=1))
    assert distances == pytest.approx(
        compute_centroid_distances(cluster_labels)[row_indices, cluster_labels]
    )
    assert (
        np.mean(
            compute_centroid_distances(cluster_labels).argmin(axis=1) == cluster_labels
        )
        >= 0.95
    )
    assert np.sum(np.square(distances)) <= np.sum(
        compute_centroid_distances(quantile_labels)[row_indices, quantile_labels] ** 2
    )


@pytest.mark.parametrize(
    ("query", "low", "high"),
    [
        (models.predict_penalty_risk, 0, 1),
        (models.impute_overall_rating, 1, 5),
        (models.cluster_facility_profiles, 0, 100),
    ],
)
def test_models_handle_adversarial_and_empty_tables(
    spark, hostile_dir, empty_dir, query, low, high
):
    values = [row[-1] for row in query(spark, hostile_dir).collect()]
    assert values and all(low <= value <= high for value in values)
    assert query(spark, empty_dir).isEmpty()
