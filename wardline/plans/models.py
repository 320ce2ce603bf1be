"""ML models for predicting next year's penalty risk, imputing missing ratings and clustering hospitals."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardline.catalog import query
from wardline.functions.figures import varies
from wardline.functions.sql import aliased_columns
from wardline.operators.clustering import k_means
from wardline.operators.picks import get_first_per_key
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import cast_hospitals
from wardline.plans.history import read_history
from wardline.plans.reports import RATIO_COLUMNS, aggregate_facility_ratios
from wardline.plans.rules import RATING_OUT_OF_RANGE, is_penalized
from wardline.plans.star import read_facts
from wardline.plans.tallies import aggregate_facts
from wardline.plans.trends import prior_year_expr
from wardline.sources.tables import RawTables

log = logging.getLogger(__name__)

CURRENT_WINDOW_START = date(2022, 7, 1)

# The ratio's deviation from 1, squashed by tanh beyond about 0.25 so that one outlier cannot dominate a fit.
_SQUASHED_RATIO_EXPR = "tanh((double(excess_readmission_ratio) - 1) * 4)"

# Predictions are rounded to remove floating-point noise caused by task completion order.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class Predictions:
    """Model predictions and evaluation metrics on held-out data."""

    rows: DataFrame
    held_out: dict[str, float | None]


def penalty_risk(
    history: DataFrame, window_start: date = CURRENT_WINDOW_START
) -> Predictions:
    """Predict the penalty probability for each result in a window that was also reported the year before.

    A logistic regression is trained on the earlier windows. Its features are a result's prior-year ratio,
    its mean over all earlier windows, and the facility's mean over all measures in those windows.
    """
    preceding_frame = "ORDER BY unix_date(start_date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    features = {
        "last_year": prior_year_expr(_SQUASHED_RATIO_EXPR, "facility_id", "measure_id"),
        "own_past": f"avg({_SQUASHED_RATIO_EXPR}) OVER (PARTITION BY facility_id, measure_id {preceding_frame})",
        "facility_past": f"avg({_SQUASHED_RATIO_EXPR}) OVER (PARTITION BY facility_id {preceding_frame})",
    }
    examples = checkpoint(
        history.filter(
            f"excess_readmission_ratio IS NOT NULL AND start_date <= DATE '{window_start}'"
        )
        .repartition("facility_id")
        .select(
            "facility_id",
            "measure_id",
            *aliased_columns(
                previous_ratio=prior_year_expr(
                    "excess_readmission_ratio", "facility_id", "measure_id"
                ),
                label=f"double({is_penalized()})",
                is_training=f"start_date < DATE '{window_start}'",
                **features,
            ),
        )
        .filter("previous_ratio IS NOT NULL")
    )
    train_df = examples.filter("is_training")
    test_df = examples.filter("NOT is_training")
    (positive_rate,) = train_df.selectExpr("avg(label)").first()
    if positive_rate in (None, 0, 1):
        scored = test_df.withColumn(
            "risk", lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        train_vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_vectors)
        # Score in SQL: `model.transform` would serialize the model and, through its training summary, the SparkSession.
        terms = (
            f"{weight!r}D * {name}"
            for name, weight in zip(features, model.coefficients.toArray().tolist())
        )
        scored = test_df.withColumn(
            "risk",
            expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"),
        )

    mean_squared_error, has_both_classes = scored.selectExpr(
        "avg(pow(risk - label, 2))", "max(label) > min(label)"
    ).first()
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored)
        if has_both_classes
        else None
    )
    predictions = scored.selectExpr(
        "facility_id",
        "measure_id",
        "previous_ratio",
        "label = 1 AS is_penalized",
        f"round(risk, {_DECIMAL_PLACES}) AS risk",
    )
    return Predictions(
        predictions, {"roc_area": roc_auc, "mean_squared_error": mean_squared_error}
    )


def predict_ratings(facts: DataFrame, hospitals: DataFrame) -> Predictions:
    """Predict a star rating for every facility with a reported fact, using its results and attributes.

    A ridge regression is trained on the rated facilities, holding out ids that end in 0 or 5 as the
    test set. Categorical features are hashed, so model size is independent of their cardinality.
    """
    per_facility = aggregate_facts(
        facts.filter("is_reported"),
        "facility_id",
        tamed_ratio=f"avg({_SQUASHED_RATIO_EXPR})",
    )
    valid_share_expr = (
        "IF(dual_eligible_share BETWEEN 0 AND 1, dual_eligible_share, NULL)"
    )
    numeric_features = {
        "mean_ratio": "double(ratio_sum) / reported_results",
        "tamed_ratio": "tamed_ratio",
        "penalized_share": "penalized_results / reported_results",
        "coverage": "ln(reported_results)",
        "dual_share": f"coalesce(double({valid_share_expr}), 0)",
        "lacks_dual_share": f"double({valid_share_expr} IS NULL)",
    }
    categorical_columns = ["hospital_type", "hospital_ownership"]
    rating_expr = f"IF({RATING_OUT_OF_RANGE}, NULL, overall_rating)"
    split_expr = f"IF({rating_expr} IS NULL, 'unrated', IF(right(facility_id, 1) IN ('0', '5'), 'test', 'train'))"
    facilities = checkpoint(
        per_facility.join(
            get_first_per_key(hospitals, ["facility_id"], "line_no"),
            "facility_id",
            "left",
        ).select(
            "facility_id",
            *categorical_columns,
            *aliased_columns(
                overall_rating=rating_expr, split=split_expr, **numeric_features
            ),
        )
    )
    hashed = FeatureHasher(
        inputCols=categorical_columns, outputCol="categories", numFeatures=32
    ).transform(facilities)
    examples = VectorAssembler(
        inputCols=[*numeric_features, "categories"], outputCol="features"
    ).transform(hashed)
    train_df = examples.filter("split = 'train'")
    train_count, min_rating, max_rating = train_df.selectExpr(
        "count(*)", "min(overall_rating)", "max(overall_rating)"
    ).first()
    if min_rating == max_rating:
        scored = examples.withColumn("prediction", lit(float(min_rating or 3)))
    else:
        # Apply stronger regularization to smaller training sets.
        ridge = LinearRegression(
            labelCol="overall_rating", regParam=0.01 + 20 / train_count
        )
        scored = ridge.fit(train_df).transform(examples)

    clamped_rating_expr = "least(greatest(prediction, 1D), 5D)"
    predictions = scored.selectExpr(
        "facility_id",
        "overall_rating",
        "split",
        f"round({clamped_rating_expr}, {_DECIMAL_PLACES}) AS predicted_rating",
    )
    (rmse,) = (
        predictions.filter("split = 'test'")
        .selectExpr("sqrt(avg(pow(predicted_rating - overall_rating, 2)))")
        .first()
    )
    return Predictions(predictions, {"root_mean_squared_error": rmse})


def cluster_facilities(facts: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster the facilities on their six standardized ratios. Unreported measures get a z-score of 0."""
    ratio_columns = list(RATIO_COLUMNS.values())
    facilities = checkpoint(
        aggregate_facility_ratios(facts).selectExpr(
            "facility_id", *(f"double({name}) AS {name}" for name in ratio_columns)
        )
    )
    stats_exprs = (
        f"struct(avg({name}), IF({varies(name)}, stddev_pop({name}), 0))"
        for name in ratio_columns
    )
    column_stats = facilities.selectExpr(*stats_exprs).first()
    standardized = facilities.selectExpr(
        "facility_id",
        f"{' + '.join(f'int({name} IS NOT NULL)' for name in ratio_columns)} AS reported_measures",
        *(
            (
                f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0) AS {name}"
                if stddev
                else f"0D AS {name}"
            )
            for name, (mean, stddev) in zip(ratio_columns, column_stats, strict=True)
        ),
    )
    return k_means(standardized, "facility_id", ratio_columns, num_clusters).drop(
        *ratio_columns
    )


@query
def predict_penalty_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the penalty probability for each hospital and condition in the current window."""
    predictions = penalty_risk(read_history(spark, data_dir))
    log.info("penalty risk in the predicted window: %s", predictions.held_out)
    return predictions.rows


@query
def impute_overall_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate star ratings for both unrated and rated hospitals."""
    hospitals = cast_hospitals(RawTables(spark, data_dir).hospitals)
    predictions = predict_ratings(read_facts(spark, data_dir), hospitals)
    log.info("estimated ratings of the test facilities: %s", predictions.held_out)
    return predictions.rows


@query
def cluster_facility_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into five clusters by their ratios across the six conditions."""
    return cluster_facilities(read_facts(spark, data_dir))
