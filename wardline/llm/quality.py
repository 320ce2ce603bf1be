"""Reject documents whose statistics are outliers for their language and source.

A group's centre and covariance are reweighted minimum-covariance-determinant estimates. As in the
parallel method of De Ketelaere et al. (2020), the group is randomly partitioned into bounded blocks,
each block is fitted independently, and the fits are pooled. All documents therefore contribute
without any task having to hold a whole group in memory.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardline.functions.sql import identifier, aliased_columns
from wardline.llm import chi_square
from wardline.llm.blocks import with_computed_columns
from wardline.llm.ragged import Ragged
from wardline.llm.robust_covariance import find_inliers
from wardline.llm.text_statistics import STATISTICS, add_text_statistics
from wardline.operators.lookup import LookupTable, lookup
from wardline.operators.scratch import written

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Maps each feature expression to its tolerance: the spread considered normal even in a zero-variance group.
# Square roots stabilise the variance of small proportions.
FEATURES: Mapping[str, float] = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_punctuation / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_digits / word_chars)": 0.10,
    "n_dup_lines / n_words": 0.02,
    "n_repeat_words / n_words": 0.10,
}
_DIMENSIONS = len(FEATURES)
_FEATURE_VECTOR_EXPR = f"array({', '.join(f'({feature}) / {tolerance}D' for feature, tolerance in FEATURES.items())})"
_SOURCE_GROUP_KEY = "to_json(array(string(lang), string(source)))"
_LANGUAGE_GROUP_KEY = "to_json(array(string(lang)))"


def assess_quality(
    docs: DataFrame, coverage: float = 0.999, least_peers: int = 30
) -> DataFrame:
    """Compute statistics, fit peer groups and score documents in one scan of the texts.

    Returns `doc_id`, `lang`, `source`, the statistics and the quality columns. See
    `add_text_statistics`, `fit_peer_groups` and `score_quality` for the columns and edge cases.
    Other columns are ignored.
    """
    stats_df = written(
        add_text_statistics(docs).select("doc_id", "lang", "source", *STATISTICS)
    )
    return score_quality(stats_df, fit_peer_groups(stats_df, least_peers), coverage)


def fit_peer_groups(
    stats_df: DataFrame, least_peers: int = 30, block_rows: int = 512
) -> DataFrame:
    """Estimate a `centre` and flattened `precision` per (language, source) and per language, keyed by `peers`.

    Documents that fail the base rules are excluded, and feature vectors are deduplicated so that
    duplicates cannot dominate a group. A null language or source is treated as a distinct value.
    Groups with fewer than `least_peers` distinct vectors get no estimate. The result stays distributed.
    """
    features_df = written(
        stats_df.filter(f"NOT ({BASE_FAILED})")
        .selectExpr(
            f"explode(array({_SOURCE_GROUP_KEY}, {_LANGUAGE_GROUP_KEY})) AS peers",
            f"{_FEATURE_VECTOR_EXPR} AS vector",
        )
        .distinct()
    )
    group_sizes = (
        features_df.groupBy("peers").count().filter(col("count") >= least_peers)
    )
    blocks = (
        lookup(features_df, group_sizes, ["peers"], "inner")
        .groupBy("peers", expr(f"pmod(xxhash64(vector), ceil(count / {block_rows}))"))
        .agg(*aliased_columns(vectors="flatten(sort_array(collect_list(vector)))"))
    )
    block_moments = with_computed_columns(
        blocks, col("vectors"), _inlier_moments, "moments array<double>"
    )
    sum_exprs = ", ".join(f"sum(moments[{i}])" for i in range((_DIMENSIONS + 1) ** 2))
    group_moments = block_moments.groupBy("peers").agg(
        *aliased_columns(moments=f"array({sum_exprs})")
    )
    estimates = with_computed_columns(
        group_moments,
        col("moments"),
        _estimate_from_moments,
        "centre array<double>, precision array<double>",
    )
    return estimates.drop("moments")


def score_quality(
    stats_df: DataFrame, estimates: DataFrame, coverage: float = 0.999
) -> DataFrame:
    """Add or replace `base_failed`, `kept` and the Mahalanobis `distance` from the document's peer group.

    A text fails the base rules if it is null or empty, has under 50 words, or over half of its words
    are repeats. Such a document has a null distance and is not kept. Any other is kept if its squared
    distance is within the chi-square quantile `coverage`. A source without an estimate falls back to
    the language estimate; with neither, the document has a null distance and is kept. Duplicates get
    the same result, no rows are dropped, and empty input yields empty output.
    """
    model = LookupTable(
        estimates.selectExpr("peers", "struct(centre, precision) AS estimate"),
        ["peers"],
    )
    input_columns = ", ".join(
        map(identifier, stats_df.drop("base_failed", "kept", "distance").columns)
    )
    features_df = stats_df.select(
        *aliased_columns(
            row=f"struct({input_columns})",
            base_failed=BASE_FAILED,
            peers=_SOURCE_GROUP_KEY,
            language=_LANGUAGE_GROUP_KEY,
        ),
        *aliased_columns(vector=f"IF({BASE_FAILED}, NULL, {_FEATURE_VECTOR_EXPR})"),
    )
    by_source = (
        model.onto(features_df)
        .withColumn("squared", expr(_squared_distance()))
        .drop("estimate", "peers")
    )
    # There are few languages, so their estimates can be broadcast even when the per-source ones cannot.
    language_model = LookupTable(
        model.table.filter("json_array_length(peers) = 1"), ["peers"]
    )
    by_language = language_model.onto(by_source.withColumnRenamed("language", "peers"))
    cutoff = chi_square.quantile(coverage, _DIMENSIONS)
    return by_language.withColumn(
        "squared", expr(f"coalesce(squared, {_squared_distance()})")
    ).selectExpr(
        "row.*",
        "base_failed",
        f"NOT base_failed AND coalesce(squared <= double('{cutoff}'), true) AS kept",
        "sqrt(squared) AS distance",
    )


def _squared_distance() -> str:
    deviations = "zip_with(vector, estimate.centre, (value, mean) -> value - mean)"
    terms = f"transform(estimate.precision, (p, cell) -> p * d[cell div {_DIMENSIONS}] * d[cell % {_DIMENSIONS}])"
    return f"transform(array({deviations}), d -> aggregate({terms}, 0D, (total, term) -> total + term))[0]"


def _inlier_moments(blocks: pa.Array) -> dict[str, list[np.ndarray]]:
    """Return each block's inlier count, sums and cross-products: the Gram matrix after prepending a ones column."""
    vectors, moments = Ragged.of_lists(blocks), []
    for block_index in range(len(vectors)):
        points = vectors[block_index].reshape(-1, _DIMENSIONS)
        augmented = np.insert(points[find_inliers(points)], 0, 1, axis=1)
        moments.append((augmented.T @ augmented).ravel())
    return {"moments": moments}


def _estimate_from_moments(moments: pa.Array) -> dict[str, list[np.ndarray]]:
    gram_matrices = Ragged.of_lists(moments).values.reshape(
        -1, _DIMENSIONS + 1, _DIMENSIONS + 1
    )
    means = gram_matrices / gram_matrices[:, :1, :1]
    centres = means[:, 0, 1:]
    covariances = (
        means[:, 1:, 1:]
        - centres[:, :, None] * centres[:, None, :]
        + np.eye(_DIMENSIONS)
    )
    return {
        "centre": list(centres),
        "precision": list(np.linalg.inv(covariances).reshape(len(gram_matrices), -1)),
    }
