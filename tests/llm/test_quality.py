"""Test text statistics against a Python reference, and outlier detection on injected outliers and labeled data."""

import itertools
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardline.llm.quality import assess_quality, fit_peer_groups, score_quality
from wardline.llm.queries import quality_verdicts
from wardline.llm.robust_covariance import find_inliers, find_mcd_support
from wardline.llm.text_statistics import STATISTICS, measure_block, add_text_statistics

FRAGMENTS = ["a ", "a\n", "B ", "é#", "1.", "\r\n", "\n", " ", "😀"]


def compute_expected_counts(text: str | None) -> dict[str, int]:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
        "n_symbols": symbol_count,
        "n_punctuation": sum(map(text.count, string.punctuation)) - symbol_count,
        "n_capitals": sum(map(text.count, string.ascii_uppercase)),
        "n_digits": sum(map(text.count, string.digits)),
    }


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, database=None)
def test_counts_match_reference(texts):
    stats = measure_block(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {name: stats[name][i] for name in STATISTICS} == compute_expected_counts(
            text
        )


def test_trigram_keys_avoid_overflow_collisions():
    # With 2 ** 18 distinct words, trigram keys for texts 1,024 rows apart would collide modulo 2 ** 64.
    texts = [
        "0 1 2",
        *[None] * 1023,
        "0 1 2",
        " ".join(map(str, range(2**18))) + " 7 8 9",
    ]
    assert measure_block(pa.array(texts))["n_repeat_words"].tolist() == [0] * 1025 + [6]


def test_mcd_support_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(9, 2)) * 3, rng.normal(40, 9, (4, 2))])

    def compute_covariance_det(indices) -> float:
        return np.linalg.det(np.cov(points[list(indices)].T, bias=True) + np.eye(2))

    assert tuple(find_mcd_support(points)) == min(
        itertools.combinations(range(13), 8), key=compute_covariance_det
    )


def test_find_inliers_resists_masking_with_40_percent_outliers_and_constant_feature():
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(300, 3)), rng.normal(12, 1, (200, 3))]) * [
        1,
        1,
        0,
    ]
    inlier_mask = find_inliers(points)
    assert inlier_mask[:300].mean() > 0.98 and not inlier_mask[300:].any()


def test_scores_each_source_against_its_own_distribution(spark, as_if_huge):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 120).replace(" ", " | ")

    rows = [(i, generate_text(i, 60 + i), "en", "web") for i in range(150)]
    rows += [(i, make_table_text(i), "en", "tables") for i in range(200, 240)]
    rows += [
        (300, generate_text(300, 90), "en", "rare"),
        (301, make_table_text(301), "xx", "web"),
    ]
    outliers = [
        (400, make_table_text(400), "en", "web"),
        (401, generate_text(401, 90).upper(), "en", "web"),
        (402, make_table_text(402), "en", "rare"),
    ]
    outliers += [
        (i, generate_text(0, 90).replace(" ", "$$ "), "en", "web")
        for i in range(500, 700)
    ]
    stats_df = add_text_statistics(documents(spark, rows + outliers))
    scored_rows = score_quality(
        stats_df, fit_peer_groups(stats_df, block_rows=64)
    ).collect()
    assert sorted(row.doc_id for row in scored_rows if not row.kept) == [
        row[0] for row in outliers
    ]
    assert [row.doc_id for row in scored_rows if row.distance is None] == [301]


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = (
        quality_verdicts(spark, medium_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.05


def test_classifies_all_edge_case_rows(odd_docs):
    stats_df = add_text_statistics(odd_docs)
    result_df = score_quality(stats_df, fit_peer_groups(stats_df, least_peers=1))
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert {name: row[name] for name in STATISTICS} == compute_expected_counts(
            row.text
        )
        assert (
            row.base_failed == (row.n_words < 50) == (row.distance is None) != row.kept
        )
    assert_other_columns_unchanged(result_df, "n_words", "kept", "distance")


@pytest.mark.parametrize(
    ("fresh", "repeated", "failed"),
    [(49, 0, True), (50, 0, False), (30, 30, False), (30, 31, True)],
)
def test_base_rule_threshold_boundaries(spark, fresh, repeated, failed):
    stats_df = add_text_statistics(
        documents(spark, [(1, " ".join([*map(str, range(fresh)), *["x"] * repeated]))])
    )
    empty_estimates_df = spark.createDataFrame(
        [], "peers string, centre array<double>, precision array<double>"
    )
    assert score_quality(stats_df, empty_estimates_df).select(
        "base_failed", "kept"
    ).first() == (failed, not failed)


def test_empty_input_returns_no_rows(no_docs):
    assert assess_quality(no_docs).collect() == []
