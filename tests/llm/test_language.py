"""Test language identification against a reference naive Bayes implementation and on held-out data."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardline.llm.language import NGrams, identify_languages, train_language_model
from wardline.llm.queries import predicted_languages, read_documents

LABELLED_DOCS = [
    (i, generate_text(i, 60, language), language)
    for i, language in enumerate(["en", "de", "ru", "en"] * 5)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_DOCS))


def ngram_counts(text: str, max_n: int) -> Counter:
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return Counter(
        padded[i : i + n]
        for n in range(1, max_n + 1)
        for i in range(len(padded) - n + 1)
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    bigram_model = train_language_model(
        documents(spark, LABELLED_DOCS), NGrams(longest=2, bits=22), smoothing=0.01
    )
    for text in ("Ein", "the ung", "an, 12 GE!"):
        joint_scores = {}
        for language in ("de", "en", "ru"):
            counts_per_doc = [
                ngram_counts(text, 2)
                for _, text, label in LABELLED_DOCS
                if label == language
            ]
            counts = sum(counts_per_doc, Counter())
            likelihoods = (
                (0.99 * counts[ngram] / counts.total() + 0.01 / 2**22, n)
                for ngram, n in ngram_counts(text, 2).items()
            )
            joint_scores[language] = len(counts_per_doc) * math.exp(
                sum(n * math.log(prob) for prob, n in likelihoods) / 3
            )
        prediction = bigram_model.predict(pa.array([text]))
        assert prediction["lang_pred"][0] == max(joint_scores, key=joint_scores.get)
        unknown_score = (
            len(LABELLED_DOCS) / 1000 * 2 ** (-22 * ngram_counts(text, 2).total() / 3)
        )
        assert prediction["score"][0] == pytest.approx(
            max(joint_scores.values()) / (sum(joint_scores.values()) + unknown_score),
            rel=1e-4,
        )


def test_identifies_held_out_documents(spark, medium_dir):
    rows = (
        predicted_languages(spark, medium_dir)
        .join(read_documents(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        generate_text(1, 500, "en") + " " + generate_text(2, 5_000, "de"),
        "ge",
        *EDGE_CASE_TEXTS,
    ]
    batch_predictions = model.predict(pa.array(texts))
    single_predictions = [
        model.predict(pa.array([text], pa.string())) for text in texts
    ]
    assert batch_predictions["lang_pred"][0] == "de"
    assert batch_predictions["score"] == pytest.approx(
        [prediction["score"][0] for prediction in single_predictions]
    )


def test_unseen_language_scores_low(model):
    scores = model.predict(
        pa.array(["καλημέρα σε όλους τους φίλους μας", generate_text(99, 6)])
    )["score"]
    assert scores.round().tolist() == [0, 1]


def test_every_edge_case_row_gets_a_prediction(model, odd_docs):
    result_df = identify_languages(odd_docs, model)
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages and 0 <= row.score <= 1)
            if has_letter
            else row.score == 0
        )
        assert (row.lang_pred == "und") != has_letter
    assert_other_columns_unchanged(result_df, "score")


def test_training_ignores_rows_without_labels_or_letters(spark, model):
    noise_rows = [
        (50, generate_text(50, 60), None),
        (51, "123", "fr"),
        (52, None, "fr"),
        (53, "...", "en"),
    ]
    retrained_model = train_language_model(
        documents(spark, LABELLED_DOCS + noise_rows).repartition(5)
    )
    assert retrained_model.languages == model.languages == ["de", "en", "ru"]
    assert np.array_equal(retrained_model.log_probabilities, model.log_probabilities)


def test_ties_break_alphabetically_by_language(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    rows = identify_languages(docs, train_language_model(docs)).collect()
    assert [row[-2:] for row in rows] == [("aa", pytest.approx(0.5))] * 2


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    no_docs, odd_docs, model
):
    assert {
        row.lang_pred
        for row in identify_languages(odd_docs, train_language_model(no_docs)).collect()
    } == {"und"}
    assert identify_languages(no_docs, model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 256 languages"):
        train_language_model(
            spark.range(257).selectExpr("'word' AS text", "string(id) AS lang")
        )
