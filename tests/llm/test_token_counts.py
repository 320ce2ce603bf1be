"""Test token IDs against the tokenizers library, and histogram aggregates against plain Python sums."""

import math

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
)
from wardline.llm.queries import read_documents, token_length_histogram
from wardline.llm.token_counts import (
    count_tokens,
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from wardline.llm.tokenizing import Encoder
from wardline.llm.vocabularies import get_vocabulary_path
from wardline.operators.frames import create_local_df

FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c 　'sé1!àĀ漢😀",
    " ",
    "the",
    "'ll",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(library):
    return Encoder(library.to_str().encode())


@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
@example(texts=EDGE_CASE_TEXTS)
@settings(deadline=None, database=None, max_examples=400)
def test_distinct_word_encoding_matches_full_text_encoding(library, encoder, texts):
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == expected
    )


def test_counts_tokens_with_non_byte_level_tokenizer(spark):
    path = get_vocabulary_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    rows = sorted(
        count_tokens(documents(spark, enumerate(EDGE_CASE_TEXTS)), path).collect()
    )
    assert [row.n_tokens for row in rows] == list(map(len, expected))


def test_counts_tokens_for_all_edge_case_rows(odd_docs, tokenizer_path, library):
    counts_df = count_tokens(odd_docs, tokenizer_path)
    expected = [
        len(library.encode(text or "")) for _, text, *_ in make_edge_case_rows()
    ]
    assert sorted(row.n_tokens for row in counts_df.collect()) == sorted(expected)
    assert_other_columns_unchanged(counts_df, "n_tokens")


def test_suffix_sums_give_exact_truncation_totals_and_quantiles(spark, as_if_huge):
    lengths = sorted([0, *[7] * 60, *(n * n % 211 for n in range(139))])
    histogram_df = compute_length_histogram(
        create_local_df(spark, [(n or None,) for n in lengths], "n_tokens int")
    )
    assert collect_sorted_rows(histogram_df) == [
        (
            n,
            lengths.count(n),
            len(longer),
            sum(longer),
            sum(min(m, n) for m in lengths),
            (200 - len(longer)) / 200,
        )
        + (200, sum(lengths))
        for n in sorted(set(lengths))
        for longer in [[m for m in lengths if m > n]]
    ]
    assert collect_sorted_rows(compute_truncation_totals(histogram_df, range(220))) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )
        for limit in range(220)
        for retained_tokens in [sum(min(n, limit) for n in lengths)]
    ]
    probabilities = [0.0, 0.25, 0.5, 0.999, 1.0]
    expected = [
        (probability, lengths[max(math.ceil(probability * 200) - 1, 0)])
        for probability in probabilities
    ]
    assert (
        sorted(compute_length_quantiles(histogram_df, probabilities).collect())
        == expected
    )


def test_sample_histogram_matches_document_token_counts(spark, small_dir, library):
    lengths = [
        len(library.encode(row.text))
        for row in read_documents(spark, small_dir).collect()
    ]
    buckets = token_length_histogram(spark, small_dir).collect()
    assert sorted(
        bucket.n_tokens for bucket in buckets for _ in range(bucket.documents)
    ) == sorted(lengths)


def test_empty_input_returns_empty_histogram(no_docs, tokenizer_path):
    histogram_df = compute_length_histogram(count_tokens(no_docs, tokenizer_path))
    assert (
        histogram_df.collect()
        == compute_truncation_totals(histogram_df, [8]).collect()
        == []
    )
