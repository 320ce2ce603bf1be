"""Tests for sequence packing: least-squares optimality and lossless token round trips."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.brute_force import group_by_key
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from wardline.llm.packing_plan import (
    count_sequences_within_budget,
    enumerate_exact_fit_patterns,
    length_weights,
    pack_greedily,
    plan_sequences,
    solve_repeats,
)
from wardline.llm.queries import pack_documents, packing_manifest, read_documents

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 50, 999, 10**6]), min_size=1, max_size=40
).map(lambda counts: np.array([0, *counts]))


def validate_sequence_lengths(rows, window: int) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous and each sequence fits the window; return the lengths."""
    sequences = group_by_key(
        (row.sequence_id, (row.offset, row.length)) for row in rows
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (
        zip(*sorted(chunks), strict=True) for chunks in sequences.values()
    ):
        assert (
            list(offsets) == [sum(lengths[:i]) for i in range(len(lengths))]
            and sum(lengths) <= window
        )
    return [sum(length for _, length in chunks) for chunks in sequences.values()]


@given(histograms)
@settings(deadline=None, database=None)
def test_repeats_satisfy_least_squares_optimality_conditions(histogram):
    patterns = enumerate_exact_fit_patterns(histogram)
    matrix = (patterns[:, :, None] == np.arange(1, len(histogram))).sum(axis=1).T
    weights = length_weights(histogram)
    repeats = solve_repeats(patterns, histogram, weights)
    neg_gradient = (
        matrix.T
        @ (weights[1:] * (histogram[1:] - matrix @ repeats))
        / ((weights * histogram).max() or 1)
    )
    assert (patterns.sum(axis=1) == len(histogram) - 1).all()
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-4).all()
        and np.allclose(neg_gradient[repeats > 0], 0, atol=1e-7)
    )


@given(histograms)
@settings(deadline=None, database=None)
def test_plan_uses_each_chunk_once_within_capacity(histogram):
    used_counts = np.zeros_like(histogram)
    for pattern, repeats in plan_sequences(histogram):
        assert repeats > 0 and 0 < sum(pattern) < len(histogram)
        np.add.at(used_counts, list(pattern), repeats)
    assert (used_counts == histogram).all()


def test_least_squares_finds_perfect_packing_missed_by_greedy():
    histogram = np.bincount([4, 3, 3], minlength=11) * 10**9
    assert plan_sequences(histogram) == [((4, 3, 3), 10**9)]
    assert sum(repeats for _, repeats in pack_greedily(histogram)) > 1.1 * 10**9


def test_manifest_covers_each_token_once_with_bounded_padding_and_few_splits(
    spark, medium_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = packing_manifest(spark, medium_dir).collect()
    starts_by_doc = group_by_key((row.doc_id, row.start) for row in rows)
    expected = []
    for doc in read_documents(spark, medium_dir).collect():
        ids, starts = np.array([*tokenizer.encode(doc.text).ids, 0], "<u4"), sorted(
            {0, *starts_by_doc[doc.doc_id]}
        )
        chunks = zip(starts, np.split(ids, starts[1:]), strict=True)
        expected += [
            (doc.doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
            if len(chunk)
        ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert 1024 * (len(validate_sequence_lengths(rows, 1024)) - 1) < 1.002 * sum(
        row.length for row in rows
    )
    assert sum(row.start % 1024 > 0 for row in rows) < 0.05 * len(starts_by_doc)


def test_unsplit_chunks_cover_all_tokens_with_low_padding(
    spark, medium_dir, tokenizer_path
):
    chunks_df = chunk_documents(
        read_documents(spark, medium_dir), tokenizer_path, 1024, 0
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = pack_chunks(chunks_df.drop("ids"), 1024).collect()
    expected = []
    for doc in read_documents(spark, medium_dir).collect():
        ids = np.array([*tokenizer.encode(doc.text).ids, 0], "<u4")
        chunks = (
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        )
        expected += [
            (doc.doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert np.mean(validate_sequence_lengths(rows, 1024)) > 0.98 * 1024


def test_edge_case_documents_round_trip_through_packing(odd_docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    actual = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "").ids, 9]
        expected.update(
            (doc_id, *ids[start : start + 100]) for start in range(0, len(ids), 100)
        )
    packed_df = pack_chunks(
        chunk_documents(odd_docs, tokenizer_path, window=100, end_id=9), window=100
    )
    for sequence in assemble_sequences(packed_df, window=100, pad_id=70_000).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [70_000] * (100 - sum(sequence.lengths))
        actual.update(
            (doc_id, *chunk.tolist())
            for doc_id, chunk in zip(sequence.doc_ids, chunks, strict=True)
        )
    assert actual == expected


# Both sequence counts are optimal: they match the Fekete-Schepers lower bounds for the planned lengths.
@pytest.mark.parametrize(("resolution", "sequences"), [(1024, 403), (16, 477)])
def test_skewed_lengths_pack_optimally_regardless_of_partitioning(
    spark, as_if_huge, resolution, sequences
):
    length_expr = "IF(id % 3 = 0, 30, id * 37 % 100 + 1) AS length"
    input_dfs = (
        spark.range(900, numPartitions=n).selectExpr(
            "id AS doc_id", "0L AS start", length_expr
        )
        for n in (1, 5)
    )
    first_df, second_df = (
        pack_chunks(with_conflicting_columns(chunks_df), 100, resolution)
        for chunks_df in input_dfs
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert len(validate_sequence_lengths(first_df.collect(), 100)) == sequences
    assert_other_columns_unchanged(first_df, "length", "offset")


@given(histograms, st.sampled_from([0, 0.01, 0.3]))
@settings(deadline=None, database=None)
def test_retains_max_sequences_within_padding_budget(histogram, max_padding_ratio):
    capacity = len(histogram) - 1
    plan = plan_sequences(histogram)
    total_tokens = histogram @ np.arange(len(histogram))
    padding, repeats = (
        np.array([(capacity - sum(pattern), count) for pattern, count in plan], int)
        .reshape(-1, 2)
        .T
    )

    def count_total_sequences(num_retained: int) -> int:
        return -(
            -(
                total_tokens
                + padding
                @ np.clip(num_retained - np.cumsum(repeats) + repeats, 0, repeats)
            )
            // capacity
        )

    num_retained = count_sequences_within_budget(plan, capacity, max_padding_ratio)
    sequence_budget = -(
        -(total_tokens + int(total_tokens * max_padding_ratio)) // capacity
    )
    assert count_total_sequences(num_retained) <= sequence_budget
    assert (
        num_retained == repeats.sum()
        or count_total_sequences(num_retained + 1) > sequence_budget
    )


def test_duplicates_without_complementary_lengths_are_split_losslessly(
    spark, as_if_huge, tokenizer_path, capsys
):
    texts = dict(
        enumerate(
            [
                None,
                "",
                *(generate_text(i, 9 * i) for i in range(60)),
                *[generate_text(0, 260)] * 90,
            ]
        )
    )
    packed_df = pack_documents(documents(spark, texts.items()))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = packed_df.collect()
    assert np.mean(validate_sequence_lengths(rows, 1024)[:-1]) > 0.985 * 1024
    assert any(row.start % 1024 for row in rows)
    assert all(
        (row.ids_crc32, 4 * row.length) == (zlib.crc32(row.ids), len(row.ids))
        for row in rows
    )
    chunks_by_doc = group_by_key((row.doc_id, row) for row in sorted(rows))
    for doc_id, text in texts.items():
        chunks, ids = chunks_by_doc[doc_id], np.array(
            [*tokenizer.encode(text or "").ids, 0], "<u4"
        )
        assert b"".join(row.ids for row in chunks) == ids.tobytes()
        assert [row.start for row in chunks] + [chunks[0].doc_tokens] == [
            0,
            *np.cumsum([row.length for row in chunks]),
        ]

    packed_df.drop("ids").explain("formatted")
    read_schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sorted("ids:binary" in schema for schema in read_schemas) == [False, True]


def test_rejects_chunk_longer_than_window(spark, tokenizer_path):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_chunks(
            chunk_documents(
                documents(spark, [(1, generate_text(1, 50))]), tokenizer_path, 16, 0
            ),
            8,
        )


def test_empty_input_returns_no_chunks(no_docs, tokenizer_path):
    assert (
        pack_chunks(chunk_documents(no_docs, tokenizer_path, 16, 0), 16).collect() == []
    )
    assert pack_documents(no_docs).collect() == []
