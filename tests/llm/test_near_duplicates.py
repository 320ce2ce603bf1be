"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm import sketches
from wardline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from wardline.llm.queries import duplicate_classes, read_documents
from wardline.llm.sketches import SimilarityConfig

TRIGRAM_SIMILARITY = SimilarityConfig(words=3, percent=85)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def brute_force_clusters(
    texts: dict[int, str], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, similarity.words) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in texts
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_shingles_preserve_set_sizes_and_overlaps(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "b a",
        "A\tB",
        "É b",
        "é b",
        "a a a a a a",
        "a a",
        "a b c d e f",
        "x a b c d e",
    ]
    hashed = sketches.compute_shingle_sets(pa.array(texts), width)
    unhashed = [shingles(text, width) for text in texts]
    for left, right in itertools.product(range(len(texts)), repeat=2):
        assert len(np.intersect1d(hashed[left], hashed[right])) == len(
            unhashed[left] & unhashed[right]
        )


def test_lsh_bands_and_sketches_accept_threshold_pairs_and_sketches_reject_dissimilar_pairs():
    def compare_pairs(shift: int) -> tuple[np.ndarray, ...]:
        texts = (
            numbered_words(1000 * pair + offset, 187)
            for pair in range(400)
            for offset in (0, shift)
        )
        shingle_sets = sketches.compute_shingle_sets(pa.array(texts), 3)
        minhashes = sketches.compute_minhashes(shingle_sets, TRIGRAM_SIMILARITY.samples)
        band_keys = sketches.compute_band_keys(minhashes, *TRIGRAM_SIMILARITY.banding)
        odd_sketches = sketches.fold_sketches(sketches.compute_odd_sketches(minhashes))
        parity_sketches = sketches.fold_sketches(
            sketches.compute_parity_sketches(shingle_sets)
        )
        distances = (
            sketches.compute_hamming_distances(batch[::2], batch[1::2])
            for batch in (odd_sketches, parity_sketches)
        )
        return (band_keys[::2] == band_keys[1::2]).any(axis=1), *distances

    has_band_match, sketch_distances, parity_distances = compare_pairs(shift=15)
    jaccard_estimates = 1 + 512 / (4 * TRIGRAM_SIMILARITY.samples) * np.log(
        1 - 2 * sketch_distances / 512
    )
    assert (
        has_band_match.all()
        and (sketch_distances <= TRIGRAM_SIMILARITY.most_flips).all()
        and (parity_distances <= 30).all()
    )
    assert (
        jaccard_estimates.mean() == pytest.approx(0.85, abs=0.005)
        and jaccard_estimates.std() < 0.03
    )
    assert (compare_pairs(shift=60)[1] > TRIGRAM_SIMILARITY.most_flips).all()


def test_sample_corpus_clusters_match_brute_force(spark, medium_dir):
    texts = {
        row.doc_id: row.text for row in read_documents(spark, medium_dir).collect()
    }
    assert collect_sorted_rows(
        duplicate_classes(spark, medium_dir)
    ) == brute_force_clusters(texts, TRIGRAM_SIMILARITY)


@pytest.mark.parametrize(
    "similarity",
    [TRIGRAM_SIMILARITY, SimilarityConfig()],
    ids=["three words", "five words"],
)
def test_clusters_much_larger_than_block_size_match_brute_force(
    spark, as_if_huge, similarity
):
    original = generate_text(1, 150)
    excluded_original = generate_text(2, 150)
    texts = [original] * 100 + [
        apply_random_edits(original, 1 + seed % 7, seed) for seed in range(200)
    ]
    texts += [
        apply_random_edits(excluded_original, 2 + seed % 2, seed) for seed in range(80)
    ]
    texts += [numbered_words(8 * step, 120) for step in range(40)]
    texts += [numbered_words(start, 187) for start in (1000, 1015, 2000, 2016)]
    texts += [
        generate_text(3, 100) + " " + generate_text(seed, 25) for seed in range(10, 50)
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, enumerate(texts)).repartition(5)
    expected = brute_force_clusters(dict(enumerate(texts)), similarity)
    assert (
        collect_sorted_rows(cluster_near_duplicates(docs, similarity, block_nodes=12))
        == expected
    )


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    longest_text = make_edge_case_rows()[-1][1]
    duplicates = [
        (200, longest_text + " more"),
        (201, "ONE\ntwo"),
        (None, generate_text(101, 80)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (202, ""), *duplicates])
    )
    cluster_rows = cluster_near_duplicates(docs).collect()
    assert len(cluster_rows) == len(make_edge_case_rows()) + 4
    assert {(row.doc_id, row.component_id) for row in cluster_rows if not row.kept} == {
        (200, -5),
        (201, 5),
        (None, 100),
    }

    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(
        deduplicated_df["doc_id", "text"]
    ) == collect_sorted_rows(
        documents(spark, {*make_edge_case_rows(), (202, "")})["doc_id", "text"]
    )
    assert_other_columns_unchanged(deduplicated_df)


def test_empty_input_returns_no_clusters(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
