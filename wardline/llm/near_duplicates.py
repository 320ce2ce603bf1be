"""Cluster near-duplicates: find candidates by MinHash LSH, filter by odd sketch, verify on full shingle sets.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Only nodes that share an LSH bucket are candidates, and only their texts are retained.
3. Each candidate is compared with one leader: the most central node in its buckets whose sketch
   is similar. This resolves most of a large cluster in linear time.
4. Unresolved pairs in each bucket are compared exhaustively by sketch, in bounded tiles. Nodes
   that pass are then compared on their full texts. No bucket is capped or sampled.

Pairs are never shuffled: each step returns at most one row per member. Every step's result is
materialized to shared storage, so losing an executor recomputes only part of one step.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from wardline.functions.sql import aliased_columns
from wardline.llm import sketches, verification
from wardline.llm.blocks import sanitize_utf8, with_computed_columns
from wardline.llm.ragged import Ragged
from wardline.llm.sketches import SimilarityConfig
from wardline.operators.components import connected_components
from wardline.operators.lookup import salted_join, lookup
from wardline.operators.scratch import written

# A node's weight is its text size in bytes. This minimum bounds a block's node count as well as its size.
_MIN_WEIGHT = 8192
# Followers need not be compared with each other, so their groups can be smaller than a block by this factor.
_GROUPS_PER_BLOCK = 16
# Join key that identifies a row even when ids are null or duplicated.
_ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 512,
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `kept` (whether the row has that id).

    Full texts are compared, and every match is verified on the complete sets of 64-bit shingle
    hashes. Null texts and texts without words match nothing. Duplicate rows each get a result.
    Rows with a null id match normally, but are kept only if their cluster has no other id.
    Other columns are ignored, and empty input returns an empty DataFrame. A task compares two
    blocks of about `block_nodes` nodes at a time, or fewer nodes if the texts are long.
    """
    clusters = _assign_clusters(docs, similarity, block_nodes)
    return clusters.selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    Rows with the same id and text are deduplicated to one.
    """
    representatives = written(
        _assign_clusters(docs, similarity, block_nodes)
        .filter("key = first")
        .select("key")
        .distinct()
    )
    return salted_join(
        representatives,
        docs.selectExpr(f"{_ROW_KEY} AS key", "struct(*) AS row"),
        ["key"],
    ).select("row.*")


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and the key of its cluster's representative (`first`)."""
    texts = docs.select(
        *aliased_columns(key=_ROW_KEY), sanitize_utf8("text").alias("text")
    )
    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    signatures = written(
        with_computed_columns(
            texts,
            col("text"),
            functools.partial(_compute_signatures, similarity),
            schema,
        ).drop("text")
    )
    nodes = written(
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            *aliased_columns(
                key=_min_row_key("key"), buckets="first(buckets)", copies="count(*)"
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = written(_find_candidates(nodes, texts, similarity))
    components = written(
        _find_components(candidates, similarity, block_nodes * _MIN_WEIGHT)
    )

    node_components = nodes.select("node", "fingerprint", "key", "copies").join(
        components, "node", "left"
    )
    duplicate_nodes = node_components.filter("copies > 1 OR component IS NOT NULL")
    members = written(
        duplicate_nodes.selectExpr(
            "fingerprint", "key", "nvl(component, node) AS component"
        )
    )
    representatives = lookup(
        members,
        members.groupBy("component").agg(*aliased_columns(first=_min_row_key("key"))),
        ["component"],
    )
    clustered = lookup(
        signatures.drop("buckets"),
        representatives.select("fingerprint", "first"),
        ["fingerprint"],
    )
    return clustered.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their shared buckets, text and sketches.

    `centrality` is the total size of those buckets. It is highest for the original of many near-duplicates.
    """
    bucket_entries = nodes.selectExpr("explode(buckets) AS bucket", "node")
    shared_buckets = bucket_entries.groupBy("bucket").count().filter("count > 1")
    entries_by_node = salted_join(bucket_entries, shared_buckets, ["bucket"]).groupBy(
        "node"
    )
    node_buckets = entries_by_node.agg(
        *aliased_columns(buckets="collect_list(bucket)", centrality="sum(count)")
    )
    candidate_keys = node_buckets.join(nodes.select("node", "key"), "node")
    schema = "n_shingles bigint, sketch array<bigint>, parity array<bigint>"
    weight = greatest(octet_length("text"), lit(_MIN_WEIGHT))
    candidates = (
        salted_join(written(candidate_keys), texts, ["key"])
        .drop("key")
        .withColumn("weight", weight)
    )
    return with_computed_columns(
        candidates,
        col("text"),
        functools.partial(_compute_sketches, similarity),
        schema,
    )


def _find_components(
    candidates: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return the connected `component` of each candidate `node`."""
    singletons = candidates.withColumn("label", col("node"))
    leader_links = _connect_verified_pairs(
        _group_by_leader(candidates, similarity, block_weight), singletons, similarity
    )
    # A node is a follower in one group and may be the leader of others, so it has at most two roots.
    roots = written(
        leader_links.groupBy("node").agg(
            *aliased_columns(label="min(root)", other="max(root)")
        )
    )
    labels = (
        candidates.select("node")
        .join(roots, "node", "left")
        .selectExpr("node", "coalesce(label, node) AS label")
    )
    labelled = written(candidates.join(labels, "node"))

    remaining_links = _connect_verified_pairs(
        _group_unresolved_pairs(labelled, similarity, block_weight),
        labelled,
        similarity,
    )
    edges = (
        roots.select("label", "other")
        .union(remaining_links.select("label", "root"))
        .toDF("node", "other")
    )
    label_components = connected_components(edges).withColumnRenamed("node", "label")
    node_components = lookup(labelled["node", "label"], label_components, ["label"])
    return node_components.selectExpr("node", "coalesce(component, label) AS component")


def _group_by_leader(
    candidates: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Build bounded groups (`group`, `node`), each containing a leader and its likely matches."""
    members = candidates.selectExpr(
        "explode(buckets) AS bucket", "node", "centrality", "sketch", "weight"
    )
    leaders = members.groupBy("bucket").agg(
        *aliased_columns(leader="max(struct(centrality, node, sketch))")
    )
    hamming_expr = " + ".join(
        f"bit_count(sketch[{word}] ^ leader.sketch[{word}])"
        for word in range(sketches.SKETCH_WIDTH_WORDS)
    )
    followers = written(
        salted_join(members, leaders, ["bucket"])
        .filter(
            f"node <> leader.node AND {hamming_expr} <= {similarity.flips_within(0.9)}"
        )
        .groupBy("node", "weight")
        .agg(
            *aliased_columns(leader="max(struct(leader.centrality, leader.node)).node")
        )
    )
    block_counts = followers.groupBy("leader").agg(
        *aliased_columns(
            blocks=f"ceil({_GROUPS_PER_BLOCK} * sum(weight) / {block_weight})"
        )
    )
    groups = lookup(followers, block_counts, ["leader"]).selectExpr(
        "xxhash64(leader, pmod(xxhash64(node), blocks)) AS group",
        "explode(array(node, leader)) AS node",
    )
    return groups.distinct()


def _group_unresolved_pairs(
    labelled: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Build bounded groups (`group`, `node`) covering every pair that still needs verification.

    These pairs share a bucket, have different labels and pass the sketch filter. Nodes with a
    bucket's dominant label go to blocks -1, -2 and so on, which need not be compared with each
    other. The rest go to blocks 0 and up, which are compared with every block. A tile is a pair
    of blocks to compare.
    """
    members = labelled.selectExpr("explode(buckets) AS bucket", "*").drop(
        "buckets", "text"
    )
    label_weights = members.groupBy("bucket", "label").agg(
        *aliased_columns(weight="sum(weight)")
    )
    bucket_weights = label_weights.groupBy("bucket").agg(
        *aliased_columns(main="max(struct(weight, label))", weight="sum(weight)")
    )
    unresolved_buckets = bucket_weights.filter("weight > main.weight").selectExpr(
        "bucket",
        "main.label AS main_label",
        f"ceil(main.weight / {block_weight}) AS settled",
        f"ceil((weight - main.weight) / {block_weight}) AS loose",
    )
    block_expr = "IF(label = main_label, -1 - pmod(xxhash64(node), settled), pmod(xxhash64(node), loose))"
    tiles = (
        salted_join(members, unresolved_buckets, ["bucket"])
        .withColumn("block", expr(block_expr))
        .withColumn(
            "partner", expr("explode(sequence(IF(block < 0, 0, -settled), loose - 1))")
        )
        .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
        .agg(
            *aliased_columns(
                members="sort_array(collect_list(struct(block, node, label, n_shingles, sketch, parity)), false)"
            )
        )
        .filter("size(members) > 1")
    )
    compare_sketches = functools.partial(verification.suspects, similarity)
    sketch_matches = with_computed_columns(
        tiles, col("members"), compare_sketches, "nodes array<bigint>"
    )
    groups = sketch_matches.filter("size(nodes) > 0").select("nodes").distinct()
    return groups.selectExpr("xxhash64(nodes) AS group", "nodes").selectExpr(
        "group", "explode(nodes) AS node"
    )


def _connect_verified_pairs(
    groups: DataFrame, labelled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge verified matches within each group and return each member's `node`, `label` and `root` label."""
    member_expr = "struct(centrality, node, label, n_shingles, sketch, parity, text)"
    sorted_members_expr = f"sort_array(collect_list({member_expr}), false)"
    group_members = (
        salted_join(written(groups), labelled, ["node"])
        .groupBy("group")
        .agg(*aliased_columns(members=sorted_members_expr))
    )
    connect = functools.partial(verification.connect, similarity)
    with_roots = with_computed_columns(
        group_members, col("members"), connect, "roots array<bigint>"
    )
    return with_roots.selectExpr(
        "inline(arrays_zip(members.node, members.label, roots)) AS (node, label, root)"
    )


def _min_row_key(key_col: str) -> str:
    """Build a SQL aggregate that selects the row key with the smallest id, nulls last."""
    return f"min(struct({key_col}.doc_id IS NULL, {key_col})).{key_col}"


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    shingle_sets = sketches.compute_shingle_sets(texts, similarity.words)
    num_bands, rows_per_band = similarity.banding
    band_keys = sketches.compute_band_keys(
        sketches.compute_minhashes(shingle_sets, num_bands * rows_per_band),
        num_bands,
        rows_per_band,
    )
    buckets = Ragged.of_lengths(
        band_keys.ravel(), np.full(len(shingle_sets), num_bands)
    )
    return {
        "n_shingles": shingle_sets.lengths,
        "fingerprint": sketches.compute_fingerprints(shingle_sets),
        "buckets": buckets.to_lists(),
    }


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    shingle_sets = sketches.compute_shingle_sets(texts, similarity.words)
    odd_sketches = sketches.compute_odd_sketches(
        sketches.compute_minhashes(shingle_sets, similarity.samples)
    )
    return {
        "n_shingles": shingle_sets.lengths,
        "sketch": odd_sketches.to_lists(),
        "parity": sketches.compute_parity_sketches(shingle_sets).to_lists(),
    }
