"""Verify near-duplicate candidates in bounded groups: filter by odd sketches, then check exact Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardline.llm import sketches
from wardline.llm.ragged import Ragged
from wardline.llm.sketches import SimilarityConfig


@dataclass(frozen=True)
class _CandidateGroup:
    """Members of a tile or group. Members with the same label are already in the same connected component."""

    similarity: SimilarityConfig
    rows: slice
    nodes: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    sketch: np.ndarray
    parity: np.ndarray

    def plausible(self, member: int, start_index: int) -> np.ndarray:
        """Return indices from `start_index` on that differ in label from `member` and pass both sketch filters."""
        candidates = start_index + np.flatnonzero(
            self.labels[start_index:] != self.labels[member]
        )
        candidates = candidates[
            sketches.compute_hamming_distances(
                self.sketch[member], self.sketch[candidates]
            )
            <= self.similarity.most_flips
        ]
        min_difference = sketches.compute_hamming_distances(
            self.parity[member], self.parity[candidates]
        )
        return candidates[
            self.similarity.allows(
                min_difference, self.sizes[member] + self.sizes[candidates]
            )
        ]


def suspects(
    similarity: SimilarityConfig, tiles: pa.Array
) -> dict[str, list[np.ndarray]]:
    """For each tile, return the sorted nodes with at least one candidate match that passes the sketch filters.

    Each tile is sorted by `block` and holds either one block, compared with itself, or two blocks,
    compared with each other.
    """
    block_ids = tiles.flatten().field("block").to_numpy()
    candidate_nodes = []
    for tile in _iter_candidate_groups(similarity, tiles):
        tile_size = len(tile.nodes)
        first_block_size = np.count_nonzero(
            block_ids[tile.rows] == block_ids[tile.rows.start]
        )
        has_candidate = np.zeros(tile_size, bool)
        for member in range(min(first_block_size, tile_size - 1)):
            candidates = tile.plausible(
                member,
                member + 1 if first_block_size == tile_size else first_block_size,
            )
            has_candidate[candidates] = True
            has_candidate[member] |= len(candidates) > 0
        candidate_nodes.append(np.sort(tile.nodes[has_candidate]))
    return {"nodes": candidate_nodes}


def connect(
    similarity: SimilarityConfig, groups: pa.Array
) -> dict[str, list[np.ndarray]]:
    """Return each group's component labels after merging candidate pairs that pass the exact Jaccard check.

    Each component takes the label of its first member. Already connected pairs are skipped, so a
    group of near-duplicates needs only one comparison per member.
    """
    shingle_sets = sketches.compute_shingle_sets(
        groups.flatten().field("text"), similarity.words
    )
    root_labels = []
    for group in _iter_candidate_groups(similarity, groups):
        labels = group.labels
        row_offset = group.rows.start
        for member in range(len(labels) - 1):
            for candidate in group.plausible(member, member + 1):
                if labels[candidate] != labels[member] and similarity.links(
                    shingle_sets[row_offset + member],
                    shingle_sets[row_offset + candidate],
                ):
                    merge_mask = (labels == labels[member]) | (
                        labels == labels[candidate]
                    )
                    labels[merge_mask] = labels[merge_mask.argmax()]
        root_labels.append(labels)
    return {"roots": root_labels}


def _iter_candidate_groups(
    similarity: SimilarityConfig, member_lists: pa.Array
) -> Iterator[_CandidateGroup]:
    members = member_lists.flatten()
    nodes, labels, sizes = (
        members.field(name).to_numpy() for name in ("node", "label", "n_shingles")
    )
    sketch_matrix = sketches.fold_sketches(Ragged.of_lists(members.field("sketch")))
    parities = Ragged.of_lists(members.field("parity"))
    end = 0
    for group_size in member_lists.value_lengths().to_pylist():
        row_slice = slice(end, end + group_size)
        end = end + group_size
        offsets = parities.offsets[row_slice.start : end + 1]
        parity_matrix = sketches.fold_sketches(
            Ragged(parities.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        )
        yield _CandidateGroup(
            similarity,
            row_slice,
            nodes[row_slice],
            labels[row_slice].copy(),
            sizes[row_slice],
            sketch_matrix[row_slice],
            parity_matrix,
        )
