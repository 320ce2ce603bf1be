"""Shingle sets, MinHash LSH bands and odd sketches for a block of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each element of a set. Shared
elements cancel in the XOR of two sketches, so its population count depends only on the symmetric
difference. This makes it most precise at the high similarities used for near-duplicate detection.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardline.llm.ragged import Ragged, Words

SKETCH_WIDTH_WORDS = 8
_PARITY_BITS_PER_SHINGLE = 4
_SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`.
    For pairs exactly at the threshold, the false negative rate is at most `miss_rate` for LSH banding
    and a tenth of that for the sketch filter. Both rates fall steeply above the threshold.
    """

    words: int = 5
    percent: int = 80
    samples: int = 256
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.words < 1 or self.samples < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and samples must be positive, and percent must be from 1 to 100"
            )

    @functools.cached_property
    def banding(self) -> tuple[int, int]:
        """The (bands, rows per band) pair with the longest bands that meets `miss_rate` within `samples` hashes."""
        for rows_per_band in range(self.samples, 0, -1):
            for num_bands in range(1, self.samples // rows_per_band + 1):
                if (
                    1 - (self.percent / 100) ** rows_per_band
                ) ** num_bands <= self.miss_rate:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.samples} samples are too few for a miss rate of {self.miss_rate}"
        )

    @functools.cached_property
    def most_flips(self) -> int:
        """The maximum sketch Hamming distance at which a pair remains a candidate."""
        return self.flips_within(1 - self.miss_rate / 10)

    def flips_within(self, probability: float) -> int:
        """Return the exact quantile of the sketch Hamming distance for a pair at the similarity threshold.

        Each sample differs with probability 1 - J, in which case it flips two random bits of the XOR.
        """
        set_bit_fractions = np.arange(64 * SKETCH_WIDTH_WORDS + 1) / (
            64 * SKETCH_WIDTH_WORDS
        )
        pmf = (set_bit_fractions == 0).astype(float)
        for _ in range(self.samples):
            flipped_pmf = pmf
            for _ in range(2):
                flipped_pmf = np.roll(
                    flipped_pmf * (1 - set_bit_fractions), 1
                ) + np.roll(flipped_pmf * set_bit_fractions, -1)
            pmf = (self.percent * pmf + (100 - self.percent) * flipped_pmf) / 100
        return int(np.searchsorted(np.cumsum(pmf), probability))

    def allows(
        self, difference_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold given two sets' symmetric difference size and the sum of their sizes."""
        return (100 + self.percent) * difference_size <= (
            100 - self.percent
        ) * total_size

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted, non-empty sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return self.allows(
            len(left) + len(right) - 2 * intersection_size, len(left) + len(right)
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    words = Words.between(Ragged.of_bytes(pc.ascii_lower(texts)))
    distinct_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(False)),
        np.uint64,
        len(words.distinct),
    )
    word_hashes = distinct_hashes[words.ids.values]
    row_indices = words.ids.owners
    remaining_words = words.ids.offsets[row_indices + 1] - np.arange(len(row_indices))
    shingles = np.zeros(len(word_hashes), np.uint64)
    for offset, multiplier in enumerate(_generate_odd_multipliers(shingle_size)):
        shingles += (
            np.roll(word_hashes, -offset) * multiplier * (remaining_words > offset)
        )
    is_shingle_start = remaining_words >= shingle_size
    is_shingle_start[words.ids.firsts] = True

    row_indices = row_indices[is_shingle_start]
    shingle_sets = Ragged.of_lengths(
        _mix64(shingles[is_shingle_start]),
        np.bincount(row_indices, minlength=len(texts)),
    )
    for row in range(len(shingle_sets)):
        shingle_sets[row].sort()
    is_first_occurrence = shingle_sets.values != np.roll(shingle_sets.values, 1)
    is_first_occurrence[shingle_sets.firsts] = True
    return Ragged.of_lengths(
        shingle_sets.values[is_first_occurrence],
        np.bincount(row_indices[is_first_occurrence], minlength=len(texts)),
    )


def compute_fingerprints(shingle_sets: Ragged) -> list[bytes]:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    return [
        xxhash.xxh3_128_digest(shingle_sets[row]) for row in range(len(shingle_sets))
    ]


def compute_minhashes(shingle_sets: Ragged, num_permutations: int) -> np.ndarray:
    """Return each set's MinHash signature: per permutation, a 64-bit hash of its index and minimum element."""
    multipliers = _generate_odd_multipliers(num_permutations)
    min_hashes = np.full(
        (num_permutations, len(shingle_sets)), np.iinfo(np.uint32).max, np.uint32
    )
    elements = shingle_sets.values.astype(np.uint32)
    row_indices = shingle_sets.owners
    for start in range(0, len(elements), _SHINGLES_PER_CHUNK):
        chunk = slice(start, start + _SHINGLES_PER_CHUNK)
        row_starts = np.flatnonzero(np.diff(row_indices[chunk], prepend=-1))
        chunk_minima = [
            np.minimum.reduceat(elements[chunk] * multiplier, row_starts)
            for multiplier in multipliers.astype(np.uint32)
        ]
        chunk_rows = row_indices[chunk][row_starts]
        min_hashes[:, chunk_rows] = np.minimum(min_hashes[:, chunk_rows], chunk_minima)
    return _mix64(min_hashes.T + multipliers)


def compute_band_keys(
    signatures: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return a signed 64-bit LSH key per set and band. Keys from different bands match only by hash collision."""
    return (
        signatures[:, : num_bands * rows_per_band]
        .reshape(-1, num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_odd_sketches(signatures: np.ndarray) -> Ragged:
    """Return the odd sketch of each MinHash signature."""
    num_sets, num_permutations = signatures.shape
    return _compute_parities(
        Ragged.of_lengths(signatures.ravel(), [num_permutations] * num_sets),
        np.full(num_sets, SKETCH_WIDTH_WORDS),
    )


def compute_parity_sketches(shingle_sets: Ragged) -> Ragged:
    """Return an odd sketch of each full set, with a power-of-two width.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    min_widths = np.maximum(shingle_sets.lengths * _PARITY_BITS_PER_SHINGLE / 64, 1)
    return _compute_parities(
        shingle_sets, 2 ** np.ceil(np.log2(min_widths)).astype(np.int64)
    )


def fold_sketches(parities: Ragged) -> np.ndarray:
    """XOR-fold the sketches to the width of the narrowest and return them as a matrix."""
    width = parities.lengths.min()
    return np.bitwise_xor.reduceat(
        parities.values.reshape(-1, width), parities.firsts // width
    ).view(np.uint64)


def compute_hamming_distances(
    sketch: np.ndarray, other_sketches: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance from `sketch` to each of `other_sketches`."""
    return np.bitwise_count(other_sketches ^ sketch).sum(axis=1, dtype=np.int64)


def _compute_parities(elements: Ragged, widths: np.ndarray) -> Ragged:
    bit_offsets = 64 * (np.cumsum(widths) - widths)
    row_indices = elements.owners
    bit_indices = bit_offsets[row_indices] + (elements.values >> 16).astype(
        np.int64
    ) % (64 * widths[row_indices])
    parity_bits = np.zeros(64 * widths.sum(), np.uint8)
    np.bitwise_xor.at(parity_bits, bit_indices, np.uint8(1))
    return Ragged.of_lengths(np.packbits(parity_bits).view(np.int64), widths)


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return _mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
