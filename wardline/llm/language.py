"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training uses every labelled text. Counts are pre-aggregated per partition, so the shuffle and the
model are bounded by languages times buckets, regardless of corpus size or skew. Prediction is a
scan without a shuffle.
"""

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardline.llm.blocks import (
    MEGABYTE,
    iter_blocks,
    sanitize_utf8,
    with_computed_columns,
)
from wardline.llm.ragged import Ragged
from wardline.operators.shipping import ship_package

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 24

_BLOCK_BYTES = MEGABYTE // 4
# Prior for an unseen language, modelled as a uniform distribution over the buckets.
_UNKNOWN_PRIOR = 1e-3
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of length 1 to `longest`, hashed into `2 ** bits` buckets."""

    longest: int = 4
    bits: int = 16

    def buckets(self, characters: Ragged) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket of the n-gram ending at each character.

        N-grams that would start before the beginning of their text go to the sentinel bucket `2 ** bits`.
        """
        hashes = np.zeros(len(characters.values), np.uint32)
        incomplete = np.empty(0, np.int64)
        for length in range(1, self.longest + 1):
            hashes = (
                np.roll(hashes ^ hashes >> 15, 1) + characters.values
            ) * _GOLDEN_RATIO
            buckets = (hashes >> 32 - self.bits).astype(np.intp)
            buckets[incomplete] = 1 << self.bits
            yield buckets
            incomplete = np.append(
                incomplete,
                characters.offsets[:-1][characters.lengths >= length] + length - 1,
            )


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log priors, and a log-probability per language and bucket."""

    ngrams: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict each text's language by multiplying its sparse n-gram counts by the log-probability matrix."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            characters, has_letter = _normalize(texts)
            log_likelihoods = np.zeros((len(self.languages), len(texts)))
            for buckets in self.ngrams.buckets(characters):
                for total, weights in zip(
                    log_likelihoods, self.log_probabilities, strict=True
                ):
                    total += np.add.reduceat(
                        weights.take(buckets), characters.offsets[:-1]
                    )
            ngram_count = sum(
                np.maximum(characters.lengths - offset, 0)
                for offset in range(self.ngrams.longest)
            )
            # Each character appears in this many n-grams. Dividing by it avoids overconfidence on short texts.
            overlap = sum(range(self.ngrams.longest + 1))
            log_joint = self.log_priors[:, None] + log_likelihoods / overlap
            log_unknown = (
                np.log(_UNKNOWN_PRIOR)
                - ngram_count * np.log(1 << self.ngrams.bits) / overlap
            )
            total = np.logaddexp(np.logaddexp.reduce(log_joint), log_unknown)
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)[has_letter]
            ]
            scores[has_letter] = np.exp(log_joint.max(axis=0) - total)[has_letter]
        return {"lang_pred": labels, "score": scores}


def train_language_model(
    docs_df: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.01
) -> LanguageModel:
    """Train a model on the full `text` and the `lang` label of every row; other columns are ignored.

    Rows with a null `lang` or no letters are skipped, and rows are not deduplicated. With no
    training data, the model has no languages. `smoothing` is the fraction of each language's
    probability mass that is spread uniformly over the buckets. Because the matrix is broadcast,
    more languages than fit in `MAX_MODEL_CELLS` (256 by default) raise a ValueError.
    """
    ship_package(docs_df.sparkSession)
    train_df = docs_df.select(
        col("lang").cast("string"), sanitize_utf8("text").alias("text")
    ).dropna(subset="lang")
    if train_df.select("lang").distinct().count() << ngrams.bits > MAX_MODEL_CELLS:
        raise ValueError(
            f"{ngrams.bits} bits allow at most {MAX_MODEL_CELLS >> ngrams.bits} languages"
        )
    totals = (
        train_df.mapInArrow(
            functools.partial(_count_ngrams, ngrams),
            "lang string, bucket int, count bigint",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), (1 << ngrams.bits) + 1))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["count"].to_numpy()
    doc_counts, counts[:, -1] = counts[:, -1].copy(), 0

    probs = (1 - smoothing) * counts / counts.sum(axis=1, keepdims=True) + smoothing / (
        1 << ngrams.bits
    )
    return LanguageModel(
        ngrams,
        languages.to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        np.log(probs, dtype="f4"),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior `score` (0 to 1), based only on each row's full `text`.

    A text that matches no known language gets the closest one, with a score near 0. Null texts,
    texts without letters, and all texts under a model without languages get `und` and 0. Ties are
    broken by language sort order. All rows (including duplicates) and columns are preserved, except
    that existing `lang_pred` and `score` columns are overwritten. Empty input gives empty output.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    output_ddl = "lang_pred string, score double"
    return with_computed_columns(
        docs_df,
        sanitize_utf8("text"),
        lambda texts: broadcast_model.value.predict(texts),
        output_ddl,
        _BLOCK_BYTES,
    )


def _count_ngrams(
    ngrams: NGrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's non-zero counts per language and bucket. The sentinel bucket holds the document count."""
    sentinel = 1 << ngrams.bits
    totals = defaultdict(lambda: np.zeros(sentinel + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            counts = totals[language.as_py()]
            for texts in iter_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language)), _BLOCK_BYTES
            ):
                characters, has_letter = _normalize(texts)
                counts[sentinel] += has_letter.sum()
                for buckets in ngrams.buckets(
                    characters.take(np.flatnonzero(has_letter))
                ):
                    counts[:sentinel] += np.bincount(buckets, minlength=sentinel)[
                        :sentinel
                    ]
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def _normalize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return lowercase code points with one space around each word, and a mask of texts containing a letter."""
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = Ragged.of_lengths(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
        list(map(len, padded)),
    )
    is_letter, normalized = (
        table.take(code_points.values) for table in _character_tables()
    )
    keep = normalized != _SPACE
    keep[1:] |= normalized[:-1] != _SPACE
    keep[code_points.firsts] = True
    characters = Ragged.of_lengths(
        normalized[keep], np.add.reduceat(keep, code_points.firsts, dtype=np.int64)
    )
    return characters, np.logical_or.reduceat(is_letter, code_points.firsts)


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: a letter mask, and a map replacing language-neutral characters with spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_letter = np.strings.isalpha(characters)
    is_separator = ~is_letter & (
        (code_points < 128)
        | np.strings.isspace(characters)
        | np.strings.isdigit(characters)
    )
    return is_letter, np.where(is_separator, np.uint32(_SPACE), code_points)
