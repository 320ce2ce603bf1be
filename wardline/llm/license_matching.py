"""Match candidate passages against licence templates using sparse TF-IDF cosine similarity."""

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.ragged import WHITESPACE, Ragged, Words, build_byte_mask

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
# Boundary types between a word and the previous one, from weakest to strongest.
_NOTHING, _SENTENCE_END, _PARAGRAPH_END, _TEXT_END = range(4)
# Maximum run of non-candidate words that a passage can span, such as a copyright holder's name.
_MAX_GAP = 12


class TemplateMatcher:
    """Match licences on word unigrams and bigrams, weighted by 1 + ln(count) times their IDF across licences.

    A licence header can appear anywhere, so the full text is searched. A sentence or line is a
    candidate if over half its words are in the template vocabulary. Each candidate is scored as a
    passage, as is each run of candidates within a paragraph and across paragraphs.
    Out-of-vocabulary terms contribute to a passage's norm.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self._licenses = np.array(
            [name for name in sorted(templates) for _ in templates[name]], object
        )
        words = _split_words(
            pa.array(
                [text for name in sorted(templates) for text in templates[name]],
                pa.string(),
            )
        )[1]
        self._vocabulary = words.distinct
        self._lengths = words.ids.lengths
        template_ids, terms, counts = _term_counts(words.ids.values, words.ids.owners)
        self._terms, term_ids = np.unique(terms, return_inverse=True)

        license_ids = np.unique(self._licenses, return_inverse=True)[1]
        doc_freqs = np.bincount(
            np.unique(term_ids * len(templates) + license_ids[template_ids])
            // len(templates)
        )
        self._rarity = 1 + np.log((1 + len(templates)) / (1 + np.append(doc_freqs, 0)))
        weights = (1 + np.log(counts)) * self._rarity[term_ids]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]

        term_order = np.argsort(term_ids, kind="stable")
        self._posted_templates = Ragged.of_lengths(
            template_ids[term_order], np.bincount(term_ids)
        )
        self._posted_weights = Ragged(
            weights[term_order], self._posted_templates.offsets
        )

    def match(self, texts: pa.Array, min_similarity: float) -> dict[str, pa.Array]:
        """Return each text's `license` and `similarity`, or nulls if nothing matches.

        Multiple matches are ranked by similarity times template length, which favours longer templates.
        """
        text_bytes, words = _split_words(texts)
        word_ids = self._number(words)
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for positions, is_start in _iter_passage_batches(
            _find_passage_breaks(text_bytes, words), word_ids < len(self._vocabulary)
        ):
            scores = self._cosines(word_ids[positions], np.cumsum(is_start) - 1)
            is_match = scores.max(axis=1) >= min_similarity
            text_ids = (
                np.searchsorted(
                    words.ids.offsets, positions[is_start][is_match], side="right"
                )
                - 1
            )
            matches.append(
                (
                    text_ids,
                    scores[is_match].argmax(axis=1),
                    scores[is_match].max(axis=1),
                )
            )

        text_ids, template_ids, scores = map(np.concatenate, zip(*matches, strict=True))
        scores = scores.round(12)
        order = np.lexsort(
            (template_ids, -scores * self._lengths[template_ids], text_ids)
        )
        best = order[np.diff(text_ids[order], prepend=-1) != 0]
        names = np.full(len(texts), None)
        similarities = np.full(len(texts), np.nan)
        names[text_ids[best]], similarities[text_ids[best]] = (
            self._licenses[template_ids[best]],
            scores[best],
        )
        return {
            "license": names,
            "similarity": pa.array(similarities, from_pandas=True),
        }

    def _number(self, words: Words) -> np.ndarray:
        """Map words to template vocabulary IDs. Each out-of-vocabulary word gets its own higher ID."""
        vocab_ids = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy()
        )
        return np.where(
            vocab_ids >= 0, vocab_ids, len(self._vocabulary) + np.arange(len(vocab_ids))
        )[words.ids.values]

    def _cosines(self, word_ids: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
        """Compute the passage-by-template cosine similarity matrix from the posting lists of shared terms."""
        row_ids, terms, counts = _term_counts(word_ids, passage_ids)
        term_ids = np.searchsorted(self._terms, terms)
        in_vocab = self._terms.take(term_ids, mode="clip") == terms
        weights = (1 + np.log(counts)) * self._rarity[np.where(in_vocab, term_ids, -1)]
        weights /= np.sqrt(np.bincount(row_ids, weights**2))[row_ids]

        postings = self._posted_templates.take(term_ids[in_vocab])
        num_templates = len(self._licenses)
        products = (
            np.repeat(weights[in_vocab], postings.lengths)
            * self._posted_weights.take(term_ids[in_vocab]).values
        )
        flat_indices = (
            np.repeat(row_ids[in_vocab] * num_templates, postings.lengths)
            + postings.values
        )
        return np.bincount(
            flat_indices, products, (passage_ids[-1] + 1) * num_templates
        ).reshape(-1, num_templates)


def _split_words(texts: pa.Array) -> tuple[Ragged, Words]:
    text_bytes = Ragged.of_bytes(pc.ascii_lower(texts))
    return text_bytes, Words.between(text_bytes, _SEPARATORS)


def _find_passage_breaks(text_bytes: Ragged, words: Words) -> np.ndarray:
    def count_before_each_word(positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(words.starts, positions), minlength=len(words.starts) + 1
        )[:-1]

    dots = np.flatnonzero(text_bytes.values[:-1] == ord("."))
    full_stops = count_before_each_word(
        dots[build_byte_mask(WHITESPACE)[text_bytes.values[dots + 1]]]
    )
    newlines = count_before_each_word(np.flatnonzero(text_bytes.values == ord("\n")))
    breaks = np.select(
        [newlines > 1, newlines + full_stops > 0],
        [_PARAGRAPH_END, _SENTENCE_END],
        _NOTHING,
    )
    breaks[words.ids.firsts] = _TEXT_END
    return breaks


def _iter_passage_batches(
    breaks: np.ndarray, in_vocab: np.ndarray, batch_size: int = 512
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of passages as word positions and a mask marking the first word of each passage."""
    sentence_ids = np.cumsum(breaks > _NOTHING)
    positions = np.flatnonzero(
        (2 * np.bincount(sentence_ids, in_vocab) > np.bincount(sentence_ids))[
            sentence_ids
        ]
    )
    after_gap = np.diff(positions, prepend=0) > _MAX_GAP + 1
    for level in (_SENTENCE_END, _PARAGRAPH_END, _TEXT_END):
        is_start = after_gap | (
            np.diff(np.cumsum(breaks >= level)[positions], prepend=0) > 0
        )
        batch_offsets = np.flatnonzero(is_start)[::batch_size]
        yield from zip(
            np.split(positions, batch_offsets)[1:],
            np.split(is_start, batch_offsets)[1:],
            strict=True,
        )


def _term_counts(
    word_ids: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count unigrams and bigrams per document (template or passage), returning document IDs, terms and counts."""
    word_ids = word_ids.astype(np.int64)
    same_doc = doc_ids[1:] == doc_ids[:-1]
    terms, term_ids = np.unique(
        np.append(word_ids, (word_ids[:-1] + 1 << 32 | word_ids[1:])[same_doc]),
        return_inverse=True,
    )
    keys, counts = np.unique(
        np.append(doc_ids, doc_ids[1:][same_doc]) * len(terms) + term_ids,
        return_counts=True,
    )
    return keys // len(terms), terms[keys % len(terms)], counts
