"""Exact word, symbol and repetition counts over full document texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardline.llm.blocks import sanitize_utf8, with_computed_columns
from wardline.llm.ragged import WHITESPACE, Ragged, Words, dense_ids

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

_BYTE_CLASSES = {
    "n_symbols": SYMBOLS.encode(),
    "n_punctuation": bytes(
        byte for byte in string.punctuation.encode() if chr(byte) not in SYMBOLS
    ),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
STATISTICS = ("n_words", "word_chars", "n_dup_lines", "n_repeat_words", *_BYTE_CLASSES)


def add_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Add or replace statistics columns computed over the full `text`. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and the total code points in them.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated word trigram, including its first occurrence.
    - `n_symbols`: occurrences of any of `#*$%&|<>`.
    - `n_punctuation`, `n_capitals`, `n_digits`: other ASCII punctuation, uppercase letters and digits.

    All counts are 0 for null or empty text. All rows and other columns are preserved.
    """
    return with_computed_columns(
        docs_df,
        sanitize_utf8("text"),
        measure_block,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def measure_block(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `add_text_statistics` counts for one block of texts."""
    text_bytes = Ragged.of_bytes(texts)
    words = Words.between(text_bytes)
    return {
        "n_words": words.ids.lengths,
        "n_dup_lines": _count_duplicate_lines(text_bytes),
        "n_repeat_words": _count_repeated_words(words),
        **_count_characters(text_bytes),
    }


def _count_characters(text_bytes: Ragged) -> dict[str, np.ndarray]:
    byte_classes = [*_BYTE_CLASSES.values(), WHITESPACE + _CONTINUATION_BYTES]
    class_by_byte = np.full(256, len(byte_classes), np.uint8)
    for class_id, class_bytes in enumerate(byte_classes):
        class_by_byte[list(class_bytes)] = class_id
    class_ids = class_by_byte.take(text_bytes.values)
    match_positions = np.flatnonzero(class_ids < len(byte_classes))
    matches = Ragged(
        class_ids.take(match_positions),
        np.searchsorted(match_positions, text_bytes.offsets),
    )
    counts = np.bincount(
        matches.owners * len(byte_classes) + matches.values,
        minlength=len(text_bytes) * len(byte_classes),
    )
    *class_counts, excluded_counts = counts.reshape(-1, len(byte_classes)).T
    return {
        "word_chars": text_bytes.lengths - excluded_counts,
        **dict(zip(_BYTE_CLASSES, class_counts, strict=True)),
    }


def _count_duplicate_lines(text_bytes: Ragged) -> np.ndarray:
    lines = Words.between(text_bytes, b"\n")
    has_word = pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    keys = np.sort(
        (lines.ids.owners << 32 | lines.ids.values)[has_word[lines.ids.values]]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(text_bytes))


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = words.ids
    row_indices = words.ids.owners
    ngram_starts = np.flatnonzero(
        np.arange(len(row_indices)) + REPEAT_WINDOW <= word_ids.offsets[row_indices + 1]
    )
    # Pack each n-gram's row index and word IDs into one integer key, remapping to dense IDs before it can overflow.
    ngram_keys = row_indices[ngram_starts]
    upper_bound = len(word_ids)
    radix = len(words.distinct)
    for offset in range(REPEAT_WINDOW):
        if upper_bound * radix > np.iinfo(np.int64).max:
            ngram_keys, upper_bound = dense_ids(ngram_keys), len(ngram_keys)
        ngram_keys = ngram_keys * radix + word_ids.values[ngram_starts + offset]
        upper_bound = upper_bound * radix
    sorted_keys = np.sort(ngram_keys)
    repeated_starts = ngram_starts[
        pc.is_in(
            ngram_keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        ).to_numpy(False)
    ]
    in_repeated_ngram = np.zeros(len(row_indices), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(row_indices[in_repeated_ngram], minlength=len(word_ids))
