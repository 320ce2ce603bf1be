"""Encode text to token IDs with a `tokenizers` JSON file, for token counting and sequence packing."""

import functools
import itertools
import json
import os
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardline.llm.blocks import MEGABYTE, sanitize_utf8, with_computed_columns
from wardline.llm.ragged import WHITESPACE, Ragged, Words, build_byte_mask
from wardline.llm.vocabularies import read_vocabulary

# Larger blocks benefit more from word deduplication, but encoding uses over ten times the block size in memory.
_BLOCK_BYTES = 2 * MEGABYTE
# The byte-level pre-tokenizer's split pattern. No match contains whitespace after a non-whitespace character.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to their own code points. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_WORD_THRESHOLD = 200


def with_token_columns(
    docs_df: DataFrame,
    tokenizer_path: str,
    compute_columns: Callable[[Ragged], Mapping[str, ArrayLike]],
    schema: str,
) -> DataFrame:
    """Tokenize the full `text` and add the columns in `schema` by applying `compute_columns` to the token IDs.

    No special tokens are added, and null text yields no tokens. The vocabulary is broadcast, so
    executors do not need access to its path.
    """
    vocabulary_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(docs_df.sparkSession, tokenizer_path)
    )
    return with_computed_columns(
        docs_df,
        sanitize_utf8("text"),
        lambda texts: compute_columns(
            encoder_for(vocabulary_broadcast.value).encode(texts)
        ),
        schema,
        _BLOCK_BYTES,
    )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> "Encoder":
    """Return the encoder for a tokenizer definition, cached per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Produces the same token IDs as `tokenizers`, several times faster for plain byte-level BPE.

    In plain byte-level BPE, no token spans a word and the whitespace after it. Each distinct word in
    a block is therefore encoded only once, with fast-path words batched into one `tiktoken` call.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if _is_plain_byte_level(self._tokenizer):
            added_tokens = {
                token.content: token_id
                for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
            }
            ranks = {
                _token_to_bytes(token): rank
                for token, rank in self._tokenizer.get_vocab().items()
                if token not in added_tokens
            }
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )
            self._token_bytes = np.zeros(self._merger.n_vocab, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
            self._token_bytes[list(added_tokens.values())] = [
                len(token.encode()) for token in added_tokens
            ]

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token IDs for each text."""
        if self._merger is None:
            return self._encode_each(texts)
        text_bytes = Ragged.of_bytes(texts)
        whitespace_positions = np.flatnonzero(
            build_byte_mask(WHITESPACE)[text_bytes.values]
        )
        words = Words.cut_at(
            text_bytes,
            whitespace_positions[
                ~_may_follow_space(text_bytes.values, whitespace_positions)
            ],
        )

        distinct_words = Ragged.of_bytes(words.distinct)
        use_fast_path = (
            build_byte_mask(WHITESPACE)[distinct_words.values[distinct_words.firsts]]
            & ~_may_follow_space(distinct_words.values, distinct_words.offsets[1:])
            & (distinct_words.lengths <= _LONG_WORD_THRESHOLD)
        )
        fast_indices = np.flatnonzero(use_fast_path)
        fallback_indices = np.flatnonzero(~use_fast_path)
        fast_tokens = self._encode_joined(distinct_words.take(fast_indices))
        fallback_tokens = self._encode_each(words.distinct.take(fallback_indices))
        encoded_words = Ragged.of_lengths(
            np.append(fast_tokens.values, fallback_tokens.values),
            np.append(fast_tokens.lengths, fallback_tokens.lengths),
        )
        return words.spell(
            encoded_words.take(
                np.argsort(np.append(fast_indices, fallback_indices), kind="stable")
            )
        )

    def _encode_joined(self, words: Ragged) -> Ragged:
        token_ids = self._merger.encode_to_numpy(
            words.values.tobytes().decode(), allowed_special="all"
        )
        return Ragged(
            token_ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[token_ids]), words.offsets, side="right"
            ),
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        strings = texts.cast(pa.large_string()).fill_null("").to_pylist()
        token_ids = (
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in strings
        )
        return Ragged.of_lists(pa.array(token_ids, pa.large_list(pa.uint32())))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether words can be encoded independently by always merging the pair that yields the lowest token ID."""
    definition = json.loads(tokenizer.to_str())
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            map(str.isspace, "".join(token["content"] for token in added_tokens))
        )
        and model["vocab"].keys() - {token["content"] for token in added_tokens}
        == {*merged_tokens, *_build_byte_alphabet()}
        and all(
            model["vocab"][token] < model["vocab"][next_token]
            for token, next_token in itertools.pairwise(merged_tokens)
        )
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


def _may_follow_space(text_bytes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the bytes before each position could be the end of a whitespace character."""
    return _build_whitespace_suffix_table()[
        text_bytes.take(positions - 2, mode="clip"),
        text_bytes.take(positions - 1, mode="clip"),
    ]


@functools.cache
def _build_whitespace_suffix_table() -> np.ndarray:
    suffix_table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x10000))):
        *leading_bytes, last_byte = char.encode()
        suffix_table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
            True
        )
    return suffix_table


@functools.cache
def _build_byte_alphabet() -> dict[str, int]:
    non_printable_bytes = sorted({*range(256)} - {*_PRINTABLE_BYTES})
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable_bytes)
    }


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_build_byte_alphabet().get, token))
