"""Ragged arrays for text bytes, words and token ids, stored as flat values and offsets."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`, and `offsets` starts at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build one row of bytes per string. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build one row per numeric list. Null lists become empty rows."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Stack the rows of all arrays in order."""
        if not arrays:
            return cls.of_lengths(np.empty(0, np.int32), [])
        values, lengths = zip(
            *((array.values, array.lengths) for array in arrays), strict=True
        )
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        selected = Ragged.of_bytes(self.to_binary().take(indices))
        return Ragged(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive `group_offsets` into one row per group."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self, null_mask: pa.Array | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values, mask=null_mask
        )


@dataclass(frozen=True)
class Words:
    """Texts as dictionary-encoded words. `ids` indexes `distinct`, and `starts` holds each word's byte offset."""

    ids: Ragged
    distinct: pa.Array
    starts: np.ndarray

    @classmethod
    def between(cls, texts: Ragged, separators: bytes = WHITESPACE) -> "Words":
        """Split texts on separator bytes, dropping the separators and empty words."""
        in_word = ~build_byte_mask(separators).take(texts.values)
        is_start = in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        is_start[texts.firsts] = in_word[texts.firsts]
        word_bytes = texts.values[in_word]
        return cls._index(
            texts,
            np.flatnonzero(is_start),
            word_bytes,
            np.flatnonzero(is_start[in_word]),
        )

    @classmethod
    def cut_at(cls, texts: Ragged, split_offsets: np.ndarray) -> "Words":
        """Split texts before each byte position in `split_offsets`, preserving all bytes."""
        is_start = np.zeros(len(texts.values), bool)
        is_start[split_offsets] = is_start[texts.firsts] = True
        starts = np.flatnonzero(is_start)
        return cls._index(texts, starts, texts.values, starts)

    @classmethod
    def _index(
        cls,
        texts: Ragged,
        starts: np.ndarray,
        word_bytes: np.ndarray,
        word_offsets: np.ndarray,
    ) -> "Words":
        encoded = (
            Ragged(word_bytes, np.append(word_offsets, len(word_bytes)))
            .to_binary()
            .dictionary_encode()
        )
        return cls(
            Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)),
            encoded.dictionary,
            starts,
        )

    def spell(self, word_values: Ragged) -> Ragged:
        """Replace each word of each text with its row in `word_values`, which has one row per distinct word."""
        return word_values.take(self.ids.values).joined(self.ids.offsets)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def dense_ids(keys: np.ndarray) -> np.ndarray:
    """Map keys to consecutive ids from 0, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
