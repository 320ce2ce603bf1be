"""Shared-prefix Viterbi for SentencePiece models.

The distinct space-marked words of a block are sorted, which lists the leaves of their trie in
depth-first order. Each word reuses the forward scores of the prefix it shares with the previous
word, so every trie node is scored once.

A unigram model scores a path by its pieces' log-probabilities. A BPE model's scores are only merge
ranks, and maximising their sum does not match training. For BPE, a transition is allowed only if
merging the characters of the two adjacent pieces reproduces those pieces. Exactly one path has that
property throughout, and it is the BPE encoding (Berglund and van der Merwe, 2023).
"""

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wardline.llm.blocks import iter_blocks
from wardline.llm.ragged import Ragged, Words

SPACE_MARKER = "▁"

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 1 << 18
# Sorted words are converted to Python objects in batches of this many bytes.
_SUBTREE_BYTES = 1 << 18
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# A piece that ends at a trie node: (length in characters, text, score, ids).
_Edge = tuple[int, str, float, tuple[int, ...]]


class PieceModel:
    """A unigram or BPE model. `pieces` maps normal pieces to ids; `library` is the underlying processor."""

    def __init__(self, serialized: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=serialized)
        piece_ids = range(len(processor))
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        self.pieces = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self.has_bytes = any(map(processor.is_byte, piece_ids))
        scores = processor.get_score(list(self.pieces.values()))
        # Merge ranks are integers starting at 0; log-probabilities are not. A user-defined piece scores 0.
        self.is_bpe = all(score.is_integer() for score in scores)
        if scores.count(0) > self.is_bpe or any(map(processor.is_unused, piece_ids)):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces):
            raise ValueError("models whose pieces span words are not supported")

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece id decodes to."""
        piece = self.library.id_to_piece(piece_id)
        if self.library.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return (
            piece.replace(SPACE_MARKER, " ")
            if piece in self.pieces
            else self.library.decode([piece_id])
        ).encode()


class PieceEncoder:
    """Encodes blocks of texts. SentencePiece itself only normalises them and inserts space markers."""

    def __init__(self, serialized: bytes):
        model = PieceModel(serialized)
        self._library = model.library
        self._is_bpe = model.is_bpe
        self._has_bytes = model.has_bytes
        self._edges: dict[str, _Edge] = {
            piece: (len(piece), piece, model.library.get_score(piece_id), (piece_id,))
            for piece, piece_id in model.pieces.items()
        }
        self._scores = {piece: score for _, piece, score, _ in self._edges.values()}
        self._prefixes = {
            piece[:end] for piece in self._edges for end in range(len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._advance = functools.lru_cache(_MAX_CACHE_SIZE)(self._pieces_ending)
        self._may_follow = functools.lru_cache(_MAX_CACHE_SIZE)(self._survive_merging)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text yields an empty row."""
        normalized = (
            self._library.normalize(text.as_py() or "").encode() for text in texts
        )
        text_bytes = Ragged.of_bytes(pa.array(normalized, pa.large_binary()))
        words = Words.cut_at(text_bytes, _find_word_starts(text_bytes.values))
        order = pc.sort_indices(words.distinct).to_numpy()
        subtrees = iter_blocks(
            words.distinct.take(order).cast(pa.large_string()), _SUBTREE_BYTES
        )
        segmented = Ragged.stack(
            [
                self.segment_sorted(subtree.to_numpy(False).tolist())
                for subtree in subtrees
            ]
        )
        ids = words.spell(segmented.take(np.argsort(order)))
        return (
            ids
            if self._has_bytes
            else _collapse_unknown_runs(ids, self._library.unk_id())
        )

    def segment_sorted(self, words: list[str]) -> Ragged:
        """Return each sorted word's best path. The stack holds one (score, last piece, ids, start) per depth."""
        advance = self._advance
        may_follow = self._may_follow
        is_bpe = self._is_bpe
        stack = [(0.0, "", (), 0)]
        states = [""]
        reversed_ids = []
        end_offsets = []
        for word, prefix_length in zip(
            words, _common_prefix_lengths(words), strict=True
        ):
            del stack[prefix_length + 1 :], states[prefix_length + 1 :]
            state = states[-1]
            for depth, character in enumerate(word[prefix_length:], prefix_length + 1):
                state, edges = advance(state, character)
                best = None
                for length, piece, score, ids in edges:
                    previous = stack[depth - length]
                    if is_bpe:
                        if may_follow(previous[1], piece):
                            best = (0.0, piece, ids, depth - length)
                            break
                    elif best is None or previous[0] + score > best[0]:
                        best = (previous[0] + score, piece, ids, depth - length)
                stack.append(best)
                states.append(state)
            depth = len(word)
            while depth:
                _, _, ids, depth = stack[depth]
                reversed_ids += ids[::-1]
            end_offsets.append(len(reversed_ids))
        paths = Ragged(np.array(reversed_ids, np.int32), np.array([0, *end_offsets]))
        forward_order = (paths.offsets[:-1] + paths.offsets[1:] - 1)[
            paths.owners
        ] - np.arange(len(reversed_ids))
        return Ragged(paths.values[forward_order], paths.offsets)

    def _pieces_ending(
        self, state: str, character: str
    ) -> tuple[str, tuple[_Edge, ...]]:
        """Return the next state (longest suffix that is a piece prefix) and the pieces ending here, longest first."""
        text = state + character
        suffixes = [text[start:] for start in range(len(text) + 1)]
        edges = [self._edges[suffix] for suffix in suffixes if suffix in self._edges]
        if character not in self._edges:
            byte_pieces = [f"<0x{byte:02X}>" for byte in character.encode()]
            ids = (
                self._library.piece_to_id(byte_pieces)
                if self._has_bytes
                else [self._library.unk_id()]
            )
            edges.append((1, character, self._unknown_score, tuple(ids)))
        return next(suffix for suffix in suffixes if suffix in self._prefixes), tuple(
            edges
        )

    def _survive_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in itertools.pairwise(symbols)
            ]
            merge_index = scores.index(max(scores))
            if scores[merge_index] == -math.inf:
                break
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


class PieceDecoder:
    """Decodes blocks of id lists by gathering each id's bytes."""

    def __init__(self, serialized: bytes):
        model = PieceModel(serialized)
        piece_ids = list(range(len(model.library)))
        self._unknown = model.library.unk_id()
        self._surfaces = Ragged.of_bytes(
            pa.array(map(model.surface, piece_ids), pa.binary())
        )
        adds_prefix = model.library.normalize("a").startswith(SPACE_MARKER)
        self._opens_with_mark = adds_prefix & np.strings.startswith(
            model.library.id_to_piece(piece_ids), SPACE_MARKER
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each id list. Null or out-of-range ids map to the unknown piece, and invalid UTF-8 to U+FFFD."""
        input_ids = Ragged.of_lists(id_lists)
        in_vocabulary = (input_ids.values >= 0) & (
            input_ids.values < len(self._surfaces)
        )
        ids = np.where(in_vocabulary, input_ids.values, self._unknown).astype(np.int32)
        pieces = self._surfaces.take(ids)
        texts = pieces.joined(input_ids.offsets)
        # Strip the dummy prefix that encoding adds before the first word; it is not part of the text.
        skip = np.zeros(len(texts), np.int64)
        skip[texts.lengths > 0] = self._opens_with_mark[
            ids[np.searchsorted(pieces.offsets, texts.firsts, "right") - 1]
        ]
        return [
            _decode_utf8(texts[row][skip[row] :].tobytes()) for row in range(len(texts))
        ]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of space markers begins."""
    first, second, third = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]


def _common_prefix_lengths(words: list[str]) -> list[int]:
    """Count the leading characters each word shares with the previous one. Words must be sorted and distinct."""
    chars = Ragged.of_lengths(
        np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), list(map(len, words))
    )
    word_indices = chars.owners
    positions = np.arange(len(chars.values))
    depths = positions - chars.offsets[word_indices]
    prev_lengths = np.append(0, chars.lengths)[word_indices]
    mismatches = np.flatnonzero(
        (depths >= prev_lengths)
        | (chars.values != chars.values[positions - prev_lengths])
    )
    return depths[mismatches[np.searchsorted(mismatches, chars.firsts)]].tolist()


def _collapse_unknown_runs(ids: Ragged, unk_id: int) -> Ragged:
    keep = (ids.values != unk_id) | (np.roll(ids.values, 1) != unk_id)
    keep[ids.firsts] = True
    return Ragged.of_lengths(
        ids.values[keep], np.bincount(ids.owners[keep], minlength=len(ids))
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)
