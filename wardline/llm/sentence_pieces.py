"""Encode and decode whole texts with a SentencePiece model. Both are scans without a shuffle."""

import functools

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardline.llm.blocks import (
    MEGABYTE,
    iter_blocks,
    sanitize_utf8,
    with_computed_columns,
)
from wardline.llm.piece_model import PieceDecoder, PieceEncoder, PieceModel
from wardline.llm.vocabularies import read_vocabulary

# All words in a block share one trie.
_BLOCK_BYTES = 8 * MEGABYTE


def encode_pieces(
    docs: DataFrame, model_path: str, *, decode_again: bool = False
) -> DataFrame:
    """Add or replace `ids`, the SentencePiece encoding of the whole `text` without control pieces.

    A null text yields null and an empty text an empty array. Ties between paths are broken by the
    longer last piece. All rows, including duplicates, and all other columns are preserved. Empty
    input yields empty output. `decode_again` also adds the `decoded` column of `decode_pieces`,
    without a second Python worker per task.
    """
    model = _broadcast_model(docs, model_path)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = _get_encoder(model.value).encode(texts).to_lists(texts.is_null())
        return {"ids": ids, **(_decode(model, ids) if decode_again else {})}

    output_schema = (
        "ids array<int>, decoded string" if decode_again else "ids array<int>"
    )
    return with_computed_columns(
        docs, sanitize_utf8("text"), encode, output_schema, _BLOCK_BYTES
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded`, the text decoded from `ids`. All rows and other columns are preserved.

    A null array yields null, control pieces are skipped, null or out-of-range ids map to the unknown
    piece, and invalid UTF-8 becomes U+FFFD. As in SentencePiece, a literal U+2581 decodes to a space.
    """
    decode = functools.partial(_decode, _broadcast_model(encoded_df, model_path))
    return with_computed_columns(encoded_df, col("ids"), decode, "decoded string")


def _decode(model: Broadcast, ids: pa.Array) -> dict[str, pa.Array]:
    decoder = _get_decoder(model.value)
    texts = [
        pa.array(decoder.decode(block), pa.string(), mask=block.is_null())
        for block in iter_blocks(ids)
    ]
    return {"decoded": pa.concat_arrays(texts)}


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Validate and broadcast a model file, so an unsupported model fails on the driver, not in every task."""
    serialized = read_vocabulary(df.sparkSession, model_path)
    PieceModel(serialized)
    return df.sparkSession.sparkContext.broadcast(serialized)


@functools.lru_cache(maxsize=1)
def _get_encoder(serialized: bytes) -> PieceEncoder:
    return PieceEncoder(serialized)


@functools.lru_cache(maxsize=1)
def _get_decoder(serialized: bytes) -> PieceDecoder:
    return PieceDecoder(serialized)
