"""Test shared-prefix Viterbi encoding against the SentencePiece library, and encode/decode round trips."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    make_edge_case_rows,
)
from wardline.llm.piece_model import PieceDecoder, PieceEncoder, PieceModel
from wardline.llm.queries import piece_round_trip, read_documents
from wardline.llm.sentence_pieces import decode_pieces, encode_pieces
from wardline.llm.vocabularies import SENTENCEPIECE_MODEL, get_vocabulary_path

FRAGMENTS = [*" \n\t▁aé1.漢😀ﬁ\0", " ", "   ", "the", "re", "ing", "tion", "s", "<s>"]


def load_model_proto(model_path: str):
    model_pb2 = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2", reason="editing a model needs protobuf"
    )
    return model_pb2.ModelProto.FromString(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_vocabulary_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def codecs(
    request, model_path
) -> tuple[SentencePieceProcessor, PieceEncoder, PieceDecoder]:
    """Build codecs for the BPE model, or for a unigram variant that reuses its vocabulary with random scores."""
    model = load_model_proto(model_path)
    if request.param != "bpe":
        model.trainer_spec.model_type, rng = model.trainer_spec.UNIGRAM, random.Random(
            0
        )
        for piece in model.pieces:
            piece.score = -rng.uniform(2, 12)
    if request.param == "unigram without bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    serialized = model.SerializeToString()
    return (
        SentencePieceProcessor(model_proto=serialized),
        PieceEncoder(serialized),
        PieceDecoder(serialized),
    )


@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
@example(texts=[text and text[:300] for text in EDGE_CASE_TEXTS])
@settings(deadline=None, database=None, max_examples=200)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    reference, encoder, decoder = codecs
    ids = encoder.encode(pa.array(texts, pa.string())).to_lists()
    expected = [reference.encode(t or "") for t in texts]
    # Ignore order for unigram models: permutations of the same pieces score equally, and rounding breaks the tie.
    normalize = list if encoder._is_bpe else sorted
    assert list(map(normalize, ids.to_pylist())) == list(map(normalize, expected))
    assert decoder.decode(ids) == list(map(reference.decode, expected))


def test_each_trie_node_is_scored_once(model_path):
    encoder = PieceEncoder(Path(model_path).read_bytes())
    words = ["▁the", "▁then", "▁there", "▁therefore", "▁to"]
    encoder.segment_sorted(words)
    hits, misses, *_ = encoder._advance.cache_info()
    assert hits + misses == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_decoder_handles_control_unknown_and_invalid_ids(model_path):
    reference = SentencePieceProcessor(model_path)
    decoder = PieceDecoder(Path(model_path).read_bytes())
    ids_with_bos_eos = [1, *reference.encode("so be it"), 2]
    invalid_utf8_ids = reference.piece_to_id(["<0xE2>", "<0x82>", "a"])
    id_lists = pa.array(
        [ids_with_bos_eos, invalid_utf8_ids, [0], [-1], [10**6], [None], [], [1]],
        pa.list_(pa.int32()),
    )
    assert decoder.decode(id_lists) == [
        "so be it",
        reference.decode(invalid_utf8_ids),
        *[reference.decode([0])] * 4,
        "",
        "",
    ]


def test_edge_case_rows_round_trip(odd_docs, no_docs, model_path):
    reference = SentencePieceProcessor(model_path)
    result_df = decode_pieces(encode_pieces(odd_docs, model_path), model_path)
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.decoded == row.text for row in rows
    )
    assert all(
        row.ids == (None if row.text is None else reference.encode(row.text))
        for row in rows
    )
    assert_other_columns_unchanged(result_df, "ids", "decoded")
    assert decode_pieces(encode_pieces(no_docs, model_path), model_path).collect() == []


def test_sample_corpus_encoding_matches_sentencepiece(spark, small_dir, model_path):
    reference = SentencePieceProcessor(model_path)
    rows = (
        piece_round_trip(spark, small_dir)
        .join(read_documents(spark, small_dir), "doc_id", "full")
        .collect()
    )
    assert all(row.round_trip and row.ids == reference.encode(row.text) for row in rows)


def test_rejects_model_with_pieces_spanning_words(model_path):
    model = load_model_proto(model_path)
    model.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="span words"):
        PieceModel(model.SerializeToString())
