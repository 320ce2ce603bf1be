"""Run the corpus operators with production settings on a folder's `documents` and `embeddings` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardline.functions.sql import aliased_columns
from wardline.llm.language import identify_languages, train_language_model
from wardline.llm.near_duplicates import cluster_near_duplicates
from wardline.llm.neighbours import NeighbourIndex
from wardline.llm.packing import chunk_documents, pack_chunks
from wardline.llm.quality import assess_quality
from wardline.llm.sentence_pieces import encode_pieces
from wardline.llm.sharding import assign_shards
from wardline.llm.sketches import SimilarityConfig
from wardline.llm.token_counts import count_tokens, compute_length_histogram
from wardline.llm.vocabularies import BYTE_BPE, SENTENCEPIECE_MODEL, get_vocabulary_path
from wardline.operators.scratch import written

CONTEXT_LENGTH = 1024
MAX_PADDING_RATIO = 0.002
END_OF_DOCUMENT = 0
NUM_SHARDS = 40


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and any other columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 20% marked `held_out` are excluded from training."""
    docs = read_documents(spark, folder).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 = 0")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the peer-group outlier check."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assess_quality(read_documents(spark, folder)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document, with its size and checksum, to one of 40 shards whose row counts differ by at most 1."""
    entries = read_documents(spark, folder).select(
        "doc_id",
        *aliased_columns(
            size="nvl(octet_length(text), 0) + 16L",
            text_crc32="crc32(text)",
            law="'rows'",
        ),
    )
    return assign_shards(written(entries), "doc_id", NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def packing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the 1,024-token sequences, with a checksum of its ids."""
    return pack_documents(read_documents(spark, folder)).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Chunk the documents and pack the chunks, with their `ids`, into 1,024-token sequences."""
    chunks = chunk_documents(
        docs, get_vocabulary_path(BYTE_BPE), CONTEXT_LENGTH, END_OF_DOCUMENT
    )
    return pack_chunks(chunks, CONTEXT_LENGTH, most_padding=MAX_PADDING_RATIO)


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with the quantile and the truncated total at each length."""
    return compute_length_histogram(
        count_tokens(read_documents(spark, folder), get_vocabulary_path(BYTE_BPE))
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 85% Jaccard similarity of three-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(words=3, percent=85)
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    decoded = encode_pieces(
        read_documents(spark, folder),
        get_vocabulary_path(SENTENCEPIECE_MODEL),
        decode_again=True,
    )
    checks = aliased_columns(
        n_pieces="array_size(ids)",
        decoded_crc32="crc32(decoded)",
        round_trip="decoded <=> text",
    )
    return decoded.select("doc_id", "ids", *checks)
