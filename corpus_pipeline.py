"""Pipeline from raw documents to training sequences: language filter, quality filter, deduplication, packing.

Each stage consumes the full output of the previous one. That output is written as Parquet to the shared
directory and read back, so losing an executor never recomputes an earlier stage. The three filters return
input rows unchanged, including extra columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.language import identify_languages, train_language_model
from wardline.llm.near_duplicates import drop_near_duplicates
from wardline.llm.quality import fit_peer_groups, score_quality
from wardline.llm.queries import pack_documents, read_documents
from wardline.llm.sketches import SimilarityConfig
from wardline.llm.text_statistics import add_text_statistics
from wardline.operators.scratch import written

MIN_LANGUAGE_SCORE = 0.65


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. A null `lang` has no effect unless every document is
    unlabelled, in which case no language is known and all are dropped. Duplicate rows are kept or dropped together.
    """
    predictions_df = identify_languages(
        docs.selectExpr("struct(*) AS row", "text"), train_language_model(docs)
    )
    return predictions_df.filter(predictions_df.score >= MIN_LANGUAGE_SCORE).select(
        "row.*"
    )


def keep_typical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are not outliers for their language and source.

    Null, empty and short texts are dropped. A null language or source forms its own group. Duplicate rows are
    kept or dropped together. Text statistics are computed twice to avoid shuffling the texts in a join to the scores.
    """
    stats_df = add_text_statistics(
        docs.selectExpr("struct(*) AS row", "text", "lang", "source")
    ).drop("text")
    return (
        score_quality(stats_df, fit_peer_groups(stats_df))
        .filter("kept")
        .select("row.*")
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster and one copy of any duplicate row.

    Texts with no words never match other texts. A row with a null id is kept only if its cluster has no other id.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences, treating null text as empty.

    Returns one row per document chunk, with its token ids. Use `assemble_sequences` to build padded sequences.
    """
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("quality", keep_typical),
    ("near_duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
