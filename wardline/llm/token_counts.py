"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. The histogram has fewer than sqrt(2 * tokens) + 1 rows, and its suffix
sums give totals, quantiles and the effect of any context limit without rescanning the text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit

from wardline.functions.sql import aliased_columns
from wardline.llm.tokenizing import with_token_columns
from wardline.operators.ordered import add_running_total
from wardline.operators.scratch import written


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text`. Null and empty texts have 0 tokens."""
    return with_token_columns(
        docs_df,
        tokenizer_path,
        lambda token_ids: {"n_tokens": token_ids.lengths},
        "n_tokens bigint",
    )


def compute_length_histogram(token_counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, with truncation statistics for a context limit of that length.

    - `documents`: the number of documents with exactly this length.
    - `share_within`: the cumulative fraction of documents with at most this length.
    - `longer_documents`, `longer_tokens`: suffix sums over all greater lengths.
    - `truncated_tokens`: the tokens retained after truncating every document to this length.
    - `total_documents`, `total_tokens`: corpus totals, repeated on every row.

    Null lengths count as 0, duplicate rows are counted separately, and other columns are ignored.
    Empty input produces empty output.
    """
    lengths_df = token_counts_df.selectExpr("coalesce(bigint(n_tokens), 0) AS n_tokens")
    histogram_df = written(
        lengths_df.groupBy("n_tokens").agg(
            *aliased_columns(documents="count(*)", tokens="sum(n_tokens)")
        )
    )
    total_documents, total_tokens = (
        total or 0
        for total in histogram_df.selectExpr("sum(documents)", "sum(tokens)").first()
    )
    for column in ("documents", "tokens"):
        histogram_df = add_running_total(
            histogram_df, [], [desc("n_tokens")], column, f"{column}_from_here"
        )
    return histogram_df.selectExpr(
        "n_tokens",
        "documents",
        "documents_from_here - documents AS longer_documents",
        "tokens_from_here - tokens AS longer_tokens",
        f"{total_tokens}L - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
        f"({total_documents}L - longer_documents) / {total_documents}L AS share_within",
        f"{total_documents}L AS total_documents",
        f"{total_tokens}L AS total_tokens",
    )


def compute_length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (`share`, 0 to 1), return the smallest `n_tokens` whose cumulative fraction reaches it."""
    exploded_df = histogram_df.withColumn(
        "share", explode(lit(sorted(set(probabilities))).cast("array<double>"))
    )
    return (
        exploded_df.filter("share_within >= share")
        .groupBy("share")
        .agg(*aliased_columns(n_tokens="min(n_tokens)"))
    )


def compute_truncation_totals(
    histogram_df: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Count the documents truncated and the tokens retained and dropped at each `context_limit`.

    Each result comes from the suffix sums at the first length above the limit.
    """
    exploded_df = histogram_df.withColumn(
        "context_limit", explode(lit(sorted(set(context_limits))).cast("array<bigint>"))
    )
    over_limit_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        *aliased_columns(
            cut_documents="max(IF(n_tokens > context_limit, longer_documents + documents, 0))",
            their_tokens="max(IF(n_tokens > context_limit, longer_tokens + documents * n_tokens, 0))",
        )
    )
    lost_tokens_expr = "their_tokens - cut_documents * context_limit"
    return over_limit_df.selectExpr(
        "context_limit",
        "cut_documents",
        f"total_tokens - ({lost_tokens_expr}) AS truncated_tokens",
        f"{lost_tokens_expr} AS lost_tokens",
    )
