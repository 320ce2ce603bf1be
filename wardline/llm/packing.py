"""Pack documents into training sequences with little padding and few splits.

`chunk_documents` tokenizes, `pack_chunks` assigns chunks to sequences and `assemble_sequences`
concatenates them. Packing uses only chunk lengths: a plan is computed from their histogram, and
each chunk is assigned a slot by rank. Chunks with no complementary length, such as those from a
large group of duplicates, can be split once more.
"""

import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from wardline.functions.sql import aliased_columns
from wardline.llm.packing_plan import (
    Pattern,
    count_sequences_within_budget,
    plan_sequences,
)
from wardline.llm.ragged import Ragged
from wardline.llm.runs import join_ranges
from wardline.llm.tokenizing import with_token_columns
from wardline.operators.ordered import add_row_numbers, add_running_total
from wardline.operators.scratch import written

ID_TYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the token ids into full windows and one remainder.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens`,
    `ids` (little-endian uint32) and their checksum `ids_crc32`. A null or empty text produces one
    chunk containing only `end_id`. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    chunk_fn = functools.partial(_chunk_token_ids, window, end_id)
    tokenized = with_token_columns(
        docs.select("doc_id", "text"),
        tokenizer_path,
        chunk_fn,
        "total bigint, parts array<binary>",
    )
    return tokenized.selectExpr(
        "doc_id", "total", "posexplode(parts) AS (part, ids)"
    ).selectExpr(
        "doc_id",
        f"part * {window}L AS start",
        f"length(ids) div {ID_TYPE.itemsize} AS length",
        "crc32(ids) AS ids_crc32",
        "total AS doc_tokens",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    window: int,
    resolution: int = 1024,
    most_padding: float | None = None,
) -> DataFrame:
    """Add or replace each chunk's `sequence_id` and its `offset` in that sequence, both contiguous from 0.

    `chunks` must have `doc_id`, `start` and a `length` from 1 to `window`; other columns are preserved.
    Chunks of equal length are assigned slots in `doc_id`, `start` order, and duplicates each get
    their own slot. A window larger than `resolution` is planned in coarser units, with lengths
    rounded up, so `resolution` alone bounds the size of the histogram and the plan. Empty input
    returns an empty DataFrame.

    `most_padding` caps planned padding as a fraction of the token count, with the total rounded up
    to a whole sequence. To meet the cap, as few of the emptiest sequences as possible are
    concatenated and split at window boundaries. Each chunk is split at most once, and must have
    the columns returned by `chunk_documents`.
    """
    if most_padding is not None and most_padding < 0:
        raise ValueError("most_padding must not be negative")
    tokens_per_unit = -(-window // resolution)
    capacity = window // tokens_per_unit
    size_expr = f"IF(length BETWEEN 1 AND {window}, least((length + {tokens_per_unit - 1}) div {tokens_per_unit}, {capacity}), 0)"
    staged_chunks = written(
        chunks.drop("sequence_id", "offset").selectExpr(
            "monotonically_increasing_id() AS piece",
            f"{size_expr} AS size",
            "struct(*) AS row",
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for chunk_size, count in staged_chunks.groupBy("size").count().collect():
        histogram[chunk_size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}"
        )

    chunk_metadata = staged_chunks.select(
        "piece", "size", "row.doc_id", "row.start", "row.length"
    )
    numbered = add_row_numbers(
        chunk_metadata, ["size", "doc_id", "start", "piece"], "number"
    )
    plan = plan_sequences(histogram)
    assignments = join_ranges(
        numbered, _plan_to_ranges(plan, histogram), ["first_sequence", "position"]
    ).selectExpr(
        "piece", "length", "first_sequence + in_run AS sequence_id", "position"
    )
    num_retained = (
        math.inf
        if most_padding is None
        else count_sequences_within_budget(plan, capacity, most_padding)
    )
    pattern_ends = itertools.accumulate(repeats for _, repeats in plan)
    sizes_to_repack = {
        size
        for (pattern, _), end in zip(plan, pattern_ends, strict=True)
        if end > num_retained
        for size in pattern
    }
    if not sizes_to_repack:
        return _place_whole_chunks(staged_chunks, assignments)
    is_retained = col("sequence_id") < num_retained
    repacked = _concatenate_chunks(
        staged_chunks.filter(col("size").isin(sizes_to_repack)),
        assignments.filter(~is_retained),
        num_retained,
        window,
    )
    return _place_whole_chunks(staged_chunks, assignments.filter(is_retained)).union(
        repacked
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to the window and its chunks' ordered `doc_ids` and `lengths`."""
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    sequences = packed.groupBy("sequence_id").agg(
        *aliased_columns(parts=sorted_chunks_expr)
    )
    concat_expr = "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids))"
    padded_expr = f"rpad({concat_expr}, {window * ID_TYPE.itemsize}, X'{np.array(pad_id, ID_TYPE).tobytes().hex()}')"
    return sequences.selectExpr(
        "sequence_id",
        f"{padded_expr} AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _place_whole_chunks(staged_chunks: DataFrame, assignments: DataFrame) -> DataFrame:
    """Place chunks in their assigned sequences without splitting them."""
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = assignments.select(
        "piece",
        "sequence_id",
        coalesce(F.sum("length").over(preceding_rows), lit(0)).alias("offset"),
    )
    return staged_chunks.join(offsets, "piece").select("row.*", "sequence_id", "offset")


def _concatenate_chunks(
    staged_chunks: DataFrame, assignments: DataFrame, first_sequence: int, window: int
) -> DataFrame:
    """Concatenate the assigned chunks and split the stream into sequences numbered from `first_sequence`."""
    stream = add_running_total(
        assignments, [], ["sequence_id", "position"], "length", "stop"
    )
    slices = (
        stream.selectExpr("piece", "stop - length AS origin", "stop")
        .withColumn(
            "turn",
            expr(f"explode(sequence(origin div {window}, (stop - 1) div {window}))"),
        )
        .selectExpr(
            "piece",
            f"{first_sequence}L + turn AS sequence_id",
            f"greatest(origin - turn * {window}, 0) AS offset",
            f"greatest(turn * {window} - origin, 0) AS skipped",
            f"least(stop, (turn + 1) * {window}) - greatest(origin, turn * {window}) AS taken",
        )
    )
    ids = expr(
        f"substr(row.ids, skipped * {ID_TYPE.itemsize} + 1, taken * {ID_TYPE.itemsize})"
    )
    slice_row = (
        col("row")
        .withField("start", expr("row.start + skipped"))
        .withField("length", col("taken"))
    )
    split_chunks = staged_chunks.join(slices, "piece").withColumn(
        "row", slice_row.withField("ids", ids).withField("ids_crc32", crc32(ids))
    )
    return split_chunks.select("row.*", "sequence_id", "offset")


def _chunk_token_ids(
    window: int, end_id: int, ids: Ragged
) -> dict[str, np.ndarray | pa.Array]:
    ids_with_eos = Ragged.of_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id).astype(ID_TYPE, copy=False),
        ids.lengths + 1,
    )
    chunk_counts = -(-ids_with_eos.lengths // window)
    chunks = Ragged.of_lengths(np.arange(chunk_counts.sum()), chunk_counts)
    starts = ids_with_eos.offsets[chunks.owners] + window * (
        chunks.values - chunks.offsets[chunks.owners]
    )
    chunk_bytes = (
        Ragged(ids_with_eos.values, np.append(starts, len(ids_with_eos.values)))
        .to_binary()
        .cast(pa.binary())
    )
    return {
        "total": ids_with_eos.lengths,
        "parts": pa.ListArray.from_arrays(
            pa.array(chunks.offsets, pa.int32()), chunk_bytes
        ),
    }


def _plan_to_ranges(
    plan: Sequence[tuple[Pattern, int]], histogram: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Assign each position in each pattern the next range of row numbers for its chunk size."""
    next_row_numbers = (np.cumsum(histogram) - histogram + 1).tolist()
    ranges, first_sequence = [], 0
    for pattern, repeats in plan:
        for position, size in enumerate(pattern):
            ranges.append((next_row_numbers[size], repeats, first_sequence, position))
            next_row_numbers[size] += repeats
        first_sequence += repeats
    return ranges
