"""Reassemble multiline CSV records (quoted fields containing line breaks) in files of any size.

A multiline record starts and ends with a line that has an odd number of quotes. Only those lines
are searched for boundaries, and only the lines between two boundaries are aggregated. Lines that
do not combine into a well-formed record remain separate rows, and those with a stray quote are
later flagged as malformed.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardline.functions import csv_text
from wardline.functions.sql import aliased_columns
from wardline.operators.frames import stack
from wardline.operators.lookup import lookup
from wardline.operators.ordered import add_previous_non_null, add_running_total
from wardline.operators.scratch import checkpoint, written
from wardline.operators.skew import find_hot_keys
from wardline.sources.lines import LINES_PER_FILE, ROWS_PER_BLOCK

# The 1-based line number at which a record from `assemble_records` starts within its object.
LINE_NUMBER = f"bigint(line_id % {LINES_PER_FILE}BD)"

_LINES_PER_PAGE = 64
_SINGLE_LINE_COLUMNS = ("line_id", "object_key", "line_text", "1L AS line_count")


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble `TextObjects` lines into records with the same columns, stripping Windows line endings.

    The files are scanned once. `line_count` is the number of lines each record spans.
    """
    flagged_df = lines_df.withColumn(
        "is_odd", expr(csv_text.has_odd_quotes("line_text"))
    )
    metrics = Observation()
    numbered_df = _add_line_numbers(
        written(
            flagged_df.drop("first_line").observe(
                metrics, *aliased_columns(odd="count_if(is_odd)")
            )
        )
    )
    if not metrics.get["odd"]:
        return strip_carriage_returns(numbered_df.selectExpr(*_SINGLE_LINE_COLUMNS))
    page_spans_df = (
        _find_multiline_spans(numbered_df.filter("is_odd"), metrics.get["odd"])
        .withColumn(
            "page",
            expr(
                f"explode(sequence(first div {_LINES_PER_PAGE}, last div {_LINES_PER_PAGE}))"
            ),
        )
        .groupBy("object_key", "page")
        .agg(*aliased_columns(spans="collect_list(struct(first, last))"))
    )
    joined_df = lookup(
        numbered_df.selectExpr("*", f"number div {_LINES_PER_PAGE} AS page"),
        page_spans_df,
        ["object_key", "page"],
    )
    span_expr = "get(filter(spans, span -> number BETWEEN span.first AND span.last), 0).first AS span"
    tagged_df = joined_df.selectExpr(*_SINGLE_LINE_COLUMNS, span_expr)
    records_df = stack(
        [
            tagged_df.filter("span IS NULL"),
            _merge_multiline_spans(tagged_df.filter("span IS NOT NULL")),
        ]
    )
    return strip_carriage_returns(records_df.drop("span"))


def count_records(lines_df: DataFrame) -> int:
    """Count the data records in `TextObjects` lines, regardless of header contents."""
    return (
        assemble_records(lines_df)
        .filter(f"line_text <> '' AND {LINE_NUMBER} > 1")
        .count()
    )


def strip_carriage_returns(lines_df: DataFrame) -> DataFrame:
    """Strip trailing carriage returns left by Windows line endings."""
    return lines_df.withColumn("line_text", expr(r"trim(TRAILING '\r' FROM line_text)"))


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add each line's `number` in its object using per-split offsets, and make `line_id` independent of the splits."""
    indexed_df = lines_df.withColumns(
        {
            "row": expr(f"bigint(line_id % {ROWS_PER_BLOCK})"),
            "block": expr(f"line_id - line_id % {ROWS_PER_BLOCK}"),
        }
    )
    blocks_df = indexed_df.groupBy("object_key", "block").agg(
        *aliased_columns(lines="count(*)", last_row="max(row)")
    )
    running_window = Window.partitionBy("object_key").orderBy("block")
    offsets_df = blocks_df.select(
        "block",
        (F.sum("lines").over(running_window) - col("last_row")).alias("shift"),
        F.min(expr(f"block - block % {LINES_PER_FILE}BD"))
        .over(running_window)
        .alias("origin"),
    )
    numbered_df = lookup(indexed_df, offsets_df, ["block"]).withColumn(
        "number", expr("row + shift")
    )
    return numbered_df.selectExpr(
        "CAST(origin + number AS DECIMAL(38)) AS line_id",
        "object_key",
        "line_text",
        "number",
        "is_odd",
    )


def _find_multiline_spans(unbalanced_df: DataFrame, row_count: int) -> DataFrame:
    """Return `first` and `last` line numbers where one unbalanced line opens a quoted field and the next closes it."""
    keys, order_by = ["object_key"], ["number"]
    boundaries_df = unbalanced_df.select(
        *keys,
        *order_by,
        *aliased_columns(
            opens=csv_text.opens_record("line_text"),
            closes=csv_text.closes_record("line_text"),
        ),
    )
    hot_keys = find_hot_keys(boundaries_df, keys, row_count)
    lagged_df = add_previous_non_null(
        boundaries_df, keys, order_by, "struct(number, opens)", "before", hot_keys
    )
    linked_df = lagged_df.withColumn(
        "is_linked", expr("(closes AND before.opens) IS TRUE")
    )
    # A line such as `"` can either open or close a field. In a chain of them, every other pair is a record.
    numbered_df = add_running_total(linked_df, keys, order_by, "1L", "place", hot_keys)
    chained_df = add_previous_non_null(
        numbered_df,
        keys,
        order_by,
        "IF(is_linked, NULL, place)",
        "chain_start",
        hot_keys,
    )
    spans_df = chained_df.filter("is_linked AND (place - chain_start) % 2 = 1")
    return spans_df.selectExpr(*keys, "before.number AS first", "number AS last")


def _merge_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Merge each span into one row if all its inner lines continue a quoted field. Leave other spans unmerged."""
    keys = ["object_key", "span"]
    metrics = Observation()
    is_valid_expr = f"bool_and({csv_text.has_odd_quotes('line_text')} OR {csv_text.continues_record('line_text')})"
    lines_df = checkpoint(
        lines_df.observe(metrics, *aliased_columns(all_fit=is_valid_expr))
    )
    text_expr = r"array_join(sort_array(collect_list(struct(line_id, line_text))).line_text, '\n')"
    record_aggs = aliased_columns(
        line_id="min(line_id)", line_text=text_expr, line_count="count(*)"
    )
    if metrics.get["all_fit"]:
        return lines_df.groupBy(*keys).agg(*record_aggs)
    flagged_df = lookup(
        lines_df,
        lines_df.groupBy(*keys).agg(*aliased_columns(is_record=is_valid_expr)),
        keys,
    )
    merged_df = flagged_df.filter("is_record").groupBy(*keys).agg(*record_aggs)
    return stack([merged_df, flagged_df.filter("NOT is_record").drop("is_record")])
