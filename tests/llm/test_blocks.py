"""Tests for the helpers shared by the corpus operators."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardline.llm import chi_square
from wardline.llm.blocks import iter_blocks, sanitize_utf8, with_computed_columns
from wardline.llm.ragged import Ragged, Words


@given(st.lists(st.none() | st.text("aé \n\t\xa0")), st.integers(0, 3))
@settings(deadline=None, database=None)
def test_words_match_bytes_split_including_sliced_arrays(texts, offset):
    words = Words.between(Ragged.of_bytes(pa.array(texts, pa.string())[offset:]))
    actual = [
        words.distinct.take(words.ids[row]).to_pylist() for row in range(len(words.ids))
    ]
    assert actual == [(text or "").encode().split() for text in texts[offset:]]


def test_blocks_respect_size_limit_and_preserve_all_rows():
    texts = pa.array(["x" * size for size in (10, 900, 10, 10, 300, 300, 0)])
    blocks = list(iter_blocks(texts, 400))
    assert pa.concat_arrays(blocks) == texts
    assert all(len(block) == 1 or block.nbytes <= 400 for block in blocks)


def test_filtered_computed_column_is_evaluated_once_and_invalid_utf8_is_replaced(
    spark, capsys
):
    df = spark.range(1).selectExpr("string(X'61FF') AS text")
    result_df = with_computed_columns(
        df,
        sanitize_utf8("text"),
        lambda texts: {"copy": texts.to_pylist()},
        "copy string",
    )
    result_df.filter("copy <> ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert result_df.first().copy == "a�"


@pytest.mark.parametrize(
    ("probability", "degrees", "tabulated"),
    [
        (0.95, 1, 3.841),
        (0.95, 2, 5.991),
        (0.999, 7, 24.322),
        (0.5, 12, 11.340),
        (1, 3, math.inf),
    ],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabulated):
    assert chi_square.quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )
