"""Apply NumPy functions to a column in size-limited blocks, without splitting individual values."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.functions.sql import identifier
from wardline.operators.shipping import ship_package

MEGABYTE = 1 << 20

BlockFunction = Callable[[pa.Array], Mapping[str, ArrayLike]]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: BlockFunction,
    output_ddl: str,
    block_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply `func` to `input_col` and add the columns in `output_ddl`, replacing any of the same name.

    Only `input_col` is serialized to the Python workers. A block holds at most `block_bytes`, or one larger value.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch, block_bytes):
                result = func(block)
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )
        # Python workers are reused across tasks and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it in a pushed-down filter.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = schema.names[0]
    return df.withColumn(temp_col, udf(input_col)).withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    )


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(identifier(column)).cast("string"))


def iter_blocks(values: pa.Array, block_bytes: int = MEGABYTE) -> Iterator[pa.Array]:
    """Split an array into non-empty, zero-copy blocks, preserving order."""
    if len(values) > 1 and values.nbytes > block_bytes:
        yield from iter_blocks(values[: len(values) // 2], block_bytes)
        yield from iter_blocks(values[len(values) // 2 :], block_bytes)
    elif len(values):
        yield values
