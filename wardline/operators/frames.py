"""Small DataFrames built from Python values, such as job reports, labels and model parameters."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids starting Python workers on the executors."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_local_relation(df: DataFrame) -> bool:
    """Return whether `df` is only a projection of a `create_local_df` result, which Spark evaluates without a job."""
    query_execution = df._jdf.queryExecution()
    return (
        query_execution.analyzed().collectLeaves().head().nodeName()
        == "LocalRelation"
        == query_execution.optimizedPlan().nodeName()
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
