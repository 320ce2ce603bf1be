"""Clean the raw results and hospital rows."""

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.functions.sql import identifier, literal
from wardline.layouts import HOSPITALS, RESULTS, TOO_FEW_TO_REPORT, FieldType
from wardline.operators.cleaning import nullify_missing, keep, raw_name, cast_columns
from wardline.plans.rules import IS_LOADABLE
from wardline.sources.tables import RawTables

FLAG_COLUMNS = ("is_suppressed", "is_reported")


def cast_results(raw_df: DataFrame, *, unrounded: bool = False) -> DataFrame:
    """Cast raw results with `cast_columns` and add two non-null flags.

    `is_suppressed`: the readmission count is withheld for privacy, though the ratio is usually present.
    `is_reported`: the ratio is non-null. Footnotes are ignored because some footnoted rows still have a ratio.
    """
    return cast_columns(raw_df, RESULTS, unrounded=unrounded).selectExpr(
        "*",
        f"{raw_name('number_of_readmissions')} <=> {literal(TOO_FEW_TO_REPORT)} AS is_suppressed",
        "excess_readmission_ratio IS NOT NULL AS is_reported",
    )


def get_loadable_results(raw_df: DataFrame) -> DataFrame:
    """Return typed results that have a facility, a standard measure, both dates and no malformed values."""
    return keep(cast_results(raw_df), IS_LOADABLE)


def cast_hospitals(raw_df: DataFrame) -> DataFrame:
    """Cast raw hospital rows with `cast_columns`."""
    return cast_columns(raw_df, HOSPITALS)


def to_processed_schema(typed_df: DataFrame) -> DataFrame:
    """Convert typed results to the processed schema: bigint counts and codes, flags last, no raw columns."""
    integer_cols = {
        field.name
        for field in RESULTS.fields
        if field.kind in (FieldType.COUNT, FieldType.CODE)
    }
    flag_cols = (*FLAG_COLUMNS, "has_malformed")
    value_cols = [
        name
        for name in typed_df.columns
        if name not in (*flag_cols, *map(raw_name, RESULTS.columns))
    ]
    return typed_df.selectExpr(
        *(
            f"bigint({name}) AS {name}" if name in integer_cols else identifier(name)
            for name in value_cols
        ),
        *flag_cols,
    )


@query
def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and flag the results file, keeping all rows and columns and leaving decimals unrounded."""
    return to_processed_schema(
        cast_results(RawTables(spark, data_dir).results, unrounded=True)
    )


@query
def clean_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing values in the hospital file with null. Other values remain strings, preserving leading zeros."""
    return nullify_missing(RawTables(spark, data_dir).hospitals)
