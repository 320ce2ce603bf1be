"""Result history built from the current results file and the feed of earlier windows and corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.functions.figures import utc_day
from wardline.functions.sql import aliased_columns
from wardline.operators.cleaning import nullify_missing
from wardline.operators.frames import stack
from wardline.operators.lookup import flag_members, lookup
from wardline.operators.picks import get_first_per_key, get_last_per_key
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import get_loadable_results, cast_results
from wardline.plans.rules import FACT_KEY, VERSION_EXPR, is_penalized
from wardline.plans.star import FACT_COLUMNS
from wardline.sources.tables import RawTables

KEY_AND_RATIO_COLUMNS = (*FACT_KEY, "excess_readmission_ratio")


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate by fact key, keeping the fact columns of the first row in file order."""
    return get_first_per_key(
        facts.select(*FACT_COLUMNS, "line_no"), FACT_KEY, "line_no"
    ).drop("line_no")


def get_latest_records(
    records: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return `columns`, `record_id` and `issued_at` from the latest loadable record per fact key."""
    return get_last_per_key(
        records.select(*columns, "record_id", "issued_at"), FACT_KEY, VERSION_EXPR
    )


def build_ratio_history(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Return each fact key's ratio from its latest loadable feed record, falling back to its first fact row."""
    versions = stack(
        [
            records.selectExpr(
                *KEY_AND_RATIO_COLUMNS,
                "true AS from_feed",
                "issued_at",
                "record_id AS serial",
            ),
            facts.selectExpr(
                *KEY_AND_RATIO_COLUMNS, "false AS from_feed", "~line_no AS serial"
            ),
        ]
    )
    latest_ratio_expr = (
        "max_by(excess_readmission_ratio, struct(from_feed, issued_at, serial))"
    )
    return versions.groupBy(*FACT_KEY).agg(
        *aliased_columns(excess_readmission_ratio=latest_ratio_expr)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results file and feed from `data_dir` and build the ratio history."""
    raw = RawTables(spark, data_dir)
    return build_ratio_history(
        get_loadable_results(raw.results), get_loadable_results(raw.result_feed)
    )


def penalty_change_expr(old_ratio: str, new_ratio: str) -> str:
    """Build a SQL expression that is 'entered' or 'left' if the ratio crosses the penalty threshold, else null."""
    was_penalized, now_penalized = (
        f"({is_penalized(ratio)} IS TRUE)" for ratio in (old_ratio, new_ratio)
    )
    return f"CASE WHEN {was_penalized} <> {now_penalized} THEN IF({now_penalized}, 'entered', 'left') END"


def find_pending_changes(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Find facts whose latest correction would change their penalty status, or their ratio while still penalized."""
    old_ratios = checkpoint(
        deduplicate_facts(facts).selectExpr(
            *FACT_KEY, "excess_readmission_ratio AS old_ratio"
        )
    )
    # Most feed records belong to other reporting windows, so filter them out before the shuffle.
    corrections = lookup(
        records, old_ratios.select("start_date").distinct(), ["start_date"], "inner"
    )
    new_ratios = get_latest_records(
        corrections, KEY_AND_RATIO_COLUMNS
    ).withColumnRenamed("excess_readmission_ratio", "new_ratio")
    moved_expr = (
        f"IF({is_penalized('old_ratio')} AND old_ratio <> new_ratio, 'moved', NULL)"
    )
    change_type_expr = f"coalesce({penalty_change_expr('old_ratio', 'new_ratio')}, {moved_expr}) AS change_type"
    changes = old_ratios.join(new_ratios, list(FACT_KEY)).selectExpr(
        *FACT_KEY, "old_ratio", "new_ratio", change_type_expr, "record_id"
    )
    return changes.filter("change_type IS NOT NULL")


def union_with_source(
    results: DataFrame, feed: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Union the raw results and feed, tagging each row with its source table and whether its facility is in `hospitals`."""
    combined = stack(
        [
            results.selectExpr("'readmission_results' AS source_table", "*"),
            feed.selectExpr("'result_feed' AS source_table", "*"),
        ]
    )
    typed = cast_results(combined).selectExpr(
        "source_table",
        "line_no",
        "record_id",
        f"{utc_day('received_at')} AS received_date",
        *KEY_AND_RATIO_COLUMNS,
    )
    return flag_members(typed, nullify_missing(hospitals), "facility_id", "is_listed")


@query
def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how pending feed corrections would change the published list of penalized results."""
    raw = RawTables(spark, data_dir)
    return find_pending_changes(
        get_loadable_results(raw.results), get_loadable_results(raw.result_feed)
    )


@query
def append_with_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of the results file and the feed, tagging each with its source."""
    raw = RawTables(spark, data_dir)
    return union_with_source(raw.results, raw.result_feed, raw.hospitals)
