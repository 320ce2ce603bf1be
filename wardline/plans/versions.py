"""Point-in-time hospital versions. Hot keys caused by resent records are spread across many tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wardline.catalog import query
from wardline.operators.frames import stack
from wardline.operators.ordered import add_previous_non_null, add_running_total
from wardline.operators.picks import get_first_per_key, get_last_per_key
from wardline.operators.skew import find_hot_keys
from wardline.plans.cleaning import get_loadable_results, cast_hospitals
from wardline.sources.tables import RawTables

TRACKED_COLUMNS = (
    "facility_name",
    "state",
    "hospital_type",
    "hospital_ownership",
    "overall_rating",
)
_FACILITY_KEY = ["facility_id"]


def build_validity_intervals(
    hospital_feed: DataFrame, columns: tuple[str, ...] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a facility's tracked columns were unchanged.

    `valid_to` is exclusive, and null for the current version. Expects the raw feed.
    """
    hot_keys = find_hot_keys(hospital_feed, _FACILITY_KEY)
    records = _deduplicate_by_issue_time(hospital_feed, columns).selectExpr(
        "facility_id",
        "issued_at AS valid_from",
        f"struct({', '.join(columns)}) AS tracked",
    )
    with_previous = add_previous_non_null(
        records, _FACILITY_KEY, ["valid_from"], "tracked", "previous", hot_keys
    )
    changes = with_previous.filter("NOT tracked <=> previous").drop("previous")
    versions = add_running_total(
        changes, _FACILITY_KEY, ["valid_from"], "1", "version_no", hot_keys
    )
    intervals = add_previous_non_null(
        versions,
        _FACILITY_KEY,
        [desc("valid_from")],
        "valid_from",
        "valid_to",
        hot_keys,
    )
    return intervals.selectExpr(
        "facility_id",
        "int(version_no) AS version_no",
        "tracked.*",
        "valid_from",
        "valid_to",
    )


def join_hospitals_as_of(
    result_feed: DataFrame,
    hospital_feed: DataFrame,
    hospitals: DataFrame,
    columns: tuple[str, ...] = ("hospital_ownership", "overall_rating"),
) -> DataFrame:
    """Join each loadable result to its hospital's `columns` as of the result's issue time.

    A range join would pair each of a facility's results with all of its versions. Instead, union
    both into one timeline, with the hospital file's row first, and forward-fill the latest version
    onto each result. Expects the three raw tables.
    """
    hot_keys = find_hot_keys(
        result_feed.select(_FACILITY_KEY).union(hospital_feed.select(_FACILITY_KEY)),
        _FACILITY_KEY,
    )
    columns_sql = ", ".join(columns)
    file_rows = (
        cast_hospitals(hospitals)
        .filter("facility_id IS NOT NULL")
        .select("facility_id", "line_no", *columns)
    )
    timeline = stack(
        [
            get_first_per_key(file_rows, _FACILITY_KEY, "line_no").selectExpr(
                "facility_id",
                "0 AS turn",
                f"struct('file' AS source, bigint(NULL) AS record_id, {columns_sql}) AS version",
            ),
            _deduplicate_by_issue_time(hospital_feed, columns).selectExpr(
                "facility_id",
                "issued_at",
                "1 AS turn",
                f"struct('feed' AS source, record_id, {columns_sql}) AS version",
            ),
            get_loadable_results(result_feed)
            .selectExpr("facility_id", "issued_at", "2 AS turn", "record_id")
            .distinct(),
        ]
    )
    filled = add_previous_non_null(
        timeline,
        _FACILITY_KEY,
        ["issued_at", "turn", "record_id"],
        "version",
        "hospital",
        hot_keys,
    )
    return filled.filter("turn = 2").selectExpr(
        "record_id",
        "facility_id",
        "coalesce(hospital.source, 'none') AS hospital_source",
        "hospital.record_id AS hospital_record_id",
        *(f"hospital.{name}" for name in columns),
    )


def _deduplicate_by_issue_time(
    hospital_feed: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Return one typed record per facility and issue time, keeping the highest `record_id`."""
    records = cast_hospitals(hospital_feed).filter(
        "facility_id IS NOT NULL AND issued_at IS NOT NULL"
    )
    keys = ["facility_id", "issued_at"]
    return get_last_per_key(
        records.select(*keys, "record_id", *columns), keys, "record_id"
    )


@query
def facility_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each hospital's name, state, type, ownership and rating as validity intervals."""
    return build_validity_intervals(RawTables(spark, data_dir).hospital_feed)


@query
def results_with_hospital_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loadable feed result with its hospital's ownership and rating as of its issue time."""
    raw = RawTables(spark, data_dir)
    return join_hospitals_as_of(raw.result_feed, raw.hospital_feed, raw.hospitals)
