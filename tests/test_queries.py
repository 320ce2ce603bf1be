"""Tests that each query with reference SQL returns exactly the same result as that SQL."""

import threading

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql, select
from wardline.catalog import all_queries, get_reference_sql

parametrize_sql_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in all_queries().items()
        if get_reference_sql(query)
    ],
)


@parametrize_sql_queries
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, get_reference_sql(query))


@parametrize_sql_queries
def test_matches_sql_on_edge_case_tables_using_large_data_code_paths(
    spark, hostile_dir, as_if_huge, configure, query
):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    assert_matches_sql(query(spark, hostile_dir), hostile_dir, get_reference_sql(query))


@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, get_reference_sql(query))


@parametrize_sql_queries
def test_reference_sql_returns_rows_on_edge_case_tables(hostile_dir, query):
    assert run_sql(hostile_dir, get_reference_sql(query)).fetchall()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())


def test_excluded_records_are_reported(spark, hostile_dir, tmp_path, caplog):
    queries = all_queries()
    ((unloadable_count,),) = select(
        hostile_dir, "SELECT count(*) FROM results WHERE NOT is_loadable"
    )
    existing_threads = set(threading.enumerate())
    facts = queries["fact_readmission"](spark, hostile_dir)
    (reporter_thread,) = set(threading.enumerate()) - existing_threads
    facts.collect()
    reporter_thread.join(timeout=30)
    assert caplog.messages[-1] == f"{unloadable_count} result rows are not loadable"

    queries["dim_measure"](spark, hostile_dir)
    assert (
        r"unknown measure codes: '', 'HRRP', 'PN-HRRP\n', 'X' (4 in all"
        in caplog.messages[-1]
    )

    queries["read_hospitals_csv"](spark, hostile_dir, report_folder=str(tmp_path))
    is_malformed = "is_broken AND line_text <> '' AND object_key ^@ 'raw/hospitals/'"
    expected = select(
        hostile_dir,
        f"SELECT object_key, line_id FROM csv_records WHERE {is_malformed} ORDER BY ALL",
    )
    report_path = caplog.messages[-1].split()[-1]
    assert (
        str(tmp_path) in report_path
        and collect_sorted_rows(spark.read.parquet(report_path).drop("line_text"))
        == expected
    )
