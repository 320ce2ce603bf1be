"""Tests the iterative and approximate analyses against brute-force results and documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.brute_force import (
    fit_facility_effects,
    group_by_key,
    groups_of,
    iterative_sigma_clip,
)
from tests.compare import collect_sorted_rows, select
from wardline.layouts import RESULTS
from wardline.operators.frames import create_local_df
from wardline.operators.profiling import find_frequent_values
from wardline.plans import linkage, sketches, statistics


@pytest.fixture(params=["medium_dir", "hostile_dir", "empty_dir"])
def data_dir(request) -> str:
    if request.param == "hostile_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def test_sites_are_connected_components_of_shared_names_and_addresses(spark, data_dir):
    rows = select(
        data_dir,
        "SELECT facility_id, zip_code, facility_name, address FROM all_hospitals",
    )
    normalization = str.maketrans(ascii_lowercase, ascii_uppercase, " ")
    ids_by_match_key = group_by_key(
        ((zip_code, field_index, text.translate(normalization)), facility)
        for facility, zip_code, *fields in rows
        for field_index, text in enumerate(fields)
        if facility and zip_code and text and text.translate(normalization)
    )
    sites = groups_of(
        {frozenset(ids) for ids in ids_by_match_key.values()}
        | {frozenset(row[:1]) for row in rows if row[0]}
    )
    expected = sorted(
        (facility, min(site), len(site)) for site in sites for facility in site
    )
    assert collect_sorted_rows(linkage.link_facility_ids(spark, data_dir)) == expected


def test_outliers_match_iterative_sigma_clipping(spark, data_dir):
    rows = select(
        data_dir,
        "SELECT facility_id, measure_id, start_date, excess_readmission_ratio FROM history",
    )
    ratios_by_measure = group_by_key(
        (row[1], (row, Fraction(row[3]))) for row in rows if row[3] is not None
    )
    expected = sorted(
        (*row, *removal)
        for ratios in ratios_by_measure.values()
        for row, removal in iterative_sigma_clip(dict(ratios)).items()
    )
    assert (
        collect_sorted_rows(statistics.clip_ratio_outliers(spark, data_dir)) == expected
    )


def test_ratio_exactly_at_threshold_is_not_an_outlier(spark):
    ratios = (
        [("edge", "1.0")] * 17
        + [("edge", "1.3"), ("edge", "0.7")]
        + [("past", "1.0")] * 18
    )
    ratios += [("past", "1.3"), ("past", "0.7"), ("alone", "900")]
    rows = [(measure, Decimal(ratio)) for measure, ratio in ratios]
    history = create_local_df(
        spark, rows, "measure_id string, excess_readmission_ratio decimal(7,4)"
    )
    assert collect_sorted_rows(statistics.find_ratio_outliers(history)) == [
        ("past", Decimal("0.7"), 1, "low"),
        ("past", Decimal("1.3"), 1, "high"),
    ]


def test_adjusted_rates_match_converged_alternating_means(spark, data_dir):
    rates = select(
        data_dir,
        "SELECT facility_id, measure_id, predicted_readmission_rate::DOUBLE FROM facts",
    )
    rates = [row for row in rates if row[2] is not None]
    rates_by_facility = group_by_key((facility, rate) for facility, _, rate in rates)
    effects = fit_facility_effects(rates)
    actual = {
        row[0]: row[1:]
        for row in statistics.adjust_for_condition_mix(spark, data_dir).collect()
    }
    assert actual == {
        key: pytest.approx((len(x), sum(x) / len(x), effects[key]), abs=1e-8)
        for key, x in rates_by_facility.items()
    }


def test_disconnected_measure_groups_are_adjusted_independently(spark):
    rates = [
        ("a", "HF", 20),
        ("a", "PN", 15),
        ("b", "HF", 22),
        ("c", "AMI", 9),
        ("c", "CABG", 5),
        ("d", "AMI", 8),
    ]
    rates = [
        (facility, f"READM-30-{code}-HRRP", float(rate))
        for facility, code, rate in rates
    ]
    facts = create_local_df(
        spark,
        rates,
        "facility_id string, measure_id string, predicted_readmission_rate double",
    )
    actual = {
        row.facility_id: row.adjusted_rate
        for row in statistics.compute_mix_adjusted_rates(facts).collect()
    }
    assert actual == pytest.approx(fit_facility_effects(rates))


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    unpivot_sql = """UNPIVOT (
        SELECT measure_code, COLUMNS('^number_of|^excess')::DOUBLE FROM feed JOIN measures USING (measure_id)
        WHERE is_loadable
    ) ON COLUMNS(* EXCLUDE (measure_code))"""
    groups = group_by_key(
        ((code, column), value)
        for code, column, value in sorted(select(data_dir, unpivot_sql))
    )
    rows = sketches.approx_numeric_quartiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (*group, pct) for group in groups for pct in (1, 25, 50, 75, 99)
    ]
    for code, column, pct, size, value in rows:
        values = groups[code, column]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * size + 1
        assert size == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= size * pct / 100 <= max_rank + tolerance
        )


def test_approx_distinct_facility_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT ['day', 'month', 'all'][grouping(day, month)], coalesce(day, month),
                  count(*), count(DISTINCT facility_id)
           FROM (SELECT *, timezone('UTC', received_at)::DATE AS day, date_trunc('month', day)::DATE AS month FROM feed)
           WHERE facility_id IS NOT NULL GROUP BY GROUPING SETS (day, month, ())""",
    )
    actual = {
        row[:3]: row[3]
        for row in sketches.approx_distinct_facilities(spark, data_dir).collect()
    }
    assert actual == {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact}


def test_frequent_values_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    rows = select(
        data_dir,
        f"SELECT {', '.join(RESULTS.columns)} FROM result_text WHERE from_feed",
    )
    expected = []
    for i, column in enumerate(RESULTS.columns):
        counts = Counter(row[i] for row in rows if row[i] is not None)
        total = counts.total()
        expected += [
            (column, value, count, total)
            for value, count in counts.items()
            if count * 100 >= total
        ]
    assert collect_sorted_rows(
        sketches.approx_frequent_values(spark, data_dir)
    ) == sorted(expected)


def test_finds_frequent_value_in_sparse_column(spark):
    cell_expr = "CASE WHEN id % 5000 = 0 THEN 'looping' WHEN id % 50 = 0 THEN string(id) ELSE 'N/A' END AS cell"
    raw_df = spark.range(200_000, numPartitions=3).selectExpr(cell_expr)
    assert collect_sorted_rows(find_frequent_values(raw_df, ["cell"])) == [
        ("cell", "looping", 40, 4000)
    ]


def test_count_error_is_bounded_when_cardinality_exceeds_sketch_capacity(spark):
    cell_expr = "CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 125 = 1 THEN 'too rare' ELSE string(id) END AS cell"
    ((_, value, count, total),) = find_frequent_values(
        spark.range(500_000).selectExpr(cell_expr), ["cell"]
    ).collect()
    assert (value, total) == ("just enough", 500_000)
    assert 5_000 <= count <= 5_250
