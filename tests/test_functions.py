"""Tests for the scalar SQL expressions, using synthetic edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from wardline.functions import cells, figures, measures, text
from wardline.functions.sql import identifier, literal
from wardline.layouts import FieldType
from wardline.operators.frames import create_local_df


def assert_maps(spark, expression: str, expected: dict) -> None:
    """Assert that `expression` maps each key of `expected`, supplied as column `x`, to its value."""
    df = create_local_df(
        spark, [(raw_value,) for raw_value in expected], "x string"
    ).repartition(1)
    assert dict(df.selectExpr("x", expression).collect()) == expected


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_missing_tokens_match_exactly(spark):
    preserved = ["na", " NA", "N/A ", " ", "Not Available", "007"]
    assert_maps(
        spark,
        cells.text("x"),
        dict.fromkeys([None, *cells.MISSING_TOKENS])
        | {value: value for value in preserved},
    )


def test_parses_counts_as_integers_without_truncation(spark, either_mode):
    invalid = [
        "1.5",
        "1.",
        ".0",
        "1e2",
        "1,000",
        "2147483648",
        "\t1",
        "1\n",
        "٣",
        "- 1",
        "",
        None,
    ]
    valid = {
        "200.00": 200,
        " +7 ": 7,
        "-0": 0,
        "2147483647": 2147483647,
        "0" * 50 + "1": 1,
    }
    assert_maps(
        spark, cells.parse_cell("x", FieldType.COUNT), dict.fromkeys(invalid) | valid
    )
    assert_maps(
        spark, cells.parse_cell("x", FieldType.CODE), {"32767.0": 32767, "32768": None}
    )


def test_rounds_decimals_once_and_rejects_overflow(spark, either_mode):
    rounded = {
        "1.00004": "1.0000",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.00004" + "9" * 60: "1.0000",
        " 999.99994 ": "999.9999",
    }
    invalid = ["999.99995", "1000", "9" * 60, "1.5F", "1e0", "NaN", "Infinity", ".5"]
    expected = dict.fromkeys(invalid) | {
        raw_value: Decimal(value) for raw_value, value in rounded.items()
    }
    assert_maps(spark, cells.parse_cell("x", FieldType.DECIMAL), expected)


def test_parses_only_valid_dates_regardless_of_time_zone(spark, either_mode, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    valid = {
        "7/1/2022": date(2022, 7, 1),
        "02/29/2020": date(2020, 2, 29),
        "12/30/2011": date(2011, 12, 30),
    }
    invalid = [
        "2/29/1900",
        "12/31/1899",
        "13/1/2020",
        "1/0/2020",
        "7/1/22",
        "007/1/2022",
        "7/1/2022 ",
        "2022-07-01",
    ]
    assert_maps(
        spark, cells.parse_cell("x", FieldType.DATE), dict.fromkeys(invalid) | valid
    )


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        ("2.0001", "2", "1.0001"),
        ("-2.0001", "2", "-1.0001"),
        ("20002.0", "20001", "1.0000"),
        ("50000000000000", "1000000000000000001", "0.0000"),
        ("2", "3", "0.6667"),
        ("1", "0", None),
    ],
)
def test_quotients_are_rounded_from_the_exact_value(
    spark, numerator, denominator, expected
):
    (actual,) = spark.sql(
        f"SELECT {figures.rounded_quotient(numerator, denominator)}"
    ).first()
    assert actual == (expected and Decimal(expected))


def test_utc_day_handles_timestamps_before_and_after_epoch(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = {
        "1969-12-31 23:59:59.5Z": date(1969, 12, 31),
        "2026-01-01 23:30:00Z": date(2026, 1, 1),
    }
    assert_maps(spark, figures.utc_day("timestamp(x)"), expected)


def test_measure_code_removes_each_affix_once(spark):
    codes = {
        "READM-30-HIP-KNEE-HRRP": "HIP-KNEE",
        "HF": "HF",
        "READM-30-HRRP": "HRRP",
        "READM-30--HRRP": "",
        "READM-30-READM-30-PN-HRRP-HRRP": "READM-30-PN-HRRP",
        "PN-HRRP\n": "PN-HRRP\n",
    }
    assert_maps(spark, measures.measure_code("x"), codes)


def test_normalizes_text_and_ids(spark):
    assert_maps(spark, text.normalize_text("x"), {" Elm  clínic\t": "ELMCLíNIC\t"})
    assert_maps(
        spark,
        text.normalize_numeric_id("x"),
        {"0070": "70", "000": "0", "01A": "01A", "01 ": "01 "},
    )
    assert_maps(
        spark, text.strip_id_padding("x"), {" 01A ": "1A", "000": "", "0 1": " 1"}
    )


def test_escapes_sql_literals_and_identifiers(spark):
    unescaped = "it's a `back\\slash`"
    assert spark.sql(
        f"SELECT {literal(unescaped)} AS {identifier(unescaped)}"
    ).first().asDict() == {unescaped: unescaped}
