"""Tests for reading and writing CSV. The malformed files are synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from tests import samples
from tests.compare import collect_sorted_rows
from tests.metering import metered
from wardline.layouts import HOSPITALS, RESULTS
from wardline.operators.frames import create_local_df
from wardline.plans.landing import (
    read_csv_inferred,
    read_hospitals_csv,
    read_results_csv,
)
from wardline.sources.csv_files import CsvFiles, UnreadableInputError
from wardline.sources.csv_lines import CsvLines
from wardline.sources.csv_records import count_records
from wardline.sources.files import Location
from wardline.sources.lines import TextObjects, write_lines
from wardline.sources.tables import SCHEMAS

HOSPITAL_HEADER = samples.HOSPITALS_CSV.splitlines()[0]


@pytest.fixture(params=["128m", "100"], ids=["whole files", "split files"])
def any_split(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": request.param})


def reverse_columns(text: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(row[::-1] for row in csv.reader(io.StringIO(text)))
    return buffer.getvalue()


def test_resolves_columns_by_header_name(spark, tmp_path, any_split):
    text = samples.HOSPITALS_CSV.replace("\n", ",Phone No.\n", 1).replace(
        ",Yes,4\n", ",Yes,4,0123\n"
    )
    padded = "\n".join(line + "," * (i > 1) for i, line in enumerate(text.splitlines()))
    raw_dir = samples.write_files(
        tmp_path, {"hospitals/a.csv": "\ufeff" + reverse_columns(padded)}
    )
    df = CsvFiles(spark, raw_dir, HOSPITALS).read()
    assert df.columns == ["line_no", *HOSPITALS.columns, "phone_no", "is_broken"]
    assert collect_sorted_rows(
        df.select("facility_id", "facility_name", "zip_code", "remarks", "phone_no")
    ) == [
        ("010001", "ALPHA", "36301", None, "0123"),
        ("01014F", "DELTA", "36601", None, None),
        ("020003", "GAMMA", "99762", None, None),
        ("070002", 'BETA "NORTH", INC', "06105", None, None),
    ]


def test_pads_short_records_and_flags_long_records_as_malformed(
    spark, tmp_path, any_split
):
    text = f'{HOSPITAL_HEADER}\n01,"A, B"\n\n02{",x" * 10}\n03{",x" * 9}\n'
    raw_dir = samples.write_files(
        tmp_path, {"hospitals/a.csv": text, "hospitals/notes.md": "not data"}
    )
    rows = sorted(CsvFiles(spark, raw_dir, HOSPITALS).read().collect())
    assert [(row.facility_id, row.is_broken) for row in rows] == [
        ("01", False),
        (None, True),
        ("03", False),
    ]
    assert (rows[0].facility_name, rows[0].state) == ("A, B", None)
    assert count_records(TextObjects(Location(spark, raw_dir)).lines) == 3


def test_raises_on_missing_files_or_columns(spark, tmp_path, any_split):
    contents = {
        "a/results/a.csv": samples.RESULTS_CSV.replace("State", "STATE"),
        "b/results/notes.md": "not data",
    }
    samples.write_files(tmp_path, contents)
    for subdir, error_pattern in [
        ("a", r"columns \['State'\]"),
        ("b", "no CSV files"),
        ("c", "no CSV files"),
    ]:
        with pytest.raises(UnreadableInputError, match=error_pattern):
            CsvFiles(spark, str(tmp_path / subdir), RESULTS).read()


def test_reads_multiline_fields(spark, tmp_path, any_split):
    raw_dir = samples.write_files(
        tmp_path,
        {"hospitals/a.csv": f'{HOSPITAL_HEADER}\n01," a\n""b""\r\nc\\"{",x" * 8}\n'},
    )
    assert [
        row.facility_name
        for row in CsvFiles(spark, raw_dir, HOSPITALS).read().collect()
    ] == [' a\n"b"\r\nc\\']


def test_reassembles_records_across_input_splits(
    spark, tmp_path, as_if_huge, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 900})
    rng = random.Random(7)
    names = [
        "x" + "".join(rng.choices(["\n", "\n\n", "\r\n", '"', ",", "a"], k=i % 7))
        for i in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [HOSPITAL_HEADER.split(","), *(["01", name, name] for name in names)]
    )
    reader = CsvFiles(
        spark,
        samples.write_files(tmp_path, {"hospitals/a.csv": buffer.getvalue()}),
        HOSPITALS,
    )
    assert [
        (row.facility_name, row.city) for row in sorted(reader.read().collect())
    ] == list(zip(names, names))


@pytest.mark.parametrize(
    ("lines", "names", "broken"),
    [
        (
            ["1,a", '2,A 5" WING', "3,c", '4,A 5" WING', "5,e"],
            ["a", None, "c", None, "e"],
            [3, 5],
        ),
        (
            ["1,a", '2,"MERCY', "3,c", '4,"ST MARY"', "5,e"],
            ["a", None, "c", "ST MARY", "e"],
            [3],
        ),
        (
            ['1,"open', '2,"b"', '3,shut"', '4,"d', "", 'e"'],
            [None, "b", None, "d\r\n\r\ne"],
            [2, 4],
        ),
        (['1,"', '"', '"', '",b', '3,"c', '","', '"'], ["\r\n", "b", "c\r\n"], []),
        (["1,a", HOSPITAL_HEADER, "3,c"], ["a", "Facility Name", "c"], []),
    ],
    ids=[
        "inch marks",
        "unclosed quote",
        "no record together",
        "quotes that could open or close",
        "repeated header",
    ],
)
def test_malformed_quoting_affects_only_its_own_line(
    spark, tmp_path, any_split, lines, names, broken
):
    raw_dir = samples.write_files(
        tmp_path, {"hospitals/a.csv": "\r\n".join([HOSPITAL_HEADER, *lines, ""])}
    )
    reader = CsvFiles(spark, raw_dir, HOSPITALS)
    assert [
        (row.facility_name, row.is_broken) for row in sorted(reader.read().collect())
    ] == [(n, not n) for n in names]
    assert collect_sorted_rows(reader.broken_lines()) == [
        ("hospitals/a.csv", line_no, lines[line_no - 2]) for line_no in broken
    ]


def test_preserves_columns_with_duplicate_header_names(spark, tmp_path, any_split):
    raw_dir = samples.write_files(
        tmp_path, {"hospitals/a.csv": f"{HOSPITAL_HEADER},State\n1,a,b,AL{',' * 7}WY"}
    )
    assert collect_sorted_rows(
        CsvFiles(spark, raw_dir, HOSPITALS).read().select("state", "state_1")
    ) == [("AL", "WY")]


def test_reads_multiline_header_names(spark, tmp_path):
    raw_dir = samples.write_files(
        tmp_path,
        {"hospitals/a.csv": f'{HOSPITAL_HEADER},"Staffed\nBeds"\n1{"," * 10}40\n'},
    )
    assert collect_sorted_rows(
        CsvFiles(spark, raw_dir, HOSPITALS).read().select("facility_id", "staffed_beds")
    ) == [("1", "40")]


def test_scans_plain_files_once_and_shuffles_only_multiline_records(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    text = samples.RESULTS_CSV + samples.RESULTS_CSV.partition("\n")[2] * 4_000
    samples.write_files(
        tmp_path,
        {
            "plain/results/a.csv": text,
            "parted/results/a.csv": text + '"two\nlines",01\n',
        },
    )

    def count_rows(subdir: str) -> int:
        return CsvFiles(spark, str(tmp_path / subdir), RESULTS).consume(
            lambda df: df.dropna("all").count()
        )

    with metered(spark) as plain_metrics:
        assert count_rows("plain") == 32_008
    with metered(spark) as multiline_metrics:
        assert count_rows("parted") == 32_009
    assert len(text) <= plain_metrics.bytes_read < 1.2 * len(text)
    assert max(plain_metrics.rows_shuffled, multiline_metrics.rows_shuffled) < 100


def test_aligns_files_with_different_column_orders_by_name(spark, tmp_path):
    contents = {
        "results/a.csv": samples.RESULTS_CSV,
        "results/b.csv": reverse_columns(samples.RESULTS_CSV),
    }
    raw_dir = samples.write_files(tmp_path, contents)
    df = CsvFiles(spark, raw_dir, RESULTS).read().drop("line_no")
    assert (df.count(), df.distinct().count()) == (16, 8)


def test_preserves_file_order_across_input_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    ids = [f"{number:05}" for number in range(900, 0, -1)]
    ids_by_file = {"hospitals/a.csv": ids[:100], "hospitals/b.csv": ids[100:]}
    raw_dir = samples.write_files(
        tmp_path,
        {
            name: "\n".join([HOSPITAL_HEADER, *file_ids])
            for name, file_ids in ids_by_file.items()
        },
    )
    df = CsvFiles(spark, raw_dir, HOSPITALS).read().orderBy("line_no")
    assert [row.facility_id for row in df.collect()] == ids


def test_object_keys_round_trip(spark, tmp_path):
    contents = {
        "in/plain.csv": "a\nb\n",
        "in/2026/é +%41=.csv": "c\n",
        "in/_late/.hidden.csv": "d\n",
    }
    root = Location(spark, samples.write_files(tmp_path / "dépôt 100%", contents))
    lines_df = TextObjects(root, ["in"]).lines.drop("first_line")
    write_lines(lines_df, root / "out")
    expected = sorted(
        (key, line) for key, text in contents.items() for line in text.splitlines()
    )
    assert collect_sorted_rows(lines_df.drop("line_id")) == expected
    written_df = TextObjects(root, ["out"]).lines.select("object_key", "line_text")
    assert collect_sorted_rows(written_df) == [
        (f"out/{key}", line) for key, line in expected
    ]


def test_infers_schema_from_all_values_in_all_files(spark):
    objects = {
        "a": [
            "ID,Zip,Beds,Share,Opened,Open?,Note,Huge",
            f"007,007,1,1,7/1/2022,True,1,{2**63}",
            '"broken',
        ],
        "b": ["Share,Note,NOTE,Beds,Huge,Vast", f"0.5,x,,N/A,{2**63 + 1},{10**38}"],
    }
    rows = [
        (10 * ord(key) + i, key, text)
        for key, lines in objects.items()
        for i, text in enumerate(lines)
    ]
    df = CsvLines(create_local_df(spark, rows, SCHEMAS["landing_lines"])).read_inferred(
        ["ID"]
    )
    assert df.columns[2:] == [
        "id",
        "zip",
        "beds",
        "share",
        "opened",
        "open",
        "note",
        "huge",
        "note_",
        "vast",
    ]
    assert [row[2:] for row in sorted(df.collect())] == [
        ("007", 7, 1, 1.0, date(2022, 7, 1), True, "1", 2**63, None, None),
        (None, None, None, 0.5, None, None, "x", 2**63 + 1, None, str(10**38)),
    ]


def test_raw_zone_schema_inference_preserves_rows_and_leading_zeros(
    spark, medium_dir, empty_dir
):
    inferred_df = read_csv_inferred(spark, medium_dir).filter(
        "startswith(object_key, 'raw/')"
    )
    explicit_schema_dfs = [
        read_results_csv(spark, medium_dir).filter("NOT is_broken"),
        read_hospitals_csv(spark, medium_dir),
    ]
    results_df, hospitals_df = (
        df.select("line_id", "facility_id") for df in explicit_schema_dfs
    )
    assert collect_sorted_rows(
        inferred_df.select("line_id", "facility_id")
    ) == collect_sorted_rows(results_df.union(hospitals_df))
    assert read_csv_inferred(spark, empty_dir).isEmpty()
