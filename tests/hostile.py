"""Synthetic raw tables with deliberately corrupt values, ties, duplicates and key skew."""

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardline.functions.measures import CODES_BY_STANDARD_ID
from wardline.layouts import HOSPITALS, RESULTS, Layout
from wardline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

HOT_ID = "0007"
_MISSING = [None, "", "N/A", "NA", "NaN", "null", "-1.#IND"]
_IDS = [f"{number:04}" for number in range(1, 61)]
_EDGE_CASE_IDS = [
    "7",
    "07",
    " 0007",
    "0007 ",
    "0",
    "000",
    "12A",
    "012A",
    "12a",
    "٠١",
    " ",
    "na",
    *_MISSING,
]
_CSV_SPECIAL_VALUES = [
    'A, "B"',
    '"',
    '""',
    '"NA"',
    "x\\",
    "two\nlines",
    "cr\rhere",
    "\n",
    "\r\n",
    "\0",
    "\ufeff",
    "#1",
]
_EDGE_CASE_TEXT = [
    "É clinic",
    "é CLINIC",
    "ＡＢ",
    "😀",
    " ",
    " NA",
    *_CSV_SPECIAL_VALUES,
    *_MISSING,
]
_EDGE_CASE_COUNTS = [
    "200.0",
    " 12 ",
    "+7",
    "-3",
    "0",
    "-0",
    "2147483647",
    "-2147483648",
    "0000000000012",
    *_MISSING,
]
_INVALID_COUNTS = [
    "2147483648",
    "1.5",
    "1e3",
    "12.",
    "1,200",
    "\t5",
    "5\n",
    "٣",
    "too few to report",
    "Not Available",
]
_ROUNDING_BOUNDARY_VALUES = [
    "1.00004",
    "1.00005",
    "-0.00005",
    "1.00004" + "9" * 15,
    "100.00004",
    "999.99994" + "9" * 15,
]
_EDGE_CASE_DECIMALS = ["1", " 0.5 ", "0", "-0.0", *_ROUNDING_BOUNDARY_VALUES, *_MISSING]
_INVALID_DECIMALS = [
    "999.99995",
    "1000",
    ".5",
    "1.",
    "1.02F",
    "1e0",
    "Infinity",
    "12%",
    "1" * 45,
]
_EDGE_CASE_DATES = [
    "7/1/2022",
    "2/29/2020",
    "2/28/2019",
    "2/28/2021",
    "1/1/1900",
    "12/31/9999",
    *_MISSING,
]
_INVALID_DATES = [
    "2/29/2021",
    "13/1/2020",
    "0/1/2020",
    "12/31/1899",
    "7/1/22",
    "2022-07-01",
    " 7/1/2022",
    "7/1/2022\n",
]
_FOLDERS = ["", "run 1 ", "RUN 1", *(f"run {number}" for number in range(20))]
_EPOCH = datetime(2026, 1, 30, 22, tzinfo=UTC)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all raw tables to `folder`. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using a raw table's schema. Missing fields are null."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
        ),
        path,
    )


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for each raw table, in random order."""
    rng = _RandomDataGenerator(seed)
    rows_by_table = {
        "readmission_results": [
            {"line_no": 3 * i - 50, **rng.result(["07/01/2022"])} for i in range(600)
        ],
        "hospital_info": [
            {"line_no": 2 * i, **rng.hospital(_IDS[:50])} for i in range(120)
        ],
        "result_feed": rng.feed(
            [
                rng.result([f"07/01/{year}" for year in range(2019, 2024)])
                for _ in range(2500)
            ]
        ),
        "hospital_feed": rng.feed(
            [rng.hospital([*_IDS[20:], "0900", "0901"]) for _ in range(400)]
        ),
        "landing_lines": rng.landing(),
        "store_versions": [
            {"version_id": 3 * i, **rng.store_version()} for i in range(200)
        ],
        "store_files": [{"file_id": i, **rng.store_file()} for i in range(1500)],
    }
    rows_by_table["readmission_results"] += [
        {**row, "line_no": 5000 + i}
        for i, row in enumerate(rows_by_table["result_feed"][:40])
    ]
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def make_valid_tables() -> dict[str, list[dict]]:
    """Build current hospital and result tables that pass validation and load, with edge-case text and ratios."""
    texts = [text for text in _EDGE_CASE_TEXT if text not in _MISSING]
    hospitals = [
        {
            "line_no": -i,
            "facility_id": text,
            "facility_name": text,
            "state": text,
            "remarks": text,
        }
        for i, text in enumerate(texts)
    ]
    common_fields = {
        "facility_name": "Unlisted",
        "state": "ZW",
        "predicted_readmission_rate": "100",
        "expected_readmission_rate": "0",
        "number_of_readmissions": "Too Few to Report",
        "start_date": "7/1/2022",
        "end_date": "6/30/2025",
    }
    combinations = product(
        [*texts, "unlisted"],
        zip(CODES_BY_STANDARD_ID, _ROUNDING_BOUNDARY_VALUES, strict=True),
    )
    results = [
        {
            "line_no": i,
            "facility_id": text,
            "measure_id": measure,
            "excess_readmission_ratio": ratio.lstrip("-"),
        }
        for i, (text, (measure, ratio)) in enumerate(combinations)
    ]
    return {
        "hospital_info": hospitals,
        "readmission_results": [common_fields | row for row in results],
    }


class _RandomDataGenerator(random.Random):
    def mostly(
        self,
        default: object,
        edge_cases: list,
        invalid_values: list = (),
        odds: float = 0.12,
    ) -> object:
        sample = self.random()
        if invalid_values and sample < 0.02:
            return self.choice(invalid_values)
        return self.choice(edge_cases) if sample < odds else default

    def result(self, start_dates: list[str]) -> dict:
        is_hot_key = self.random() < 1 / 3
        ratio = round(self.gauss(1, 0.06), self.choice([2, 4]))
        expected_rate = self.choice([5.5, 13, 19.25])
        return {
            "facility_name": self.mostly(
                self.choice(["Elm Clinic", "ELM  CLINIC", "Oak"]), _EDGE_CASE_TEXT
            ),
            "facility_id": (
                HOT_ID if is_hot_key else self.mostly(self.choice(_IDS), _EDGE_CASE_IDS)
            ),
            "state": self.mostly(
                self.choice(["BD", "ZW", "QV", "XX"]), ["bd", "BD ", *_MISSING]
            ),
            "measure_id": self.mostly(
                (
                    "READM-30-HF-HRRP"
                    if is_hot_key
                    else self.choice(list(CODES_BY_STANDARD_ID))
                ),
                [
                    "HF",
                    "HF-HRRP",
                    "READM-30-HRRP",
                    "READM-30--HRRP",
                    "READM-30-PN-HRRP\n",
                    "READM-30-X-HRRP",
                    None,
                ],
                odds=0.05,
            ),
            "number_of_discharges": self.mostly(
                str(self.randint(20, 90)), _EDGE_CASE_COUNTS, _INVALID_COUNTS
            ),
            "footnote": self.mostly(
                "", ["5", "5.0", "29", "-32768", *_MISSING], ["32768", "1, 5"], odds=0.3
            ),
            "excess_readmission_ratio": self.mostly(
                str(ratio), _EDGE_CASE_DECIMALS, _INVALID_DECIMALS, odds=0.3
            ),
            "predicted_readmission_rate": self.mostly(
                f"{ratio * expected_rate:.4f}", _EDGE_CASE_DECIMALS, _INVALID_DECIMALS
            ),
            "expected_readmission_rate": self.mostly(
                str(expected_rate), _EDGE_CASE_DECIMALS, _INVALID_DECIMALS
            ),
            "number_of_readmissions": self.mostly(
                self.choice(["12", "25", "Too Few to Report"]),
                _EDGE_CASE_COUNTS,
                _INVALID_COUNTS,
            ),
            "start_date": self.mostly(
                start_dates[0] if is_hot_key else self.choice(start_dates),
                _EDGE_CASE_DATES,
                _INVALID_DATES,
            ),
            "end_date": self.mostly(
                "06/30/2025", _EDGE_CASE_DATES, _INVALID_DATES, odds=0.05
            ),
        }

    def hospital(self, ids: list[str]) -> dict:
        return {
            "facility_id": (
                HOT_ID
                if self.random() < 1 / 3
                else self.mostly(self.choice(ids), _EDGE_CASE_IDS[1::2])
            ),
            "facility_name": self.mostly(
                self.choice(["Elm Clinic", "ELM  CLINIC"]), _EDGE_CASE_TEXT, odds=0.3
            ),
            "address": self.mostly(f"{self.randint(1, 3)} Mill Lane", _EDGE_CASE_TEXT),
            "city": self.mostly("Alton", _EDGE_CASE_TEXT, odds=0.4),
            "state": self.mostly(
                self.choice(["BD", "BD", "ZW", "XX"]), ["bd", "QV", *_MISSING]
            ),
            "zip_code": self.mostly(
                f"{self.randint(1, 600):05}", ["1", "01", "1-2", *_MISSING]
            ),
            "county": self.mostly("East", _EDGE_CASE_TEXT),
            "hospital_type": self.mostly("General", _EDGE_CASE_TEXT),
            "hospital_ownership": self.mostly(
                "Public", ["Private", *_MISSING], odds=0.3
            ),
            "emergency_services": self.mostly(
                "Yes", ["No", "yes", "Yes ", *_MISSING], odds=0.4
            ),
            "overall_rating": self.mostly(
                "3",
                ["1", "4.0", " 5", "Not Available", "6", "0", None],
                ["4.5"],
                odds=0.5,
            ),
            "dual_eligible_share": self.mostly(
                self.choice(["0.1", "0.2", "0.35"]), _EDGE_CASE_DECIMALS, odds=0.3
            ),
            "remarks": self.mostly(None, _EDGE_CASE_TEXT),
        }

    def feed(self, rows: list[dict]) -> list[dict]:
        records = []
        for i, row in enumerate(rows):
            issued_at = _EPOCH + timedelta(hours=self.randint(0, 90))
            delay = self.choice(
                [
                    timedelta(0),
                    timedelta(hours=24),
                    timedelta(hours=24, microseconds=1),
                    timedelta(9),
                ]
            )
            delivery_id = 1 if self.random() < 1 / 3 else i // 2
            envelope = {
                "issued_at": self.mostly(issued_at, [None]),
                "received_at": issued_at + delay,
            }
            records.append(
                {"record_id": 2 * i - 9, "delivery_id": delivery_id, **envelope, **row}
            )
        return records + self.sample(records, len(records) // 10) + [records[5]] * 60

    def store_version(self) -> dict:
        folders = self.choices([None, *_FOLDERS], k=self.randint(0, 3))
        return {
            "store_id": self.store(25),
            "started_at": self.june(),
            "published_at": self.june(),
            "folders": folders,
        }

    def store_file(self) -> dict:
        folder = self.choice(_FOLDERS)
        size = self.mostly(self.randint(0, 9), [None, 2**40])
        return {
            "store_id": self.store(30),
            "folder": folder,
            "size_bytes": size,
            "modified_at": self.june(),
        }

    def store(self, num_stores: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randint(1, num_stores)

    def june(self) -> datetime | None:
        return self.mostly(
            datetime(2026, 6, self.randint(14, 24), tzinfo=UTC), [None], odds=0.2
        )

    def landing(self) -> list[dict]:
        objects = {
            "raw/results/a.csv": self.csv(RESULTS, 200),
            "raw/results/2026/b c+%.csv": [
                "\ufeff" + self.csv(RESULTS, 0)[0],
                *self.csv(RESULTS, 20)[1:],
            ],
            "raw/results/header only.csv": self.csv(RESULTS, 0),
            "raw/results/broken header.csv": ['Facility ID,"State', "1,BD", ""],
            "raw/results/repeats.csv": [
                "State,Extra,State,Extra,,STATE",
                "a,b,c,d,e,f",
                "a",
            ],
            "raw/results/blank header.csv": ["", "x", "x,y"],
            "raw/hospitals/a.csv": self.csv(HOSPITALS, 60),
            "raw/hospitals/long.csv": [
                "Remarks,Facility ID",
                '"' + 'a ""b"", ' * 20_000 + '",01',
            ],
            "raw/hospitals/a.CSV": self.csv(HOSPITALS, 3),
            "raw/results/a.csv.tmp": self.csv(RESULTS, 3),
            "archive/raw/results/a.csv": self.csv(RESULTS, 3),
        }
        return [
            {
                "line_id": line_index * len(objects) + object_index,
                "object_key": key,
                "line_text": text,
            }
            for object_index, (key, lines) in enumerate(objects.items())
            for line_index, text in enumerate(lines)
        ]

    def csv(self, layout: Layout, num_rows: int) -> list[str]:
        fields = self.sample(layout.fields, len(layout.fields))
        lines = [",".join(self.field(field.header) for field in fields)]
        for _ in range(num_rows):
            row = (
                self.result(["07/01/2022"])
                if layout is RESULTS
                else self.hospital(_IDS)
            )
            line = ",".join(
                self.field((row[field.name] or "").replace("\n", " "))
                for field in fields
            )
            malformed_lines = [
                "",
                " ",
                '""',
                line[: len(line) // 2],
                line + ",",
                '"' + line,
                'a"b,' + line[9:],
                '"a" ,b',
            ]
            lines.append(self.mostly(line, malformed_lines, odds=0.25))
        return lines

    def field(self, text: str) -> str:
        must_quote = '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.random() < 0.1
            else text
        )
