"""Synthetic test data: eight results and four hospitals, whose expected reports were calculated by hand."""

import csv
import io
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.layouts import HOSPITALS, RESULTS, Layout
from wardline.operators.frames import create_local_df
from wardline.sources.tables import SCHEMAS

RESULTS_CSV = f"""{",".join(RESULTS.columns_by_header)}
ALPHA,010001,AL,READM-30-HF-HRRP,400,,1.1000,22.0000,20.0000,90,07/01/2021,06/30/2024
ALPHA,010001,AL,READM-30-AMI-HRRP,200.0,29,1.1000,14.3000,13.0000,30,07/01/2021,06/30/2024
ALPHA,010001,AL,READM-30-CABG-HRRP,N/A,5,N/A,N/A,N/A,N/A,07/01/2021,06/30/2024
BETA,070002,NY,READM-30-HF-HRRP,150,,1.00004,19.0000,19.0000,28,07/01/2021,06/30/2024
BETA,070002,NY,READM-30-HIP-KNEE-HRRP,N/A,,1.00005,5.5006,5.5000,Too Few to Report,07/01/2021,06/30/2024
ZETA CLINIC,010099,AL,READM-30-PN-HRRP,100,,1.1000,17.6000,16.0000,20,7/1/2021,6/30/2024
A RENAMED CLINIC,010099,AL,READM-30-COPD-HRRP,N/A,,0.9000,16.2000,18.0000,Too Few to Report,07/01/2021,06/30/2024
GAMMA,020003,AK,READM-30-HF-HRRP,0,7,NaN,N/A,N/A,N/A,07/01/2021,06/30/2024
"""

HOSPITALS_CSV = f"""{",".join(field.header for field in HOSPITALS.fields if field.required)}
010001,ALPHA,ALTON,AL,36301,EAST,Acute Care,Private,Yes,4
070002,"BETA ""NORTH"", INC",BRAY,CT,06105,WEST,Acute Care,Voluntary,No,Not Available
020003,GAMMA,GLEN,AK,99762,N/A,Critical Access,Government,,1
01014F,DELTA,DALE,AL,36601,SOUTH,Psychiatric,Government,yes,5
"""


def write_files(base_dir: Path, contents_by_path: dict[str, str]) -> str:
    """Write text files verbatim, preserving line endings."""
    for relative_path, content in contents_by_path.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content.encode())
    return str(base_dir)


def write_bucket(
    base_dir: Path, results: str = RESULTS_CSV, hospitals: str = HOSPITALS_CSV
) -> str:
    return write_files(
        base_dir,
        {"raw/results/current.csv": results, "raw/hospitals/current.csv": hospitals},
    )


def read_files(base_dir: Path) -> dict[str, str]:
    """Return the contents of all non-hidden files under a directory, keyed by relative path."""
    paths = (
        path.relative_to(base_dir)
        for path in sorted(base_dir.rglob("*"))
        if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    )
    return {
        str(path): (base_dir / path).read_bytes().decode() for path in visible_paths
    }


def make_raw_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's schema, filling missing fields with null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return create_local_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def raw_results(spark: SparkSession, csv_text: str = RESULTS_CSV) -> DataFrame:
    return make_raw_df(spark, "readmission_results", _records(csv_text, RESULTS))


def raw_hospitals(spark: SparkSession, csv_text: str = HOSPITALS_CSV) -> DataFrame:
    return make_raw_df(spark, "hospital_info", _records(csv_text, HOSPITALS))


def record(record_id: int, day: int | None, ratio: str, **changes: str) -> dict:
    """Build a feed record that corrects the first sample result, issued on the given day of March 2026."""
    issued_at = day and datetime(2026, 3, day, tzinfo=UTC)
    delivery_metadata = {
        "delivery_id": 1,
        "issued_at": issued_at,
        "received_at": datetime(2026, 3, 5, tzinfo=UTC),
    }
    base_record = _records(RESULTS_CSV, RESULTS)[0]
    return {
        **base_record,
        "record_id": record_id,
        **delivery_metadata,
        "excess_readmission_ratio": ratio,
        **changes,
    }


def _records(csv_text: str, layout: Layout) -> list[dict]:
    return [
        {
            "line_no": line_no,
            **{
                layout.columns_by_header[header]: value for header, value in row.items()
            },
        }
        for line_no, row in enumerate(csv.DictReader(io.StringIO(csv_text)), 1)
    ]
