"""Schemas of the two raw data sets: column names, CSV headers and data types."""

from dataclasses import dataclass
from enum import Enum

TOO_FEW_TO_REPORT = "Too Few to Report"
NOT_AVAILABLE = "Not Available"


class FieldType(Enum):
    """The logical type of a field. The value is the Spark type that it is cast to."""

    TEXT = "string"
    COUNT = "int"
    CODE = "smallint"
    DECIMAL = "decimal(7,4)"
    DATE = "date"


@dataclass(frozen=True)
class Field:
    """A raw column. `sentinel` is the placeholder text that the publisher uses instead of a value."""

    name: str
    header: str
    kind: FieldType = FieldType.TEXT
    sentinel: str | None = None
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """The schema of a data set, which consists of all CSV files under `raw/<name>/` in the bucket."""

    name: str
    fields: tuple[Field, ...]

    @property
    def prefix(self) -> str:
        return f"raw/{self.name}/"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns_by_header(self) -> dict[str, str]:
        return {field.header: field.name for field in self.fields}


# The headers of the published readmission results file.
RESULTS = Layout(
    "results",
    (
        Field("facility_name", "Facility Name"),
        Field("facility_id", "Facility ID"),
        Field("state", "State"),
        Field("measure_id", "Measure Name"),
        Field("number_of_discharges", "Number of Discharges", FieldType.COUNT),
        Field("footnote", "Footnote", FieldType.CODE),
        Field(
            "excess_readmission_ratio", "Excess Readmission Ratio", FieldType.DECIMAL
        ),
        Field(
            "predicted_readmission_rate",
            "Predicted Readmission Rate",
            FieldType.DECIMAL,
        ),
        Field(
            "expected_readmission_rate", "Expected Readmission Rate", FieldType.DECIMAL
        ),
        Field(
            "number_of_readmissions",
            "Number of Readmissions",
            FieldType.COUNT,
            TOO_FEW_TO_REPORT,
        ),
        Field("start_date", "Start Date", FieldType.DATE),
        Field("end_date", "End Date", FieldType.DATE),
    ),
)

# The headers of the published hospital information file.
HOSPITALS = Layout(
    "hospitals",
    (
        Field("facility_id", "Facility ID"),
        Field("facility_name", "Facility Name"),
        Field("address", "Address", required=False),
        Field("city", "City/Town"),
        Field("state", "State"),
        Field("zip_code", "ZIP Code"),
        Field("county", "County/Parish"),
        Field("hospital_type", "Hospital Type"),
        Field("hospital_ownership", "Hospital Ownership"),
        Field("emergency_services", "Emergency Services"),
        Field(
            "overall_rating", "Hospital overall rating", FieldType.CODE, NOT_AVAILABLE
        ),
        Field(
            "dual_eligible_share",
            "Dual Eligible Share",
            FieldType.DECIMAL,
            required=False,
        ),
        Field("remarks", "Remarks", required=False),
    ),
)

DATA_SETS = (RESULTS, HOSPITALS)
