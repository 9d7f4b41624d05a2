"""Source feed definitions and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LOAD_DATE = "dw_load_date"
SOURCE_FILE = "dw_source_file"


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table, ingested as strings. `fields` declares each column's target type.

    Attributes:
        name: The table name in the Bronze and Silver layers.
        fields: The source columns in file order, starting with the key. Each value is either the
            declared width of a string column or a type name, "date" or "int".
        essential: The column that must be non-null after cleaning, or the record is dropped.
        required: Additional columns declared as not null.
    """

    name: str
    fields: Mapping[str, int | str]
    essential: str
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def widths(self) -> dict[str, int]:
        return {
            name: spec for name, spec in self.fields.items() if isinstance(spec, int)
        }

    @property
    def types(self) -> dict[str, str]:
        return {
            name: spec for name, spec in self.fields.items() if isinstance(spec, str)
        }

    @property
    def csv_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.fields)

    @property
    def bronze_columns(self) -> list[str]:
        return [*self.fields, LOAD_DATE, SOURCE_FILE]

    @property
    def bronze_schema(self) -> str:
        return f"{self.csv_schema}, {LOAD_DATE} timestamp_ntz, {SOURCE_FILE} string"


EMPLOYEES = Feed(
    "hris_employees",
    {
        "employee_id": 20,
        "hire_date": "date",
        "termination_date": "date",
        "termination_reason": 100,
        "department": 100,
        "job_title": 150,
        "job_level": 50,
        "location": 100,
        "gender": 30,
        "manager_id": 20,
        "employment_status": 30,
    },
    essential="hire_date",
    required=("employment_status",),
)
REQUISITIONS = Feed(
    "ats_requisitions",
    {
        "req_id": 20,
        "department": 100,
        "level": 50,
        "location": 100,
        "opened_date": "date",
        "closed_date": "date",
        "hiring_manager_id": 20,
        "status": 30,
    },
    essential="opened_date",
    required=("status",),
)
CANDIDATES = Feed(
    "ats_candidates",
    {
        "candidate_id": 20,
        "req_id": 20,
        "department": 100,
        "source": 50,
        "applied_date": "date",
        "furthest_stage": 30,
        "furthest_stage_date": "date",
        "final_status": 30,
        "rejection_reason": 100,
    },
    essential="applied_date",
    required=("furthest_stage", "final_status"),
)
SURVEY = Feed(
    "survey_engagement",
    {
        "response_id": 20,
        "employee_id": 20,
        "department": 100,
        "survey_quarter": 10,
        "category": 50,
        "score": "int",
    },
    essential="employee_id",
    required=("survey_quarter", "category"),
)
ASSIGNMENTS = Feed(
    "hris_assignments",
    {"employee_id": 20, "effective_date": "date", "department": 100, "manager_id": 20},
    essential="effective_date",
)
STAGE_EVENTS = Feed(
    "ats_stage_events",
    {"candidate_id": 20, "stage": 30, "stage_date": "date"},
    essential="stage_date",
)

# The feeds used to build the star schema.
FEEDS = (EMPLOYEES, REQUISITIONS, CANDIDATES, SURVEY)

LABEL_ALIASES = "label_aliases"
LABEL_ALIASES_SCHEMA = "label_kind string, raw_label string, standard_label string"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows using its Bronze schema."""
    return spark.read.schema(feed.bronze_schema).parquet(
        table_path(data_dir, feed.name)
    )


def read_label_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained mapping from raw labels to standard labels."""
    return spark.read.schema(LABEL_ALIASES_SCHEMA).parquet(
        table_path(data_dir, LABEL_ALIASES)
    )
