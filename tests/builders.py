"""Builders for raw test data. All people, IDs and labels are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.model.mart import LiveMart
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources import feeds

DEFAULT_LOAD_DATE = datetime(2026, 1, 2)

_ALL_FEEDS = (*feeds.FEEDS, feeds.ASSIGNMENTS, feeds.STAGE_EVENTS)
_SPECIAL_TYPES = {
    "dw_load_date": pa.timestamp("us"),
    "received_at": pa.timestamp("us"),
    "line_no": pa.int64(),
}
COLUMNS = {
    **{feed.name: feed.bronze_columns for feed in _ALL_FEEDS},
    "extract_lines": ["file_name", "line_no", "feed_name", "received_at", "line_text"],
    "label_aliases": ["label_kind", "raw_label", "standard_label"],
}


def _raw_row(defaults, values):
    return {
        "dw_load_date": DEFAULT_LOAD_DATE,
        "dw_source_file": "load.csv",
        **defaults,
        **values,
    }


def employee(employee_id, hire_date="2024-01-15", **values):
    defaults = {
        "employee_id": employee_id,
        "hire_date": hire_date,
        "department": "Sales",
        "job_level": "L1",
        "location": "Remote",
        "manager_id": "M1",
    }
    return _raw_row(defaults, values)


def terminated_employee(
    employee_id, hire_date, termination_date, reason="Voluntary - Pay", **values
):
    termination_values = {
        "termination_date": termination_date,
        "termination_reason": reason,
    }
    return employee(employee_id, hire_date, **termination_values, **values)


def requisition(req_id, opened_date="2024-01-01", **values):
    defaults = {
        "req_id": req_id,
        "opened_date": opened_date,
        "department": "Sales",
        "level": "L1",
        "location": "Remote",
        "status": "Open",
    }
    return _raw_row(defaults, values)


def candidate(candidate_id, furthest_stage="Applied", **values):
    defaults = {
        "candidate_id": candidate_id,
        "furthest_stage": furthest_stage,
        "req_id": "R1",
        "department": "Sales",
        "source": "Job Board",
        "applied_date": "2024-01-10",
    }
    return _raw_row(defaults, values)


def survey_response(response_id, score, category="Growth", **values):
    defaults = {
        "response_id": response_id,
        "score": None if score is None else str(score),
        "category": category,
        "employee_id": "E1",
        "department": "Sales",
        "survey_quarter": "2024-Q1",
    }
    return _raw_row(defaults, values)


def assignment(employee_id, effective_date, department, manager_id="M1", **values):
    defaults = {
        "employee_id": employee_id,
        "effective_date": effective_date,
        "department": department,
        "manager_id": manager_id,
    }
    return _raw_row(defaults, values)


def delivered_file(file_name, feed_name, lines, received_at=datetime(2026, 1, 3)):
    """Build the `extract_lines` rows for a file: a header followed by the given lines."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "feed_name": feed_name,
            "received_at": received_at,
            "line_text": text,
        }
        for line_no, text in enumerate(["\ufeffheader", *lines], start=1)
    ]


def arrow_table(name, rows):
    types = {
        column: _SPECIAL_TYPES.get(column, pa.string()) for column in COLUMNS[name]
    }
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_raw_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def build_mart(
    spark, employees=(), requisitions=(), candidates=(), survey=(), settings=DEFAULTS
):
    """Build a mart from in-memory raw rows."""
    rows_by_feed = dict(
        zip(feeds.FEEDS, (employees, requisitions, candidates, survey), strict=True)
    )
    return LiveMart(
        lambda feed: make_raw_df(spark, feed.name, rows_by_feed[feed]), settings
    )


def build_sales_team_mart(spark):
    """Build a mart for one manager's team as of mid-2024, with one edge case per row."""
    team = [
        employee("E1", "2024-01-15"),
        terminated_employee("E2", "2024-01-31", "2024-03-31"),
        terminated_employee(
            "E3", "2024-02-05", "2024-02-20", reason="Involuntary - Layoff"
        ),
        terminated_employee("E4", "2024-02-29", "2024-01-01"),
        employee("E5", "2021-12-01"),
        employee("E6", "not-a-date"),
        employee("E7", "2024-01-10", department=" "),
    ]
    return build_mart(spark, team, settings=Settings(as_of=date(2024, 6, 30)))


def valid_source_tables():
    """Return source tables with no data quality issues."""
    return {
        "hris_employees": [
            employee("E1"),
            terminated_employee("E2", "2024-01-01", "2024-02-10"),
        ],
        "ats_requisitions": [requisition("R1", closed_date="2024-02-01")],
        "ats_candidates": [candidate("C1", "Hired"), candidate("C2")],
        "survey_engagement": [
            survey_response("S1", 4),
            survey_response("S2", 9, "eNPS (0-10)"),
        ],
    }


def write_sources(data_dir, tables):
    """Write all source tables as Parquet files. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)
