"""Tests for how streaming jobs handle corrections, late-arriving data and restarts."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterlake.sources.store import Store
from rosterlake.streaming import jobs, totals
from tests.builders import (
    survey_response,
    arrow_table,
    candidate,
    delivered_file,
    make_df,
    requisition,
)
from tests.comparing import collect_sorted_rows

_LATER = datetime(2026, 2, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input files, runs a job to completion and collects its result."""
    file_ids = count()

    def run_job(job, **tables):
        for name in job.inputs:
            table_dir = tmp_path / "inbox" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            if name in tables:
                pq.write_table(
                    arrow_table(name, tables[name]),
                    table_dir / f"{next(file_ids)}.parquet",
                )
        job.start(spark, f"{tmp_path}/inbox", f"{tmp_path}/output").awaitTermination()
        return collect_sorted_rows(job.result(Store(spark, f"{tmp_path}/output")))

    return run_job


@pytest.mark.parametrize("tables_were_committed", [False, True])
def test_ingestion_is_exactly_once_on_crash_before_or_after_commit(
    deliver, monkeypatch, tables_were_committed
):
    original_commit = Store.commit

    def failing_commit(store, **notes):
        if tables_were_committed:
            original_commit(store, **notes)
        raise OSError("made-up outage")

    lines = delivered_file(
        "a.csv", "survey_engagement", ["S1,E1,Sales,2024-Q1,Growth,3", "cut"]
    )
    with monkeypatch.context() as patch:
        patch.setattr(Store, "commit", failing_commit)
        with pytest.raises(StreamingQueryException):
            deliver(jobs.bronze_landing(), extract_lines=lines)
    assert deliver(jobs.bronze_landing()) == [("survey_engagement", "a.csv", 1, 1)]


def test_corrected_response_retracts_previous_version(spark, deliver):
    job = totals.engagement_alerts(make_df(spark, "employee_id string", [("E1",)]))
    original = survey_response("S1", 2)
    assert deliver(job, survey_engagement=[original]) == [
        ("2024-Q1", "Sales", 1, 2.0, "⚠ At Risk")
    ]

    corrected = survey_response("S1", 4, department="Care", dw_load_date=_LATER)
    assert deliver(job, survey_engagement=[corrected]) == [
        ("2024-Q1", "Care", 1, 4.0, "Healthy")
    ]

    invalidated = survey_response(
        "S1", 4, employee_id=" ", dw_load_date=datetime(2026, 3, 1)
    )
    assert deliver(job, survey_engagement=[original, invalidated]) == []


def test_late_requisition_close_backfills_time_to_fill(deliver):
    job = totals.recruitment_funnel()
    expected_funnel = ("2024-Q1", "Sales", 2, 1, 1, 1, 1)
    applications = [candidate("C1", "Hired"), candidate("C2")]
    assert deliver(job, ats_candidates=applications) == [(*expected_funnel, None)]

    closed = requisition("R1", "2024-01-01", closed_date="2024-01-31")
    assert deliver(job, ats_requisitions=[closed]) == [(*expected_funnel, 30.0)]

    corrected = {**closed, "closed_date": "2024-01-11", "dw_load_date": _LATER}
    hired = candidate("C2", "Hired", dw_load_date=_LATER)
    assert deliver(job, ats_requisitions=[corrected], ats_candidates=[hired]) == [
        ("2024-Q1", "Sales", 2, 2, 2, 2, 2, 10.0)
    ]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    table_dir = tmp_path / "inbox" / "survey_engagement.parquet"
    table_dir.mkdir(parents=True)
    for name in ("S1", "S2", "S3"):
        pq.write_table(
            arrow_table("survey_engagement", [survey_response(name, 3)]),
            table_dir / name,
        )
    job = jobs.survey_load_monitor()
    output_dir = f"{tmp_path}/output"
    job.start(
        spark, str(table_dir.parent), output_dir, max_batch_bytes=1
    ).awaitTermination()
    assert Store(spark, output_dir).version == 3
    assert collect_sorted_rows(
        job.result(Store(spark, output_dir)), "rows_received"
    ) == [(3,)]


def test_load_monitor_counts_late_rows_by_load_date(deliver):
    job = jobs.survey_load_monitor()
    old_load_ts = datetime(2022, 1, 1)
    on_time_rows = [survey_response("S1", 3, dw_load_date=old_load_ts)] * 49 + [
        survey_response("S2", 3, dw_load_date=_LATER)
    ]
    deliver(job, survey_engagement=on_time_rows)
    assert deliver(
        job, survey_engagement=[survey_response(" ", 99, dw_load_date=old_load_ts)]
    ) == [
        (old_load_ts.date(), 50, 1, 1, 1, "WARN"),
        (_LATER.date(), 1, 0, 0, 0, "PASS"),
    ]
