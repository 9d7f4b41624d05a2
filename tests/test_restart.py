"""Test that a refresh that failed in Gold resumes there only if its Silver output is still valid.

All people, records and outages are synthetic.
"""

from dataclasses import replace

import pytest

from rosterlake.plans import refresh as nightly
from rosterlake.plans import validation
from rosterlake.plans.refresh import RefreshError, refresh
from rosterlake.plans.warehouse import Warehouse
from rosterlake.settings import DEFAULTS
from rosterlake.sources.feeds import SURVEY
from tests.builders import delivered_file, valid_source_tables, write_sources
from tests.comparing import assert_matches_sql


def _simulate_outage(*_):
    raise OSError("made-up outage")


def _get_failed_stage(warehouse, input_dir, **options):
    """Run a refresh that fails in Gold or earlier, and return the failed stage."""
    spark = warehouse.spark
    warehouse_dir = warehouse.folder
    with pytest.raises(RefreshError, match="made-up outage") as exc_info:
        refresh(
            spark,
            input_dir,
            warehouse_dir,
            DEFAULTS.as_of,
            on_gold_written=_simulate_outage,
            **options
        )
    return exc_info.value.stage


def test_restart_reuses_silver_and_next_refresh_rebuilds_it(
    spark, messy_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)

    def get_silver_state():
        quarantine_dir = warehouse.findings().sole_folder(
            validation.violations_table(SURVEY)
        )
        return warehouse.silver().store.version, quarantine_dir

    assert _get_failed_stage(warehouse, messy_dir) == "gold"
    state_before = get_silver_state()
    manifest = refresh(spark, messy_dir, warehouse.folder, DEFAULTS.as_of)
    assert get_silver_state() == state_before
    assert_matches_sql(manifest, messy_dir, "warehouse_daily_refresh")

    monkeypatch.setattr(nightly, "load_silver", _simulate_outage)
    assert _get_failed_stage(warehouse, messy_dir) == "silver"


def test_restart_rebuilds_silver_when_options_or_input_change(
    spark, tmp_path, monkeypatch
):
    source_tables = valid_source_tables()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    source_tables["extract_lines"] = delivered_file(
        "a.csv", SURVEY.name, ["S3,E1,Sales,2024-Q1,Pay,4"]
    )
    input_dir = write_sources(tmp_path / "input", source_tables)
    assert _get_failed_stage(warehouse, input_dir) == "gold"

    monkeypatch.setattr(nightly, "load_silver", _simulate_outage)
    assert _get_failed_stage(warehouse, input_dir) == "gold"
    assert _get_failed_stage(warehouse, input_dir, strict=True) == "silver"
    assert (
        _get_failed_stage(
            warehouse, input_dir, settings=replace(DEFAULTS, history=True)
        )
        == "silver"
    )
    source_tables[SURVEY.name][0]["score"] = "2"
    assert (
        _get_failed_stage(warehouse, write_sources(input_dir, source_tables))
        == "silver"
    )
