"""Tests for bronze file ingestion. All lines are synthetic, and many are deliberately malformed."""

import os
import random
from datetime import datetime, timezone

from rosterlake.plans import bronze
from rosterlake.plans.incremental import merge_deliveries
from rosterlake.plans.silver import load_silver
from rosterlake.plans.warehouse import Warehouse
from rosterlake.sources import deliveries, store
from rosterlake.sources.feeds import SURVEY
from tests.builders import delivered_file, make_raw_df
from tests.comparing import collect_by_key, sort_rows, collect_sorted_rows

_GOOD = "S1,E1,Sales,2024-Q1,Growth,3"


def _lines(spark, *files):
    return make_raw_df(
        spark, "extract_lines", [line for file in files for line in file]
    )


def test_random_records_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(2)
    alphabet = '"",\\ \t#aé\ufeff\uffff\0\u2028\U0001f600'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in SURVEY.columns]
        for _ in range(5000)
    ]

    def format_field(value):
        should_quote = '"' in value or "," in value or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    csv_lines = [",".join(map(format_field, record)) for record in records]
    warehouse = Warehouse(spark, tmp_path)
    bronze.ingest(
        warehouse, _lines(spark, delivered_file("a.csv", SURVEY.name, csv_lines))
    )
    ingested_rows = collect_sorted_rows(
        warehouse.bronze().read(SURVEY.name), *SURVEY.columns
    )
    assert ingested_rows == sort_rows(
        [value or None for value in record] for record in records
    )


def test_invalid_lines_are_quarantined_verbatim(spark, tmp_path):
    reasons_by_line = {
        "": "empty",
        "S1,E1": "malformed",
        _GOOD + ",extra": "malformed",
        _GOOD + "\r": "malformed",
        'S1,E1,Sa"les,2024-Q1,Growth,3': "malformed",
        'S1,E1,"Sa\nles",2024-Q1,Growth,3': "malformed",
        'S1,E1,Sales,2024-Q1,Growth,"cut o': "malformed",
    }
    files = [
        delivered_file("a.csv", SURVEY.name, [_GOOD, *reasons_by_line]),
        delivered_file("b.csv", "payroll", ["1,2"]),
    ]
    warehouse = Warehouse(spark, tmp_path)
    bronze.ingest(warehouse, _lines(spark, *files))
    tables = warehouse.bronze()
    assert tables.read(SURVEY.name).count() == 1
    assert collect_by_key(
        tables.read(bronze.REJECTED_LINES), "line_text", "file_name", "reason"
    ) == {
        **{text: ("a.csv", reason) for text, reason in reasons_by_line.items()},
        "1,2": ("b.csv", "unknown_feed"),
    }


def test_file_ingestion_is_idempotent_and_preserves_duplicate_records(spark, tmp_path):
    first_file = delivered_file("first.csv", SURVEY.name, [_GOOD, _GOOD])
    second_file = delivered_file("second.csv", SURVEY.name, [_GOOD])
    warehouse = Warehouse(spark, tmp_path)
    for delivery in (
        [first_file],
        [first_file, second_file],
        [first_file, second_file],
    ):
        bronze.ingest(warehouse, _lines(spark, *delivery))
    row_counts_df = (
        warehouse.bronze().read(SURVEY.name).groupBy("dw_source_file").count()
    )
    assert collect_sorted_rows(row_counts_df) == [("first.csv", 2), ("second.csv", 1)]
    assert warehouse.bronze().version == 2


def test_ingests_csv_files_from_feed_directory(spark, tmp_path):
    feed_dir = tmp_path / "input" / SURVEY.name
    feed_dir.mkdir(parents=True)
    (feed_dir / "notes.txt").write_text("header\nnot a delivery")
    csv_path = feed_dir / "week 1+2.csv"
    csv_path.write_bytes(
        '\ufeffheader\r\n S1 ,,"Café, ""Bar""",2024-Q1,Growth,3\r\ncut\r\n'.encode()
    )
    received_at = datetime(2026, 1, 3, 4, 5, 6)
    os.utime(csv_path, (0, received_at.replace(tzinfo=timezone.utc).timestamp()))

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    bronze.ingest(warehouse, deliveries.read_delivery(spark, tmp_path / "input"))
    tables = warehouse.bronze()
    assert collect_sorted_rows(tables.read(SURVEY.name)) == [
        (
            " S1 ",
            None,
            'Café, "Bar"',
            "2024-Q1",
            "Growth",
            "3",
            received_at,
            "week 1+2.csv",
        )
    ]
    assert collect_sorted_rows(
        tables.read(bronze.REJECTED_LINES), "file_name", "line_text"
    ) == [
        ("notes.txt", None),
        ("week 1+2.csv", "cut"),
    ]


def test_file_with_same_name_is_reingested_only_if_changed(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)

    def ingest_and_count(score, day):
        file = delivered_file(
            "a.csv", SURVEY.name, [_GOOD[:-1] + score], datetime(2026, 1, day)
        )
        bronze.ingest(warehouse, _lines(spark, file))
        return warehouse.bronze().read(SURVEY.name).count()

    batches = [("3", 1), ("3", 2), ("4", 3), ("3", 1), ("3", 4)]
    assert [ingest_and_count(*batch) for batch in batches] == [1, 1, 2, 2, 3]


def test_old_deliveries_are_compacted_and_not_merged_again(
    spark, tmp_path, messy_dir, monkeypatch
):
    monkeypatch.setattr(store, "MAX_APPENDED_FOLDERS", 1)
    warehouse = Warehouse(spark, tmp_path)

    def ingest_batches(*batch_ids):
        for batch_id in batch_ids:
            bronze.attach_history(warehouse, messy_dir)
            file = delivered_file(
                f"{batch_id}.csv", SURVEY.name, [_GOOD.replace("S1", batch_id)]
            )
            bronze.ingest(warehouse, _lines(spark, file))

    ingest_batches("mon", "tue")
    load_silver(warehouse)
    count_before = warehouse.bronze().read(SURVEY.name).count()
    ingest_batches("wed", "thu")

    bronze_df = warehouse.bronze().read(SURVEY.name)
    assert bronze_df.count() == count_before + 2
    warehouse_dirs = {
        os.path.dirname(file)
        for file in bronze_df.inputFiles()
        if tmp_path.name in file
    }
    assert len(warehouse_dirs) == 3
    merged = collect_sorted_rows(
        merge_deliveries(warehouse), "record_key", "merge_action"
    )
    assert merged == [("thu", "insert"), ("wed", "insert")]


def test_skipped_lines_and_files_are_recorded_as_rejected(spark, tmp_path):
    feed_dir = tmp_path / "input" / SURVEY.name
    (feed_dir / "late").mkdir(parents=True)
    (feed_dir / "b.CSV").write_text(
        "\n".join(["header", *[_GOOD] * 200, "", " ", _GOOD])
    )
    (feed_dir / "late" / "c.csv").write_text(f"\n{_GOOD}\n")
    (feed_dir / "_hidden.csv").write_text(f"header\n{_GOOD}")
    (feed_dir / "nothing.csv").touch()
    (feed_dir.parent / "stray.csv").write_text(f"header\n{_GOOD}")

    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    warehouse = Warehouse(small_partition_session, tmp_path / "warehouse")
    bronze.ingest(
        warehouse, deliveries.read_delivery(small_partition_session, feed_dir.parent)
    )
    tables = warehouse.bronze()
    row_counts_df = tables.read(SURVEY.name).groupBy("dw_source_file").count()
    assert collect_sorted_rows(row_counts_df) == [("b.CSV", 201), ("c.csv", 1)]
    assert collect_sorted_rows(
        tables.read(bronze.REJECTED_LINES), "file_name", "line_no", "reason"
    ) == [
        ("_hidden.csv", None, "file_passed_over"),
        ("b.CSV", 202, "empty"),
        ("b.CSV", 203, "malformed"),
        ("nothing.csv", None, "file_passed_over"),
        ("stray.csv", None, "file_passed_over"),
    ]
