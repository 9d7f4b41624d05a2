"""Incremental updates to the SCD Type 2 history of department and manager assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterlake.model import history, silver
from rosterlake.operators.keys import assign_surrogate_keys, preserve_surrogate_keys
from rosterlake.sources.feeds import ASSIGNMENTS
from rosterlake.sources.store import Store

HISTORY = "employee_history"


def merge_assignments(store: Store, raw_df: DataFrame) -> DataFrame:
    """Merge raw assignments into the history table, creating it if needed, and return the table.

    A backdated or corrected row can split, shift or remove versions anywhere in a timeline, and
    can turn a previously redundant assignment into a change. The deduplicated assignments are
    therefore stored alongside the history and used to rebuild the timeline of each employee in
    `raw_df`. A version whose start date is unchanged keeps its surrogate key.
    """
    employee_keys = silver.record_keys(raw_df, ASSIGNMENTS)
    record_keys = employee_keys.toDF(silver.RECORD_KEY)
    if ASSIGNMENTS.name in store:
        existing_assignments = store.read_keys(ASSIGNMENTS.name, record_keys)
        raw_df = raw_df.unionByName(existing_assignments.select(raw_df.columns))
    assignments = store.upsert(
        ASSIGNMENTS.name, record_keys, history.latest_assignments(raw_df)
    )

    versions = history.build_scd2_versions(history.clean_assignments(assignments))
    versions = assign_surrogate_keys(
        versions, history.VERSION_KEY, "employee_sk", store.version
    )
    if HISTORY in store:
        existing_versions = store.read_keys(HISTORY, employee_keys)
        versions = preserve_surrogate_keys(
            versions, existing_versions, history.VERSION_KEY, "employee_sk"
        )
    store.upsert(HISTORY, employee_keys, versions)
    store.commit()
    return store.read(HISTORY)
