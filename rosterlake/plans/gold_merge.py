"""Incremental merge of Silver changes into the Gold star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_date, when

from rosterlake.model import dimensions, facts, silver
from rosterlake.model.dimensions import DIM_EMPLOYEE, NAME_DIMENSIONS
from rosterlake.model.facts import FACTS, Fact
from rosterlake.model.keyed_facts import IS_INCLUDED, build_keyed_fact_rows
from rosterlake.operators.grouping import apply_deltas
from rosterlake.operators.joins import (
    fits_broadcast,
    lookup_join,
    full_outer_join_all,
    union_all,
)
from rosterlake.operators.keys import preserve_surrogate_keys
from rosterlake.operators.sieve import is_large, split_by_bloom_filter
from rosterlake.plans.gold import NAME_MEMBERS, excluded_table
from rosterlake.plans.silver_tables import Change, SilverTables
from rosterlake.plans.stored_mart import SILVER_COPIES
from rosterlake.plans.warehouse import Warehouse
from rosterlake.session import run_concurrently
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import (
    CANDIDATES,
    EMPLOYEES,
    FEEDS,
    REQUISITIONS,
    SURVEY,
    Feed,
)
from rosterlake.sources.scratch import materialize
from rosterlake.sources.store import Store
from rosterlake.vocabulary import HIRED

# Updated like any other column, but a change to this column alone is not reported.
_UNREPORTED = "time_to_hire_days"


def can_merge_gold(warehouse: Warehouse, settings: Settings = DEFAULTS) -> bool:
    """Return whether Gold was built with these settings and lags Silver only by new deliveries.

    Optional rules and history make a row depend on more than its own key, so they need a full load.
    """
    metadata = warehouse.gold().notes
    supports_merge = not (
        settings.history or settings.aliases_dir or settings.one_answer_per_period
    )
    if not supports_merge or metadata.get("settings") != settings.to_dict():
        return False

    def get_lineage(silver_tables: SilverTables) -> tuple[dict, dict]:
        withdrawals = dict(silver_tables.store.notes)
        return warehouse.bronze(withdrawals.pop("bronze_version")).notes, withdrawals

    return get_lineage(warehouse.silver(metadata["silver_version"])) == get_lineage(
        warehouse.silver()
    )


def merge_gold(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge Silver changes into Gold and publish the changed tables in one commit.

    The result matches a full load, except that existing dimension members keep their surrogate
    keys. Fact rows are recomputed only for changed records and their dependents: the hires of a
    changed requisition, and the survey answers of an employee inserted into or deleted from Silver.
    Pending changes are derived from stored state, so a failed run is safe to retry.

    Returns:
        One row per changed Gold row, with `table_name`, `record_key`, `snapshot_date` (snapshot
        rows only) and `merge_action` ("insert", "update" or "delete").
    """
    if not can_merge_gold(warehouse, settings):
        raise ValueError(
            "Gold needs a full load: it is missing, or more than deliveries changed"
        )
    spark = warehouse.spark
    gold = warehouse.gold()
    current_silver = warehouse.silver()
    previous_silver = warehouse.silver(gold.notes["silver_version"])
    diffs = run_concurrently(
        spark,
        lambda feed: _diff_silver_versions(
            warehouse, feed, previous_silver, current_silver
        ),
        FEEDS,
    )
    changes = dict(zip(FEEDS, diffs, strict=True))

    for feed, table in SILVER_COPIES.items():
        gold.upsert(table, changes[feed].keys, changes[feed].after)
    name_report = _merge_names(gold, changes)
    dim_employee_change = _merge_employees(gold, changes[EMPLOYEES])

    def merge_fact(fact: Fact) -> DataFrame:
        keys = materialize(
            _find_affected_keys(fact, changes, current_silver), "affected"
        )
        fact_df = build_keyed_fact_rows(
            fact, current_silver.read_keys(fact.feed, keys), gold.read, settings
        )
        return _merge_fact(
            gold, fact, keys, materialize(fact_df, "fact-rows"), dim_employee_change
        )

    fact_reports = run_concurrently(spark, merge_fact, FACTS)
    gold.commit(silver_version=current_silver.store.version)
    employee_report = _diff_rows(
        DIM_EMPLOYEE,
        dim_employee_change.before,
        dim_employee_change.after,
        ["employee_id"],
    )
    report = union_all([name_report, employee_report, *fact_reports])
    return report.select("table_name", "record_key", "snapshot_date", "merge_action")


def _diff_silver_versions(
    warehouse: Warehouse, feed: Feed, old: SilverTables, new: SilverTables
) -> Change:
    """Return the delivered keys that differ between two Silver versions, with old and new rows."""
    old_bronze, new_bronze = (
        warehouse.bronze(tables.store.notes["bronze_version"]) for tables in (old, new)
    )
    appended_df = new_bronze.read_appended(feed.name, since=old_bronze)
    keys = materialize(silver.record_keys(appended_df, feed), "delivered-keys")
    pairs = Change(keys, old.read_keys(feed, keys), new.read_keys(feed, keys)).per_key()
    changed_df = materialize(
        pairs.where(~col("before").eqNullSafe(col("after"))), "changed"
    )
    sides = (
        changed_df.where(isnotnull(side)).select(f"{side}.*")
        for side in ("before", "after")
    )
    return Change(changed_df.select(feed.key), *sides)


def _merge_names(gold: Store, changes: Mapping[Feed, Change]) -> DataFrame:
    """Update the name dimensions' reference counts, drop unused members and report the changes."""
    member_key = ["dimension", "member_name"]
    before = gold.read(NAME_MEMBERS)
    usage_counts = apply_deltas(
        before,
        member_key,
        plus=dimensions.count_name_usage(lambda feed: changes[feed].after),
        minus=dimensions.count_name_usage(lambda feed: changes[feed].before),
    )
    members = dimensions.assign_member_keys(
        usage_counts.where("uses > 0"), generation=gold.version
    )
    after = gold.replace(
        NAME_MEMBERS, preserve_surrogate_keys(members, before, member_key, "member_sk")
    )
    gold.replace_all(
        {
            dim.table: dimensions.build_name_dimension(after, dim)
            for dim in NAME_DIMENSIONS
        }
    )
    return _diff_rows(
        col("dimension"), before.drop("uses"), after.drop("uses"), member_key[::-1]
    )


def _merge_employees(gold: Store, change: Change) -> Change:
    before = materialize(gold.read_keys(DIM_EMPLOYEE, change.keys), "employees-before")
    rebuilt_df = dimensions.dim_employee(change.after, generation=gold.version)
    upsert_df = preserve_surrogate_keys(
        rebuilt_df, before, ["employee_id"], "employee_sk"
    )
    return Change(
        change.keys, before, gold.upsert(DIM_EMPLOYEE, change.keys, upsert_df)
    )


def _find_affected_keys(
    fact: Fact, changes: Mapping[Feed, Change], silver_tables: SilverTables
) -> DataFrame:
    """Return Silver keys whose fact rows may change. Finding dependent keys scans two columns."""
    direct_keys = changes[fact.feed].keys
    if fact is facts.SNAPSHOT:
        return direct_keys
    if fact is facts.RECRUITMENT:
        dependents = silver_tables.read(CANDIDATES).where(
            col("furthest_stage") == HIRED
        )
        parent_feed, compare_columns = REQUISITIONS, [facts.days_open()]
    else:
        dependents, parent_feed, compare_columns = (
            silver_tables.read(SURVEY),
            EMPLOYEES,
            [],
        )
    change = changes[parent_feed]
    before, after = (
        df.select(parent_feed.key, *compare_columns)
        for df in (change.before, change.after)
    )
    parent_keys = (
        before.exceptAll(after).union(after.exceptAll(before)).select(parent_feed.key)
    )
    parent_keys = materialize(parent_keys, "changed-parents")
    if is_large(dependents) and not fits_broadcast(parent_keys):
        dependents, _ = split_by_bloom_filter(dependents, parent_keys)
    affected_dependents = lookup_join(
        dependents, parent_keys, parent_feed.key, "left_semi", spread_by=fact.feed.key
    )
    return direct_keys.union(affected_dependents.select(fact.feed.key)).distinct()


def _merge_fact(
    gold: Store,
    fact: Fact,
    keys: DataFrame,
    fact_df: DataFrame,
    dim_employee_change: Change,
) -> DataFrame:
    """Upsert `fact_df` for the given Silver `keys` and report the fact rows that changed."""
    gold.upsert(
        excluded_table(fact),
        keys,
        fact_df.where(~col(IS_INCLUDED)).select(fact.feed.columns),
    )
    included_df = fact_df.where(IS_INCLUDED).select(fact.stored_columns)
    if fact is not facts.SNAPSHOT:
        before = gold.read_keys(fact.table, keys)
        after = gold.upsert(fact.table, keys, included_df)
        return _diff_rows(fact.table, before, after, [fact.feed.key])

    key_lookup = (
        dim_employee_change.before.union(dim_employee_change.after)
        .select("employee_sk", "employee_id")
        .distinct()
    )
    key_lookup = materialize(key_lookup, "changed-employees")
    keys = key_lookup.select("employee_sk")
    snapshot_date = to_date(col(fact.date_key).cast("string"), "yyyyMMdd")
    before, after = (
        snapshot_df.join(key_lookup, "employee_sk").withColumn(fact.date, snapshot_date)
        for snapshot_df in (
            gold.read_keys(fact.table, keys),
            gold.upsert(fact.table, keys, included_df),
        )
    )
    return _diff_rows(fact.table, before, after, ["employee_id", fact.date])


def _diff_rows(
    table: Column | str, before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the merge action for each changed key. The first key column becomes `record_key`."""
    compare_columns = [name for name in before.columns if name != _UNREPORTED]
    sides = [
        df.select(*key_columns, struct(*compare_columns).alias(side))
        for side, df in (("before", before), ("after", after))
    ]
    action = when(isnull("before"), "insert").when(isnull("after"), "delete")
    return (
        full_outer_join_all(sides, key_columns)
        .where(~col("before").eqNullSafe(col("after")))
        .select(
            lit(table).alias("table_name"),
            *key_columns,
            action.otherwise("update").alias("merge_action"),
        )
        .withColumnRenamed(key_columns[0], "record_key")
    )
