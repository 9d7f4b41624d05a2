"""Persisted Silver tables that support full rebuilds and incremental merges with the same result.

To deduplicate a late-arriving row, a merge needs the current raw row for its key, even if that row
failed validation. The stored tables therefore retain invalid rows, flagged as rejected, along with
the raw text of the few rows that cleaning changed. Neither is exposed to readers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, struct, when

from rosterlake.functions.arithmetic import any_of
from rosterlake.model import history, silver
from rosterlake.model.silver import RECORD_KEY, ROW_ID
from rosterlake.operators.joins import lookup_join
from rosterlake.sources.feeds import ASSIGNMENTS, LOAD_DATE, SOURCE_FILE, Feed
from rosterlake.sources.store import Store

_BRONZE_LOAD_DATE = "dw_bronze_load_date"
_RAW_TEXT = "dw_raw_text"
_REJECTED = "dw_rejected"


@dataclass(frozen=True)
class Change:
    """The keys affected by a merge, with their Silver rows before and after it."""

    keys: DataFrame
    before: DataFrame
    after: DataFrame

    def per_key(self) -> DataFrame:
        """Return one row per key with `before` and `after` structs, null where no row exists."""
        (key,), result = self.keys.columns, self.keys
        for side, df in (("before", self.before), ("after", self.after)):
            result = result.join(df.select(key, struct("*").alias(side)), key, "left")
        return result


class SilverTables:
    """Reads and writes the Silver tables in a store. The caller must commit any changes."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def read(self, feed: Feed, *, stamped: bool = False) -> DataFrame:
        """Return the cleaned rows, including the Silver load timestamp if `stamped` is true."""
        return _select_valid_rows(self.store.read(feed.name), feed, stamped)

    def read_keys(self, feed: Feed, keys: DataFrame) -> DataFrame:
        """Return the cleaned rows for `keys`, pruning buckets that contain none of them."""
        return _select_valid_rows(self.store.read_keys(feed.name, keys), feed)

    def assignments(self) -> DataFrame:
        """Return the cleaned assignments, one per employee and day. Requires a load with history."""
        return self.store.read(ASSIGNMENTS.name)

    def rebuild_assignments(self, raw_df: DataFrame) -> None:
        """Overwrite the assignments with the deduplicated, cleaned rows of `raw_df`."""
        self.store.replace(
            ASSIGNMENTS.name,
            history.clean_assignments(history.latest_assignments(raw_df)),
        )

    def rebuild(self, feed: Feed, raw_df: DataFrame) -> None:
        """Overwrite a feed's table with the deduplicated, cleaned rows of `raw_df`."""
        self.store.replace(
            feed.name, _to_stored_rows(self._not_withdrawn(feed, raw_df), feed)
        )

    def merge(self, feed: Feed, raw_df: DataFrame) -> Change:
        """Upsert raw rows. The merge is idempotent and independent of arrival order."""
        keys = silver.record_keys(raw_df, feed)
        if feed.name not in self.store:
            self.rebuild(feed, raw_df)
            initial_df = self.read(feed)
            return Change(keys, initial_df.where(lit(False)), initial_df)
        # Materialize the keys and their existing rows so each is computed only once.
        keys = self.store.replace(f"{feed.name}_merged_keys", keys)
        stored_df = self.store.read_keys(feed.name, keys)
        existing_df = self.store.replace(f"{feed.name}_before_merge", stored_df)
        incoming_df = self._not_withdrawn(feed, raw_df).select(*feed.columns, LOAD_DATE)
        after = self._reprocess(
            feed, keys, incoming_df.unionByName(_to_raw_rows(existing_df, feed))
        )
        return Change(keys, _select_valid_rows(existing_df, feed), after)

    def withdraw(
        self, feed: Feed, bronze_df: DataFrame, file_prefixes: Sequence[str]
    ) -> Change:
        """Roll back matching files by reprocessing their keys from the rest of `bronze_df`.

        The file prefixes are saved in the store metadata, so later loads also exclude those files.
        """
        metadata_key = _withdrawn_metadata_key(feed)
        self.store.notes[metadata_key] = sorted(
            {*self.store.notes.get(metadata_key, []), *file_prefixes}
        )
        keys = silver.record_keys(
            bronze_df.where(_matches_file_prefix(file_prefixes)), feed
        )
        retained_df = silver.with_row_id(
            silver.with_record_key(self._not_withdrawn(feed, bronze_df), feed)
        )
        affected_keys = keys.toDF(RECORD_KEY)
        reprocess_df = lookup_join(
            retained_df, affected_keys, RECORD_KEY, "left_semi", spread_by=ROW_ID
        )
        before = self.read_keys(feed, keys)
        return Change(keys, before, self._reprocess(feed, keys, reprocess_df))

    def _not_withdrawn(self, feed: Feed, raw_df: DataFrame) -> DataFrame:
        prefixes = self.store.notes.get(_withdrawn_metadata_key(feed))
        return raw_df.where(~_matches_file_prefix(prefixes)) if prefixes else raw_df

    def _reprocess(self, feed: Feed, keys: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Recompute and upsert the distinct `keys` from `raw_df`, and return their valid rows."""
        return _select_valid_rows(
            self.store.upsert(feed.name, keys, _to_stored_rows(raw_df, feed)), feed
        )


def _withdrawn_metadata_key(feed: Feed) -> str:
    return f"{feed.name}_withdrawn"


def _matches_file_prefix(file_prefixes: Sequence[str]) -> Column:
    file_name = col(SOURCE_FILE)
    return file_name.isNotNull() & any_of(map(file_name.startswith, file_prefixes))


def _as_text(feed: Feed) -> Column:
    return struct(
        *(col(column).cast("string").alias(column) for column in feed.columns)
    )


def _to_stored_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    latest_df = silver.dedup_latest(raw_df, feed).withColumn(
        _RAW_TEXT, struct(*feed.columns)
    )
    return silver.conform(latest_df, feed).select(
        *feed.columns,
        localtimestamp().alias(LOAD_DATE),
        col(LOAD_DATE).alias(_BRONZE_LOAD_DATE),
        when(col(_RAW_TEXT) != _as_text(feed), col(_RAW_TEXT)).alias(_RAW_TEXT),
        (~silver.is_usable(feed)).alias(_REJECTED),
    )


def _to_raw_rows(stored_df: DataFrame, feed: Feed) -> DataFrame:
    return stored_df.withColumn(_RAW_TEXT, coalesce(_RAW_TEXT, _as_text(feed))).select(
        f"{_RAW_TEXT}.*", col(_BRONZE_LOAD_DATE).alias(LOAD_DATE)
    )


def _select_valid_rows(
    stored_df: DataFrame, feed: Feed, stamped: bool = False
) -> DataFrame:
    return stored_df.where(~col(_REJECTED)).select(
        *feed.columns, *([LOAD_DATE] if stamped else [])
    )
