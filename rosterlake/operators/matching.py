"""One-to-one temporal matching of events without generating candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from rosterlake.sources.scratch import materialize

# Number of shards used to number the events of one block and day in parallel.
_SHARDS = 512


def match_fifo(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Match each `later` event to the oldest unmatched `earlier` event with the same blocking key.

    Both inputs need a unique `id`, a `day` and the blocking columns `keys`; rows with a null in
    any of these are not matched. Same-day events can match, and an earlier event expires after
    `max_gap_days`.

    Each block is a FIFO queue: earlier events enqueue at sequential positions (`ticket`), and later
    events dequeue them. The positions dequeued each day are derived from daily counts, so the work
    per task is bounded by the number of days even if one block holds most events.

    Returns:
        `earlier_id`, `later_id`, `gap_days` and `ambiguous`. A match is ambiguous if ordering alone
        cannot determine it: either of its days has tied events, or an unmatched event may have
        shifted the queue since it was last idle.
    """
    events = (
        earlier.select("id", "day", *keys, lit(True).alias("waits"))
        .union(later.select("id", "day", *keys, lit(False)))
        .dropna()
        .withColumns(
            {"day": unix_date("day"), "shard": pmod(xxhash64("id"), lit(_SHARDS))}
        )
    )
    shard_key = [*keys, "day", "waits", "shard"]
    counts = materialize(events.groupBy(shard_key).count(), "events-per-day")
    day_window = Window.partitionBy(shard_key[:-1])
    shard_offsets = counts.withColumns(
        {
            "before": F.sum("count").over(day_window.orderBy("shard")) - col("count"),
            "is_tied": F.sum("count").over(day_window) > 1,
        }
    ).join(_compute_queue_offsets(counts, keys, max_gap_days), [*keys, "day"])

    rank_in_day = col("before") + row_number().over(
        Window.partitionBy(shard_key).orderBy("id")
    )
    day_offset = when(col("waits"), col("drawn") - col("came")).otherwise(
        col("skipped")
    )
    numbered_events = (
        events.join(shard_offsets, shard_key)
        .withColumn("ticket", day_offset + rank_in_day)
        .where(col("waits") | (col("ticket") <= col("called")))
    )
    return (
        numbered_events.groupBy(*keys, "ticket")
        .agg(
            F.max(when(col("waits"), col("id"))).alias("earlier_id"),
            F.max(when(~col("waits"), col("id"))).alias("later_id"),
            (F.max("day") - F.min("day")).alias("gap_days"),
            bool_or(col("is_tied") | col("out_of_step")).alias("ambiguous"),
        )
        .dropna(subset="later_id")
        .drop(*keys, "ticket")
    )


def _compute_queue_offsets(
    counts: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Compute the queue offsets for each block and day.

    `drawn` is the cumulative enqueue count. Positions in (`skipped`, `called`] are dequeued on
    that day.
    """
    running_window = Window.partitionBy(*keys).orderBy("day")
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -max_gap_days - 1
    )
    enqueued = F.sum(when(col("waits"), col("count")).otherwise(0))
    is_idle = col("drawn") - col("came") == col("expired")
    daily_counts = (
        counts.groupBy(*keys, "day")
        .agg(enqueued.alias("came"), (F.sum("count") - enqueued).alias("callers"))
        .withColumn("drawn", F.sum("came").over(running_window))
        .withColumn("expired", coalesce(F.sum("came").over(expired_window), lit(0)))
        .where("drawn > expired")
        .withColumn("spell", count_if(is_idle).over(running_window))
    )

    def dequeue(acc: Column, day: Column) -> Column:
        start_offset = greatest(element_at(acc, -1), day["expired"])
        return array_append(acc, least(start_offset + day["callers"], day["drawn"]))

    day_stats = struct("day", "came", "callers", "drawn", "expired")
    sessions = daily_counts.groupBy(*keys, "spell").agg(
        sort_array(collect_list(day_stats)).alias("days"),
        greatest(F.sum("came"), F.sum("callers")).alias("events"),
    )
    pair_count = F.sum(col("called") - col("skipped")).over(
        Window.partitionBy(*keys, "spell")
    )
    return (
        sessions.withColumn(
            "calls", aggregate("days", array(lit(0).cast("long")), dequeue)
        )
        .select("*", posexplode_outer("days"))
        .withColumn("skipped", greatest(get("calls", "pos"), "col.expired"))
        .withColumn("called", get("calls", col("pos") + 1))
        .select(
            *keys,
            "col.*",
            "skipped",
            "called",
            (pair_count < col("events")).alias("out_of_step"),
        )
    )
