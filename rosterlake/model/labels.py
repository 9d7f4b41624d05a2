"""Label standardization for departments, locations and rejection reasons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    trim,
    when,
)

from rosterlake.functions.text import tidy
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.sources.feeds import FEEDS, Feed

# Columns covered by the alias table. A label's kind is its column name.
LABEL_KINDS = ("department", "location", "rejection_reason")


def _label_columns(feed: Feed) -> list[str]:
    return [kind for kind in LABEL_KINDS if kind in feed.fields]


def standardize(
    df: DataFrame, kind: str, aliases: DataFrame, *, spread_by: str
) -> DataFrame:
    """Map the cleaned labels in column `kind` to their standard names, ignoring case.

    Labels without an alias are unchanged, and aliases are not applied transitively. The added
    `<kind>_mapped_from` column holds the original label wherever an alias matched.
    """
    # Deduplicate on the join key so repeated or conflicting aliases cannot fan out the join.
    alias_lookup = (
        aliases.where(col("label_kind") == kind)
        .groupBy(lower(trim("raw_label")).alias("spelling"))
        .agg(F.min(tidy("standard_label")).alias("standard_label"))
    )
    keyed_df = df.withColumn("spelling", lower(kind))
    mapped_columns = {
        kind: coalesce("standard_label", kind),
        f"{kind}_mapped_from": when(isnotnull("standard_label"), col(kind)),
    }
    return (
        lookup_join(keyed_df, alias_lookup, "spelling", "left", spread_by=spread_by)
        .withColumns(mapped_columns)
        .drop(*alias_lookup.columns)
    )


def standardize_table(df: DataFrame, feed: Feed, aliases: DataFrame) -> DataFrame:
    """Standardize all label columns of a Silver table."""
    for kind in _label_columns(feed):
        df = standardize(df, kind, aliases, spread_by=feed.key)
    return df


def label_usage(get_standardized: Callable[[Feed], DataFrame]) -> DataFrame:
    """Count rows per original and standard label. Unmapped labels show gaps in the alias table."""
    labels = union_all(
        get_standardized(feed).select(
            lit(feed.name).alias("table_name"),
            lit(kind).alias("label_kind"),
            coalesce(f"{kind}_mapped_from", kind).alias("original_label"),
            col(kind).alias("standard_label"),
            isnotnull(f"{kind}_mapped_from").alias("mapped"),
        )
        for feed in FEEDS
        for kind in _label_columns(feed)
    )
    return labels.dropna().groupBy(labels.columns).agg(count("*").alias("row_count"))
