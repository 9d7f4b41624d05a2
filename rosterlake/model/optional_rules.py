"""Business rules that are opt-in through settings because they change reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterlake.model import labels, silver
from rosterlake.settings import Settings
from rosterlake.sources.feeds import SURVEY, Feed, read_label_aliases


def apply_optional_rules(df: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Apply the enabled optional rules to a Silver table before building dimensions and facts."""
    if settings.aliases_dir:
        aliases = read_label_aliases(df.sparkSession, settings.aliases_dir)
        df = labels.standardize_table(df, feed, aliases).select(feed.columns)
    if settings.one_answer_per_period and feed is SURVEY:
        df = silver.one_answer_per_period(df).select(feed.columns)
    return df
