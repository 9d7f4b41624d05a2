"""Small-cell suppression for metrics that could identify individuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rosterlake.functions.arithmetic import flag
from rosterlake.settings import Settings

SUPPRESSED_FLAG = "small_team_suppressed_flag"


def suppress_small_teams(
    df: DataFrame, size_col: str, metric_cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Null out metrics for teams below the minimum size or of unknown size, and flag those rows."""
    is_small_team = coalesce(size_col, lit(0)) < settings.min_team_size
    masked_metrics = {name: when(~is_small_team, col(name)) for name in metric_cols}
    return df.withColumns({**masked_metrics, SUPPRESSED_FLAG: flag(is_small_team)})
