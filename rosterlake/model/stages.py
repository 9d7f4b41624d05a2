"""Per-candidate hiring funnel timelines, built from raw stage events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from rosterlake.model import silver
from rosterlake.sources.feeds import STAGE_EVENTS
from rosterlake.vocabulary import STAGES


def stage_timelines(raw_events: DataFrame) -> DataFrame:
    """Return one row per candidate with a `dates` array of the earliest date for each stage."""
    first_dates = [
        F.min(when(col("stage") == stage, col("stage_date"))) for stage in STAGES
    ]
    events = silver.trim_and_cast(raw_events, STAGE_EVENTS)
    return events.groupBy("candidate_id").agg(array(*first_dates).alias("dates"))
