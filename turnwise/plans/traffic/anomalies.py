"""Anomaly detection on daily traffic per channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    sort_array,
    when,
)

from turnwise.plans.interactions import (
    count_daily_sessions,
    build_daily_volume_maps,
    lookup_daily_volume,
)
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

_BASELINE_LAG_DAYS = (7, 14, 21, 28)


def detect_volume_anomalies(
    volumes: DataFrame, min_ratio: float = 2, min_difference: int = 5
) -> DataFrame:
    """Compare ``count_daily_sessions`` output with the same-weekday median of the prior four weeks.

    A day is a surge or a drop if it deviates by at least a factor of ``min_ratio`` and at least
    ``min_difference`` sessions. Every channel is evaluated on every date with traffic in any
    channel, so a drop to zero is detected.
    """
    all_dates = volumes.agg(collect_set("record_date")).scalar()
    day = col("record_date")
    prior_volumes = sort_array(
        array(*[lookup_daily_volume(date_sub(day, n)) for n in _BASELINE_LAG_DAYS])
    )
    with_baseline = (
        build_daily_volume_maps(volumes)
        .withColumns({"dates": all_dates, "first_date": array_min(all_dates)})
        .withColumn("record_date", explode("dates"))
        .filter(datediff(day, "first_date") >= max(_BASELINE_LAG_DAYS))
        .select(
            "channel_name",
            "record_date",
            lookup_daily_volume(day).alias("sessions"),
            ((prior_volumes[1] + prior_volumes[2]) / 2).alias("baseline"),
        )
    )
    sessions = col("sessions")
    baseline = col("baseline")
    status = (
        when(F.abs(sessions - baseline) < min_difference, "normal")
        .when(sessions >= baseline * min_ratio, "surge")
        .when(sessions * min_ratio <= baseline, "drop")
        .otherwise("normal")
    )
    return with_baseline.withColumn("status", status)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a channel's session count surges or drops relative to earlier weeks."""
    volumes = count_daily_sessions(read_table(spark, data_dir, "user_interaction"))
    return detect_volume_anomalies(materialize(volumes))
