"""Forecast daily conversation volume per channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    map_keys,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
)

from turnwise.plans.interactions import (
    count_daily_sessions,
    build_daily_volume_maps,
    lookup_daily_volume,
)
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

LAST_TRAINING_DATE = date(2024, 3, 24)

# When fitting the trend, cap each day's volume at this multiple of its weekday median.
_SPIKE_FACTOR = 1.5


def forecast_volumes(
    volumes: DataFrame,
    last_training_date: date = LAST_TRAINING_DATE,
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast ``count_daily_sessions`` volumes after ``last_training_date``, alongside actuals.

    The forecast is the channel's weekday median multiplied by a linear trend fitted to the ratio of
    historical volumes to those medians. Both are robust to one-off spikes. A weekday with no
    history falls back to the channel's overall median. All channels are fitted at once.
    """
    day = col("record_date")
    is_training = day <= last_training_date
    first_date = volumes.agg(F.min("record_date")).scalar()
    end_date = lit(last_training_date + timedelta(days=days_ahead))
    series = (
        build_daily_volume_maps(volumes)
        .filter(array_min(map_keys("calendar")) <= last_training_date)
        .withColumn("first_date", first_date)
        .withColumn("record_date", explode(sequence("first_date", end_date)))
        .select(
            "channel_name",
            "record_date",
            lookup_daily_volume(day).alias("actual_sessions"),
        )
    )

    channel_window = Window.partitionBy("channel_name")
    weekday_window = Window.partitionBy("channel_name", weekday(day))
    history = when(is_training, col("actual_sessions"))
    baseline = coalesce(
        median(history).over(weekday_window), median(history).over(channel_window)
    )
    series = series.withColumn("usual", baseline)
    ratio = try_divide(history, "usual")
    capped_ratio = when(ratio > _SPIKE_FACTOR, _SPIKE_FACTOR).otherwise(ratio)
    day_offset = datediff(day, end_date)
    slope = regr_slope(capped_ratio, day_offset)
    intercept = regr_intercept(capped_ratio, day_offset)
    trend = coalesce(
        intercept.over(channel_window) + slope.over(channel_window) * day_offset,
        lit(1.0),
    )
    forecast = col("usual") * greatest(trend, lit(0.0))
    return (
        series.withColumn("forecast_sessions", forecast)
        .filter(~is_training)
        .drop("usual")
    )


def session_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of daily conversations per channel, alongside actuals."""
    volumes = count_daily_sessions(read_table(spark, data_dir, "user_interaction"))
    return forecast_volumes(materialize(volumes))
