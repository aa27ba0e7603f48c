"""Concurrent session metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    inline,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    transform,
    when,
)

from turnwise.functions.times import DAY_MICROS, SECOND_MICROS, utc_date
from turnwise.plans.interactions import filter_timestamped_session_rows
from turnwise.sources.tables import read_table

_SLOT_MICROS = 10 * SECOND_MICROS


def compute_daily_peak_concurrency(interactions: DataFrame) -> DataFrame:
    """Compute peak session concurrency and when it was first reached, per UTC date with traffic.

    A session is open from its first to its last interaction, inclusive. The running total is
    computed within ten-second slots and then across each day's slots, to avoid sorting a whole
    day's events in a single task.
    """
    slot_window = Window.partitionBy("slot").orderBy("at")
    slots = (
        _compute_concurrency_deltas(interactions)
        .withColumn("slot", col("at") - pmod("at", _SLOT_MICROS))
        .withColumn("level", F.sum("change").over(slot_window))
        .groupBy("slot")
        .agg(*_summary())
        .withColumn("record_date", utc_date(timestamp_micros("slot")))
    )
    date_window = Window.partitionBy("record_date").orderBy("slot")
    slot_start_level = F.sum("change").over(date_window) - col("change")
    return (
        slots.withColumn("level", slot_start_level + col("level"))
        .groupBy("record_date")
        .agg(*_summary())
        .filter("has_traffic")
        .select(
            "record_date",
            col("level").alias("peak_sessions"),
            timestamp_micros("at").alias("peak_at"),
            col("started").alias("sessions_started"),
        )
    )


def _summary() -> list[Column]:
    """Return aggregates for an interval's peak ``level``, earliest peak time and totals."""
    return [
        F.max("level").alias("level"),
        min_by("at", struct(-col("level"), "at")).alias("at"),
        *_sums(),
    ]


def _sums() -> list[Column]:
    return [
        F.sum("change").alias("change"),
        F.sum("started").alias("started"),
        F.max("has_traffic").alias("has_traffic"),
    ]


def _compute_concurrency_deltas(interactions: DataFrame) -> DataFrame:
    """Compute the net ``change`` in open sessions per timestamp ``at``, starting each day at zero.

    A session that spans midnight is reopened on each subsequent day, so days are independent.
    """
    session_days = (
        filter_timestamped_session_rows(interactions)
        .groupBy(
            "session_code",
            (col("micros") - pmod("micros", DAY_MICROS)).alias("midnight"),
        )
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    )
    session_window = Window.partitionBy("session_code").orderBy("midnight")
    session_days = session_days.withColumns(
        {
            "day_before": lag("midnight").over(session_window),
            "ends": lead("midnight").over(session_window).isNull(),
        }
    )
    midnight = col("midnight")
    is_first_day = col("day_before").isNull()
    closed_at = col("last") + 1

    def build_event(
        at: Column, delta: int, started: int, has_traffic: Column
    ) -> Column:
        return struct(
            at.alias("at"),
            lit(delta).alias("change"),
            lit(started).alias("started"),
            has_traffic.alias("has_traffic"),
        )

    midnights_crossed = sequence(
        col("day_before") + DAY_MICROS, midnight, lit(DAY_MICROS)
    )
    open_events = when(
        is_first_day, array(build_event(col("first"), 1, 1, lit(True)))
    ).otherwise(
        transform(midnights_crossed, lambda at: build_event(at, 1, 0, at == midnight))
    )
    closes_same_day = col("ends") & (closed_at < midnight + DAY_MICROS)
    with_close_event = array_append(
        open_events, build_event(closed_at, -1, 0, lit(True))
    )
    events = session_days.select(
        inline(when(closes_same_day, with_close_event).otherwise(open_events))
    )
    return events.groupBy("at").agg(*_sums())


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peak concurrent sessions, for capacity planning of lines and licences."""
    return compute_daily_peak_concurrency(
        read_table(spark, data_dir, "user_interaction")
    )
