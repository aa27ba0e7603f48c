"""Approximate metrics over the full history, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    trunc,
    xxhash64,
)

from turnwise.functions.times import utc_date, week_start
from turnwise.plans.interactions import (
    is_from_user,
    first_in_session,
    filter_timestamped_session_rows,
    session_seconds,
)
from turnwise.sources.tables import read_table
from turnwise.storage.merge_table import MergeTable
from turnwise.storage.warehouse import Warehouse

# HyperLogLog sketches with 2**14 registers: about 16 KB each and a standard error of 0.8%.
_SKETCH_BITS = 14
_TEXT_BUCKETS = 2**12


def daily_sketches(warehouse: Warehouse) -> MergeTable:
    """Return the table of row counts and session and caller HLL sketches per UTC date."""
    return MergeTable(warehouse, "daily_sketches", ["record_date"], _combine_sketches)


def build_daily_sketch_rows(interactions: DataFrame) -> DataFrame:
    """Aggregate timestamped interactions into rows to merge into ``daily_sketches``."""

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so add a prefix to make empty codes count too.
        value = concat(lit("="), column)
        return hll_sketch_agg(value, _SKETCH_BITS)

    return (
        interactions.filter(col("create_date").isNotNull())
        .groupBy(utc_date("create_date").alias("record_date"))
        .agg(
            F.count("*").alias("interactions"),
            build_sketch("session_code").alias("sessions"),
            build_sketch("caller_ref").alias("callers"),
        )
    )


def _combine_sketches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("interactions").alias("interactions"),
        hll_union_agg("sessions").alias("sessions"),
        hll_union_agg("callers").alias("callers"),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions and callers per day, week, month and overall."""
    day = col("record_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": trunc(day, "month"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    exploded = sketches.select("*", explode(periods).alias("grain", "period_start"))
    return _combine_sketches(exploded, ["grain", "period_start"]).withColumns(
        {name: hll_sketch_estimate(name) for name in ("sessions", "callers")}
    )


def estimate_duration_quantiles(
    interactions: DataFrame,
    percents: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate session duration percentiles per channel, with rank error up to ``1 / accuracy``."""
    sessions = (
        filter_timestamped_session_rows(interactions)
        .groupBy("session_code")
        .agg(first_in_session("channel_name"), session_seconds().alias("duration"))
    )
    estimates = percentile_approx(
        "duration", [percent / 100 for percent in percents], accuracy
    )
    by_percent = map_from_arrays(lit(list(percents)), "estimates")
    return (
        sessions.groupBy("channel_name")
        .agg(F.count("*").alias("sessions"), estimates.alias("estimates"))
        .select("*", explode(by_percent).alias("percentile", "seconds"))
        .select("channel_name", "percentile", "sessions", "seconds")
    )


def find_frequent_user_texts(interactions: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the texts that make up at least ``1 / one_in`` of user messages, with their counts.

    Heavy hitters are found in two passes. The first counts messages in a fixed number of hash
    buckets. A frequent text must fall in a frequent bucket, of which there are at most ``one_in``,
    so the second pass counts only the texts in those buckets. This avoids shuffling most of the
    long tail and still gives exact counts.
    """
    texts = interactions.filter(is_from_user() & col("text").isNotNull()).select(
        "text", pmod(xxhash64("text"), _TEXT_BUCKETS).alias("bucket")
    )
    counts = dict(texts.groupBy("bucket").count().collect())
    total = sum(counts.values())
    frequent_buckets = [
        bucket for bucket, count in counts.items() if count * one_in >= total
    ]
    return (
        texts.filter(col("bucket").isin(frequent_buckets))
        .groupBy("text")
        .agg(F.count("*").alias("estimated_count"))
        .filter(col("estimated_count") * one_in >= total)
        .withColumn("total_messages", lit(total).cast("long"))
    )


def approx_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and callers per day, week, month and overall from HLL sketches."""
    sketch_table = daily_sketches(Warehouse.scratch(spark))
    sketch_table.merge(
        build_daily_sketch_rows(read_table(spark, data_dir, "user_interaction"))
    )
    return estimate_distinct_by_period(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session duration per channel."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "user_interaction"))


def approx_frequent_user_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that users send most often."""
    return find_frequent_user_texts(read_table(spark, data_dir, "user_interaction"))
