"""Tag usage counts from the database's tag log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    try_divide,
)

from turnwise.functions.times import utc_date
from turnwise.sources.tables import read_table


def daily_tag_counts(tag_uses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count uses and sessions per UTC date and tag, with the share of that date's tagged sessions.

    Tags are grouped by name; unknown and unnamed tags are counted under a null name.
    """
    enriched_uses = (
        tag_uses.filter(col("create_date").isNotNull())
        .select("tag_id", "session_code", utc_date("create_date").alias("record_date"))
        .join(catalog.select("tag_id", "tag_name", "removed"), "tag_id", "left")
    )
    group_keys = ["record_date", "tag_name"]
    counts = enriched_uses.groupingSets([group_keys, ["record_date"]], *group_keys).agg(
        count("*").alias("uses"),
        count_distinct("session_code").alias("sessions"),
        count_if(col("removed") == 1).alias("retired_uses"),
        (grouping("tag_name") == 1).alias("all_tags"),
    )
    tagged_sessions = F.max("sessions").over(Window.partitionBy("record_date"))
    shares = counts.withColumn("session_share", try_divide("sessions", tagged_sessions))
    return shares.filter(~col("all_tags")).drop("all_tags")


def tag_use_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage counts by tag name."""
    tag_uses = read_table(spark, data_dir, "tag_use")
    return daily_tag_counts(tag_uses, read_table(spark, data_dir, "tag_catalog"))
