"""Database table checks: missing values, referential integrity, duplicates and residual markup."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    length,
    lit,
    when,
)

from turnwise.functions.numbers import total
from turnwise.functions.tags import DEFAULT_TAGS, OutcomeTags
from turnwise.functions.text import normalize_name, strip_markup
from turnwise.sources.schemas import DATABASE_TABLES
from turnwise.sources.tables import read_table

# The checks that are reported for each table.
CHECKS = {
    "user_interaction": ("no_session", "no_date", "bad_sender"),
    "genai_requests_usage": ("no_session", "no_date", "unknown_session", "bad_tokens"),
    "tag_use": (
        "no_session",
        "no_date",
        "unknown_session",
        "unknown_tag",
        "unknown_interaction",
    ),
}

_HTML_ENTITY_PATTERN = r"&#?[A-Za-z0-9]++;"


def audit_integrity(
    interactions: DataFrame, usage: DataFrame, catalog: DataFrame, tag_uses: DataFrame
) -> DataFrame:
    """Count the rows of each table that fail each of its ``CHECKS``.

    Foreign keys are aggregated by distinct value before the join, so a heavily skewed key is only
    looked up once.
    """
    session_code = col("session_code")
    no_session = session_code.isNull() | (session_code == "")
    no_date = col("create_date").isNull()
    bad_sender = ~col("user_sent").isin(0, 1).eqNullSafe(True)
    bad_tokens = ~(col("used_tokens") >= 0).eqNullSafe(True)
    joined_tag_uses = tag_uses.join(
        catalog.select("tag_id", lit(True).alias("known")), "tag_id", "left"
    )

    def count_failures(table: str, df: DataFrame, **checks: Column) -> DataFrame:
        checks = {"no_session": no_session, "no_date": no_date, **checks}
        failure_counts = [
            count_if(condition).alias(name) for name, condition in checks.items()
        ]
        return df.agg(
            lit(table).alias("table_name"), count("*").alias("rows"), *failure_counts
        )

    def count_orphans(check: str, key: str, **child_tables: DataFrame) -> DataFrame:
        child_keys = [
            df.select(lit(table).alias("table_name"), key)
            for table, df in child_tables.items()
        ]
        key_counts = (
            reduce(DataFrame.union, child_keys).groupBy("table_name", key).count()
        )
        parent_keys = interactions.select(key)
        orphans = key_counts.join(
            parent_keys.distinct() if key == "session_code" else parent_keys,
            key,
            "anti",
        )
        return orphans.select("table_name", col("count").alias(check))

    check_results = [
        count_failures("user_interaction", interactions, bad_sender=bad_sender),
        count_failures("genai_requests_usage", usage, bad_tokens=bad_tokens),
        count_failures("tag_use", joined_tag_uses, unknown_tag=col("known").isNull()),
        count_orphans(
            "unknown_session",
            "session_code",
            genai_requests_usage=usage.filter(~no_session),
            tag_use=tag_uses.filter(~no_session),
        ),
        count_orphans(
            "unknown_interaction",
            "interaction_id",
            tag_use=tag_uses.dropna(subset="interaction_id"),
        ),
    ]
    check_names = sorted({check for checks in CHECKS.values() for check in checks})
    reported_checks = [
        f"{table}.{check}" for table, checks in CHECKS.items() for check in checks
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), check_results)
        .groupBy("table_name")
        .agg(
            total("rows").alias("checked_rows"),
            *[total(name).alias(name) for name in check_names],
        )
        .unpivot(
            ["table_name", "checked_rows"], check_names, "check_name", "failed_rows"
        )
        .filter(concat_ws(".", "table_name", "check_name").isin(reported_checks))
        .select("table_name", "check_name", "checked_rows", "failed_rows")
    )


def deduplicate_interactions(interactions: DataFrame) -> DataFrame:
    """Deduplicate on session, timestamp, sender and text, keeping the lowest id and a row count.

    Rows with a null session or timestamp cannot be confirmed as duplicates and are always kept.
    """
    dedup_keys = ["session_code", "create_date", "user_sent", "text"]
    has_null_key = col("session_code").isNull() | col("create_date").isNull()
    return (
        interactions.groupBy(
            *dedup_keys, when(has_null_key, col("interaction_id")).alias("own_id")
        )
        .agg(
            F.min("interaction_id").alias("interaction_id"), count("*").alias("copies")
        )
        .select("interaction_id", *dedup_keys, "copies")
    )


def audit_markup_residue(interactions: DataFrame) -> DataFrame:
    """Measure the text removed by markup stripping and the markup left, per channel and sender."""
    texts = interactions.filter(col("text").isNotNull()).withColumn(
        "clean", strip_markup("text")
    )
    clean_text = col("clean")
    removed_chars = col("removed")
    return (
        texts.withColumn("removed", length("text") - length(clean_text))
        .groupBy("channel_name", "user_sent")
        .agg(
            count("*").alias("texts"),
            count_if(removed_chars > 0).alias("changed_texts"),
            count_if((removed_chars > 0) & (clean_text == "")).alias("emptied_texts"),
            total(removed_chars).alias("removed_characters"),
            count_if(clean_text.contains("<") | clean_text.contains(">")).alias(
                "bracket_texts"
            ),
            count_if(clean_text.rlike(_HTML_ENTITY_PATTERN)).alias("entity_texts"),
        )
    )


def audit_catalog(
    catalog: DataFrame, tag_uses: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Return each tag's usage and the number of other tags with the same normalized name.

    Normalization ignores case and surrounding whitespace. ``missed_by_reports`` flags tags that
    match an outcome tag only after normalization, so no report counts their uses.
    """
    usage_stats = tag_uses.groupBy("tag_id").agg(
        count("*").alias("uses"), F.max("create_date").alias("last_used_at")
    )
    name = col("tag_name")
    same_name_count = count(name).over(Window.partitionBy(normalize_name(name)))
    reported_tags = [tags.agent, tags.contained, tags.requested, *tags.by_design]
    is_missed = normalize_name(name).isin(
        [normalize_name(lit(tag)) for tag in reported_tags]
    ) & ~name.isin(reported_tags)
    return catalog.join(usage_stats, "tag_id", "left").select(
        "tag_id",
        "tag_name",
        col("removed").eqNullSafe(1).alias("retired"),
        coalesce("uses", lit(0)).alias("uses"),
        "last_used_at",
        greatest(same_name_count - 1, lit(0)).alias("namesakes"),
        is_missed.eqNullSafe(True).alias("missed_by_reports"),
    )


def database_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and referential integrity violations in the database tables."""
    return audit_integrity(
        *[read_table(spark, data_dir, table) for table in DATABASE_TABLES]
    )


def double_submit_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate interactions that the database stored under a new id."""
    return deduplicate_interactions(read_table(spark, data_dir, "user_interaction"))


def markup_residue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text markup stripping removes and how much markup remains."""
    return audit_markup_residue(read_table(spark, data_dir, "user_interaction"))


def tag_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tag usage and name collisions, to find unused, duplicate or misspelt tags."""
    catalog = read_table(spark, data_dir, "tag_catalog")
    return audit_catalog(catalog, read_table(spark, data_dir, "tag_use"))
