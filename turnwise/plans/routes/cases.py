"""Grouping of continued sessions into cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnwise.operators.components import connected_components
from turnwise.operators.documents import with_parsed_json
from turnwise.sources.schemas import TEXT, struct_schema
from turnwise.sources.tables import read_table


def group_sessions_into_cases(details: DataFrame) -> DataFrame:
    """Return each session with its case's first session code and size.

    When a requested session continues another, the API returns the earlier session's code.
    A case is a connected component of these links, with no limit on chain length.
    """
    keyed_details = details.dropna(subset="original_session_code")
    parsed_details = with_parsed_json(
        keyed_details, struct_schema(sessionCode=TEXT)
    ).filter(col("doc").isNotNull())
    edges = parsed_details.selectExpr(
        "original_session_code AS source", "doc.sessionCode AS target"
    )
    return connected_components(edges).toDF("session_code", "case_code", "case_size")


def continued_session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session with the case it belongs to."""
    return group_sessions_into_cases(
        read_table(spark, data_dir, "conversation_details")
    )
