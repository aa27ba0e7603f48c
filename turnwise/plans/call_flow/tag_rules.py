"""Association rule mining on session tags, e.g. to find combinations that predict a handover."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from turnwise.functions.tags import tag_names
from turnwise.plans.current import get_latest_sessions
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize


def mine_tag_rules(
    items: DataFrame,
    support_denominator: int = 100,
    min_sessions: int = 2,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine tag association rules of any length using parallel FP-growth.

    A rule needs a support of at least ``1 / support_denominator`` across all sessions, including
    untagged ones, and must hold in at least ``min_sessions`` sessions.
    """
    baskets = materialize(
        get_latest_sessions(items, tag_names().alias("items")).select("items")
    )
    session_count = max(baskets.count(), 1)
    min_count = max(min_sessions, math.ceil(session_count / support_denominator))
    # FP-growth rounds minSupport up to a count; subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / session_count, 1.0),
        minConfidence=min_confidence,
    )
    rules = fp_growth.fit(baskets).associationRules.select(
        sort_array("antecedent").alias("antecedent"),
        col("consequent")[0].alias("consequent"),
        F.round(col("support") * session_count).cast("long").alias("sessions"),
        "confidence",
        "lift",
    )
    return rules.filter(col("sessions") >= min_count)


def tag_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session tag association rules that meet the support and confidence thresholds."""
    return mine_tag_rules(read_table(spark, data_dir, "conversation_list"))
