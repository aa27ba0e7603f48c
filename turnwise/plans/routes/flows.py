"""The dialogue flow transition graph, built from observed conversations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    get,
    inline,
    lit,
    size,
    when,
)

from turnwise.functions.tags import DEFAULT_TAGS, OUTCOMES, OutcomeTags, outcome
from turnwise.operators.absorption import compute_absorption
from turnwise.operators.latest import top_with_share
from turnwise.operators.shortest_paths import find_shortest_paths
from turnwise.plans.current import get_latest_sessions
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize


def build_session_routes(
    items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Return each session's ``route`` (non-null flow names in visit order) and ``outcome``."""
    route = coalesce(array_compact("flows_travelled_names"), array())
    return get_latest_sessions(
        items, route.alias("route"), outcome(tags).alias("outcome")
    )


def explode_route_transitions(routes: DataFrame) -> DataFrame:
    """Return one row per transition. ``from_flow`` is null on entry and ``to_flow`` on exit."""
    null_padding = array(lit(None).cast("string"))
    sources = concat(null_padding, "route").alias("from_flow")
    targets = concat("route", null_padding).alias("to_flow")
    padded = routes.filter(size("route") > 0).select(
        "session_code", "outcome", sources, targets
    )
    return padded.select(
        "session_code", "outcome", inline(arrays_zip("from_flow", "to_flow"))
    )


def transitions(items: DataFrame) -> DataFrame:
    """Compute each transition's count, distinct sessions and probability given its source flow."""
    counts = (
        explode_route_transitions(build_session_routes(items))
        .groupBy("from_flow", "to_flow")
        .agg(
            count("*").alias("moves"), count_distinct("session_code").alias("sessions")
        )
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_flow"))
    return counts.withColumn("probability", col("moves") / outgoing_total)


def get_top_paths(
    items: DataFrame, top_n: int = 20, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Return the ``top_n`` most frequent full routes per outcome, collapsing consecutive repeats."""

    def is_flow_change(flow: Column, index: Column) -> Column:
        return ~flow.eqNullSafe(get("route", index - 1))

    counts = (
        build_session_routes(items, tags)
        .withColumn("path", array_join(F.filter("route", is_flow_change), " > "))
        .groupingSets([["outcome", "path"], ["outcome"]], "outcome", "path")
        .agg(count("*").alias("sessions"))
    )
    ranked = top_with_share(counts, "outcome", "path", "sessions", top_n, "path_rank")
    return ranked.select("outcome", "path_rank", "path", "sessions", "share")


def compute_outcome_probabilities(
    items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Compute outcome probabilities and expected steps per flow with an absorbing Markov chain."""
    absorbing_state = when(col("to_flow").isNull(), col("outcome"))
    edges = (
        explode_route_transitions(build_session_routes(items, tags))
        .dropna(subset="from_flow")
        .groupBy(
            col("from_flow").alias("source"),
            col("to_flow").alias("target"),
            absorbing_state.alias("ending"),
        )
        .agg(count("*").alias("weight"))
    )
    probability_cols = [f"p_{name}" for name in OUTCOMES]
    return compute_absorption(edges, OUTCOMES).toDF(
        "flow_name", *probability_cols, "expected_moves"
    )


def compute_flow_depths(items: DataFrame) -> DataFrame:
    """Return each flow's shortest distance from an entry flow and its predecessor on that path."""
    route_transitions = explode_route_transitions(build_session_routes(items)).dropna(
        subset="to_flow"
    )
    edges = materialize(
        route_transitions.selectExpr(
            "from_flow AS source", "to_flow AS target"
        ).distinct()
    )
    entry_nodes = edges.filter(col("source").isNull()).selectExpr("target AS node")
    return find_shortest_paths(edges.dropna(), entry_nodes).toDF(
        "flow_name", "hops", "via_flow"
    )


def flow_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dialogue flow transitions and their probabilities, including entries and exits."""
    return transitions(read_table(spark, data_dir, "conversation_list"))


def top_flow_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most common routes through the dialogue flows for each outcome."""
    return get_top_paths(read_table(spark, data_dir, "conversation_list"))


def flow_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's final outcome probabilities and expected remaining transitions."""
    return compute_outcome_probabilities(
        read_table(spark, data_dir, "conversation_list")
    )


def flow_hops_from_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of hops from an entry flow to each flow."""
    return compute_flow_depths(read_table(spark, data_dir, "conversation_list"))
