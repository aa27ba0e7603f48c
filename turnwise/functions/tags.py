"""Expressions that derive a conversation's outcome from its tags."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    sort_array,
    when,
)

OUTCOMES = ("agent", "contained", "both", "abandoned")


@dataclass(frozen=True)
class OutcomeTags:
    """The tag names that the bot sets to record an outcome or the reason for a handover."""

    agent: str = "#connect_to_agent"
    contained: str = "#issue_resolved"
    requested: str = "#connect_to_agent_requested"
    by_design: tuple[str, ...] = (
        "#genesys_call_drop",
        "#cant_hear_other_person",
        "#app_cant_open",
        "#update_install_software",
    )


DEFAULT_TAGS = OutcomeTags()


def has_tag(name: str) -> Column:
    """Check whether a conversation list item's ``tags`` contain this exact name; never null."""
    return array_contains("tags.name", name).eqNullSafe(True)


def tag_names() -> Column:
    """Return the sorted, distinct, non-null names in ``tags``, or an empty array if none."""
    names = sort_array(array_distinct(array_compact("tags.name")))
    return coalesce(names, array())


def outcome(tags: OutcomeTags = DEFAULT_TAGS) -> Column:
    """Classify a conversation as ``agent`` (handover), ``contained``, ``both`` or ``abandoned``."""
    is_handover = has_tag(tags.agent)
    is_contained = has_tag(tags.contained)
    return (
        when(is_handover & is_contained, "both")
        .when(is_handover, "agent")
        .when(is_contained, "contained")
        .otherwise("abandoned")
    )
