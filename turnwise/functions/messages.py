"""Expressions over the ``messages`` array of a conversation document."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnwise.functions.columns import ColumnOrName

BOT_MESSAGE_TYPE = "TEXT"
USER_MESSAGE_TYPE = "USER_INPUT"


def has_type(message: Column, message_type: str) -> Column:
    """Match the message type case-insensitively, without trimming; null if the type is null."""
    return message["type"].rlike(rf"(?i)^{re.escape(message_type)}\z")


def message_contents(messages: ColumnOrName, message_type: str) -> Column:
    """Return the contents of all messages of the given type, in conversation order."""
    return F.filter(messages, lambda message: has_type(message, message_type))[
        "content"
    ]


def answer_names(message: Column) -> Column:
    """Return the non-null names of a message's ``ANSWER`` responses, in order."""
    answers = F.filter(
        message["nlpResponses"],
        lambda resp: (resp["responseType"] == "ANSWER")
        & resp["responseName"].isNotNull(),
    )
    return answers["responseName"]


def unexpected_inputs(messages: ColumnOrName) -> Column:
    """Return the user messages that the bot did not understand."""
    return F.filter(
        messages, lambda message: has_type(message, USER_MESSAGE_TYPE) & message["isNe"]
    )
