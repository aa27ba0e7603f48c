"""Deduplicate overlapping API runs to the latest version of each conversation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from turnwise.functions.columns import ColumnOrName
from turnwise.operators.documents import with_parsed_json
from turnwise.operators.latest import latest_per_key

ITEM_ORDER = ("run_at", "item_id")
FETCH_ORDER = ("run_at", "fetch_id")


def get_latest_sessions(items: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` from the latest list item for each non-null ``session_code``.

    The columns are projected before deduplication, so only the required data is shuffled.
    """
    projected = items.dropna(subset="session_code").select(
        "session_code", *ITEM_ORDER, *columns
    )
    return latest_per_key(projected, ["session_code"], ITEM_ORDER).drop(*ITEM_ORDER)


def get_latest_dialogues(
    details: DataFrame, schema: StructType, *columns: ColumnOrName
) -> DataFrame:
    """Return the latest fetch with a messages array for each ``original_session_code``.

    ``columns`` can reference the parsed body as ``doc``. ``run_at`` and ``fetch_id`` are retained.
    """
    parsed = with_parsed_json(details.dropna(subset="original_session_code"), schema)
    valid_fetches = parsed.filter(col("doc.messages").isNotNull())
    projected = valid_fetches.select("original_session_code", *FETCH_ORDER, *columns)
    return latest_per_key(projected, ["original_session_code"], FETCH_ORDER)
