"""Fetch one run from the reporting API into the three landed tables.

Requests are made from Spark tasks and every response is stored unmodified, so ingestion can be
replayed without calling the API again.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    posexplode,
    raise_error,
    unix_seconds,
    when,
)

from turnwise.functions.times import LOCAL_ZONE
from turnwise.operators.documents import to_column_name, with_parsed_json
from turnwise.plans.ingest.responses import (
    DETAILS,
    fetch_responses,
    landed_bodies,
    execute_fetch_tasks,
)
from turnwise.plans.ingest.runs import (
    LOOKBACK_DAYS,
    lookback_date_range,
    format_window_bounds,
)
from turnwise.sources.api import PAGE_SIZE, ApiClient
from turnwise.sources.requests import (
    MAX_ATTEMPTS,
    MAX_PAGES,
    Reply,
    request_document,
    paginate_listing,
)
from turnwise.sources.schemas import API_TABLES, LIST_ITEM, id_column, page_schema
from turnwise.sources.tables import create_if_missing, read_table, table_path

# An item ID encodes the listing ID, the page number and the position within the page.
MAX_PAGE_ITEMS = 1_000

_HOURS = 24
_ENDPOINT_PATHS = {
    "conversation_pages": "conversations/list",
    DETAILS: "conversations/details",
    "message_pages": "messages/list",
}


class IncompleteListing(Exception):
    """Raised when a listing is incomplete, since loading partial data would delete stored rows."""


@dataclass(frozen=True)
class LiveApi:
    """Live API source that queries ``client`` for the ``days`` before a run's date in ``zone``.

    Details are requested for the conversation list landed in ``data_dir``. ``channels`` filters
    the conversation list by channel ID and defaults to all channels. ``connections`` limits the
    number of concurrent requests.
    """

    spark: SparkSession
    client: ApiClient
    data_dir: str
    channels: Sequence[str] = ()
    days: int = LOOKBACK_DAYS
    zone: str = LOCAL_ZONE
    connections: int = 10

    def tasks(self, table: str, runs: Collection[datetime]) -> DataFrame:
        """Build parallel fetch tasks: one per listed session, or one listing per hour of day."""
        if table == DETAILS:
            return self.listed(runs).drop("fetch_id").distinct()
        base_listing_id = floor(unix_seconds("run_at") / 60) * _HOURS
        hours = self.spark.range(_HOURS).withColumn("run_at", explode(lit(list(runs))))
        return hours.select(
            "run_at",
            (col("id") + base_listing_id).alias("listing_id"),
            col("id").alias("hour"),
            *format_window_bounds(*lookback_date_range(self.days, self.zone)),
        )

    def listed(self, runs: Collection[datetime]) -> DataFrame:
        """Return the detail fetch required for each landed list item that has a session code."""
        items = read_table(self.spark, self.data_dir, "conversation_list")
        items = items.filter(col("run_at").isin(list(runs))).dropna(
            subset="session_code"
        )
        return items.selectExpr(
            "item_id fetch_id", "run_at", "session_code original_session_code"
        )

    def perform(self, table: str, tasks: DataFrame, attempts: int) -> DataFrame:
        """Execute the API requests for ``tasks``."""
        filter_by_channel = self.channels and table == "conversation_pages"
        filters = {"channelUUIDs": ",".join(self.channels)} if filter_by_channel else {}
        fetch_fn = partial(_call_endpoint, self.client, table, filters, attempts)
        return execute_fetch_tasks(table, tasks.repartition(self.connections), fetch_fn)


def _call_endpoint(
    client: ApiClient,
    table: str,
    filters: Mapping[str, str],
    attempts: int,
    rows: Iterator[tuple],
) -> Iterable[Reply]:
    task = next(rows)
    send_request = partial(client.attempts, _ENDPOINT_PATHS[table])
    if table == DETAILS:
        return [
            request_document(
                send_request({"sessionCode": task.original_session_code}), attempts
            )
        ]
    query = {
        **filters,
        "startDate": task.window_start,
        "endDate": task.window_end,
        "startHour": task.hour,
        "endHour": task.hour,
        "size": PAGE_SIZE,
    }
    return paginate_listing(
        lambda page_no: send_request({**query, "page": page_no}), attempts
    )


def fetch_run(api: LiveApi, run_at: datetime, attempts: int = MAX_ATTEMPTS) -> None:
    """Fetch the lookback window for ``run_at`` into the landed tables in ``api.data_dir``.

    A list is landed only when all of its hourly listings are complete; otherwise this raises
    ``IncompleteListing``. A rerun requests only the listings and details that failed.
    """
    spark = api.spark
    responses_dir = f"{api.data_dir}/responses"

    def fetch_table(table: str) -> DataFrame:
        fetch_responses(api, responses_dir, [run_at], attempts, [table])
        return landed_bodies(spark, responses_dir, table).filter(
            col("run_at") == run_at
        )

    def fetch_complete_listings(table: str) -> DataFrame:
        pages = fetch_table(table)
        if incomplete_count := _HOURS - pages.select("listing_id").distinct().count():
            raise IncompleteListing(
                f"{incomplete_count} of {_HOURS} hours of {table} did not arrive whole"
            )
        return pages

    def append_new_rows(table: str, rows: DataFrame) -> None:
        existing = read_table(spark, api.data_dir, table).filter(
            col("run_at") == run_at
        )
        new_rows = rows.join(existing, id_column(table), "left_anti").select(
            existing.columns
        )
        new_rows.write.mode("append").parquet(table_path(api.data_dir, table))

    for table, schema in API_TABLES.items():
        create_if_missing(spark, table_path(api.data_dir, table), schema)
    append_new_rows(
        "conversation_list", list_items(fetch_complete_listings("conversation_pages"))
    )
    append_new_rows(
        DETAILS,
        api.listed([run_at]).join(
            fetch_table(DETAILS), ["run_at", "original_session_code"]
        ),
    )
    append_new_rows("message_pages", fetch_complete_listings("message_pages"))


def list_items(pages: DataFrame) -> DataFrame:
    """Explode landed conversation list pages into ``conversation_list`` rows."""
    schema = API_TABLES["conversation_list"]
    page_id = col("listing_id") * MAX_PAGES + col("page_no")
    overflow_error = raise_error(
        f"a page has over {MAX_PAGE_ITEMS} items, so their ids would clash"
    )
    position = when(col("place") < MAX_PAGE_ITEMS, col("place")).otherwise(
        overflow_error
    )
    columns = {to_column_name(field): col("item")[field] for field in LIST_ITEM.names}
    return (
        with_parsed_json(pages, page_schema(LIST_ITEM))
        .select("*", posexplode("doc.content").alias("place", "item"))
        .select(
            (page_id * MAX_PAGE_ITEMS + position).alias("item_id"),
            "run_at",
            *[
                value.cast(schema[name].dataType).alias(name)
                for name, value in columns.items()
            ],
        )
    )


def conversation_pages_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item from the parseable conversation list pages as a conversation list row."""
    return list_items(read_table(spark, data_dir, "conversation_pages")).drop("item_id")
