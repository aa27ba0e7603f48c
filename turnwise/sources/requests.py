"""Retry, response validation and pagination helpers for API requests."""

import json
from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat
from typing import NamedTuple

MAX_ATTEMPTS = 2
MAX_PAGES = 1_000_000

# Response bodies from successive attempts at one request; None if an attempt returned no body.
ResponseBodies = Iterator[str | None]


class Reply(NamedTuple):
    """The result of a request. ``body`` is None if no attempt returned a valid response."""

    page_no: int
    attempts: int
    body: str | None


def read_document(body: str | None) -> dict | None:
    """Parse ``body``, returning None unless it is a well-formed JSON object."""
    try:
        # ``int`` rejects NaN and Infinity, which are not valid JSON.
        document = json.loads(body, parse_constant=int)
    except (TypeError, ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def read_page(body: str | None) -> dict | None:
    """Parse a page, returning None unless it has a ``content`` list and a boolean ``last``."""
    page = read_document(body) or {}
    is_page = isinstance(page.get("content"), list) and isinstance(
        page.get("last"), bool
    )
    return page if is_page else None


def request_document(bodies: ResponseBodies, attempts: int) -> Reply:
    """Return the first response that is a valid JSON object, regardless of HTTP status."""
    return Reply(0, *_first_valid_response(bodies, attempts, read_document)[:2])


def paginate_listing(
    fetch_page: Callable[[int], ResponseBodies], attempts: int
) -> Iterator[Reply]:
    """Fetch pages from page 0 until the last page or a failure, continuing past empty pages.

    A listing that has not ended after ``MAX_PAGES`` pages counts as failed.
    """
    for page_no in range(MAX_PAGES):
        attempt_count, body, page = _first_valid_response(
            fetch_page(page_no), attempts, read_page
        )
        yield Reply(page_no, attempt_count, body)
        if page is None or page["last"]:
            return
    yield Reply(MAX_PAGES, 0, None)


def _first_valid_response(
    bodies: ResponseBodies, attempts: int, parse: Callable[[str | None], dict | None]
) -> tuple[int, str | None, dict | None]:
    for attempt_count, body in enumerate(
        islice(chain(bodies, repeat(None)), attempts), 1
    ):
        if (document := parse(body)) is not None:
            return attempt_count, body, document
    return attempts, None, None
