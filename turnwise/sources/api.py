"""Client for the bot's reporting API. Each Spark task authenticates with its own client."""

import json
import random
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from turnwise.sources.requests import ResponseBodies

PAGE_SIZE = 20

_TIMEOUT_SECONDS = 120
_MAX_BACKOFF_SECONDS = 120


class AuthenticationError(Exception):
    """Raised when the token request fails or the API rejects a newly issued token."""


def send_request(request: Request) -> tuple[int, str]:
    """Send an HTTP request and return the response status and body, even for error statuses."""
    try:
        response = urlopen(request, timeout=_TIMEOUT_SECONDS)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


@dataclass
class ApiClient:
    """HTTP client for the reporting API at ``url``.

    ``credentials`` are the ``client_id``, ``username`` and ``password`` that ``token_url``
    exchanges for a bearer token.
    """

    url: str
    token_url: str
    credentials: Mapping[str, str] = field(repr=False)
    first_pause_seconds: float = 2
    send: Callable[[Request], tuple[int, str]] = field(default=send_request, repr=False)
    _token: str | None = field(default=None, init=False, repr=False)

    def attempts(self, path: str, query: Mapping[str, object]) -> ResponseBodies:
        """Lazily yield one response body per attempt, using exponential backoff with jitter."""
        for attempt in count():
            try:
                yield self._get(f"{self.url}/{path}?{urlencode(query)}")
            except (OSError, HTTPException):
                yield None
            max_delay = min(self.first_pause_seconds * 2**attempt, _MAX_BACKOFF_SECONDS)
            time.sleep(random.uniform(0, max_delay))

    def _get(self, url: str) -> str | None:
        """Return the response body, or None on a 429 or 5xx. Refresh the token once on a 401."""
        for token in (self._token, None):
            self._token = token or self._sign_in()
            request = Request(url)
            request.add_unredirected_header("Authorization", f"Bearer {self._token}")
            status, body = self.send(request)
            if status != HTTPStatus.UNAUTHORIZED:
                return (
                    body
                    if status < 500 and status != HTTPStatus.TOO_MANY_REQUESTS
                    else None
                )
        raise AuthenticationError(f"{self.url} does not accept the token")

    def _sign_in(self) -> str:
        form = urlencode({"grant_type": "password", **self.credentials}).encode()
        status, body = self.send(Request(self.token_url, form))
        if status not in (HTTPStatus.OK, HTTPStatus.CREATED):
            raise AuthenticationError(f"{self.token_url} answered with status {status}")
        return json.loads(body)["access_token"]
