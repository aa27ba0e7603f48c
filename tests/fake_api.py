"""In-process fake of the reporting API. All credentials and conversations are synthetic."""

import json
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request

from turnwise.sources.api import ApiClient

CREDENTIALS = {"client_id": "reports", "username": "tester", "password": "made up"}


@dataclass
class FakeApi:
    """Serves ``conversations`` filtered by start time. Tokens expire after ``token_life`` calls."""

    conversations: list[dict] = field(default_factory=list)
    token_life: int = 3
    broken: dict[str, str] = field(default_factory=dict)
    faults: list[int | str | Exception] = field(default_factory=list)
    tokens_issued: int = 0
    calls_left: int = 0

    def client(self, credentials: dict = CREDENTIALS) -> ApiClient:
        urls = "https://api.invalid/bot", "https://api.invalid/token"
        return ApiClient(*urls, credentials, first_pause_seconds=0, send=self.answer)

    def answer(self, request: Request) -> tuple[int, str]:
        url = urlsplit(request.full_url)
        if url.path == "/token":
            return self._sign_in(dict(parse_qsl(request.data.decode())))
        self.calls_left -= 1
        expected_auth = f"Bearer token{self.tokens_issued}"
        if self.calls_left < 0 or request.get_header("Authorization") != expected_auth:
            return 401, ""
        if self.faults:
            fault = self.faults.pop(0)
            if isinstance(fault, Exception):
                raise fault
            return (
                (200, fault)
                if isinstance(fault, str)
                else (fault, '{"error": "fault"}')
            )
        query = dict(parse_qsl(url.query), path=url.path.removeprefix("/bot/"))
        if self.broken and self.broken.items() <= query.items():
            return 502, "<html>Bad gateway</html>"
        return 200, json.dumps(self._content(query))

    def _sign_in(self, form: dict) -> tuple[int, str]:
        if form != {"grant_type": "password", **CREDENTIALS}:
            return 403, ""
        self.tokens_issued, self.calls_left = self.tokens_issued + 1, self.token_life
        return 200, json.dumps({"access_token": f"token{self.tokens_issued}"})

    def _content(self, query: dict) -> dict:
        if query["path"] == "conversations/details":
            session_code = query["sessionCode"]
            return {
                "sessionCode": session_code,
                "messages": [{"type": "TEXT", "content": f"hi {session_code}"}],
            }
        results = [
            conversation
            for conversation in self.conversations
            if query["startDate"]
            <= conversation["conversationStartedAt"]
            < query["endDate"]
            and int(query["startHour"])
            <= _start_hour(conversation)
            <= int(query["endHour"])
            and conversation["channel"]["uuid"]
            in query.get("channelUUIDs", conversation["channel"]["uuid"])
        ]
        if query["path"] == "messages/list":
            results = [
                {"deliveredAt": conversation["conversationStartedAt"]}
                for conversation in results
            ]
        page_size = int(query["size"])
        remaining = results[int(query["page"]) * page_size :]
        return {"content": remaining[:page_size], "last": len(remaining) <= page_size}


def _start_hour(conversation: dict) -> int:
    return int(conversation["conversationStartedAt"][11:13])
