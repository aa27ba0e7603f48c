"""Generate small input tables with frequent nulls, ties, duplicates and malformed values.

All codes, chat texts and corrupted responses are synthetic test data.
"""

import json
from datetime import timedelta
from random import Random

from tests.inputs import at
from turnwise.functions.tags import DEFAULT_TAGS

CODES = [None, "", " s1", "S1", "\uffee", "\U0001f600", *["busy"] * 12]
CODES += [f"s{number}" for number in range(24)]
CHANNELS = [None, "", "web", "web", "Web", "phone"]
FLOWS = [None, "", "greeting", "greeting", "menu", "vpn", "printer", "agent", "a > b"]
TAGS = [None, "", "#Issue_Resolved", "#issue_resolved ", *DEFAULT_TAGS.by_design]
TAGS += [DEFAULT_TAGS.agent, DEFAULT_TAGS.contained, DEFAULT_TAGS.requested] * 3
ANSWERS = [None, "", "welcome", "retry", "retry", "retry", "Retry"]
TEXTS = [
    None,
    "",
    " \t",
    "<br>",
    "a<b>c</b>",
    "<<b>>",
    "1<2",
    "<a\nb>x<i>",
    "<a\u2028b> <\u0085> <\r>",
    "café &amp; &#39; &;",
    "cafe\u0301",
    "  Reset  MY\tpassword ",
    "reset my password",
    'say "$1" \\ \U0001f600<b>\U0001f600</b>',
]
START_TIMES = [
    "2024-02-05T23:59:59Z",
    "2024-02-06T00:00:00.000Z",
    "2024-02-29T23:30:00-05:00",
    "2024-03-10T06:59:59.999999Z",
    "2024-03-10T07:00:00+00:00",
    "2024-03-11T01:00:00+09:30",
    "2024-03-12T10:00:00Z",
    "2024-03-12",
    "2024-03-12 10:00:00",
    "2024-03-12T24:00:00Z",
    "2024-03-12T10:00:00.1234567Z",
    "2024-03-123",
]
INVALID_DATES = [
    None,
    "",
    "2024-02-30T10:00:00Z",
    "2024-3-1T10:00:00Z",
    " 2024-03-01",
    "0000-00-00",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"messages": [], "content": []}]',
    '"text"',
    "<html>Bad gateway</html>",
    '{"messages": [{"type": "TEXT"',
    '{"messages": [], "content": []} trailing',
    '{"messages": []}{"content": []}',
    '{"messages": []}, {"content": []}',
    "{'messages': [], 'content': []}",
    '{"status": 500, "error": "failed"}',
    " {}\n",
]
RUN_TIMESTAMPS = [
    at("03-07 04:30"),
    at("03-11 03:59:59.000123"),
    at("03-13 04:00"),
    at("03-31 12:00"),
]
DAYS = ["02-01", "02-08", "02-29", "03-07", "03-08", "03-10", "03-26"]
TIMES_OF_DAY = ["00:00", "00:00:00.000001", "00:30", "00:31", "01:00:00.000001"]
TIMES_OF_DAY += ["12:00:00.9", "23:59:59.999999"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _RowGenerator(seed)
    interactions = generator.numbered("interaction_id", generator.interaction, 400)
    return {
        "user_interaction": interactions,
        "genai_requests_usage": generator.numbered(
            "request_id", generator.model_call, 200
        ),
        "tag_catalog": [
            {
                "tag_id": tag_id,
                "tag_name": name,
                "removed": generator.choice([None, 0, 1]),
            }
            for tag_id, name in enumerate(TAGS)
        ],
        "tag_use": generator.numbered(
            "tag_use_id", lambda: generator.tag_use(interactions), 300
        ),
        "conversation_list": generator.numbered("item_id", generator.item, 150),
        "conversation_details": generator.numbered("fetch_id", generator.fetch, 150),
        "message_pages": generator.with_repeats(
            lambda: generator.page(generator.delivery), 60
        ),
        "conversation_pages": generator.with_repeats(
            lambda: generator.page(generator.paged_item), 150
        ),
    }


class _RowGenerator(Random):
    def with_repeats(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def numbered(self, id_column, make_row, count):
        rows = self.with_repeats(make_row, count)
        return [{id_column: i**2 - 9, **row} for i, row in enumerate(rows)]

    def some(self, make_item, max_length):
        """Generate a nullable list that may be empty or contain null elements."""
        if self.random() < 0.1:
            return None
        return [
            make_item() if self.random() < 0.93 else None
            for _ in range(self.randint(0, max_length))
        ]

    def instant(self):
        return (
            at(f"{self.choice(DAYS)} {self.choice(TIMES_OF_DAY)}")
            if self.random() < 0.9
            else None
        )

    def time_text(self):
        return self.choice(START_TIMES if self.random() < 0.85 else INVALID_DATES)

    def fields(self, **fields):
        """Build a JSON object with shuffled keys and randomly omitted fields."""
        included_fields = [field for field in fields.items() if self.random() < 0.95]
        return dict(self.sample(included_fields, len(included_fields)))

    def body(self, **fields):
        if self.random() < 0.25:
            return self.choice(MALFORMED_BODIES)
        indent = self.choice([None, 1])
        ensure_ascii = self.random() < 0.5
        return json.dumps(
            self.fields(**fields), indent=indent, ensure_ascii=ensure_ascii
        )

    def interaction(self):
        return {
            "session_code": self.choice(CODES),
            "create_date": self.instant(),
            "text": self.choice(TEXTS),
            "user_sent": self.choice([None, 2, 0, 0, 0, 1, 1, 1]),
            "channel_name": self.choice(CHANNELS),
            "caller_ref": self.choice([None, "", "p1", "p2", "p3"]),
        }

    def model_call(self):
        return {
            "session_code": self.choice([*CODES, "unknown"]),
            "create_date": self.instant(),
            "feature": self.choice([None, "", "summary"]),
            "used_tokens": self.choice(
                [None, -7, 0, 1, 2, 5, 999, 1000, 2000, 2**31 - 1]
            ),
        }

    def tag_use(self, interactions):
        interaction = self.choice(interactions)
        delay = timedelta(seconds=self.choice([-61, -60, 0, 0, 60, 60.000001]))
        return {
            "tag_id": self.choice([None, 999, *range(len(TAGS))]),
            "session_code": self.choice(
                [interaction["session_code"]] * 5 + ["unknown"]
            ),
            "interaction_id": self.choice(
                [interaction["interaction_id"]] * 5 + [None, 1]
            ),
            "create_date": interaction["create_date"]
            and interaction["create_date"] + delay,
        }

    def item(self):
        return {
            "run_at": self.choice(RUN_TIMESTAMPS),
            "session_code": self.choice([*CODES, "listed only"]),
            "conversation_started_at": self.time_text(),
            "duration_in_seconds": self.choice([None, -61, 0, 1, 59, 100, 1800, 10**9]),
            "flows_travelled": self.choice([None, "", "3", "-1", "many"]),
            "flows_travelled_names": self.some(lambda: self.choice(FLOWS), 5),
            "satisfaction": self.choice(
                [None, "1", "5", " 4 ", "0", "n/a", "3\n", "\t2", "44"]
            ),
            "user_message": self.choice(TEXTS),
            "user_messages": self.choice([None, "0", "7", "1e3"]),
            "tags": self.some(
                lambda: {"name": self.choice(TAGS), "uuid": self.choice(CODES)}, 4
            ),
            "channel": self.choice([None, *[{"name": name} for name in CHANNELS]]),
        }

    def response(self):
        response_type = self.choice([None, "answer", "INTENT", *["ANSWER"] * 9])
        return {"responseType": response_type, "responseName": self.choice(ANSWERS)}

    def message(self):
        return self.fields(
            messageId=self.choice([None, "m1", "m2"]),
            type=self.choice(
                [None, " TEXT", "Text", "TEXT", "TEXT", "USER_INPUT", "user_input"]
            ),
            content=self.choice(TEXTS),
            intent=self.choice([None, "", "reset", "unlock"]),
            isNe=self.choice([None, True, False]),
            confidence=self.choice([None, 0, 1, 0.25]),
            nlpResponses=self.some(self.response, 3),
        )

    def fetch(self):
        session_code = self.choice([*CODES, "fetched only"])
        messages = self.some(self.message, 8)
        body = self.body(
            sessionCode=self.choice(
                [session_code] * 12 + [None, "earlier", self.choice(CODES)]
            ),
            language=self.choice([None, "en", "fr"]),
            channel=self.choice(
                [None, self.fields(botUuid="b", name="web", description="")]
            ),
            messages=messages and messages + messages[-1:] * self.randint(0, 3),
            extra=self.choice([None] * 30 + [1, "one", {"inner": [{"deep": 2**63}]}]),
        )
        return {
            "run_at": self.choice(RUN_TIMESTAMPS),
            "original_session_code": session_code,
            "body": body,
        }

    def delivery(self):
        return self.fields(
            messageId=self.choice([None, "", "m1", "m2", "m3"]),
            sessionCode=self.choice(CODES),
            deliveredAt=self.time_text(),
            answerNames=self.some(lambda: self.choice(ANSWERS), 3),
            locale=self.choice([None, "en-CA"]),
        )

    def paged_item(self):
        device = self.fields(
            kind=self.choice([None, "tv", "tv"]), version=self.choice([None, 3])
        )
        return self.fields(
            sessionCode=self.choice(CODES[:8]),
            conversationStartedAt=self.time_text(),
            durationInSeconds=self.choice([None, 60, 60, 60]),
            satisfaction=self.choice([None, None, "5"]),
            tags=self.some(lambda: {"name": self.choice(TAGS[:3])}, 2),
            sentiment=self.choice([None, 1.0, -0.25]),
            device=self.choice([None, device]),
            ticketNumbers=self.some(lambda: self.choice([7, 2**63 - 1]), 2),
        )

    def page(self, make_item):
        is_last = self.choice([None, True, False])
        return {
            "listing_id": self.randint(1, 6),
            "page_no": self.choice([0, 0, 0, 1, 1, 3]),
            "run_at": self.choice(RUN_TIMESTAMPS),
            "body": self.body(content=self.some(make_item, 5), last=is_last),
        }
