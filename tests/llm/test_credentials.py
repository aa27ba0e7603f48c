"""Tests for credential detection, linking and redaction. All credentials are fake."""

import random
import re

from pyspark.sql.functions import col, size

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    numbered,
    with_conflicting_columns,
)
from turnwise.llm.credentials import find_secrets, redacted

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
BASE64 = "Test0/" * 7
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
STRONG_PATTERNS = [
    ("assign", rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_strong_matches(text: str | None, group: int = 1) -> list[tuple]:
    matches = [
        (kind, *match.span(group))
        for kind, pattern, min_length in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


def test_strong_matches_agree_with_reference_regex_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    texts = [
        "".join(rng.choices([*fragments, ACCESS, HEX[:13], HEX], k=40))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        f"é {HEX} token={HEX}\n" * 20_000,
    ]
    rows_by_id = collect_by_id(find_secrets(numbered(spark, texts)).drop("text"))
    for doc_id, text in enumerate(texts):
        matches = [
            (match.kind, match.start, match.end) for match in rows_by_id[doc_id].secrets
        ]
        assert [
            m for m in matches if m[0] in ("assign", "access", "hex")
        ] == reference_strong_matches(text)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "user=alice host=db.example.com 10.0.0.1 bob@example.com": [],
        f"pwd=abc {BASE64}": [],
        "user=alice pwd=abc": [("user", "alice", 15), ("short_secret", "abc", 5)],
        "user=alice\n \npwd=abc": [],
        "user=alice\n[other]\npwd=abc": [],
        f"{ACCESS}\n{BASE64}": [("access", ACCESS, 21), ("base64", BASE64, 0)],
        f"10.0.0.1{' ' * 200}{HEX}": [("address", "10.0.0.1", 208), ("hex", HEX, 0)],
        f"10.0.0.1{' ' * 201}{HEX}": [("hex", HEX, None)],
        f"{HEX * 40} 10.0.0.1": [("hex", HEX * 40, 1281), ("address", "10.0.0.1", 0)],
        f"{HEX} 10.0.0.1 {HEX}": [
            ("hex", HEX, 33),
            ("address", "10.0.0.1", 0),
            ("hex", HEX, 33),
        ],
        "login: bob password: letmein": [("user", "bob", 21), ("assign", "letmein", 7)],
        "see https://example.com/docs": [],
        "pg://bob:abc@db.example.com:5432/x": [
            ("url_user", "bob", 9),
            ("url_password", "abc", 5),
            ("url_host", "db.example.com:5432", 9),
        ],
    }
    for row in find_secrets(numbered(spark, list(cases))).collect():
        actual = [(m.kind, row.text[m.start : m.end], m.linked_to) for m in row.secrets]
        assert actual == cases[row.text], row.text


def test_redaction_merges_overlaps_and_preserves_other_text(spark):
    cases = {
        f'\ufeff😀 token = "{HEX}"\ufeff é {ACCESS}': '\ufeff😀 token = "#"\ufeff é #',
        f"token=x-{HEX}-{HEX}-y end": "token=# end",
        f"{HEX} " * 5_000: "# " * 5_000,
        "nothing": "nothing",
        None: None,
    }
    scanned_df = find_secrets(numbered(spark, list(cases)))
    result = scanned_df.select("text", redacted(col("text"), col("secrets"), "#"))
    assert dict(result.collect()) == cases


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    rows = [(1, HEX), (1, HEX), (1, f"{HEX} {HEX}"), (None, ACCESS), (None, None)]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "secrets", "kind", "scope"
    )
    scanned_df = find_secrets(docs)
    assert scanned_df.columns == docs.columns
    counts = to_sorted_tuples(scanned_df.select("doc_id", size("secrets"), "start"))
    assert counts == [
        (None, 0, "mine"),
        (None, 1, "mine"),
        *[(1, 1, "mine")] * 2,
        (1, 2, "mine"),
    ]
    assert find_secrets(make_docs_df(spark, [])).collect() == []
