"""Finding and redacting credentials of several parts, with built-in functions only.

A part is an identifier, a secret or an endpoint. Strong parts are reported wherever they stand.
Weak ones, such as a user name, an address or a short password, are reported only beside a part that
completes them: a secret for an identifier or an endpoint, and one of those for a secret.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from turnwise.llm import documents
from turnwise.llm.batches import temp_column_name
from turnwise.llm.expressions import let, prefix_scan
from turnwise.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Finds a ``value`` right after a ``lead``; both are Java patterns without capturing groups.

    Matches are leftmost and do not overlap. Those with a value under ``min_length`` are dropped.
    A ``hint`` is a pattern that is quicker to search for and is in every text that has a match.
    """

    kind: str
    role: str
    value: str
    lead: str = ""
    min_length: int = 1
    weak: bool = False
    hint: str = ""

    def may_match(self, text: Column) -> Column:
        """False only if the text has no match."""
        return text.rlike(self.hint or self.lead + self.value)


def _assignment_patterns(names: str) -> dict[str, str]:
    """The lead of an assignment, and a hint that looks back for the name only at its sign."""
    return {
        "lead": rf"""(?i:{names})["']?\x20*[:=]\x20*["']?""",
        "hint": rf"""[:=](?<=(?:(?i:{names})["']?\x20?|\x20\x20)[:=])""",
    }


_weak_detector = partial(Detector, min_length=3, weak=True)

_VALUE = r"[A-Za-z0-9+/_.=-]+"
_SECRET_NAME = _assignment_patterns("password|passwd|secret|token|api_?key")
_SHORT_SECRET_NAME = _assignment_patterns(r"password|passwd|\b(?:pwd|pass|pin|key)")
_USER_NAME = _assignment_patterns(
    r"user(?:_?name)?|login|account|(?:client|app|key)_?id"
)
_HOST_NAME = _assignment_patterns("host(?:name)?|server|endpoint")
_HOST = r"[A-Za-z0-9.-]*[A-Za-z0-9](?::\d{1,5})?"
_IP_ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?::\d{1,5})?(?!\w|\.\d)"
_EMAIL = rf"(?<![\w.+:-])[\w.+-]{{1,64}}@[A-Za-z0-9-]+\.{_HOST}"
_URL_COMPONENT = r"[^\s:/@]{1,128}"
_BASE64_CHAR = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64_CHAR}{{0,127}}{kind})" for kind in ("[0-9]", "[A-Z]", "[a-z]")
)
_BASE64 = f"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{32}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64_CHAR}+={{0,2}}"

STRONG_DETECTORS = (
    Detector("assign", SECRET, _VALUE, min_length=6, **_SECRET_NAME),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, "[0-9a-f]{24,}", hint="[0123456789abcdef][0-9a-f]{23}"),
)
WEAK_DETECTORS = (
    _weak_detector("short_secret", SECRET, _VALUE, **_SHORT_SECRET_NAME),
    _weak_detector(
        "base64",
        SECRET,
        _BASE64,
        hint=rf"\d(?:(?={_BASE64_CHAR}{{16}})|(?<={_BASE64_CHAR}{{16}}))",
    ),
    _weak_detector(
        "url_password", SECRET, f"{_URL_COMPONENT}(?=@)", f"://{_URL_COMPONENT}:"
    ),
    _weak_detector(
        "url_user", IDENTIFIER, f"{_URL_COMPONENT}(?=:{_URL_COMPONENT}@)", "://"
    ),
    _weak_detector("user", IDENTIFIER, r"[A-Za-z0-9_.@-]+", **_USER_NAME),
    _weak_detector("email", IDENTIFIER, _EMAIL, hint="@"),
    _weak_detector(
        "url_host", ENDPOINT, _HOST, rf"://(?:{_URL_COMPONENT}(?::{_URL_COMPONENT})?@)?"
    ),
    _weak_detector("host", ENDPOINT, f"(?![a-z]+://){_HOST}", **_HOST_NAME),
    _weak_detector("address", ENDPOINT, _IP_ADDRESS, hint=r"\d\.\d"),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A scope ends at a blank line, at a section heading of an INI file and at a YAML document marker.
SCOPE_BREAK = r"\n[ \t\r]*(?=\n|\[[\w .-]{1,80}\]\r?\n|---\r?\n)"


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_gap: int = 200,
    scope_break: str = SCOPE_BREAK,
) -> DataFrame:
    """Add ``secrets``: the reported parts by ``start``, and at one start in the detectors' order.

    A part has ``start`` and an exclusive ``end`` in code points, ``kind``, ``role`` and
    ``linked_to``: the start of the nearest linked part, the earlier one at a tie. Parts are linked
    if they lie in one scope with at most ``max_gap`` characters between them. A weak part is left
    out if an earlier detector found the same characters. ``match_start`` is where the part's whole
    match begins: at the name, if it is a value assigned to one.

    Each row is scanned on its own, so null and repeated ids change nothing. A null or empty text
    has no secrets. Only rows that may hold a secret or a strong part are shuffled.
    """
    anchors = [found for found in detectors if found.role == SECRET or not found.weak]
    suspect = reduce(or_, (anchor.may_match(documents.text()) for anchor in anchors))
    name = temp_column_name()
    parts = let(documents.text(), lambda text: _parts(text, detectors, scope_break))
    suspects = materialize(docs.filter(suspect).withColumn(name, parts))

    key = struct(documents.doc_id(), xxhash64(documents.text())).alias("key")
    candidates = suspects.select(key, name).select("key", inline(name))
    reported = _link_weak_matches(candidates.distinct(), max_gap)
    part = struct("start", "rank", "end", "kind", "role", "linked_to", "match_start")
    listed = transform(
        sort_array(collect_list(part)), lambda found: found.dropFields("rank")
    )
    findings = (
        reported.groupBy("key").agg(listed.alias("secrets")).select("key.*", "secrets")
    )

    found = documents.attach(
        suspects.drop(name), findings.toDF(*documents.KEY_COLUMNS, "secrets")
    )
    both = found.union(docs.filter(~suspect).withColumn("secrets", lit(None)))
    return both.withColumn("secrets", coalesce("secrets", array()))


def redacted(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """``text`` with one marker in place of each group of overlapping secrets."""

    def rebuild(wide: Column, reaches: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            # The decoder drops a leading byte order mark, so it gets one that is not the text's.
            return decode(concat(lit("\ufeff".encode("utf-32-be")), piece), "UTF-32")

        def up_to_marker(secret: Column, place: Column) -> Column:
            done = coalesce(get(reaches, place - 1), lit(0))
            piece = concat(between(done, secret.start), lit(marker))
            return when(secret.start >= done, piece)

        rest = between(array_max(reaches), F.length(text))
        return concat_ws("", transform(secrets, up_to_marker), rest)

    # With four bytes to every character, a piece is cut out without counting from the start.
    wide = encode(text, "UTF-32")
    reaches = prefix_scan(secrets.end, greatest)
    rebuilt = let(
        wide, lambda content: let(reaches, lambda ends: rebuild(content, ends))
    )
    return when(size(secrets) > 0, rebuilt).otherwise(text)


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """A detector's parts. A match takes in all since the one before, so lengths add up to ends."""
    pattern = lit(rf"\G(?s:.*?)({detector.lead})({detector.value})")

    def lengths(group: int) -> Column:
        return transform(
            regexp_extract_all(text, pattern, group), lambda it: F.length(it)
        )

    def part(end: Column, length: Column) -> Column:
        return struct(
            (end - length).alias("start"),
            end.alias("end"),
            lit(rank).alias("rank"),
            *(
                lit(getattr(detector, name)).alias(name)
                for name in ("kind", "role", "weak")
            ),
        )

    def with_lead(found: Column, length: Column) -> Column:
        return found.withField("match_start", found.start - coalesce(length, lit(0)))

    ends = prefix_scan(lengths(0), lambda a, b: a + b)
    leads = lengths(1) if detector.lead else array()
    parts = zip_with(zip_with(ends, lengths(2), part), leads, with_lead)
    long_enough = F.filter(
        parts, lambda found: found.end - found.start >= detector.min_length
    )
    return when(detector.may_match(text), long_enough).otherwise(array())


def _parts(text: Column, detectors: Sequence[Detector], scope_break: str) -> Column:
    """All candidates of a text, each with the number of its ``scope``."""
    breaks = _find_matches(text, Detector("", "", scope_break), rank=-1)
    found = [
        _find_matches(text, detector, rank) for rank, detector in enumerate(detectors)
    ]

    def in_scopes(parts: Column) -> Column:
        def is_candidate(part: Column, place: Column) -> Column:
            before = get(parts, place - 1)
            seen = before.start.eqNullSafe(part.start) & (before.end == part.end)
            return (part["rank"] >= 0) & ~(part.weak & seen)

        passed = transform(parts, lambda part: (part["rank"] < 0).cast("int"))
        scopes = prefix_scan(passed, lambda a, b: a + b)
        scoped = zip_with(
            parts, scopes, lambda part, scope: part.withField("scope", scope)
        )
        return F.filter(scoped, is_candidate)

    return let(sort_array(concat(breaks, *found)), in_scopes)


def _link_weak_matches(parts: DataFrame, max_gap: int) -> DataFrame:
    """The strong parts and the linked weak ones, with ``linked_to``.

    This is an interval join on cells of ``max_gap`` characters. A part meets only the ends of
    parts in the few cells around its own ends, however many its scope holds.
    """

    def cells(*places: Column) -> Column:
        return explode(
            array_distinct(array(*(floor(p / (max_gap + 1)) for p in places)))
        )

    start = col("start")
    end = col("end")
    other = col("other")
    seeking = parts.withColumn(
        "cell", cells(start - max_gap, start, end, end + max_gap)
    )
    offered = parts.withColumn("cell", cells(start, end)).select(
        struct("*").alias("other")
    )
    gap = greatest(start - other.end, other.start - end)
    completes = (col("role") == SECRET) != (other.role == SECRET)
    nearness = when(other.isNotNull(), struct(gap, other.start))
    nearby = [col(name) == other[name] for name in ("key", "scope", "cell")]
    return (
        seeking.join(offered, [*nearby, completes, gap.between(0, max_gap)], "left")
        .groupBy(*parts.columns)
        .agg(min_by(other.start, nearness).alias("linked_to"))
        .filter(~col("weak") | col("linked_to").isNotNull())
    )
