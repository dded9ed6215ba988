"""Detect and redact credentials in text using only built-in DataFrame functions.

Strong matches are recognisable as secrets by pattern alone. Weak matches, such as a username, a host or
a random-looking token, count only near a complementary match: an identifier or endpoint near a secret, or
a candidate secret near either. Matches are therefore linked by an interval join within each scope.
The join is a sweep over each row's sorted matches, so it needs no shuffle and takes O(n log n) time
for a text with n matches.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MASK = "[REDACTED]"


class CredentialRule(NamedTuple):
    """A regex for one part of a credential. A match counts if its capture `group` is at least `min_chars` long."""

    name: str
    role: str
    pattern: str
    group: int = 0
    min_chars: int = 0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PLAIN_CHAR = "[A-Za-z0-9+/_.=-]"
# An assigned value: up to the closing quote if there is one, otherwise up to a separator.
_VALUE = r"""(?:(?<=")[^"\n]{4,}+(?=")|(?<=')[^'\n]{4,}+(?=')|[^\s"',;]{4,})"""
# A value that the strong pattern matches in full.
_PLAIN_VALUE = rf"""(?:(?<=["']){_PLAIN_CHAR}{{6,}}+["']|(?<!["']){_PLAIN_CHAR}{{6,}}+(?![^\s"',;]))"""

# Reported wherever they occur.
STRONG_RULES = (
    CredentialRule(
        "assign", SECRET, rf"(?i)({_SECRET_NAMES}){_ASSIGNMENT}({_PLAIN_CHAR}+)", 2, 6
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", SECRET, r"[0-9a-f]{24,}"),
)
# Reported only near a complementary match.
WEAK_RULES = (
    CredentialRule(
        "linked_identifier",
        IDENTIFIER,
        r"(?<![A-Za-z0-9])(?:ASIA[A-Z0-9]{16}"
        rf"|(?i:user(?:_?name)?|login|client_?id|account_?sid){_ASSIGNMENT}[\w.@-]{{3,}})",
    ),
    CredentialRule(
        "linked_secret",
        SECRET,
        rf"(?:(?i:{_SECRET_NAMES}){_ASSIGNMENT}(?!{_PLAIN_VALUE})|(?<![A-Za-z0-9])(?i:pwd|pass|key|auth){_ASSIGNMENT})"
        rf"{_VALUE}|(?<=://)[^\s/:@]*+:[^\s/]+(?=@)"
        r"|(?<![\w+/.%-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]++={0,2}",
    ),
    CredentialRule(
        "linked_endpoint",
        ENDPOINT,
        r"(?<![A-Za-z0-9])(?i:(?:https?|ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?)://"
        rf"(?![^\s/]+@)|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z]+://))[\w.-]{{3,}}(?::\d+)?"
        r"|(?<![A-Za-z0-9])[A-Za-z0-9]++://[^\s/]+@[\w.-]*(?::\d+)?",
    ),
)
RULES = STRONG_RULES + WEAK_RULES
COMPLEMENTS = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}

# A blank line or a config file section header starts a new scope.
_SCOPE_BOUNDARY = CredentialRule(
    "border", "border", r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\])"
)
# Prefilter: every link needs an identifier (weak or strong) or an endpoint, and all of those match this pattern.
_LINKABLE = r"[:=]|A[KS]IA"
_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int>>"
# Positions are offset by this much per scope, so matches in different scopes are too far apart to link.
_SCOPE_STRIDE = 2**32
# Taking a substring scans from the start of the string, so redaction slices from blocks of this length instead.
_BLOCK_CHARS = 256


def scan_secrets(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding in `text`, sorted by start, then kind.

    Positions are zero-based code point offsets, and the end is exclusive. Matches of the same kind do not
    overlap; matches of different kinds may. A weak match is reported if a complementary match, weak or
    strong, is in the same scope and at most `max_gap` characters away.

    Null and empty texts have no findings, and long texts are scanned in full. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. An existing `secrets`
    column is replaced, and all other columns are kept.
    """
    rule_names = F.array(*[lit(rule.name) for rule in RULES])

    def to_finding(span: Column) -> Column:
        return struct(
            rule_names[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return docs.withColumn(
        "secrets", transform(_find_secrets(col("text"), max_gap), to_finding)
    )


def redact_secrets(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Replace each `scan_secrets` finding in `text` with MASK, merging overlapping findings.

    Null text stays null, and other columns are unchanged. Cost scales with text length and the number of findings.
    """
    text = col("text")

    def mask_spans(spans: Column, max_ends: Column, blocks: Column) -> Column:
        def build_masked_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                _substring_from_blocks(blocks, prev_end, span["start"]), lit(MASK)
            )
            return when((index == 0) | (span["start"] > prev_end), segment)

        tail = _substring_from_blocks(blocks, array_max(max_ends), length(text))
        return concat(array_join(transform(spans, build_masked_segment), ""), tail)

    def redact(spans: Column) -> Column:
        max_ends = _prefix_scan(spans["end"], greatest)
        blocks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
        masked_text = _let(
            max_ends,
            lambda ends: _let(
                blocks_expr, lambda blocks: mask_spans(spans, ends, blocks)
            ),
        )
        return when(size(spans) > 0, masked_text).otherwise(text)

    return docs.withColumn("text", _let(_find_secrets(text, max_gap), redact))


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring from `start` to `end` (exclusive) of a text split into `blocks`."""
    first_block, last_block = (
        (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    joined_blocks = array_join(
        transform(sequence(first_block, last_block), lambda i: get(blocks, i)), ""
    )
    return joined_blocks.substr(start % _BLOCK_CHARS + 1, end - start)


def _find_secrets(text: Column, max_gap: int) -> Column:
    def add_weak_matches(strong: Column) -> Column:
        weak_spans = [
            _match_spans(text, rule, RULES.index(rule)) for rule in WEAK_RULES
        ]

        def link_candidates(candidates: Column) -> Column:
            all_spans = sort_array(
                concat(strong, candidates, _match_spans(text, _SCOPE_BOUNDARY, -1))
            )
            return when(
                size(candidates) > 0,
                _let(all_spans, lambda spans: _link_weak_matches(spans, max_gap)),
            ).otherwise(strong)

        return when(
            text.rlike(_LINKABLE), _let(concat(*weak_spans), link_candidates)
        ).otherwise(strong)

    strong_spans = [
        _match_spans(text, rule, rank) for rank, rule in enumerate(STRONG_RULES)
    ]
    return _let(sort_array(concat(*strong_spans)), add_weak_matches)


def _match_spans(text: Column, rule: CredentialRule, rank: int) -> Column:
    """Return the spans of a rule's leftmost matches. End offsets are cumulative sums of gap and match lengths."""
    pattern = lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )

        def to_span(match: Column, end: Column) -> Column:
            span = struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
            )
            if not rule.min_chars:
                return span
            return when(
                length(regexp_extract(match, rule.pattern, rule.group))
                >= rule.min_chars,
                span,
            )

        spans = F.filter(
            zip_with(matches, ends, to_span), lambda span: span.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_SCHEMA))

    return _let(regexp_extract_all(text, pattern, 0), locate_matches)


def _link_weak_matches(spans: Column, max_gap: int) -> Column:
    """Keep strong matches, and weak ones with a complement within `max_gap`. `spans` includes scope boundaries."""

    def has_role(span: Column, roles: Sequence[str]) -> Column:
        return span["rank"].isin(
            [rank for rank, rule in enumerate(RULES) if rule.role in roles]
        )

    def to_interval(span: Column, scope_id: Column) -> Column:
        low, high = (
            scope_id * _SCOPE_STRIDE + span[field] for field in ("start", "end")
        )
        return struct(span["rank"].alias("rank"), low.alias("low"), high.alias("high"))

    def flag_linked(intervals: Column, role: str) -> Column:
        """Flag each interval that has `role` and a preceding or following complement within `max_gap`."""

        def get_complement_bounds(field: str) -> Column:
            return transform(
                intervals,
                lambda other: when(has_role(other, COMPLEMENTS[role]), other[field]),
            )

        nearest_bounds = arrays_zip(
            _prefix_scan(get_complement_bounds("high"), greatest).alias("before"),
            reverse(_prefix_scan(reverse(get_complement_bounds("low")), least)).alias(
                "after"
            ),
        )

        def is_linked(interval: Column, bounds: Column) -> Column:
            gap = least(
                interval["low"] - bounds["before"], bounds["after"] - interval["high"]
            )
            return has_role(interval, [role]) & (gap <= max_gap)

        return zip_with(intervals, nearest_bounds, is_linked)

    def filter_spans(intervals: Column) -> Column:
        keep_mask = transform(
            spans, lambda span: span["rank"].between(0, len(STRONG_RULES) - 1)
        )
        for role in COMPLEMENTS:
            keep_mask = zip_with(
                keep_mask,
                flag_linked(intervals, role),
                lambda keep, linked: keep | linked,
            )
        return F.filter(
            zip_with(spans, keep_mask, lambda span, keep: when(keep, span)),
            lambda span: span.isNotNull(),
        )

    scope_ids = _prefix_scan(
        transform(spans, lambda span: (span["rank"] < 0).cast("long")), operator.add
    )
    return _let(zip_with(spans, scope_ids, to_interval), filter_spans)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` references it."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(greatest(size(array), lit(1))))),
            array,
            scan_step,
        )

    return _let(values, scan)
