"""Wrapper induction: infer union-free regular expressions over the tags and text nodes of a site's pages.

Each page starts as its own wrapper. Two wrappers are merged by aligning them (Crescenzi, Mecca and
Merialdo, "RoadRunner", 2001): a text mismatch turns a literal into a data field, and a tag mismatch
becomes a repeated group where possible and an optional pattern otherwise.
Merging wrappers instead of pages lets each task infer a partial wrapper, which keeps the shuffle small.
"""

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce, wraps
from typing import NamedTuple

from playtally.llm.alignment import align_sequences, jaccard_similarity

TEXT = "#text"
# Minimum number of distinct pages that must share a text for it to count as template text.
MIN_SUPPORT = 4
# Patterns that occur at least once per this many pages are never pruned.
COMMON_ONE_IN = 10

_MAX_GROUP_LENGTH = 3
_NO_RECURSION_LIMIT = 2**30


class Pattern(NamedTuple):
    """A wrapper tree node: an element, a text node, or a group of patterns (labelled in parentheses).

    `copies`, `chars` and `link_chars` are totals over all matches. While all matches of a text node are
    identical, `literal` holds the text's digest and `witnesses` identifies the supporting pages. `blocks`
    holds the text block indices of the page being extracted.
    """

    label: str
    children: tuple["Pattern", ...] = ()
    optional: bool = False
    repeated: bool = False
    copies: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    witnesses: tuple[int, ...] = ()
    blocks: tuple[int, ...] = ()

    @property
    def is_template_text(self) -> bool:
        return len(self.witnesses) >= MIN_SUPPORT

    def walk(self) -> Iterator["Pattern"]:
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += pattern.children

    def __str__(self) -> str:
        content = " ".join(map(str, self.children))
        if self.label == TEXT:
            body = "#data" if self.literal is None else "#literal"
        else:
            body = (
                f"({content})"
                if self.label.startswith("(")
                else f"{self.label}[{content}]"
            )
        return (
            body
            + {
                (False, False): "",
                (True, False): "?",
                (False, True): "+",
                (True, True): "*",
            }[self[2:4]]
        )


def any_depth(function: Callable) -> Callable:
    """Lift the recursion limit during a call. Only safe for pure-Python recursion, whose frames are on the heap."""

    @wraps(function)
    def wrapped(*args):
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(_NO_RECURSION_LIMIT)
        try:
            return function(*args)
        finally:
            sys.setrecursionlimit(original_limit)

    return wrapped


@any_depth
def merge(one: Pattern, other: Pattern) -> Pattern:
    """Merge two patterns with the same label into the least general pattern the alignment finds."""
    return _merge_patterns(one, other)


def _merge_patterns(one: Pattern, other: Pattern) -> Pattern:
    literals_match = one.literal is not None and one.literal == other.literal
    return Pattern(
        one.label,
        _merge_sequences(one.children, other.children),
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.copies + other.copies,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.literal if literals_match else None,
        (
            tuple(sorted({*one.witnesses, *other.witnesses})[:MIN_SUPPORT])
            if literals_match
            else ()
        ),
        one.blocks + other.blocks,
    )


@any_depth
def prune(wrapper: Pattern, max_patterns: float) -> Pattern:
    """Drop the rarest patterns from an oversized wrapper. Merging a page that contains them adds them back.

    Common patterns are always kept, so the result can still exceed `max_patterns`.
    """
    if _size(wrapper) <= max_patterns:
        return wrapper
    rare_counts = [
        pattern.copies
        for pattern in wrapper.walk()
        if pattern.copies * COMMON_ONE_IN < wrapper.copies
    ]
    if len(rare_counts) <= max_patterns // 2:
        return wrapper
    threshold = sorted(rare_counts, reverse=True)[max_patterns // 2]

    def drop_rare(pattern: Pattern) -> Pattern:
        return pattern._replace(
            children=tuple(
                [
                    drop_rare(child)
                    for child in pattern.children
                    if child.copies > threshold
                ]
            )
        )

    return drop_rare(wrapper)


class Inference:
    """Incrementally infer a wrapper from pages or partial wrappers added in any order.

    A pattern that first appears late would look rare relative to all earlier pages and be pruned on every
    merge. To avoid this, oversized merges are deferred until both wrappers cover a similar number of pages.
    """

    def __init__(self, max_patterns: float):
        self._max_patterns = max_patterns
        self._waiting: list[tuple[Pattern, int]] = []

    def add(self, wrapper: Pattern) -> "Inference":
        size = _size(wrapper)
        while self._waiting:
            previous, previous_size = self._waiting[-1]
            if (
                previous_size + size > self._max_patterns
                and previous.copies >= 2 * wrapper.copies
            ):
                break
            self._waiting.pop()
            wrapper = merge(previous, wrapper)
            if (size := _size(wrapper)) > self._max_patterns:
                wrapper = prune(wrapper, self._max_patterns)
                size = _size(wrapper)
        self._waiting.append((wrapper, size))
        return self

    def wrapper(self) -> Pattern:
        latest_first = (wrapper for wrapper, _ in reversed(self._waiting))
        return prune(
            reduce(lambda acc, previous: merge(previous, acc), latest_first),
            self._max_patterns,
        )


def to_json(wrapper: Pattern) -> str:
    """Serialize a wrapper as a flat JSON list of patterns in post-order, each with its child count."""
    entries = [
        (pattern.label, len(pattern.children), *pattern[2:-1])
        for pattern in wrapper.walk()
    ]
    return json.dumps(entries[::-1], separators=(",", ":"))


def from_json(text: str) -> Pattern:
    stack = []
    for label, num_children, *fields, witnesses in json.loads(text):
        start = len(stack) - num_children
        stack[start:] = [
            Pattern(label, tuple(stack[start:]), *fields, tuple(witnesses))
        ]
    return stack[0]


def _size(pattern: Pattern) -> int:
    nodes = [pattern]
    for node in nodes:
        nodes += node.children
    return len(nodes)


def _get_labels(patterns: Sequence[Pattern]) -> list[str]:
    return [pattern.label for pattern in patterns]


def _merge_sequences(
    left: Sequence[Pattern], right: Sequence[Pattern]
) -> tuple[Pattern, ...]:
    if _get_labels(left) != _get_labels(right):
        template_literals = {
            node.literal
            for root in (*left, *right)
            for node in (root, *root.children)
            if node.is_template_text
        }
        left = _collapse_repeats(left, set(_get_labels(right)), template_literals)
        right = _collapse_repeats(right, set(_get_labels(left)), template_literals)
        left = _collapse_repeats(left, set(_get_labels(right)), template_literals)
    if _get_labels(left) == _get_labels(right):
        return tuple([_merge_patterns(a, b) for a, b in zip(left, right)])
    return tuple(
        [
            _merge_patterns(a, b) if a and b else (a or b)._replace(optional=True)
            for a, b in _align_sequences(left, right)
        ]
    )


def _collapse_repeats(
    patterns: Sequence[Pattern], known_groups: set[str], template_literals: set[int]
) -> Sequence[Pattern]:
    """Collapse runs of similar patterns into repeated groups, and group single occurrences of `known_groups`."""
    for length in range(1, min(_MAX_GROUP_LENGTH, len(patterns)) + 1):
        collapsed, start = [], 0
        while start < len(patterns):
            unit, end = patterns[start : start + length], start + length
            while _is_repeat_of(unit, patterns[end : end + length], template_literals):
                end += length
            if end > start + length:
                repeats = [
                    _group(patterns[offset : offset + length])
                    for offset in range(start, end, length)
                ]
                collapsed.append(_merge_all(repeats)._replace(repeated=True))
            elif len(unit) > 1 and (group := _group(unit)).label in known_groups:
                collapsed.append(group)
            else:
                collapsed.append(patterns[start])
                end = start + 1
            start = end
        patterns = collapsed
    return patterns


def _group(unit: Sequence[Pattern]) -> Pattern:
    return (
        unit[0]
        if len(unit) == 1
        else Pattern(
            f"({' '.join(_get_labels(unit))})", tuple(unit), copies=unit[0].copies
        )
    )


def _merge_all(patterns: Sequence[Pattern]) -> Pattern:
    mid = len(patterns) // 2
    return (
        _merge_patterns(_merge_all(patterns[:mid]), _merge_all(patterns[mid:]))
        if mid
        else patterns[0]
    )


def _content_signature(pattern: Pattern, include_literals: bool) -> set:
    """Return the labels, and optionally the literals, of a pattern's children and grandchildren."""
    descendants = [
        (child.label, node)
        for child in pattern.children
        for node in (child, *child.children)
    ]
    label_pairs = {(label, node.label) for label, node in descendants}
    return label_pairs | {
        node.literal
        for _, node in descendants
        if include_literals and node.literal is not None
    }


def _is_repeat_of(
    unit: Sequence[Pattern], candidate: Sequence[Pattern], template_literals: set[int]
) -> bool:
    """Check whether `candidate` repeats `unit`. Patterns with different template literals never match."""

    def get_template_literals(pattern: Pattern) -> set[int]:
        return template_literals and template_literals.intersection(
            node.literal for node in (pattern, *pattern.children)
        )

    return _get_labels(unit) == _get_labels(candidate) and all(
        get_template_literals(a) == get_template_literals(b)
        and (
            _get_labels(a.children) == _get_labels(b.children)
            or jaccard_similarity(
                _content_signature(a, False), _content_signature(b, False)
            )
            >= 0.5
        )
        for a, b in zip(unit, candidate)
    )


def _align_sequences(
    left: Sequence[Pattern], right: Sequence[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Align two sequences in order, maximizing matches and preferring similar patterns. Gaps are None."""
    sequences = (
        [(pattern.label, _content_signature(pattern, True)) for pattern in side]
        for side in (left, right)
    )
    aligned, left_pos, right_pos = [], 0, 0
    for i, j in [*align_sequences(*sequences), (len(left), len(right))]:
        aligned += [(a, None) for a in left[left_pos:i]] + [
            (None, b) for b in right[right_pos:j]
        ]
        aligned += zip(left[i : i + 1], right[j : j + 1])
        left_pos, right_pos = i + 1, j + 1
    return aligned
