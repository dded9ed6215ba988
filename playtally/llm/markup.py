"""Parse possibly malformed HTML into nested block elements and the text runs between them."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

from playtally.llm.element_names import HIDDEN, Hint, hint_of
from playtally.llm.wrappers import TEXT, Pattern, any_depth

# Tags grouped by their role in the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
MAIN_CONTENT_TAGS = ("article", "main")
NON_TEXT_TAGS = frozenset(["svg", "template"])
# Inside these tags, names describe content rather than boilerplate, e.g. class="comment" in a code listing.
VERBATIM_TAGS = HEADINGS | {"pre"}
# Maps a start tag to the open elements that it implicitly closes when they are innermost.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]){_TAG_BODY}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_TAG_BODY})>?"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_ATTRIBUTE_PREFILTER = re.compile(r"(?i)(?:class|id|role|style)\s*=|hidden")


def parse(html: str, numbered: bool = True) -> tuple[Pattern, list[str]]:
    """Return a single-page wrapper and the page's text blocks, with entities decoded and whitespace collapsed.

    An element's label is its tag and its names, such as `div.post`. Comments, scripts, styles and
    elements without text are dropped, and inline elements only contribute to their block's text.
    Inline elements that are hidden or have boilerplate names are excluded from their block.
    If `numbered` is true, the wrapper's text nodes store their block indices.
    """
    builder, offset = _PageBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > offset:
            builder.text(html[offset : token.start()])
        offset, (_, closing, tag, attributes) = token.end(), token.groups()
        if tag and closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[offset:])
    return builder.finish(numbered)


def _extract_names(attributes: str) -> str:
    """Extract the class, id and role names, stripping record-specific numbers."""
    names = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            names += re.sub(r"[\d().]+", "", value).split()
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"(?i)display\s*:\s*none", value)
        ):
            names.append(HIDDEN)
    return "".join(f".{name}" for name in sorted(set(names)))


def _is_link(attributes: str, parent_tag: str) -> bool:
    """Return whether an `a` tag counts as a link. Named anchors and fragment links in headings do not."""
    values = {
        name: "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes.lower())
    }
    if "href" not in values:
        return not values.keys() & {"id", "name"}
    return not (parent_tag in HEADINGS and values["href"].startswith("#"))


class _Element(NamedTuple):
    """An open element. `standing` holds two flags: (inside a main content tag, outside boilerplate)."""

    tag: str
    label: str
    content: list
    is_silent: bool
    standing: tuple[bool, bool]


class _PageBuilder:
    def __init__(self):
        self.blocks = []
        self.link_chars = []
        self._standings = []
        self._open = [_Element("", "page", [], False, (False, True))]
        self._open_tags = Counter()
        self._run, self._linked = [], 0
        # The nesting depth of the open link, and the blocks that it spans so far.
        self._link_depth, self._link_blocks = 0, []

    def text(self, raw: str) -> None:
        if self._open[-1].is_silent:
            return
        self._run.append(unescape(raw))
        if self._link_depth:
            self._linked += len(self._run[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in INLINE_TAGS or tag in NON_TEXT_TAGS:
            self._start_inline(tag, attributes)
        elif tag not in VOID_TAGS and not attributes.endswith(('"/', " /")):
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                inner_tag := self._innermost_block()
            ) == "p" or inner_tag in tags_to_close:
                self.end(inner_tag)
            self._end_block()
            self._push(
                tag,
                (
                    _extract_names(attributes)
                    if attributes and tag not in ("html", "body")
                    else ""
                ),
                False,
            )

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_depth, self._link_blocks = 0, []
        elif tag in ("p", "br"):
            self._end_block()

    def finish(self, numbered: bool) -> tuple[Pattern, list[str]]:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self._abandon_link()
        fingerprints = (self._witness(),)

        def build_pattern(node: int | _Element) -> Pattern:
            if isinstance(node, _Element):
                return Pattern(
                    node.label, tuple([build_pattern(child) for child in node.content])
                )
            text = self.blocks[node]
            block_indices = (node,) if numbered else ()
            sizes = {"chars": len(text), "link_chars": self.link_chars[node]}
            return Pattern(
                TEXT,
                literal=zlib.crc32(text.encode()),
                witnesses=fingerprints,
                blocks=block_indices,
                **sizes,
            )

        return any_depth(build_pattern)(self._open[0]), self.blocks

    def _witness(self) -> int:
        """Fingerprint the page from its top-ranked blocks only, since duplicate articles differ in their ads and links."""
        block_features = zip(self._standings, self.link_chars, self.blocks)
        ranks = [
            (*content_flags, 2 * link_chars < len(text))
            for content_flags, link_chars, text in block_features
        ]
        best_rank = max(ranks, default=None)
        return zlib.crc32(
            "".join(
                text for text, rank in zip(self.blocks, ranks) if rank == best_rank
            ).encode()
        )

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Push only suppressed elements and their descendants, whose end tags would otherwise close the outer element."""
        names = (
            _extract_names(attributes)
            if _NAME_ATTRIBUTE_PREFILTER.search(attributes)
            else ""
        )
        is_boilerplate = hint_of(names) > Hint.WEAK and not any(
            self._open_tags[ancestor] for ancestor in VERBATIM_TAGS
        )
        if (
            tag in NON_TEXT_TAGS
            or is_boilerplate
            or HIDDEN in names.split(".")
            or self._open[-1].is_silent
        ):
            if not attributes.endswith("/"):
                self._push(tag, names, True)
        elif tag == "a":
            self._abandon_link()
            self._link_depth = (
                len(self._open) if _is_link(attributes, self._open[-1].tag) else 0
            )

    def _push(self, tag: str, names: str, suppress_text: bool) -> None:
        parent = self._open[-1]
        is_content = tag not in BOILERPLATE_TAGS and hint_of(names) <= Hint.WEAK
        content_flags = (
            (True, True)
            if tag in MAIN_CONTENT_TAGS
            else (parent.standing[0], parent.standing[1] and is_content)
        )
        self._open.append(
            _Element(
                tag, tag + names, [], suppress_text or parent.is_silent, content_flags
            )
        )
        self._open_tags[tag] += 1

    def _innermost_block(self) -> str:
        """Return the innermost block tag, skipping an unclosed hidden inline element so that it closes with its block."""
        return self._open[-2 if self._open[-1].tag in INLINE_TAGS else -1].tag

    def _end_block(self) -> None:
        if self._open[-1].is_silent:
            return
        if self._run and (text := " ".join("".join(self._run).split())):
            self._open[-1].content.append(len(self.blocks))
            if self._link_depth:
                self._link_blocks.append(len(self.blocks))
            self.blocks.append(text)
            self.link_chars.append(self._linked)
            self._standings.append(self._open[-1].standing)
        self._run, self._linked = [], 0

    def _abandon_link(self) -> None:
        """Limit an unclosed link to its first block, so that the following prose is not counted as link text."""
        for block_index in self._link_blocks[1:]:
            self.link_chars[block_index] = 0
        self._link_depth, self._link_blocks = 0, []

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if len(self._open) < self._link_depth:
            self._abandon_link()
        if element.content:
            self._open[-1].content.append(element)
        return element.tag
