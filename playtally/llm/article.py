"""Main content extraction from a wrapper that a page has been matched against.

The wrapper identifies template text, link slots, and the element with the most prose across the site.
That element is selected as the article even on a page where a user comment is longer. Boilerplate tags
are always dropped. Element names and the `article` and `main` tags are only hints: they are weighed
against the slot statistics and cannot override the site's main prose container.
"""

from collections import Counter

from playtally.llm.element_names import Hint, hint_of
from playtally.llm.markup import BOILERPLATE_TAGS, HEADINGS, MAIN_CONTENT_TAGS
from playtally.llm.wrappers import TEXT, MIN_SUPPORT, Pattern

# Text in prose tags counts towards the enclosing element. Label tags introduce the content that follows them.
PROSE_TAGS = HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
LABEL_TAGS = HEADINGS - {"h1"} | frozenset("caption dt summary th".split())

_MAX_LINK_DENSITY = 0.8
# An element with a layout hint is kept if it exceeds this share of its scope's prose and occurs on enough pages.
_MAIN_PROSE_SHARE = 0.9
# Score multipliers for prose in an `article` or `main` element: the default, and one for hosts with too few pages
# to infer a template. When such elements exist, the title has the same default weight as one of them.
_MARKED_WEIGHT = 4
_LOW_SUPPORT_MARKED_WEIGHT = 4096
_TITLE_WEIGHT = 4
_GROUP = ""
_TRANSPARENT_TAGS = PROSE_TAGS | {TEXT, _GROUP}
_TRACKED_TAGS = HEADINGS | LABEL_TAGS | {*MAIN_CONTENT_TAGS, "blockquote", "p"}
_CHANGING_TITLE, _THIS_PAGE = "#title", "#page"


class _Part:
    """A pattern with the tracked tags of its ancestors (`around`) and descendants (`holds`), both including its own.

    `prose` is the host-wide character count of its variable slots, excluding headings and links. Of those characters,
    `own` counts the ones reached through prose tags alone, and `free` the ones outside any hinted descendant.
    """

    __slots__ = (
        "pattern",
        "parent",
        "tag",
        "around",
        "holds",
        "hint",
        "stays",
        "prose",
        "own",
        "free",
    )

    def __init__(self, pattern: Pattern, parent: "_Part | None"):
        self.pattern = pattern
        self.parent = parent
        self.hint = Hint.NONE
        self.stays = True
        self.tag = (
            _GROUP if pattern.label.startswith("(") else pattern.label.partition(".")[0]
        )
        self.holds = {self.tag} if self.tag in _TRACKED_TAGS else set()
        self.around = parent.around | self.holds if parent else frozenset()
        if pattern.blocks:
            self.holds.add(_THIS_PAGE)
        if self.tag == TEXT and pattern.literal is None and "h1" in self.around:
            self.holds.add(_CHANGING_TITLE)

    @property
    def is_links(self) -> bool:
        is_link_dense = self.pattern.link_chars > _MAX_LINK_DENSITY * self.pattern.chars
        return is_link_dense and self.around.isdisjoint(("h1", "blockquote"))


def select_article_blocks(matched_wrapper: Pattern) -> list[int]:
    """Return the indices of the matched page's article blocks, in document order."""
    parts = _parts(matched_wrapper)
    _accumulate_weights(parts, drop_template=True)
    # If all prose looks like template text, the host has only this one article, so keep the template text.
    if not (drop_template := parts[0].prose > 0):
        _accumulate_weights(parts, drop_template)
    if any(part.hint for part in parts):
        parts = _drop_hinted_parts(parts)
        _accumulate_weights(parts, drop_template)
    parts = [part for part in parts if _THIS_PAGE in part.holds]
    if not parts:
        return []

    cards = _find_cards(parts)
    article = _find_article_root(parts, cards)
    selected = (
        {article}
        if "h1" in article.holds
        else {article, *[part for part in parts if part.tag == "h1"][:1]}
    )
    for part in parts:
        if part.parent in selected and part not in cards:
            selected.add(part)
    slots = {index: part for part in selected for index in part.pattern.blocks}

    block_indices, is_next_kept = [], False
    for index in sorted(slots, reverse=True):
        slot = slots[index]
        is_needed = (
            slot.around >= {"h1", "article"}
            or is_next_kept
            and not slot.around.isdisjoint(LABEL_TAGS)
        )
        is_template = drop_template and slot.pattern.is_template_text and not is_needed
        if is_next_kept := not (is_template or slot.is_links):
            block_indices.append(index)
    return block_indices[::-1]


def _parts(matched_wrapper: Pattern) -> list[_Part]:
    """Flatten the wrapper in pre-order, dropping subtrees that are boilerplate regardless of their slot contents."""
    parts, stack = [], [_Part(matched_wrapper, None)]
    while stack:
        part = stack.pop()
        if part.tag not in BOILERPLATE_TAGS and not (
            part.tag == "article" and "article" in part.parent.around
        ):
            parts.append(part)
            stack += [_Part(child, part) for child in reversed(part.pattern.children)]
    for part in parts[:0:-1]:
        part.hint = _get_hint(part)
        part.stays = part.hint != Hint.FOREIGN
        if part.stays:
            part.parent.holds |= part.holds
    for part in parts[1:]:
        part.stays &= part.parent.stays
    return [part for part in parts if part.stays]


def _get_hint(part: _Part) -> Hint:
    tag, subtree_tags = part.tag, part.holds
    if tag in (TEXT, _GROUP):
        return Hint.NONE
    # A site's header has the same heading on every page, and an article's header does not.
    is_article_header = (
        "article" in part.around or tag in HEADINGS or _CHANGING_TITLE in subtree_tags
    )
    if tag == "header" and not is_article_header:
        return Hint.FOREIGN
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    if "main" in subtree_tags or subtree_tags >= {"h1", "p"}:
        return Hint.NONE
    name_hint = hint_of(part.pattern.label, "header" if is_article_header else "")
    return max(name_hint, Hint.LAYOUT) if tag == "form" else name_hint


def _accumulate_weights(parts: list[_Part], drop_template: bool) -> None:
    for part in parts:
        is_prose = (
            part.tag == TEXT and part.around.isdisjoint(HEADINGS) and not part.is_links
        )
        chars = (
            part.pattern.chars
            if is_prose and not (drop_template and part.pattern.is_template_text)
            else 0
        )
        part.prose = part.own = part.free = chars
    for part in parts[:0:-1]:
        part.parent.prose += part.prose
        part.parent.own += part.own if part.tag in _TRANSPARENT_TAGS else 0
        part.parent.free += 0 if part.hint else part.free


def _drop_hinted_parts(parts: list[_Part]) -> list[_Part]:
    """Filter hinted elements by comparing each with its scope: the nearest main-content or hinted ancestor, or page."""
    scopes = {parts[0]: parts[0]}
    for part in parts[1:]:
        if not (scope := scopes.get(part.parent)):
            continue
        if part.hint == Hint.WEAK:
            is_section = part.own > 0 and (
                part.tag == "section" or not part.holds.isdisjoint(HEADINGS)
            )
            part.stays = is_section or part.tag in HEADINGS or part.prose > scope.free
        elif part.hint == Hint.LAYOUT:
            part.stays = (
                part.pattern.copies >= MIN_SUPPORT
                and part.prose > _MAIN_PROSE_SHARE * scope.prose
            )
        if part.stays:
            scopes[part] = part if part.hint or part.tag in MAIN_CONTENT_TAGS else scope
    return list(scopes)


def _find_cards(parts: list[_Part]) -> set[_Part]:
    """Find repeated `article` elements that have no `h1` title, such as teasers and comments."""
    untitled = [
        part for part in parts if part.tag == "article" and "h1" not in part.holds
    ]
    label_counts = Counter(part.pattern.label for part in untitled)
    return {
        part
        for part in untitled
        if part.pattern.repeated or label_counts[part.pattern.label] > 1
    }


def _find_article_root(parts: list[_Part], cards: set[_Part]) -> _Part:
    """Return the enclosing part of the container with the most direct prose per occurrence across the host's pages.

    Tags and the title only weight the score, so teasers or comments tagged as articles rank below the
    site's main slots. Ties go to the higher weight, then to the first container in document order.
    """

    def score_container(container: _Part) -> tuple[float, int]:
        root = enclosing[container]
        weight = (
            1
            if root in cards
            else tag_weight ** len(root.around.intersection(MAIN_CONTENT_TAGS))
        )
        weight *= _TITLE_WEIGHT if root is title_root else 1
        return weight * container.own / container.pattern.copies, weight

    page = parts[0]
    enclosing = _find_enclosing_parts(parts)
    tag_weight = (
        _MARKED_WEIGHT
        if page.pattern.copies > MIN_SUPPORT
        else _LOW_SUPPORT_MARKED_WEIGHT
    )
    title_roots = (enclosing[part] for part in parts if part.tag == "h1")
    title_root = (
        None if page.holds.isdisjoint(MAIN_CONTENT_TAGS) else next(title_roots, None)
    )
    return enclosing[
        max(
            (part for part in parts if part.tag not in _TRANSPARENT_TAGS),
            key=score_container,
        )
    ]


def _find_enclosing_parts(parts: list[_Part]) -> dict[_Part, _Part]:
    """Map each part to its enclosing `article` element, falling back to its enclosing `main` element.

    Outside those elements, a repeated container or a section without the title belongs to its parent container.
    """
    enclosing, repeating = {parts[0]: parts[0]}, set()
    for part in parts[1:]:
        is_fragment = (
            part.pattern.repeated
            or part.parent in repeating
            or part.tag == "section"
            and "h1" not in part.holds
        )
        if not part.around.isdisjoint(MAIN_CONTENT_TAGS):
            is_fragment = (
                part.tag not in MAIN_CONTENT_TAGS or "article" in part.parent.around
            )
        enclosing[part] = (
            enclosing[part.parent]
            if is_fragment or part.tag in _TRANSPARENT_TAGS
            else part
        )
        if is_fragment and part.tag in _TRANSPARENT_TAGS:
            repeating.add(part)
    return enclosing
